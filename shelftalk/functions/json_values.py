"""Strict parsing of JSON Lines records, with lenient type coercion of their values.

Variants are used only to detect value types and parse numbers. Spark decodes variant strings with the JVM's default
charset, which corrupts them on machines without a UTF-8 locale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.functions.evaluation import let, with_column_once

_JSON_WHITESPACE = " \t\r\n"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def with_parsed_record(df: DataFrame, line: Column, schema: str) -> DataFrame:
    """Parse ``line`` with ``schema`` into a ``record`` column, which is null unless the line is a single JSON object.

    Schema fields must be strings or variants, which accept any JSON value. For duplicate keys, the last value is used.

    Spark's parsers stop after the first value and would accept ``{} junk``. To detect trailing content, a sentinel
    field (``_seal``) holding the line's hash is inserted before the final brace. The parser only reaches it if that
    brace closes the first object.
    """
    sentinel = F.xxhash64(line).cast("string")
    trimmed = _trim_json_whitespace(line)
    comma = F.when(line.contains(":"), ",").otherwise("")
    with_sentinel = F.concat(
        _drop_last_byte(trimmed), comma, F.lit('"_seal":"'), sentinel, F.lit('"}')
    )
    parsed = F.from_json(
        F.when(trimmed.endswith("}"), with_sentinel),
        f"{schema}, _seal string, _broken string",
        _STRICT_JSON_OPTIONS,
    )

    is_well_formed = F.isnull("record._broken") & (F.col("record._seal") == sentinel)
    return with_column_once(df, "record", parsed).withColumn(
        "record", F.when(is_well_formed, F.col("record"))
    )


def json_field_types(line: Column) -> Column:
    """Map each top-level field of a JSON object to the ``json_type`` of its value."""
    return F.transform_values(
        F.from_json(line, "map<string,variant>"), lambda _, value: json_type(value)
    )


def as_double(value: Column) -> Column:
    """Cast a JSON number or decimal string (digits with optional minus and fraction) to double; otherwise null."""
    value_str = value.try_cast("string")
    return F.when(
        value_str.rlike(_DECIMAL_PATTERN) | (json_type(value) == "number"),
        value_str.try_cast("double"),
    )


def as_bigint(value: Column) -> Column:
    """Like ``as_double``, but cast to bigint, truncating toward zero. Return null on 64-bit overflow."""
    value_str = value.try_cast("string")
    return F.when(
        value_str.rlike(_DECIMAL_PATTERN),
        F.substring_index(value_str, ".", 1).try_cast("bigint"),
    ).when(
        (json_type(value) == "number") & (value.try_cast("double") < 2.0**63),
        value.try_cast("bigint"),
    )


def json_type(value: Column) -> Column:
    """Return a value's JSON type before any coercion: string, number, boolean, array, object or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.isNotNull(), "number")
    )


def add_json_fields(line: Column, columns: Sequence[str]) -> Column:
    """Append the given columns as fields to a serialized, non-empty JSON object.

    Existing fields are preserved verbatim unless one conflicts with a new field name. In that case the object is
    re-serialized without the conflicting fields.
    """
    has_conflict = F.arrays_overlap(F.json_object_keys(line), F.lit(list(columns)))
    # A carriage return can only be whitespace here, but JSON Lines readers would treat it as a line break.
    raw_members = F.replace(_strip_brackets(_trim_json_whitespace(line)), F.lit("\r"))
    existing_members = F.when(has_conflict, _members_except(line, columns)).otherwise(
        F.array(raw_members)
    )
    new_members = _strip_brackets(F.to_json(F.struct(*columns)))
    return F.concat(
        F.lit("{"), F.concat_ws(",", existing_members, new_members), F.lit("}")
    )


def _members_except(line: Column, excluded_keys: Sequence[str]) -> Column:
    """Serialize an object's fields as an array of ``"name":value`` strings, with nulls for ``excluded_keys``."""

    def serialize_member(field: Column, field_type: Column) -> Column:
        value = F.when(
            field_type.value == "string", _quote_json_string(field.value)
        ).otherwise(F.coalesce(field.value, F.lit("null")))
        return F.when(
            ~field.key.isin(*excluded_keys),
            F.concat(_quote_json_string(field.key), F.lit(":"), value),
        )

    return F.zip_with(
        F.map_entries(F.from_json(line, "map<string,string>")),
        F.map_entries(json_field_types(line)),
        serialize_member,
    )


def _quote_json_string(text: Column) -> Column:
    return _strip_brackets(F.to_json(F.array(text)))


def _strip_brackets(json_str: Column) -> Column:
    """Strip the enclosing braces or brackets from a serialized JSON object or array."""
    return let(json_str, lambda text: _drop_last_byte(text, start=2))


def _trim_json_whitespace(line: Column) -> Column:
    is_trimmed = line.startswith("{") & line.endswith("}")
    return F.when(is_trimmed, line).otherwise(F.btrim(line, F.lit(_JSON_WHITESPACE)))


def _drop_last_byte(text: Column, start: int = 1) -> Column:
    # Slice as binary to avoid the character-by-character scan that substring performs on strings.
    return F.substring(
        text.cast("binary"), F.lit(start), F.octet_length(text) - start
    ).cast("string")
