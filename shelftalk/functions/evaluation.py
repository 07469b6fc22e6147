"""Helpers that make Spark evaluate an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but a downstream filter on the column does not re-evaluate ``value``.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark does not push a filter
    below the generator that produces its input, so the value is passed through a single-row generator.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
