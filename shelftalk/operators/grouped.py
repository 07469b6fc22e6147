"""Arrow helpers for applying a numeric function to many groups of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shelftalk

# Pickle functions by value so that executors need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(shelftalk)

Rows = pa.Table | Mapping[str, Any]


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.Table], Iterable[Rows]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group, sorted by ``order_by``, and return the ``schema`` columns of its output.

    Each group is loaded into memory, so the caller must bound its size by capping, ``split_hot_keys`` or sharding.
    """
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)
    sort_keys = [(name, "ascending") for name in order_by]

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_batches(
            func(pa.Table.from_batches(batches).sort_by(sort_keys)), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def apply_to_sorted_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Rows]], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, reducing call overhead when there are many small groups.

    The input must be partitioned and sorted by ``key``, which must not be null.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            last_group_start = batch[key].index(batch[key][-1]).as_py()
            if last_group_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
                yield from _to_batches(
                    func(pa.Table.from_batches([*buffer, batch[:last_group_start]])),
                    arrow_schema,
                )
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield from _to_batches(func(pa.Table.from_batches(buffer)), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def apply_per_row(
    df: DataFrame, func: Callable[[pa.StructScalar], Iterable[Rows]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row without a shuffle, for groups already stored as the array columns of one row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from _to_batches(func(row), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def apply_per_chunk(
    df: DataFrame,
    chunk_size: int,
    func: Callable[[pa.Table], Iterable[Rows]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to chunks of up to ``chunk_size`` consecutive rows within each partition, without a shuffle."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*buffer, batch])
            while len(table) > chunk_size:
                yield from _to_batches(func(table[:chunk_size]), arrow_schema)
                table = table[chunk_size:]
            buffer = table.to_batches()
        if buffer:
            yield from _to_batches(func(pa.Table.from_batches(buffer)), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _to_batches(results: Iterable[Rows], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for result in results:
        yield from pa.table(
            [result[name] for name in schema.names], schema=schema
        ).to_batches()
