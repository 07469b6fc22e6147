"""Helpers for running Python functions in Spark tasks, with models initialized once per worker process."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import shelftalk
from shelftalk.llm.documents import null_to_empty

# Pickle functions by value so that executors need only their dependencies installed, not this package.
cloudpickle.register_pickle_by_value(shelftalk)

_ELEMENTS_PER_SLICE = 2**22
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_CACHED_WORD_LENGTH = 48


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to pass to Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def _set_default_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to a few megabytes, unless the session sets it explicitly.

    The JVM and each worker retain several times their largest batch size in memory, even while other stages run.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _ELEMENTS_PER_SLICE)


def apply_to_batches(
    func: Callable[[pa.Array], Any], column: Column, result_type: str
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF. It must map each batch to an array or list of the same length."""
    _set_default_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array(func(batch), arrow_type)

    # The UDF is deterministic. The flag only stops Spark from repeating an expensive call for each use of its result.
    return F.arrow_udf(process_batch, data_type).asNondeterministic()(column)


def expand_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
) -> DataFrame:
    """Replace ``column`` with the columns returned by ``func``, whose schema is ``result_ddl``.

    Intended for functions whose output is much larger than their input: the worker streams the output slice by slice.
    Existing columns with the same name as a result column are replaced.
    """
    _set_default_batch_size(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType(
        [*df.drop(column, *result_schema.names).schema, *result_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    input_df = df.drop(*result_schema.names)
    column_index = input_df.columns.index(column)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in _slice_bounds(batch[column_index]):
                passthrough = batch.remove_column(column_index)[start:stop].columns
                yield pa.record_batch(
                    [*passthrough, *func(batch[column_index][start:stop])],
                    schema=arrow_schema,
                )
                pa.default_memory_pool().release_unused()

    # Use positional column names, because names containing dots would be parsed as nested field paths.
    return input_df.toDF(
        *(f"column_{i}" for i in range(len(input_df.columns)))
    ).mapInArrow(process_partition, schema)


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, a few megabytes each, for functions with high memory overhead."""
    return (texts[start:stop] for start, stop in _slice_bounds(texts))


def _slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    _, starts = np.unique(
        np.cumsum(lengths.fill_null(0).to_numpy()) // _ELEMENTS_PER_SLICE,
        return_index=True,
    )
    return pairwise([*starts, len(values)])


class WorkerSingleton:
    """An object built once per Python worker and reused across tasks. ``arguments`` must fit in a broadcast."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, creating it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class WordCache:
    """Caches per-word encodings, passing only misses to ``encode_func``. Cleared when it would exceed ``capacity``."""

    def __init__(
        self, encode_func: Callable[[list[str]], Iterable[bytes]], capacity: int = 2**20
    ):
        self._encode = encode_func
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """Return the concatenated encodings for each list of words."""
        dict_array = texts.flatten().dictionary_encode()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(self._known.get, words))
        miss_indices = [i for i, encoding in enumerate(encodings) if encoding is None]
        if len(self._known) + len(miss_indices) > self._capacity:
            self._known.clear()
        for i, encoding in zip(
            miss_indices, self._encode([words[i] for i in miss_indices]), strict=True
        ):
            encodings[i] = encoding
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = encoding
        encoded_words = pa.array(encodings, pa.binary()).take(dict_array.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                pc.subtract(texts.offsets, texts.offsets[0]), encoded_words
            ),
            b"",
        )
