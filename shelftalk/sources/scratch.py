"""Intermediate tables in the cluster's shared checkpoint directory.

Reused results are materialized there as Parquet. Unlike caching, this survives executor loss, truncates the
lineage, and lets downstream steps read only the columns they need.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelftalk.sources import filesystem
from shelftalk.sources.files import read_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Dictionary encoding would shrink a token table by a quarter but double the write time.
_PLAIN_ENCODING = {"parquet.enable.dictionary": "false", "parquet.writer.version": "v1"}
# A row can be several megabytes, so the writer must check its buffer size sooner than the default 100 rows.
_EARLY_SIZE_CHECK = {"parquet.page.size.row.check.min": "4"}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelftalk-"))
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in this block or decorated function on exit. Write results before exiting."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


class RollingScope:
    """A scratch scope for loops in which each iteration reads only the previous iteration's tables."""

    def __init__(self) -> None:
        self._latest = ExitStack()
        if cleanup := _scope.get():
            cleanup.callback(self._latest.close)

    @contextmanager
    def next_pass(self) -> Iterator[None]:
        """Delete the previous iteration's tables on exit. The final iteration's tables have the usual lifetime."""
        with self._latest.pop_all() as previous_cleanup:
            previous_cleanup.callback(_scope.reset, _scope.set(self._latest))
            yield


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused shared path that lasts until the active ``scratch_scope``, or else the application, ends."""
    temp_dir = filesystem.TemporaryFolder(spark, get_shared_dir(spark))
    if cleanup := _scope.get():
        cleanup.callback(temp_dir.remove)
    return f"{temp_dir.path}/{name}"


def store(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read it back, optionally overriding the schema with ``read_as``."""
    return _write_and_read(rows, scratch_path(rows.sparkSession, "rows"), read_as)


def store_sized(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``store``, but also return the uncompressed file size in bytes as an upper bound on the data size."""
    path = scratch_path(rows.sparkSession, "rows")
    return _write_and_read(rows, path, compression="none"), filesystem.total_size(
        rows.sparkSession, path
    )


@contextmanager
def stored_in_buckets(
    rows: DataFrame, keys: Sequence[str], n_buckets: int
) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary bucketed table, so joins and aggregations on ``keys`` do not shuffle it."""
    spark = rows.sparkSession
    table_name = f"shelftalk_{uuid.uuid4().hex}"
    temp_dir = filesystem.TemporaryFolder(spark, get_shared_dir(spark))
    path = filesystem.qualify_path(spark, f"{temp_dir.path}/rows")
    try:
        writer = rows.write.format("parquet").options(
            **_PLAIN_ENCODING, **_EARLY_SIZE_CHECK, path=path
        )
        writer.bucketBy(n_buckets, *keys).saveAsTable(table_name)
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        temp_dir.remove()


def _write_and_read(
    rows: DataFrame, path: str, read_as: StructType | None = None, **options: str
) -> DataFrame:
    rows.write.options(**_PLAIN_ENCODING, **_EARLY_SIZE_CHECK, **options).parquet(path)
    return read_parquet(rows.sparkSession, path, read_as or rows.schema)
