"""A versioned merge-on-read table that supports upserts and deletes by key."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftalk.sources import filesystem


class KeyedTable:
    """A table stored as one Parquet directory per version, each containing the new rows for the keys that changed.

    A version replaces all earlier rows for its keys. It is committed only once Spark writes the ``_SUCCESS`` marker,
    so an interrupted write is invisible to readers and safe to retry. A full snapshot is also written every
    ``snapshot_every`` versions to bound read cost. Old versions are never deleted.

    Keys must be non-null, each key must have a bounded number of rows, and concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: str,
        snapshot_every: int = 32,
    ):
        self.spark, self.path, self.key = spark, path, key
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, _version bigint, _removed boolean"
        self._snapshot_every = snapshot_every

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self._finished("changes"), default=None)

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max(self._finished("changes"), default=-1) + 1

    def pin_settings(self, settings: object) -> None:
        """Record the settings used to build the table, or raise ValueError if they differ from those recorded.

        Incremental updates would otherwise silently mix rows built with different settings. Settings are compared
        by their ``repr``.
        """
        marker_path = f"{self.path}/_SETTINGS_{hashlib.sha256(repr(settings).encode()).hexdigest()[:32]}"
        if not filesystem.glob(self.spark, f"{self.path}/_SETTINGS_*"):
            filesystem.write_text(self.spark, marker_path, repr(settings))
        elif not filesystem.exists(self.spark, marker_path):
            raise ValueError(
                f"{self.path} was built with other settings; see its _SETTINGS file or use a new folder."
            )

    def commit(
        self, version: int, df: DataFrame, removed: Column | None = None
    ) -> bool:
        """Commit ``df`` as ``version`` and return True, or return False if that or a later version is committed.

        Rows matching the ``removed`` condition are tombstones that delete their key.
        """
        versions = self._finished("changes")
        if versions and version <= versions[-1]:
            return False
        self._write("changes", version, df, removed)
        if versions and len(versions) % self._snapshot_every == 0:
            self._write("snapshot", version, self.read())
        return True

    def read(
        self,
        version: int | None = None,
        restrict: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``restrict`` is an optional filter or semi-join. It is applied at the scan so that excluded rows are never
        shuffled.
        """
        restrict = restrict or (lambda df: df)
        versions = self._finished("changes", version)
        snapshots = self._finished("snapshot", version)
        kind, base_versions = (
            ("snapshot", snapshots[-1:]) if snapshots else ("changes", versions[:1])
        )
        base_df = restrict(self._present(self._scan(kind, base_versions)))
        later_versions = [v for v in versions if v > base_versions[0]]
        if not later_versions:
            return base_df
        unchanged_df = base_df.join(
            self._scan("changes", later_versions).select(self.key),
            self.key,
            "left_anti",
        )
        return restrict(self._newest(later_versions)).unionByName(unchanged_df)

    def changes(self, after_version: int, end_version: int | None = None) -> DataFrame:
        """Return the rows, as of ``end_version``, for keys that changed after ``after_version``."""
        return self._newest(self._between(after_version, end_version))

    def replacements(
        self, after_version: int, end_version: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the old and new rows for keys that changed in the range ``(after_version, end_version]``."""
        keys = self._scan("changes", self._between(after_version, end_version)).select(
            self.key
        )
        return self.read(
            after_version, lambda df: df.join(keys, self.key, "left_semi")
        ), self.changes(after_version, end_version)

    def _between(self, after_version: int, end_version: int | None) -> list[int]:
        return [v for v in self._finished("changes", end_version) if v > after_version]

    def _newest(self, versions: list[int]) -> DataFrame:
        df = self._scan("changes", versions)
        if len(versions) > 1:
            df = df.withColumn(
                "_newest", F.max("_version").over(Window.partitionBy(self.key))
            )
            df = df.filter("_version = _newest")
        return self._present(df)

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _removed").select(self._columns)

    def _scan(self, kind: str, versions: list[int]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(
            *(self._folder(kind, v) for v in versions)
        )

    def _write(
        self, kind: str, version: int, df: DataFrame, removed: Column | None = None
    ) -> None:
        versioned_df = df.select(
            *self._columns,
            F.lit(version).cast("bigint").alias("_version"),
            (F.lit(False) if removed is None else removed).alias("_removed"),
        )
        writer = versioned_df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(kind, version))

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version:010d}"

    def _finished(self, kind: str, end_version: int | None = None) -> list[int]:
        markers = filesystem.glob(self.spark, f"{self.path}/{kind}-*/_SUCCESS")
        versions = (
            int(marker.removesuffix("/_SUCCESS").rpartition("-")[2])
            for marker in markers
        )
        return [v for v in versions if end_version is None or v <= end_version]
