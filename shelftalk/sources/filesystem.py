"""File operations missing from the DataFrame API, using the Hadoop FileSystem for each path."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return list(fs.globStatus(hadoop_path) or [])


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a path or glob."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def fingerprint(spark: SparkSession, pattern: str) -> str:
    """Hash the path, size and modification time of all data files under a path or glob, without reading contents."""
    files_df = spark.read.load(pattern, format="binaryFile", recursiveFileLookup=True)
    digest_col = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.select(F.concat_ws("-", F.count("*"), digest_col)).first()[0]


def total_size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files under a path or glob."""
    fs, _ = _get_fs_and_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in _glob_statuses(spark, pattern)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, including hidden files that Spark's readers skip."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class TemporaryFolder:
    """A uniquely named temporary directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/shelftalk-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
