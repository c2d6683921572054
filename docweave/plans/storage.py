"""Versioned Parquet tables: every change is a new folder, readers never see a half write.

A table lives in a root folder with one sub-folder per committed version,
``v00000001``, ``v00000002`` and so on.  A write goes to the next version
folder and counts once Spark has written its ``_SUCCESS`` marker; readers
always open the newest committed version.  Older versions stay untouched, so
a reader holding an old version is never disturbed by a writer (single
writer per table assumed).  The folders are listed with the Hadoop
FileSystem API, which works on HDFS, object stores and local disks alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"
_WIDTH = 8


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                if fs.exists(status.getPath().suffix("/_SUCCESS")):
                    found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def version_path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:0{_WIDTH}d}"

    def current_path(self) -> str | None:
        versions = self.versions()
        return self.version_path(versions[-1]) if versions else None

    def read(self, schema: str | None = None) -> DataFrame:
        """The newest committed version; an empty frame of ``schema`` when none."""
        path = self.current_path()
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as the next version and return its folder."""
        versions = self.versions()
        path = self.version_path((versions[-1] if versions else 0) + 1)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder and what it holds; callers name only folders that they made themselves."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def file_system_uri(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, resolved as Spark does: without one, it lies on the cluster's default file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toUri().toString()


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under ``path``, or no rows of ``schema`` when nothing was written yet.

    The schema is given, not inferred: a folder may exist before its first file.
    """
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
