"""A folder of table versions, of which readers see the newest complete one.

Each version is a folder of its own and never changes. A last, empty file marks it
as complete, so all its tables replace the earlier ones in one step, a stopped
write changes nothing, and earlier versions can still be read.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"
_PREFIX = "version-"


def _file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it knows it."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _numbers(spark: SparkSession, root: str) -> list[int]:
    fs, path = _file_system(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit())


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version under ``root``, or None."""
    for number in reversed(_numbers(spark, root)):
        folder = os.path.join(root, f"{_PREFIX}{number:06d}")
        fs, mark = _file_system(spark, os.path.join(folder, _COMPLETE))
        if fs.exists(mark):
            return folder
    return None


def next_version(spark: SparkSession, root: str) -> str:
    """A folder for a new version; readers ignore it until ``complete_version``. One writer at a time."""
    return os.path.join(root, f"{_PREFIX}{max(_numbers(spark, root), default=0) + 1:06d}")


def complete_version(spark: SparkSession, folder: str) -> None:
    fs, mark = _file_system(spark, os.path.join(folder, _COMPLETE))
    fs.create(mark).close()
