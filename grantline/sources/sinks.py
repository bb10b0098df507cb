"""Sinks: curated tables, clean CSV exports and the JSON report.

Every write replaces its target in full. Spark's default file committer only
moves a job's files into place when the whole job commits, so a write that is
stopped part-way never leaves old and new rows mixed; rerunning it gives the
same table as an uninterrupted run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options for clean exports: header, NULL as an empty field, '' as a quoted
# empty field, quotes doubled rather than backslash-escaped, values untrimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run under the session's shared checkpoint folder.

    The folder is named by ``spark.checkpoint.dir`` (shared storage on a
    cluster); without one, the SQL warehouse folder, which is shared as well.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(root, "grantline", f"{label}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Replace table ``name`` under ``root`` in full; returns its path."""
    path = os.path.join(root, name)
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def export_csv(df: DataFrame, root: str, name: str, single_file: bool = False) -> str:
    """Write ``df`` as a clean UTF-8 CSV export ``<root>/<name>`` and return its path.

    Exports are folders of part files written in parallel. ``single_file``
    coalesces a small, ordered result into one part so its row order is kept.
    """
    path = os.path.join(root, name)
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


# Read-side marker for an unquoted empty field (NULL); a quoted empty field reads
# as ''. The marker is a NUL character, which clean text never holds.
_NULL_MARKER = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a clean CSV export back with its table schema (the exact round trip)."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_json(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as JSON lines under ``<root>/<name>``, keeping NULL fields."""
    path = os.path.join(root, name)
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


class Materializer:
    """Cuts lineage by writing DataFrames as Parquet under the shared checkpoint folder.

    Parquet is columnar and compressed, so it writes and reads far faster than
    the row-serialized files of ``checkpoint()``, and a written step survives
    the loss of any executor. Each step lives in its own folder under one run
    folder created here; ``release`` deletes a step once a later one replaces
    it, ``finish`` writes the last step and deletes all before it, and ``close``
    deletes the run folder. Nothing else is ever deleted.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_dir(spark, label)
        self.count = 0
        self._steps: dict[str, DataFrame] = {}

    def write(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/step-{self.count:05d}"
        df.write.parquet(path)
        # With the schema given, no job has to read it from the files first.
        self._steps[path] = self.spark.read.schema(df.schema).parquet(path)
        return self._steps[path]

    def write_observed(self, df: DataFrame, *metrics) -> tuple[DataFrame, dict]:
        """``write`` that also returns aggregate ``metrics`` computed while writing
        (``DataFrame.observe``), so no second pass over the data is needed."""
        from pyspark.sql import Observation

        obs = Observation()
        out = self.write(df.observe(obs, *metrics))
        return out, obs.get

    def _delete(self, path: str) -> None:
        sc = self.spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hadoop_path, True)

    def release(self, *written: DataFrame) -> None:
        """Delete the files behind DataFrames returned by ``write``; others are left alone."""
        for path in [p for p, step in self._steps.items() if any(step is df for df in written)]:
            del self._steps[path]
            self._delete(path)

    def finish(self, df: DataFrame) -> DataFrame:
        """``write`` for a run's result: only its files stay."""
        earlier = list(self._steps.values())
        out = self.write(df)
        self.release(*earlier)
        return out

    def close(self) -> None:
        self._steps.clear()
        self._delete(self.root)
