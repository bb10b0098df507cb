"""The full load and the clean CSV exports.

``load_curated_tables`` writes the six curated tables (each replacing its earlier
version in full) and the three clean CSV exports, and reports the rows written.
Rows are counted while they are written (``DataFrame.observe``), so no table is
scanned a second time for its count.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantline.functions.text import MISSING_TOKENS
from grantline.plans.catalog import RawTables, catalog
from grantline.plans.sqltext import over_raw
from grantline.schemas import CURATED_TABLES
from grantline.session import together
from grantline.sources.sinks import CSV_WRITE_OPTIONS, scratch_dir

EXPORTED_TABLES = ("patents", "inventors", "companies")

_COUNTS = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def _write_counted(df: DataFrame, path: str, fmt: str, options: dict | None = None) -> int:
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)
    return int(obs.get["rows"])


def _write_all(items: list[tuple[str, DataFrame, str, str, dict | None]], parallel: int) -> list[tuple[str, int]]:
    """Write independent outputs as concurrent Spark jobs; returns (name, rows) in order.

    Small and single-file outputs leave executors idle when written one after
    another; submitting them together lets the scheduler fill the cluster.
    """
    if parallel <= 1:
        return [(name, _write_counted(df, path, fmt, opts)) for name, df, path, fmt, opts in items]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [(name, pool.submit(_write_counted, df, path, fmt, opts)) for name, df, path, fmt, opts in items]
        return [(name, f.result()) for name, f in futures]


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(counts, _COUNTS).withColumnRenamed("name", name_col)


def export_clean_csv(spark: SparkSession, source, out_dir: str | None = None, parallel: int = 3) -> DataFrame:
    """Export patents, inventors and companies as clean UTF-8 CSV folders.

    Returns ``file_name, row_count`` for ``clean_patents``, ``clean_inventors``
    and ``clean_companies``. Reading an export back with its table schema gives
    the table exactly (see ``sources.sinks.read_csv_export``).
    """
    t = catalog(spark, source)
    root = out_dir or scratch_dir(spark, "exports")
    items = [(f"clean_{name}", t.table(name), os.path.join(root, f"clean_{name}"), "csv", CSV_WRITE_OPTIONS)
             for name in EXPORTED_TABLES]
    return _counts_frame(spark, _write_all(items, parallel), "file_name")


def load_curated_tables(spark: SparkSession, source, out_dir: str | None = None,
                        export: bool = True, parallel: int = 6) -> DataFrame:
    """Build and write the six curated tables (and the clean CSV exports).

    Returns ``table_name, row_count`` for each table written. The tables land in
    ``out_dir`` (a fresh folder under the checkpoint folder by default); pass
    that folder as the ``source`` of any job to query the written tables. The
    independent writes run as up to ``parallel`` concurrent jobs.
    """
    t = catalog(spark, source)
    root = out_dir or scratch_dir(spark, "warehouse")
    tables = [(name, t.table(name)) for name in CURATED_TABLES]
    items = [(name, df, os.path.join(root, name), "parquet", None) for name, df in tables]
    counts = _write_all(items, parallel)
    if export:
        export_clean_csv(spark, root, os.path.join(root, "exports"), parallel=min(parallel, 3))
    return _counts_frame(spark, counts, "table_name")


#: The names under which the bulk files are delivered.
BULK_FILES = {
    "raw_location": "g_location_disambiguated.tsv",
    "raw_application": "g_application.tsv",
    "raw_patent": "g_patent.tsv",
    "raw_inventor": "g_inventor_disambiguated.tsv",
    "raw_assignee": "g_assignee_disambiguated.tsv",
    "raw_uspc": "g_uspc_at_issue.tsv",
    "raw_citation": "g_us_patent_citation.tsv",
}


def load_bulk_download(spark: SparkSession, source: str, out_dir: str | None = None, files: dict[str, str] | None = None,
                       tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Load the seven bulk files of the folder ``source`` as downloaded, in the order of their lines.

    ``files`` renames inputs that are delivered under other names than ``BULK_FILES``. ``tokens`` are the values read as
    missing; without ``NA``, the country code of Namibia survives. Writes the six curated tables and the
    clean CSV exports, and returns ``table_name, row_count, null_values``, the nulls counted over all columns.
    """
    t = RawTables(spark, source, tokens, BULK_FILES | (files or {}))
    root = out_dir or scratch_dir(spark, "warehouse")

    def write(name: str) -> Callable[[], tuple[str, int, int]]:
        def run() -> tuple[str, int, int]:
            df, seen = t.table(name), Observation()
            nulls = reduce(Column.__add__, [F.count_if(F.col(c).isNull()) for c in df.columns])
            df.observe(seen, F.count(F.lit(1)).alias("rows"), nulls.alias("nulls")).write.mode("overwrite").parquet(os.path.join(root, name))
            return name, seen.get["rows"], seen.get["nulls"]

        return run

    counts = together([write(name) for name in CURATED_TABLES])
    export_clean_csv(spark, root, os.path.join(root, "exports"))
    return spark.createDataFrame(counts, "table_name string, row_count long, null_values long")


# SQL restatements: rows per written table, and rows per clean export.
LOAD_CURATED_TABLES_SQL = over_raw("""
SELECT 'patents' AS table_name, count(*) AS row_count FROM patents
UNION ALL SELECT 'inventors', count(*) FROM inventors
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'patent_links', count(*) FROM patent_links
UNION ALL SELECT 'classifications', count(*) FROM classifications
UNION ALL SELECT 'citations', count(*) FROM citations""")

EXPORT_CLEAN_CSV_SQL = over_raw("""
SELECT 'clean_patents' AS file_name, count(*) AS row_count FROM patents
UNION ALL SELECT 'clean_inventors', count(*) FROM inventors
UNION ALL SELECT 'clean_companies', count(*) FROM companies""")
