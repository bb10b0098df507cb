"""Keeping the curated tables up to date with later deliveries of raw rows."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.plans.catalog import CuratedTables, RawTables
from grantline.schemas import CURATED_SCHEMAS, CURATED_TABLES, RAW_TABLES
from grantline.session import together
from grantline.sources.sinks import Materializer
from grantline.sources.versions import complete_version, newest_version, next_version


class Deliveries(RawTables):
    """The rows of several folders of raw tables as one source; ``line_no`` orders them all."""

    def __init__(self, spark: SparkSession, folders: list[str]):
        super().__init__(spark, ", ".join(folders))
        self.parts = [RawTables(spark, folder) for folder in folders]

    def _read(self, name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [part.raw(name) for part in self.parts])


class _Only(RawTables):
    """A source whose raw tables are reduced to the rows that some keys need."""

    def __init__(self, source: RawTables, keys: dict[str, tuple[str, DataFrame]]):
        super().__init__(source.spark, source.raw_dir)
        self.source, self.keys = source, keys

    def _read(self, name: str) -> DataFrame:
        column, keys = self.keys.get(name, (None, None))
        rows = self.source.raw(name)
        return rows if column is None else rows.join(keys.withColumnRenamed("key", column), column, "left_semi")


def _keys(*columns: tuple[DataFrame, str]) -> DataFrame:
    """The distinct values of columns, as ``key``."""
    found = reduce(DataFrame.unionByName, [rows.select(F.col(c).alias("key")) for rows, c in columns])
    return found.where(F.col("key").isNotNull()).distinct()


def _touched(name: str, new: RawTables, everything: RawTables) -> DataFrame:
    """``key``: the ids of the table's rows that the new raw rows can change."""
    if name == "patents":
        return _keys((new.raw("raw_patent"), "patent_id"), (new.raw("raw_application"), "patent_id"))
    if name == "patent_links":
        return _keys((new.raw("raw_inventor"), "patent_id"), (new.raw("raw_assignee"), "patent_id"))
    raw, column = {"inventors": ("raw_inventor", "inventor_id"), "companies": ("raw_assignee", "assignee_id")}[name]
    places = _keys((new.raw("raw_location"), "location_id")).withColumnRenamed("key", "location_id")
    return _keys((new.raw(raw), column), (everything.raw(raw).join(places, "location_id", "left_semi"), column))


#: Key column of each rebuilt table, and the column of each raw table that selects the rows it is rebuilt from.
_REBUILT = {
    "patents": ("patent_id", {"raw_patent": "patent_id", "raw_application": "patent_id"}),
    "inventors": ("inventor_id", {"raw_inventor": "inventor_id"}),
    "companies": ("company_id", {"raw_assignee": "assignee_id"}),
    "patent_links": ("patent_id", {"raw_inventor": "patent_id", "raw_assignee": "patent_id"}),
}


def _difference(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """How many rows, repeats counted, ``old`` holds in excess of ``new``, and the reverse."""
    signed = old.withColumn("_more", F.lit(-1)).unionByName(new.withColumn("_more", F.lit(1)))
    excess = signed.groupBy(*old.columns).agg(F.sum("_more").alias("n"))
    removed, added = excess.agg(F.sum(F.greatest(-F.col("n"), F.lit(0))), F.sum(F.greatest("n", F.lit(0)))).first()
    return removed or 0, added or 0


def _updated(name: str, old: DataFrame, new: RawTables, everything: RawTables, store: Materializer) -> tuple[DataFrame, int, int]:
    """A table's new rows, and how many rows that removes and adds."""
    if name not in _REBUILT:  # every raw row is a row of these tables
        more = new.table(name)
        return old.unionByName(more), 0, more.count()
    key, raw_keys = _REBUILT[name]
    touched = store.write(_touched(name, new, everything))
    rebuilt = store.write(_Only(everything, {raw: (column, touched) for raw, column in raw_keys.items()}).table(name))
    of = touched.withColumnRenamed("key", key)
    removed, added = _difference(old.join(of, key, "left_semi").select(*old.columns), rebuilt)
    return old.join(of, key, "left_anti").select(*old.columns).unionByName(rebuilt), removed, added


def _digest(raw: RawTables) -> str:
    """A text that two deliveries share only if their rows are the same, in whatever order or folder."""

    def of(name: str) -> Callable[[], str]:
        rows = raw.raw(name)
        values = F.to_json(F.struct(*[c for c, kind in rows.dtypes if kind in ("string", "bigint")]))
        sums = [F.sum(F.xxhash64(F.lit(seed), values).cast("decimal(38,0)")) for seed in (1, 2)]
        return lambda: ":".join(map(str, rows.agg(F.count(F.lit(1)), *sums).first()))

    return " ".join(together([of(name) for name in RAW_TABLES]))


def refresh_curated_tables(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Bring the curated tables under ``root`` up to date with the raw tables delivered in the folder ``source``.

    The result equals a full load of all deliveries so far, with ``line_no`` as their common order: a late
    row may change a name, add a company to old links or bring an earlier filing date. Only the ids that the
    delivery touches are built again, from the raw rows of all deliveries, whose folders must stay readable; all other rows are
    copied. The six tables appear as a new version at once (``sources.versions``), and ``root`` is
    a source for every job. Delivering the same rows again changes nothing. The first delivery is a full load.

    Returns ``table_name, rows_before, rows_removed, rows_added, rows_after``. A changed row is removed and added.
    """
    current = newest_version(spark, root)
    new = RawTables(spark, source)
    digest = _digest(new)
    known = spark.read.parquet(os.path.join(current, "deliveries")).collect() if current else []
    old = CuratedTables(spark, current) if current else None
    tables = {name: old.table(name) if old else spark.createDataFrame([], CURATED_SCHEMAS[name]) for name in CURATED_TABLES}
    before = dict(zip(tables, together([df.count for df in tables.values()]), strict=True))
    if digest in {row.digest for row in known}:
        changes = {name: (0, 0) for name in tables}
    else:
        everything = Deliveries(spark, [*(row.folder for row in known), source]) if known else new
        target = next_version(spark, root)

        def update(name: str) -> Callable[[], tuple[int, int]]:
            def run() -> tuple[int, int]:
                store, path = Materializer(spark, f"refresh-{name}"), os.path.join(target, name)
                rows, removed, added = _updated(name, tables[name], new, everything, store) if known else (new.table(name), 0, None)
                rows.write.mode("overwrite").parquet(path)
                store.close()
                return removed, spark.read.parquet(path).count() if added is None else added

            return run

        changes = dict(zip(tables, together([update(name) for name in tables]), strict=True))
        rows = [*((row.folder, row.digest) for row in known), (source, digest)]
        spark.createDataFrame(rows, "folder string, digest string").coalesce(1).write.mode("overwrite").parquet(os.path.join(target, "deliveries"))
        complete_version(spark, target)
    counts = [(name, before[name], removed, added, before[name] - removed + added) for name, (removed, added) in changes.items()]
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_removed long, rows_added long, rows_after long")
