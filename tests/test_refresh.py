"""Incremental refreshes equal full loads."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grantline.plans.analytics import top_inventors
from grantline.plans.catalog import RawTables, catalog
from grantline.plans.refresh import refresh_curated_tables
from grantline.schemas import CURATED_TABLES, RAW_TABLES
from grantline.sources.versions import newest_version, next_version


@pytest.fixture(scope="module")
def deliveries(spark, odd, tmp_path_factory):
    """The raw rows dealt over three folders, most of them in the first."""
    root = str(tmp_path_factory.mktemp("deliveries"))
    for name in RAW_TABLES:
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(10))
        rows = rows.withColumn("part", part)
        for k, share in enumerate(("part < 8", "part = 8", "part = 9")):
            rows.where(share).drop("part").write.parquet(f"{root}/{k}/{name}.parquet")
    return root


def rows_of(tables):
    return {name: Counter(map(tuple, tables.table(name).collect())) for name in CURATED_TABLES}


def test_refreshed_tables_equal_a_full_load(spark, odd, deliveries, tmp_path):
    root = str(tmp_path / "tables")
    versions = []
    for k in range(3):
        before = rows_of(catalog(spark, root)) if k else {name: Counter() for name in CURATED_TABLES}
        counts = {r.table_name: tuple(r)[1:] for r in refresh_curated_tables(spark, f"{deliveries}/{k}", root).collect()}
        after = rows_of(catalog(spark, root))
        for name in CURATED_TABLES:
            removed, added = before[name] - after[name], after[name] - before[name]
            assert counts[name] == (before[name].total(), removed.total(), added.total(), after[name].total())
        versions.append(newest_version(spark, root))
    assert after == rows_of(RawTables(spark, odd))
    assert len(set(versions)) == 3 and rows_of(catalog(spark, versions[1])) == before  # readers of a version keep it
    assert top_inventors(spark, root).collect() == top_inventors(spark, odd).collect()

    # The same rows once more, in another folder and order, change nothing.
    for name in RAW_TABLES:
        spark.read.parquet(f"{deliveries}/2/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/again/{name}.parquet")
    again = refresh_curated_tables(spark, f"{tmp_path}/again", root).collect()
    assert {r.table_name: (r.rows_removed, r.rows_added, r.rows_after) for r in again} == {n: (0, 0, after[n].total()) for n in CURATED_TABLES}
    assert newest_version(spark, root) == versions[2]


def test_a_stopped_refresh_changes_nothing(spark, deliveries, tmp_path):
    root = str(tmp_path / "tables")
    refresh_curated_tables(spark, f"{deliveries}/1", root)
    first = newest_version(spark, root)
    spark.range(3).write.parquet(os.path.join(next_version(spark, root), "patents"))  # what a stopped run leaves
    assert newest_version(spark, root) == first
    refresh_curated_tables(spark, f"{deliveries}/2", root)
    assert newest_version(spark, root) not in (None, first)
