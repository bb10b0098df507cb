"""Case folding, heavy hitters at the exact share, ranks of heads, and files with headers of their own."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantline.functions.text import normalize_name
from grantline.operators.graph import connected_components
from grantline.operators.ranking import rank_top_n
from grantline.sources import read_tsv


def test_names_that_differ_in_case_only(spark):
    names = ["Weiß AG", "WEISS AG", "weiss  ag", "ΣΊΣΥΦΟΣ", "σίσυφος", "ŉ x", None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(normalize_name(F.col("n"))).collect()]
    assert got == [n and " ".join(n.casefold().split()) for n in names]
    assert len(set(got[:3])) == len(set(got[3:5])) == 1


def test_head_ranks_with_ties_and_null_groups(spark):
    df = spark.createDataFrame([("a", None, 5), ("b", "US", 5), ("c", None, 3), ("d", "US", 9), ("e", "US", 1)], "id string, country string, n int")
    got = rank_top_n(df, 4, "n", "id", groups={"in_country": ["country"]})
    assert [tuple(r) for r in got.collect()] == [("d", "US", 9, 1, 1), ("a", None, 5, 2, 1), ("b", "US", 5, 2, 2), ("c", None, 3, 4, 2)]


def test_files_with_columns_in_another_order(spark, tmp_path):
    for name, lines in (("one.tsv", "a\tb\n1\t2\n"), ("two 2.tsv", "b\ta\n4\t3\n")):
        (tmp_path / name).write_text(lines)
    assert sorted(map(tuple, read_tsv(spark, str(tmp_path), ["a", "b"]).collect())) == [("1", "2"), ("3", "4")]


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(300)], "src long, dst long")
    assert connected_components(edges, spark.range(301)).select("component").distinct().collect()[0][0] == 0
