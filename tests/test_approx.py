"""Sketched counts stay close to the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantline.plans.approx import approx_top_inventors
from grantline.plans.catalog import catalog


def test_leading_inventors_are_within_five_percent(spark, sf001):
    links = catalog(spark, sf001).patent_links.where("inventor_id IS NOT NULL AND patent_id IS NOT NULL")
    exact = {r.inventor_id: r.n for r in links.groupBy("inventor_id").agg(F.count_distinct("patent_id").alias("n")).collect()}
    least = sorted(exact.values(), reverse=True)[14]
    rows = approx_top_inventors(spark, sf001).collect()
    assert len(rows) == 15
    for r in rows:
        assert abs(r.total_patents - exact[r.inventor_id]) <= 0.05 * exact[r.inventor_id]
        assert exact[r.inventor_id] >= 0.9 * least
