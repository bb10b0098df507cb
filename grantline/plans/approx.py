"""Approximate answers for very large inputs.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``): each
task builds a fixed-size sketch per group, so a group costs a few kilobytes in
the shuffle no matter how many rows it holds, and there is no distinct stage.
Counts per inventor, of whom there are many with few patents, use sketches that
start small (``hll_sketch_agg``).
Quantiles use Spark's ``percentile_approx`` summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.operators.ranking import top_n
from grantline.plans.catalog import RawTables, catalog

# Relative standard deviation of the sketches: 0.5% keeps a 2% bound at four
# standard deviations (sketch size 2^16 registers).
TIGHT_RSD = 0.005
# 1% keeps a 5% bound at five standard deviations.
RSD = 0.01
# 2^14 registers at most: a standard deviation of about 0.8%.
SKETCH_BITS = 14


def approx_top_inventors(spark: SparkSession, source, n: int = 15) -> DataFrame:
    """Leading inventors by sketched distinct patent counts."""
    t = catalog(spark, source)
    links = t.patent_links.where(F.col("inventor_id").isNotNull() & F.col("patent_id").isNotNull())
    # Most inventors have a few patents; these sketches start small and grow with the count.
    sketch = F.hll_sketch_agg("patent_id", F.lit(SKETCH_BITS))
    counts = links.groupBy("inventor_id").agg(F.hll_sketch_estimate(sketch).alias("total_patents"))
    rows = counts.join(t.inventors, "inventor_id")
    out = top_n(rows, n, F.col("total_patents").desc(), F.col("inventor_id").asc())
    return out.select("inventor_id", F.col("name").alias("inventor"), "country", "total_patents")


def approx_country_share(spark: SparkSession, source) -> DataFrame:
    """Per inventor country: sketched distinct patents and inventors, and the share of linked patents."""
    t = catalog(spark, source)
    links = t.patent_links.where(F.col("patent_id").isNotNull())
    located = links.join(t.inventors.where(F.col("country").isNotNull()).select("inventor_id", "country"), "inventor_id")
    per_country = located.groupBy("country").agg(
        F.approx_count_distinct("patent_id", RSD).alias("total_patents"),
        F.approx_count_distinct("inventor_id", RSD).alias("total_inventors"),
    )
    total = links.agg(F.approx_count_distinct("patent_id", RSD)).scalar()
    return per_country.select(
        "country", "total_patents", "total_inventors",
        (F.lit(100.0) * F.col("total_patents") / total).alias("share_pct"),
    )


def approx_distinct_totals(spark: SparkSession, source) -> DataFrame:
    """Sketched distinct patents, inventors, assignees and cited ids of the raw inputs."""
    t = catalog(spark, source)
    if not isinstance(t, RawTables):
        raise ValueError("the totals are read from the raw bulk tables")

    def distinct(table: str, column: str):
        return t.raw(table).agg(F.approx_count_distinct(column, TIGHT_RSD)).scalar()

    return spark.range(1).select(
        distinct("raw_patent", "patent_id").alias("patents"),
        distinct("raw_inventor", "inventor_id").alias("inventors"),
        distinct("raw_assignee", "assignee_id").alias("assignees"),
        distinct("raw_citation", "citation_patent_id").alias("cited"),
    )


def grant_lag_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Per grant year: exact count and approximate median and 90th percentile of grant lag days."""
    t = catalog(spark, source)
    lags = t.patents.where(
        F.col("year").isNotNull() & F.col("grant_date").isNotNull() & F.col("filing_date").isNotNull()
    ).select("year", F.datediff("grant_date", "filing_date").alias("lag"))
    q = lags.groupBy("year").agg(
        F.count(F.lit(1)).alias("patents"),
        F.percentile_approx("lag", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("year", "patents", F.col("q")[0].cast("int").alias("median_lag_days"),
                    F.col("q")[1].cast("int").alias("p90_lag_days"))
