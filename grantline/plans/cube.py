"""Stored summaries that count distinct patents, inventors and companies of any selection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.plans.analytics import patent_classes
from grantline.plans.catalog import catalog
from grantline.sources.sinks import scratch_dir, write_table

COUNTED = {"patents": "patent_id", "inventors": "inventor_id", "companies": "company_id"}

#: Registers of a sketch as a power of two. The error of a count is 0.4% of it (one standard deviation), and small counts
#: are nearly exact. A sketch takes a few bytes per value until it holds thousands.
PRECISION = 16


def cube_cells(spark: SparkSession, source) -> DataFrame:
    """``country, mainclass_id, year`` and a mergeable sketch of the distinct patents, inventors and companies of each.

    A link counts for the country of its inventor, the year of its patent and each main class of it. A missing country or
    class is a cell of its own.
    """
    t = catalog(spark, source)
    links = t.patent_links.distinct().join(t.patents.where("year is not null").select("patent_id", "year"), "patent_id").join(
        t.inventors.select("inventor_id", "country"), "inventor_id", "left").join(patent_classes(t), "patent_id", "left")
    return links.groupBy("country", "mainclass_id", "year").agg(*(F.hll_sketch_agg(c, PRECISION).alias(name) for name, c in COUNTED.items()))


def count_cells(cells: DataFrame, ranges: Iterable[tuple[int, int]]) -> DataFrame:
    """Distinct counts per inclusive range of years: for each country, for each main class, and for everything."""
    within = [F.when(F.col("year").between(lo, hi), F.struct(F.lit(lo).alias("from_year"), F.lit(hi).alias("to_year"))) for lo, hi in ranges]
    nothing = F.lit(None).cast("string")
    selections = F.array(F.struct(nothing.alias("country"), nothing.alias("mainclass_id")),
                         F.when(F.col("country").isNotNull(), F.struct("country", nothing.alias("mainclass_id"))),
                         F.when(F.col("mainclass_id").isNotNull(), F.struct(nothing.alias("country"), "mainclass_id")))
    rows = cells.select(F.explode(F.array_compact(F.array(*within))).alias("years"), F.array_compact(selections).alias("selections"), *COUNTED)
    rows = rows.select("years.*", F.explode("selections").alias("of"), *COUNTED).select("from_year", "to_year", "of.*", *COUNTED)
    return rows.groupBy("from_year", "to_year", "country", "mainclass_id").agg(
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in COUNTED))


def patent_cube(spark: SparkSession, source, ranges: Iterable[tuple[int, int]] = ((1976, 2024), (1990, 2024), (2005, 2009)),
                out_dir: str | None = None) -> DataFrame:
    """Write the summaries of ``cube_cells`` once, and answer the year ``ranges`` from them alone.

    The links are read once. ``count_cells`` on the written table ``cube`` answers any other range or selection of its rows.
    """
    written = write_table(cube_cells(spark, source), out_dir or scratch_dir(spark, "cube"), "cube")
    return count_cells(spark.read.parquet(written), ranges)
