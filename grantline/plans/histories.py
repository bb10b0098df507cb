"""Where inventors lived over time, and when technology classes changed course."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantline.plans.analytics import patent_classes
from grantline.plans.catalog import catalog
from grantline.plans.sqltext import over_raw


def inventor_stays(spark: SparkSession, source) -> DataFrame:
    """Unbroken periods that each inventor spent in one place, and the patents granted during each.

    Rows are reduced to one per inventor and grant date before they are put in order, so the order is kept over a few
    thousand dates at most, however many patents an inventor has. Dates without a known place belong to the stay they follow.
    """
    t = catalog(spark, source)
    granted = t.patents.where("grant_date is not null").select("patent_id", "grant_date")
    places = t.locations.select("location_id", "country")
    rows = t.raw("raw_inventor").where("inventor_id is not null").select("inventor_id", "patent_id", "location_id").distinct().join(granted, "patent_id").join(
        places.select("location_id", F.lit(True).alias("known")), "location_id", "left")
    place = F.when(F.col("known"), F.col("location_id")).alias("place")
    # Patents per place first: grouping twice keeps distinct counts exact without a set per inventor.
    per_place = rows.select("inventor_id", "grant_date", "patent_id", place).distinct().groupBy("inventor_id", "grant_date", "place").agg(
        F.count(F.lit(1)).alias("n"))
    chosen = per_place.where("place is not null").groupBy("inventor_id", "grant_date").agg(F.min_by("place", F.struct(-F.col("n"), "place")).alias("place"))
    dates = rows.select("inventor_id", "grant_date", "patent_id").distinct().groupBy("inventor_id", "grant_date").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("inventor_id").orderBy("grant_date")
    before = F.last("place", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("place").isNotNull() & ~F.col("place").eqNullSafe(F.col("before"))
    stays = dates.join(chosen, ["inventor_id", "grant_date"], "left").withColumn("before", before).withColumn(
        "stay", F.sum(starts.cast("int")).over(order).cast("int")).where("stay > 0")
    seen = F.when(F.col("place").isNotNull(), F.col("grant_date"))
    return stays.groupBy("inventor_id", "stay").agg(
        F.max("place").alias("location_id"), F.min(seen).alias("first_date"), F.max(seen).alias("last_date"), F.sum("n").alias("patents")
    ).join(places, "location_id", "left").select("inventor_id", "stay", "location_id", "country", "first_date", "last_date", "patents")


INVENTOR_STAYS_SQL = over_raw("""
WITH rows AS (SELECT DISTINCT i.inventor_id, p.grant_date, i.patent_id, l.location_id AS place
              FROM c_inventor i JOIN patents p ON i.patent_id = p.patent_id LEFT JOIN locations l ON i.location_id = l.location_id
              WHERE i.inventor_id IS NOT NULL AND p.grant_date IS NOT NULL),
chosen AS (SELECT inventor_id, grant_date, place FROM rows WHERE place IS NOT NULL GROUP BY inventor_id, grant_date, place
           QUALIFY row_number() OVER (PARTITION BY inventor_id, grant_date ORDER BY count(*) DESC, place) = 1),
steps AS (SELECT *, lag(place) OVER (PARTITION BY inventor_id ORDER BY grant_date) AS previous FROM chosen),
numbered AS (SELECT *, sum(CASE WHEN previous IS NULL OR previous <> place THEN 1 ELSE 0 END)
             OVER (PARTITION BY inventor_id ORDER BY grant_date) AS stay FROM steps),
stays AS (SELECT inventor_id, stay, any_value(place) AS location_id, min(grant_date) AS first_date, max(grant_date) AS last_date FROM numbered GROUP BY 1, 2),
limits AS (SELECT *, lead(first_date) OVER (PARTITION BY inventor_id ORDER BY stay) AS next_date FROM stays)
SELECT s.inventor_id, CAST(s.stay AS INTEGER) AS stay, s.location_id, l.country, s.first_date, s.last_date,
       (SELECT count(DISTINCT patent_id) FROM rows r WHERE r.inventor_id = s.inventor_id AND r.grant_date >= s.first_date
        AND (s.next_date IS NULL OR r.grant_date < s.next_date)) AS patents
FROM limits s LEFT JOIN locations l ON s.location_id = l.location_id""")


def _line(side: Column) -> tuple[Column, Column]:
    """The slope and the sum of squared deviations of the least-squares line through the sums of ``side``.

    The sums are whole numbers, and all differences between large ones are taken before any division.
    """
    n, x, y, xx, xy, yy = (side[c].cast("decimal(38,0)") for c in ("n", "x", "y", "xx", "xy", "yy"))
    across, along, both = n * xx - x * x, n * yy - y * y, n * xy - x * y
    error = (across.cast("decimal(19,0)") * along.cast("decimal(19,0)") - both.cast("decimal(19,0)") * both.cast("decimal(19,0)")).cast("double")
    return both.cast("double") / across.cast("double"), error / (n * across).cast("double")


def class_turning_points(spark: SparkSession, source, first: int = 1976, last: int = 2014) -> DataFrame:
    """The year in which each main class changed course, with its growth per year before and after.

    The yearly patents of a class are fitted by one line before a year and another one from then on, at least three years
    each; the best such year is the turning point. ``gain`` is the share of the deviations from a single line that this removes.
    Per class and candidate year, six sums over the years on either side say everything about the lines.
    """
    t = catalog(spark, source)
    counts = t.patents.where(F.col("year").between(first, last)).select("patent_id", "year").join(patent_classes(t), "patent_id").groupBy(
        "mainclass_id", "year").agg(F.count(F.lit(1)).alias("y"))
    every_year = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year")
    series = counts.select("mainclass_id").distinct().select("mainclass_id", every_year).join(counts, ["mainclass_id", "year"], "left").select(
        "mainclass_id", (F.col("year") - first).cast("long").alias("x"), F.coalesce("y", F.lit(0)).alias("y"))

    def sums(where: Column) -> Column:
        values = {"n": F.lit(1), "x": F.col("x"), "y": F.col("y"), "xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y"), "yy": F.col("y") * F.col("y")}
        return F.struct(*[F.sum(F.when(where, v).otherwise(0)).alias(name) for name, v in values.items()])

    split = F.explode(F.sequence(F.lit(3), F.lit(last - first - 2))).alias("split")
    sides = series.select("*", split).groupBy("mainclass_id", "split").agg(
        sums(F.col("x") < F.col("split")).alias("before"), sums(F.col("x") >= F.col("split")).alias("after"), sums(F.lit(True)).alias("whole"))
    (growth_before, error_before), (growth_after, error_after), (_, error) = (_line(F.col(c)) for c in ("before", "after", "whole"))
    fits = sides.select("mainclass_id", "split", growth_before.alias("slope_before"), growth_after.alias("slope_after"),
                        (error_before + error_after).alias("left"), error.alias("error"))
    least = F.min("left").over(Window.partitionBy("mainclass_id"))
    best = fits.withColumn("least", least).where(F.col("left") <= F.col("least") + 1e-6).groupBy("mainclass_id").agg(
        F.min_by(F.struct("*"), "split").alias("best")).select("best.*")
    gain = F.when(F.col("error") < 1e-6, 0.0).otherwise(1 - F.col("left") / F.greatest("error", F.lit(1e-6)))
    return best.select("mainclass_id", (F.col("split") + first).cast("int").alias("turning_year"),
                       *(F.round(c, 6).alias(name) for name, c in (("slope_before", F.col("slope_before")), ("slope_after", F.col("slope_after")), ("gain", gain))))
