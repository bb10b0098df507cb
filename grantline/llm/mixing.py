"""Mixing sources to target weights by repeating or dropping whole documents.

Each source gets a target number of words. Its documents are all emitted
floor(rate) times, and once more for those whose hash falls below the rate's
fraction. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantline.sources.sinks import Materializer

WEIGHTS = (5, 2, 1)
_DRAWS = 32


def words_in(text: Column) -> Column:
    """Words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """``source, source_size, target``: the words that each source should give.

    Sources in the order of their names, null last, weigh ``weights`` in turn and
    share the total size of all. A target stops at ``most`` times its source's
    size; what is left over goes to the others by weight. With the sources in
    the order in which they reach that stop, the level ``total / weight`` is right
    at the first source that stays below it.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    stops = by_source.select("*", weight.cast("double").alias("weight"), (most * F.col("source_size")).alias("stop"))
    first = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("stop").over(first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(first.rowsBetween(0, Window.unboundedFollowing))
    levels = stops.select("*", ((F.sum("source_size").over(everything) - before) / rest).alias("level"))
    below = F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.struct(F.col("stop") / F.col("weight"), (-F.col("level")).alias("level")))
    level = -F.min(below).over(everything)["level"]
    return levels.select("source", "source_size", F.least("stop", F.coalesce(level * F.col("weight"), "stop")).alias("target"))


def _chance(seed: Column | int, doc_id: Column | str = "doc_id") -> Column:
    """A number from 0 to 1 that depends only on the document and the seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(doc_id, seed), F.lit(2**40)) / F.lit(float(2**40))


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """``source_targets`` with each source's ``rate`` of repetition and ``seed`` of its draws.

    A few long documents can carry a small source far from its target, so the
    seed is the one of 32 whose draws come nearest.
    """
    targets = source_targets(sizes, weights, most)
    rates = targets.select("*", F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(most)).alias("rate"))
    drawn = _same_source(sizes, rates).groupBy("source").agg(
        *(F.sum(F.when(_chance(k) < F.col("rate") - F.floor("rate"), F.col("size")).otherwise(0)).alias(f"draw_{k}") for k in range(_DRAWS)),
        *(F.first(c).alias(c) for c in ("source_size", "target", "rate")))
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"draw_{k}") - missing).alias("off"), F.lit(k).alias("seed")) for k in range(_DRAWS))))
    return drawn.select("source", "source_size", "target", "rate", nearest["seed"].alias("seed"))


def _same_source(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` with their source's row of ``rates``, null sources included."""
    of = rates.withColumnRenamed("source", "rate_source")
    return rows.join(of, rows["source"].eqNullSafe(of["rate_source"])).drop("rate_source")


def copies(doc_id: Column | str = "doc_id") -> Column:
    """How often a document joined to its source's rate is emitted."""
    whole = F.floor("rate")
    return whole + (_chance(F.col("seed"), doc_id) < F.col("rate") - whole).cast("long")


def _sizes(docs: DataFrame, store: Materializer) -> DataFrame:
    return store.write(docs.select("doc_id", "source", words_in(F.col("text")).alias("size")))


def plan_mix(docs: DataFrame, store: Materializer, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies`` for every row of ``docs``.

    A null source is a source of its own, and a null or empty text has size 0.
    Rows that repeat a ``doc_id`` are drawn alike. Equal input gives equal draws.
    """
    sizes = _sizes(docs, store)
    rates = store.write(source_rates(sizes, weights, most))
    return _same_source(sizes, rates).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"), copies().alias("copies"))


def mix(docs: DataFrame, store: Materializer, weights: tuple[int, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Nulls and repeated rows count as in ``plan_mix``; all columns, whatever their names, stay as they are.
    """
    rates = store.write(source_rates(_sizes(docs, store), weights, most)).withColumnRenamed("source", "rate_source")
    packed = docs.select(F.struct("*").alias("document"))
    joined = packed.join(rates, F.col("document")["source"].eqNullSafe(F.col("rate_source")))
    times = copies(F.col("document")["doc_id"]).cast("int")
    return joined.select("document", F.explode(F.array_repeat(F.lit(0), times))).select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes."""
    return plan_mix(spark.read.parquet(f"{folder}/documents.parquet"), Materializer(spark, "mixing"))
