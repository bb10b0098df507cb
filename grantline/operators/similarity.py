"""Exact joins of sets that share most of their elements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantline.sources.sinks import Materializer

_SLACK = 1e-9


def similar_sets(sets: DataFrame, threshold: float, store: Materializer, most: int = 1000) -> DataFrame:
    """``a, b``: every pair of ids, ``a < b``, whose sets share at least ``threshold`` of all their distinct elements.

    ``sets`` has a unique ``id`` and a non-empty array ``elements`` without repeats. Each set is ordered from its
    rarest element to its most common one. Two sets that are similar enough share so many elements that the first
    one they share is among the first few of both, the second one among the first few and one, and so on.
    So sets meet at their few rarest elements, and an element that most sets hold brings nobody together. Where
    more than ``most`` sets still meet, they meet again at each further element, until fewer do or they share
    all that is needed. Only sets of a fitting size are compared, and each pair where it meets.
    """
    items = sets.select("id", F.explode("elements").alias("element"))
    common = items.groupBy("element").agg(F.count(F.lit(1)).alias("n"))
    ranked = items.join(common, "element").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("by_rarity"))
    rows = store.write(ranked.select("id", F.col("by_rarity.element").alias("elements"), F.size("by_rarity").alias("size")))
    # A similar set shares at least this many elements, whatever its size.
    needed = F.ceil(threshold * F.col("size") - _SLACK).cast("int")

    def meet(rows: DataFrame, level: int, key: Column, after: Column) -> DataFrame:
        """Each row at the elements that can be the ``level``-th one shared, those up to ``after`` being behind."""
        last = F.col("size") - needed + level
        places = F.when(last > after, F.sequence(after + 1, last)).otherwise(F.array().cast("array<int>"))
        return rows.select("id", "elements", "size", key.alias("before"), F.explode(places).alias("place")).select(
            "id", "elements", "size", "place", F.array_append("before", F.get("elements", F.col("place") - 1)).alias("key"))

    level, found = 1, []
    meeting = meet(rows, 1, F.array().cast("array<string>"), F.lit(0))
    while True:
        crowds = meeting.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(needed).alias("least")).where("n > 1")
        meeting = store.write(meeting.join(crowds, "key"))
        # Sets that already share all that the smallest of them needs have no further element to meet at.
        crowded = (F.col("n") > most) & (F.col("least") > level)
        found.append(store.write(_compare(meeting.where(~crowded), threshold)))
        left = meeting.where(crowded)
        if left.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()
        level += 1
        meeting = meet(left, level, F.col("key"), F.col("place"))


def _compare(meeting: DataFrame, threshold: float) -> DataFrame:
    """``a, b`` of the pairs with equal ``key`` that are similar enough."""
    left = meeting.select("key", F.col("id").alias("a"), F.col("elements").alias("of_a"), F.col("size").alias("size_a"))
    right = meeting.select("key", F.col("id").alias("b"), F.col("elements").alias("of_b"), F.col("size").alias("size_b"))
    fits = (F.col("a") < F.col("b")) & (F.least("size_a", "size_b") + _SLACK >= threshold * F.greatest("size_a", "size_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    enough = shared + _SLACK >= threshold * (F.col("size_a") + F.col("size_b") - shared)
    return left.join(right, "key").where(fits).where(enough).select("a", "b")
