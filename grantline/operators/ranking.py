"""Top-n lists and competition ranks that stay distributed.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
These operators avoid that:

* ``rank_top_n`` ranks only the first ``n`` rows. The rank of a row is one plus
  the number of rows with a larger value, and all of those rows are within the
  first ``n`` too, so the ranks are exact, also within groups.
* ``rank_by_histogram`` ranks every row: it counts rows per (group, value),
  turns the small histogram into ranks with a running sum and joins them back.
* ``best_per_group`` keeps one winner per group with a grouped ``min_by``,
  which combines partially before the shuffle even for a dominant group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int | None, *order: Column) -> DataFrame:
    """Rows in ``order``, the first ``n`` (all when ``n`` is None)."""
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out


def rank_top_n(
    df: DataFrame,
    n: int,
    value: str,
    tie_break: str,
    rank_name: str = "rank",
    groups: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """The first ``n`` rows by ``value`` descending then ``tie_break``, with exact ranks.

    ``rank_name`` is the global competition rank (ties share, gaps follow);
    ``groups`` maps further rank columns to the columns that partition them.
    The head is ranked with histograms, so no task holds all of its rows.
    """
    ranked = rank_by_histogram(df.orderBy(F.col(value).desc(), F.col(tie_break).asc()).limit(n), value, rank_name)
    for name, parts in (groups or {}).items():
        ranked = rank_by_histogram(ranked, value, name, parts)
    return ranked.orderBy(F.col(value).desc(), F.col(tie_break).asc())


def rank_by_histogram(df: DataFrame, value: str, rank_name: str,
                      partition: Sequence[str] = ()) -> DataFrame:
    """Competition rank of every row by ``value`` descending within ``partition``; NULLs are a group of their own."""
    keys = [*partition, value]
    hist = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_name),
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return df.join(ranks, same).select(*df.columns, rank_name)


def best_per_group(df: DataFrame, group: str | Sequence[str], order: Column,
                   columns: Sequence[str]) -> DataFrame:
    """One row per group: the one with the smallest ``order`` (a struct for compound keys)."""
    keys = [group] if isinstance(group, str) else list(group)
    payload = F.struct(*[F.col(c) for c in columns])
    return df.groupBy(*keys).agg(F.min_by(payload, order).alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in columns]
    )
