"""Keep one whole row per key, chosen by an ordering column (file position).

Implemented as a grouped ``min_by`` / ``max_by`` over a struct of the wanted
columns: values never mix across rows, and the aggregate combines partially on
the map side, so a key that holds a large share of the rows is reduced before
the shuffle instead of landing whole in one task (a window or ``dropDuplicates``
would do neither; ``dropDuplicates`` also keeps an arbitrary row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str | Sequence[str], order: str | Column, columns, agg) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    order_col = F.col(order) if isinstance(order, str) else order
    cols = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(agg(payload, order_col).alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def first_by(df: DataFrame, key: str | Sequence[str], order: str | Column,
             columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the smallest ``order`` for each ``key`` (first in file order)."""
    return _pick(df, key, order, columns, F.min_by)


def last_by(df: DataFrame, key: str | Sequence[str], order: str | Column,
            columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the largest ``order`` for each ``key`` (last in file order)."""
    return _pick(df, key, order, columns, F.max_by)
