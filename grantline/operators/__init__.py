"""Reusable DataFrame operators built from Spark's own aggregates, joins and windows."""

from grantline.operators.dedup import first_by, last_by
from grantline.operators.ranking import best_per_group, rank_by_histogram, rank_top_n, top_n

__all__ = ["best_per_group", "first_by", "last_by", "rank_by_histogram", "rank_top_n", "top_n"]
