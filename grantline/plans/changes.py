"""What changed between two releases of the source data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.plans.catalog import catalog

IDS = {"patents": "patent_id", "inventors": "inventor_id", "companies": "company_id"}


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``id, change, changed_columns`` for each ``key`` whose rows differ; keys are unique in both tables.

    ``change`` is ``added``, ``removed`` or ``changed``; only changed rows list
    columns, in alphabetical order. NULL equals NULL and differs from every value.
    """
    values = sorted(c for c in old.columns if c != key)
    both = old.select(key, F.struct(*values).alias("old")).join(new.select(key, F.struct(*values).alias("new")), key, "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.col(key).alias("id"), change.alias("change"), differing.alias("columns")).select(
        "id", "change", F.when(F.col("change") == "changed", F.col("columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def release_changes(spark: SparkSession, old, new) -> DataFrame:
    """The patents, inventors and companies that differ between the releases ``old`` and ``new``."""
    before, after = catalog(spark, old), catalog(spark, new)
    return reduce(DataFrame.unionByName, [
        table_changes(before.table(name), after.table(name), key).select(F.lit(name).alias("table_name"), "*")
        for name, key in IDS.items()])
