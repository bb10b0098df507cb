"""Streaming versions of the patents load and two running counts."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.functions.dates import parse_date
from grantline.sources.raw import clean_strings


def _stream(spark: SparkSession, path: str, columns: Sequence[str], max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select(*columns)


def _changes_path(table_dir: str) -> str:
    return os.path.join(table_dir, "_changes")


def _write_changes(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(_changes_path(table_dir), f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(path)

    return write


def _run(query_df: DataFrame, table_dir: str, checkpoint: str) -> None:
    query = (
        query_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(table_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def compact(spark: SparkSession, table_dir: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest value of each key in a change log (the largest batch id wins)."""
    changes = spark.read.parquet(_changes_path(table_dir))
    payload = F.struct(*[F.col(c) for c in columns])
    return changes.groupBy(*key).agg(F.max_by(payload, "batch_id").alias("_v")).select(
        *key, *[F.col(f"_v.{c}").alias(c) for c in columns]
    )


def stream_load_patents(spark: SparkSession, patent_dir: str, application_dir: str, table_dir: str,
                        checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Load patent and application records arriving as streams into the patents table.

    The state holds, per patent id, the record with the smallest file position
    and the earliest valid filing date seen so far: a later record never
    replaces the kept one, and a late application fills or lowers the filing
    date. Returns the compacted table (also written to ``table_dir/patents``).
    """
    patents = clean_strings(_stream(spark, patent_dir, ["line_no", "patent_id", "patent_title", "patent_date"],
                                    max_files)).where(F.col("patent_id").isNotNull())
    filings = clean_strings(_stream(spark, application_dir, ["patent_id", "filing_date"], max_files))
    rows = patents.select(
        "patent_id", "line_no", F.col("patent_title").alias("title"), F.col("patent_date"),
        F.lit(None).cast("date").alias("filing_date"),
    ).unionByName(
        filings.select(
            "patent_id", F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("string").alias("title"),
            F.lit(None).cast("string").alias("patent_date"), parse_date(F.col("filing_date")).alias("filing_date"),
        ).where(F.col("patent_id").isNotNull() & F.col("filing_date").isNotNull())
    )
    state = rows.groupBy("patent_id").agg(
        F.min_by(F.struct("title", "patent_date"), "line_no").alias("first"),
        F.min("line_no").alias("line_no"),
        F.min("filing_date").alias("filing_date"),
    )
    _run(state, table_dir, checkpoint)
    latest = compact(spark, table_dir, ["patent_id"], ["first", "line_no", "filing_date"])
    table = latest.where(F.col("line_no").isNotNull()).select(
        "patent_id", F.col("first.title").alias("title"), "filing_date",
        parse_date(F.col("first.patent_date")).alias("grant_date"),
    ).withColumn("year", F.year("grant_date"))
    table.write.mode("overwrite").parquet(os.path.join(table_dir, "patents"))
    return spark.read.parquet(os.path.join(table_dir, "patents"))


def stream_yearly_counts(spark: SparkSession, patent_dir: str, table_dir: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Distinct granted patents per grant year over a stream of raw patent records.

    The first record of an id decides its grant date; later records of the same
    id never count again.
    """
    patents = clean_strings(_stream(spark, patent_dir, ["line_no", "patent_id", "patent_date"], max_files))
    state = patents.where(F.col("patent_id").isNotNull()).groupBy("patent_id").agg(
        F.min_by("patent_date", "line_no").alias("patent_date"), F.min("line_no").alias("line_no")
    )
    _run(state, table_dir, checkpoint)
    firsts = compact(spark, table_dir, ["patent_id"], ["patent_date"])
    years = firsts.select(F.year(parse_date(F.col("patent_date"))).alias("year")).where(F.col("year").isNotNull())
    return years.groupBy("year").agg(F.count(F.lit(1)).alias("total_patents"))


def stream_company_patent_counts(spark: SparkSession, assignee_dir: str, table_dir: str, checkpoint: str,
                                 max_files: int | None = None) -> DataFrame:
    """Running distinct-patent count per assignee id over a stream of raw assignee records.

    Streaming deduplication of (assignee, patent) pairs keeps repeated or late
    rows from counting twice; the count per assignee is the running state.
    """
    rows = clean_strings(_stream(spark, assignee_dir, ["assignee_id", "patent_id"], max_files)).where(
        F.col("assignee_id").isNotNull() & F.col("patent_id").isNotNull()
    )
    counts = rows.dropDuplicates(["assignee_id", "patent_id"]).groupBy(
        F.col("assignee_id").alias("company_id")
    ).agg(F.count(F.lit(1)).alias("total_patents"))
    _run(counts, table_dir, checkpoint)
    return compact(spark, table_dir, ["company_id"], ["total_patents"])
