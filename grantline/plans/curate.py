"""Curated tables built from the cleaned raw bulk tables.

Pure builders take cleaned raw DataFrames and return curated DataFrames; the
``build_*`` jobs read a source folder, write the table and return it as written.

Rules shared by the builders:

* the row that survives for a key is picked by file position (``line_no``):
  the first row for patents, inventors and companies, the last for locations;
* names are built before deduplication and nameless rows are dropped first;
* the location lookup and the filing dates are left joins, so a miss gives NULLs;
* the link table pairs every inventor record with each distinct assignee of its
  patent, or with a NULL company when the patent has none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.functions.dates import parse_date
from grantline.functions.text import assignee_name, full_name
from grantline.operators.dedup import first_by, last_by
from grantline.plans.sqltext import over_raw, sql_clean


def locations_table(raw_location: DataFrame) -> DataFrame:
    """One city, state and country per location id; the last record wins whole."""
    rows = raw_location.where(F.col("location_id").isNotNull()).select(
        "location_id",
        "line_no",
        F.col("disambig_city").alias("city"),
        F.col("disambig_state").alias("state"),
        F.col("disambig_country").alias("country"),
    )
    return last_by(rows, "location_id", "line_no", ["city", "state", "country"])


def filing_dates_table(raw_application: DataFrame) -> DataFrame:
    """The earliest valid filing date of each patent id."""
    rows = raw_application.select("patent_id", parse_date(F.col("filing_date")).alias("filing_date"))
    return (
        rows.where(F.col("patent_id").isNotNull() & F.col("filing_date").isNotNull())
        .groupBy("patent_id")
        .agg(F.min("filing_date").alias("filing_date"))
    )


def patent_rows(raw_patent: DataFrame) -> DataFrame:
    """The surviving raw row of each patent id (first in file order), with its type."""
    rows = raw_patent.where(F.col("patent_id").isNotNull())
    return first_by(rows, "patent_id", "line_no", ["patent_title", "patent_date", "patent_type"])


def patents_table(raw_patent: DataFrame, filing_dates: DataFrame) -> DataFrame:
    """One row per patent id: title, grant date and year, and earliest filing date."""
    first = patent_rows(raw_patent).select(
        "patent_id",
        F.col("patent_title").alias("title"),
        parse_date(F.col("patent_date")).alias("grant_date"),
    )
    return first.join(filing_dates, "patent_id", "left").select(
        "patent_id", "title", "filing_date", "grant_date", F.year("grant_date").alias("year")
    )


def _with_location(entities: DataFrame, locations: DataFrame, columns: list[str]) -> DataFrame:
    # No broadcast hint: the location lookup grows with the data, so adaptive
    # execution decides from its measured size whether to broadcast it.
    return entities.join(locations, "location_id", "left").select(*columns, "city", "state", "country")


def named_inventor_rows(raw_inventor: DataFrame) -> DataFrame:
    """Raw inventor rows with an id and a non-blank built name."""
    rows = raw_inventor.select(
        "inventor_id",
        "line_no",
        full_name(F.col("disambig_inventor_name_first"), F.col("disambig_inventor_name_last")).alias("name"),
        "location_id",
    )
    return rows.where(F.col("inventor_id").isNotNull() & (F.col("name") != ""))


def inventors_table(raw_inventor: DataFrame, locations: DataFrame) -> DataFrame:
    """One named row per inventor id, its first named record, with its location."""
    first = first_by(named_inventor_rows(raw_inventor), "inventor_id", "line_no", ["name", "location_id"])
    return _with_location(first, locations, ["inventor_id", "name"])


def named_assignee_rows(raw_assignee: DataFrame) -> DataFrame:
    """Raw assignee rows with an id and a non-blank organisation-or-person name."""
    rows = raw_assignee.select(
        "assignee_id",
        "line_no",
        assignee_name(
            F.col("disambig_assignee_organization"),
            F.col("disambig_assignee_individual_name_first"),
            F.col("disambig_assignee_individual_name_last"),
        ).alias("name"),
        F.col("assignee_type").alias("type"),
        "location_id",
    )
    return rows.where(F.col("assignee_id").isNotNull() & (F.col("name") != ""))


def companies_table(raw_assignee: DataFrame, locations: DataFrame) -> DataFrame:
    """One named row per assignee id (as company_id), with type and location."""
    first = first_by(named_assignee_rows(raw_assignee), "assignee_id", "line_no", ["name", "type", "location_id"])
    first = first.withColumnRenamed("assignee_id", "company_id")
    return _with_location(first, locations, ["company_id", "name", "type"])


def assignee_pairs(raw_assignee: DataFrame) -> DataFrame:
    """Distinct (patent_id, assignee_id) pairs with both ids present."""
    return (
        raw_assignee.select("patent_id", "assignee_id")
        .where(F.col("patent_id").isNotNull() & F.col("assignee_id").isNotNull())
        .distinct()
    )


def patent_links_table(raw_inventor: DataFrame, raw_assignee: DataFrame) -> DataFrame:
    """Every inventor record times each distinct assignee of its patent (or one NULL)."""
    inventors = raw_inventor.select("patent_id", "inventor_id").where(
        F.col("patent_id").isNotNull() & F.col("inventor_id").isNotNull()
    )
    pairs = assignee_pairs(raw_assignee).withColumnRenamed("assignee_id", "company_id")
    return inventors.join(pairs, "patent_id", "left").select("patent_id", "inventor_id", "company_id")


def classifications_table(raw_uspc: DataFrame) -> DataFrame:
    """Every raw class row, renamed; NULLs and repeats kept."""
    return raw_uspc.select(
        "patent_id",
        F.col("uspc_mainclass_id").alias("mainclass_id"),
        F.col("uspc_subclass_id").alias("subclass_id"),
    )


def citations_table(raw_citation: DataFrame) -> DataFrame:
    """Every raw citation row, renamed; tokens are NULL, nothing is trimmed."""
    return raw_citation.select(
        "patent_id", "citation_patent_id", F.col("citation_category").alias("category")
    )


# ---------------------------------------------------------------- jobs


def _raw_tables(spark: SparkSession, source):
    from grantline.plans.catalog import RawTables, catalog

    t = catalog(spark, source)
    if not isinstance(t, RawTables):
        raise ValueError("building curated tables needs a folder of raw bulk tables")
    return t


def _written(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    from grantline.sources.sinks import scratch_dir, write_table

    root = out_dir or scratch_dir(spark, "tables")
    return spark.read.parquet(write_table(df, root, name))


def build_locations(spark: SparkSession, source) -> DataFrame:
    """The location lookup (last record per id wins); used by the entity builders."""
    return _raw_tables(spark, source).locations


def build_filing_dates(spark: SparkSession, source) -> DataFrame:
    """Earliest valid filing date per patent id; used by the patents builder."""
    return _raw_tables(spark, source).filing_dates


def build_patents(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Write and return the curated patents table."""
    return _written(spark, _raw_tables(spark, source).patents, out_dir, "patents")


def build_inventors(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Write and return the curated inventors table."""
    return _written(spark, _raw_tables(spark, source).inventors, out_dir, "inventors")


def build_companies(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Write and return the curated companies table."""
    return _written(spark, _raw_tables(spark, source).companies, out_dir, "companies")


def build_patent_links(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Write and return the curated link table."""
    return _written(spark, _raw_tables(spark, source).patent_links, out_dir, "patent_links")


def build_classifications(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Write and return the curated classifications table."""
    return _written(spark, _raw_tables(spark, source).classifications, out_dir, "classifications")


def build_citations(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Write and return the curated citations table."""
    return _written(spark, _raw_tables(spark, source).citations, out_dir, "citations")


def clean_raw_strings(spark: SparkSession, source, table: str = "raw_patent", tokens=None) -> DataFrame:
    """A raw table with every string column cleaned: tokens to NULL, Unicode whitespace trimmed.

    Every column of the table is kept (not only those the builders read) and
    no row is added or dropped.
    """
    from grantline.functions.text import MISSING_TOKENS
    from grantline.sources.raw import clean_strings

    t = _raw_tables(spark, source)
    df = spark.read.parquet(os.path.join(t.raw_dir, f"{table}.parquet"))
    return clean_strings(df, MISSING_TOKENS if tokens is None else tokens, trim=table != "raw_citation")


# SQL restatements of the builders over the raw tables.

BUILD_LOCATIONS_SQL = over_raw("SELECT location_id, city, state, country FROM locations")
BUILD_FILING_DATES_SQL = over_raw("SELECT patent_id, filing_date FROM filing_dates")
BUILD_PATENTS_SQL = over_raw("SELECT * FROM patents")
BUILD_INVENTORS_SQL = over_raw("SELECT * FROM inventors")
BUILD_COMPANIES_SQL = over_raw("SELECT * FROM companies")
BUILD_PATENT_LINKS_SQL = over_raw("SELECT * FROM patent_links")
BUILD_CLASSIFICATIONS_SQL = over_raw("SELECT * FROM classifications")
BUILD_CITATIONS_SQL = over_raw("SELECT * FROM citations")
CLEAN_RAW_STRINGS_SQL = over_raw(
    f"SELECT line_no, {sql_clean('patent_id')} AS patent_id, {sql_clean('patent_type')} AS patent_type, "
    f"{sql_clean('patent_date')} AS patent_date, {sql_clean('patent_title')} AS patent_title, "
    f"{sql_clean('num_claims')} AS num_claims FROM raw_patent"
)


def append_new_patents(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Append to the patents table at ``table_dir`` the batch rows whose id it lacks.

    ``batch`` is a patents-shaped DataFrame built from later raw records (first
    record per id within the batch). Existing rows never change and nothing is
    deleted; running the same batch again appends nothing. The append commits
    as one job, so a stopped run leaves the table as it was and a rerun
    completes it.
    """
    from grantline.sources.sinks import Materializer

    existing = spark.read.parquet(table_dir).select("patent_id")
    new_rows = batch.join(existing, "patent_id", "left_anti").select(*batch.columns)
    # Stage the new rows first: the append must not read the table it grows.
    store = Materializer(spark, "append")
    store.write(new_rows).write.mode("append").parquet(table_dir)
    store.close()
    return spark.read.parquet(table_dir)
