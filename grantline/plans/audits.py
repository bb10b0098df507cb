"""Data-quality jobs: key audits, orphans, quarantined rows and raw validations.

The curated model declares primary, not-null and foreign keys that nothing
enforces; these jobs count and list the rows that break them, and check the
raw inputs before they are built. Every check is a grouped count or an
anti-join, so each runs in one pass with partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.functions.dates import date_status
from grantline.plans.catalog import RawTables, catalog
from grantline.plans.curate import _written, named_assignee_rows, named_inventor_rows
from grantline.plans.sqltext import over_raw, sql_date_status
from grantline.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rule(table: str, column: str, rule: str, violations) -> list:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"), violations.cast("long").alias("violations")]


def integrity_audit(spark: SparkSession, source) -> DataFrame:
    """Violations of the declared primary, not-null and foreign keys, one row per rule."""
    t = catalog(spark, source)
    frames = []
    for table, col in PRIMARY_KEYS:
        df = t.table(table)
        frames.append(df.agg(*_rule(table, col, "primary_key", F.count(F.lit(1)) - F.count_distinct(col))))
    for table, col in NOT_NULL:
        df = t.table(table)
        frames.append(df.agg(*_rule(table, col, "not_null", F.count_if(F.col(col).isNull()))))
    for table, col, parent, parent_col in FOREIGN_KEYS:
        child = t.table(table).select(col).where(F.col(col).isNotNull())
        # An anti-join only tests existence, so repeated parent keys need no dedup.
        keys = t.table(parent).select(F.col(parent_col).alias(col))
        orphans = child.join(keys, col, "left_anti")
        frames.append(orphans.agg(*_rule(table, col, "foreign_key", F.count(F.lit(1)))))
    return _union(frames)


INTEGRITY_AUDIT_SQL = over_raw("""
SELECT 'patents' AS table_name, 'patent_id' AS column_name, 'primary_key' AS rule,
       CAST(count(*) - count(DISTINCT patent_id) AS BIGINT) AS violations FROM patents
UNION ALL SELECT 'inventors', 'inventor_id', 'primary_key', count(*) - count(DISTINCT inventor_id) FROM inventors
UNION ALL SELECT 'companies', 'company_id', 'primary_key', count(*) - count(DISTINCT company_id) FROM companies
UNION ALL SELECT 'inventors', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM inventors
UNION ALL SELECT 'companies', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM companies
UNION ALL SELECT 'patent_links', 'patent_id', 'foreign_key', count(*) FROM patent_links l
  WHERE l.patent_id IS NOT NULL AND l.patent_id NOT IN (SELECT patent_id FROM patents WHERE patent_id IS NOT NULL)
UNION ALL SELECT 'patent_links', 'inventor_id', 'foreign_key', count(*) FROM patent_links l
  WHERE l.inventor_id IS NOT NULL AND l.inventor_id NOT IN (SELECT inventor_id FROM inventors WHERE inventor_id IS NOT NULL)
UNION ALL SELECT 'patent_links', 'company_id', 'foreign_key', count(*) FROM patent_links l
  WHERE l.company_id IS NOT NULL AND l.company_id NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL)
UNION ALL SELECT 'classifications', 'patent_id', 'foreign_key', count(*) FROM classifications c
  WHERE c.patent_id IS NOT NULL AND c.patent_id NOT IN (SELECT patent_id FROM patents WHERE patent_id IS NOT NULL)
UNION ALL SELECT 'citations', 'patent_id', 'foreign_key', count(*) FROM citations c
  WHERE c.patent_id IS NOT NULL AND c.patent_id NOT IN (SELECT patent_id FROM patents WHERE patent_id IS NOT NULL)""")


def _flagged(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    # ``keys`` holds distinct ids, so the left join never multiplies link rows.
    return df.join(keys.select(key).distinct().withColumn(flag, F.lit(True)), key, "left")


def orphan_links(spark: SparkSession, source) -> DataFrame:
    """Link rows whose non-NULL patent, inventor or company id has no curated row."""
    t = catalog(spark, source)
    rows = t.patent_links
    rows = _flagged(rows, t.patents, "patent_id", "_p")
    rows = _flagged(rows, t.inventors, "inventor_id", "_i")
    rows = _flagged(rows, t.companies, "company_id", "_c")
    out = rows.select(
        "patent_id", "inventor_id", "company_id",
        (F.col("patent_id").isNotNull() & F.col("_p").isNull()).alias("missing_patent"),
        (F.col("inventor_id").isNotNull() & F.col("_i").isNull()).alias("missing_inventor"),
        (F.col("company_id").isNotNull() & F.col("_c").isNull()).alias("missing_company"),
    )
    return out.where(F.col("missing_patent") | F.col("missing_inventor") | F.col("missing_company"))


ORPHAN_LINKS_SQL = over_raw("""
SELECT * FROM (
  SELECT l.patent_id, l.inventor_id, l.company_id,
         l.patent_id IS NOT NULL AND l.patent_id NOT IN (SELECT patent_id FROM patents) AS missing_patent,
         l.inventor_id IS NOT NULL AND l.inventor_id NOT IN (SELECT inventor_id FROM inventors) AS missing_inventor,
         l.company_id IS NOT NULL AND l.company_id NOT IN (SELECT company_id FROM companies) AS missing_company
  FROM patent_links l) x
WHERE missing_patent OR missing_inventor OR missing_company""")


def _raw(spark: SparkSession, source) -> RawTables:
    t = catalog(spark, source)
    if not isinstance(t, RawTables):
        raise ValueError("this check reads the raw bulk tables")
    return t


def _duplicates(named: DataFrame, key: str, table: str) -> DataFrame:
    """Rows after the first (smallest line_no) of each key, as duplicate_id rejects."""
    first = named.groupBy(key).agg(F.min("line_no").alias("_first"))
    return named.join(first, key).where(F.col("line_no") > F.col("_first")).select(
        F.lit(table).alias("source_table"), "line_no", F.lit("duplicate_id").alias("reason")
    )


def rejected_rows(t: RawTables) -> DataFrame:
    """Raw entity rows the patent, inventor and company builders discard, with the reason."""
    frames = []
    patents = t.raw("raw_patent").select("line_no", "patent_id")
    frames.append(patents.where(F.col("patent_id").isNull()).select(
        F.lit("raw_patent").alias("source_table"), "line_no", F.lit("null_id").alias("reason")))
    frames.append(_duplicates(patents.where(F.col("patent_id").isNotNull()), "patent_id", "raw_patent"))

    for table, key, named_rows in (
        ("raw_inventor", "inventor_id", named_inventor_rows),
        ("raw_assignee", "assignee_id", named_assignee_rows),
    ):
        raw = t.raw(table)
        frames.append(raw.where(F.col(key).isNull()).select(
            F.lit(table).alias("source_table"), "line_no", F.lit("null_id").alias("reason")))
        frames.append(_blank_names(raw, table, key))
        frames.append(_duplicates(named_rows(raw).select(key, "line_no"), key, table))
    return _union(frames)


def _blank_names(raw: DataFrame, table: str, key: str) -> DataFrame:
    from grantline.functions.text import assignee_name, full_name

    if table == "raw_inventor":
        name = full_name(F.col("disambig_inventor_name_first"), F.col("disambig_inventor_name_last"))
    else:
        name = assignee_name(F.col("disambig_assignee_organization"),
                             F.col("disambig_assignee_individual_name_first"),
                             F.col("disambig_assignee_individual_name_last"))
    return raw.where(F.col(key).isNotNull() & (name == "")).select(
        F.lit(table).alias("source_table"), "line_no", F.lit("blank_name").alias("reason"))


def rejected_raw_rows(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Write and return the quarantine table of discarded raw entity rows."""
    return _written(spark, rejected_rows(_raw(spark, source)), out_dir, "rejected_raw_rows")


REJECTED_RAW_ROWS_SQL = over_raw("""
SELECT 'raw_patent' AS source_table, line_no,
       CASE WHEN patent_id IS NULL THEN 'null_id' ELSE 'duplicate_id' END AS reason
FROM c_patent
QUALIFY patent_id IS NULL OR row_number() OVER (PARTITION BY patent_id ORDER BY line_no) > 1
UNION ALL
SELECT 'raw_inventor', line_no,
       CASE WHEN inventor_id IS NULL THEN 'null_id' WHEN name = '' THEN 'blank_name' ELSE 'duplicate_id' END
FROM c_inventor
QUALIFY inventor_id IS NULL OR name = ''
   OR row_number() OVER (PARTITION BY inventor_id, name = '' ORDER BY line_no) > 1
UNION ALL
SELECT 'raw_assignee', line_no,
       CASE WHEN assignee_id IS NULL THEN 'null_id' WHEN name = '' THEN 'blank_name' ELSE 'duplicate_id' END
FROM c_assignee
QUALIFY assignee_id IS NULL OR name = ''
   OR row_number() OVER (PARTITION BY assignee_id, name = '' ORDER BY line_no) > 1""")


def date_validity_report(spark: SparkSession, source) -> DataFrame:
    """Rows per status (missing, malformed, out_of_range, valid) of the raw date fields."""
    t = _raw(spark, source)
    grant = t.raw("raw_patent").select(F.lit("raw_patent").alias("source_table"),
                                       date_status(F.col("patent_date")).alias("status"))
    filing = t.raw("raw_application").select(F.lit("raw_application").alias("source_table"),
                                             date_status(F.col("filing_date")).alias("status"))
    return grant.unionByName(filing).groupBy("source_table", "status").agg(F.count(F.lit(1)).alias("rows"))


DATE_VALIDITY_REPORT_SQL = over_raw(f"""
SELECT 'raw_patent' AS source_table, {sql_date_status('patent_date')} AS status, count(*) AS rows
FROM c_patent GROUP BY 1, 2
UNION ALL
SELECT 'raw_application', {sql_date_status('filing_date')}, count(*) FROM c_application GROUP BY 1, 2""")


# Key of each raw file: the column (or pair of columns) that should identify a row.
RAW_KEYS = {
    "raw_location": ["location_id"],
    "raw_patent": ["patent_id"],
    "raw_application": ["application_id"],
    "raw_inventor": ["patent_id", "inventor_id"],
    "raw_assignee": ["patent_id", "assignee_id"],
}


def duplicate_key_report(spark: SparkSession, source) -> DataFrame:
    """Per raw file: key values on two or more rows, and the extra rows they bring."""
    t = _raw(spark, source)
    frames = []
    for table, keys in RAW_KEYS.items():
        raw = t.raw(table)
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        per_key = raw.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(per_key.agg(
            F.lit(table).alias("source_table"),
            F.count_if(F.col("_n") >= 2).cast("long").alias("keys_repeated"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("extra_rows"),
        ))
    return _union(frames)


DUPLICATE_KEY_REPORT_SQL = over_raw("""
SELECT 'raw_location' AS source_table, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS keys_repeated,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT count(*) AS n FROM c_location WHERE location_id IS NOT NULL GROUP BY location_id)
UNION ALL SELECT 'raw_patent', count(*) FILTER (WHERE n >= 2), coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM c_patent WHERE patent_id IS NOT NULL GROUP BY patent_id)
UNION ALL SELECT 'raw_application', count(*) FILTER (WHERE n >= 2), coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM c_application WHERE application_id IS NOT NULL GROUP BY application_id)
UNION ALL SELECT 'raw_inventor', count(*) FILTER (WHERE n >= 2), coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM c_inventor WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL
      GROUP BY patent_id, inventor_id)
UNION ALL SELECT 'raw_assignee', count(*) FILTER (WHERE n >= 2), coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM c_assignee WHERE patent_id IS NOT NULL AND assignee_id IS NOT NULL
      GROUP BY patent_id, assignee_id)""")


def unmatched_locations(spark: SparkSession, source) -> DataFrame:
    """Location ids used by inventor or assignee rows that the location lookup lacks."""
    t = _raw(spark, source)
    known = t.locations.select("location_id")
    frames = []
    for table in ("raw_inventor", "raw_assignee"):
        used = t.raw(table).select("location_id").where(F.col("location_id").isNotNull())
        frames.append(used.join(known, "location_id", "left_anti").groupBy("location_id").agg(
            F.lit(table).alias("source_table"), F.count(F.lit(1)).alias("rows")))
    return _union(frames).select("source_table", "location_id", "rows")


UNMATCHED_LOCATIONS_SQL = over_raw("""
SELECT 'raw_inventor' AS source_table, location_id, count(*) AS rows FROM c_inventor
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations) GROUP BY location_id
UNION ALL
SELECT 'raw_assignee', location_id, count(*) FROM c_assignee
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations) GROUP BY location_id""")
