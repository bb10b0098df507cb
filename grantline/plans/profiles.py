"""Entity summaries, distributions and disambiguation checks.

Profiles are assembled from per-entity aggregates joined onto the entity table
(left joins, so entities without links keep a row with zero counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantline.functions.numbers import percent
from grantline.functions.text import UNICODE_WHITESPACE, normalize_name
from grantline.plans.analytics import entity_patent_pairs, patents_per
from grantline.plans.catalog import RawTables, catalog
from grantline.plans.curate import assignee_pairs
from grantline.plans.sqltext import over_raw, sql_fold_case, sql_percent, sql_trim


def _class_pairs(t) -> DataFrame:
    return (
        t.classifications.where(F.col("mainclass_id").isNotNull() & F.col("patent_id").isNotNull())
        .select("patent_id", "mainclass_id")
        .distinct()
    )


def inventor_profile(spark: SparkSession, source) -> DataFrame:
    """Per inventor: patents, first and last grant year, companies and main classes."""
    t = catalog(spark, source)
    pairs = entity_patent_pairs(t.patent_links, "inventor_id")
    years = t.patents.select("patent_id", "year")
    patent_stats = pairs.join(years, "patent_id", "left").groupBy("inventor_id").agg(
        F.count(F.lit(1)).alias("total_patents"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    companies = (
        t.patent_links.where(F.col("inventor_id").isNotNull() & F.col("company_id").isNotNull())
        .groupBy("inventor_id")
        .agg(F.count_distinct("company_id").alias("distinct_companies"))
    )
    classes = (
        pairs.join(_class_pairs(t), "patent_id")
        .groupBy("inventor_id")
        .agg(F.count_distinct("mainclass_id").alias("distinct_classes"))
    )
    out = (
        t.inventors.select("inventor_id", "name", "country")
        .join(patent_stats, "inventor_id", "left")
        .join(companies, "inventor_id", "left")
        .join(classes, "inventor_id", "left")
    )
    return out.select(
        "inventor_id", "name", "country",
        F.coalesce("total_patents", F.lit(0)).alias("total_patents"),
        "first_year", "last_year",
        F.coalesce("distinct_companies", F.lit(0)).alias("distinct_companies"),
        F.coalesce("distinct_classes", F.lit(0)).alias("distinct_classes"),
    )


INVENTOR_PROFILE_SQL = over_raw("""
SELECT i.inventor_id, i.name, i.country,
       (SELECT count(DISTINCT l.patent_id) FROM patent_links l WHERE l.inventor_id = i.inventor_id) AS total_patents,
       (SELECT min(p.year) FROM patent_links l JOIN patents p ON l.patent_id = p.patent_id
         WHERE l.inventor_id = i.inventor_id) AS first_year,
       (SELECT max(p.year) FROM patent_links l JOIN patents p ON l.patent_id = p.patent_id
         WHERE l.inventor_id = i.inventor_id) AS last_year,
       (SELECT count(DISTINCT l.company_id) FROM patent_links l WHERE l.inventor_id = i.inventor_id) AS distinct_companies,
       (SELECT count(DISTINCT c.mainclass_id) FROM patent_links l JOIN classifications c ON l.patent_id = c.patent_id
         WHERE l.inventor_id = i.inventor_id) AS distinct_classes
FROM inventors i""")


def company_profile(spark: SparkSession, source) -> DataFrame:
    """Per company: patents, distinct inventors, and first and last grant year."""
    t = catalog(spark, source)
    pairs = entity_patent_pairs(t.patent_links, "company_id")
    years = t.patents.select("patent_id", "year")
    patent_stats = pairs.join(years, "patent_id", "left").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total_patents"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    inventors = (
        t.patent_links.where(F.col("inventor_id").isNotNull() & F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count_distinct("inventor_id").alias("distinct_inventors"))
    )
    out = (
        t.companies.select("company_id", "name", "type", "country")
        .join(patent_stats, "company_id", "left")
        .join(inventors, "company_id", "left")
    )
    return out.select(
        "company_id", "name", "type", "country",
        F.coalesce("total_patents", F.lit(0)).alias("total_patents"),
        F.coalesce("distinct_inventors", F.lit(0)).alias("distinct_inventors"),
        "first_year", "last_year",
    )


COMPANY_PROFILE_SQL = over_raw("""
SELECT c.company_id, c.name, c.type, c.country,
       (SELECT count(DISTINCT l.patent_id) FROM patent_links l WHERE l.company_id = c.company_id) AS total_patents,
       (SELECT count(DISTINCT l.inventor_id) FROM patent_links l WHERE l.company_id = c.company_id) AS distinct_inventors,
       (SELECT min(p.year) FROM patent_links l JOIN patents p ON l.patent_id = p.patent_id
         WHERE l.company_id = c.company_id) AS first_year,
       (SELECT max(p.year) FROM patent_links l JOIN patents p ON l.patent_id = p.patent_id
         WHERE l.company_id = c.company_id) AS last_year
FROM companies c""")


def patents_per_inventor_histogram(spark: SparkSession, source) -> DataFrame:
    """How many linked inventor ids have each number of distinct patents."""
    t = catalog(spark, source)
    counts = patents_per(t.patent_links, "inventor_id")
    return counts.groupBy("total_patents").agg(F.count(F.lit(1)).alias("inventors"))


PATENTS_PER_INVENTOR_HISTOGRAM_SQL = over_raw("""
SELECT total_patents, count(*) AS inventors FROM (
  SELECT inventor_id, count(DISTINCT patent_id) AS total_patents FROM patent_links
  WHERE inventor_id IS NOT NULL AND patent_id IS NOT NULL GROUP BY inventor_id) GROUP BY total_patents""")


def team_size_distribution(spark: SparkSession, source) -> DataFrame:
    """How many linked patents have each number of distinct inventors."""
    t = catalog(spark, source)
    sizes = entity_patent_pairs(t.patent_links, "inventor_id").groupBy("patent_id").agg(
        F.count(F.lit(1)).alias("team_size")
    )
    return sizes.groupBy("team_size").agg(F.count(F.lit(1)).alias("patents"))


TEAM_SIZE_DISTRIBUTION_SQL = over_raw("""
SELECT team_size, count(*) AS patents FROM (
  SELECT patent_id, count(DISTINCT inventor_id) AS team_size FROM patent_links
  WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL GROUP BY patent_id) GROUP BY team_size""")


def inventor_company_pairs(spark: SparkSession, source) -> DataFrame:
    """Distinct patents shared by each inventor and company of the link table."""
    t = catalog(spark, source)
    rows = t.patent_links.where(
        F.col("inventor_id").isNotNull() & F.col("company_id").isNotNull() & F.col("patent_id").isNotNull()
    )
    return rows.groupBy("inventor_id", "company_id").agg(F.count_distinct("patent_id").alias("shared_patents"))


INVENTOR_COMPANY_PAIRS_SQL = over_raw("""
SELECT inventor_id, company_id, count(DISTINCT patent_id) AS shared_patents FROM patent_links
WHERE inventor_id IS NOT NULL AND company_id IS NOT NULL AND patent_id IS NOT NULL
GROUP BY inventor_id, company_id""")


def inventor_namesakes(spark: SparkSession, source) -> DataFrame:
    """Names carried by two or more inventor ids, with their number of countries."""
    t = catalog(spark, source)
    return (
        t.inventors.groupBy("name")
        .agg(F.count(F.lit(1)).alias("inventor_ids"), F.count_distinct("country").alias("countries"))
        .where(F.col("inventor_ids") >= 2)
    )


INVENTOR_NAMESAKES_SQL = over_raw("""
SELECT name, count(*) AS inventor_ids, count(DISTINCT country) AS countries FROM inventors
GROUP BY name HAVING count(*) >= 2""")


def company_name_variants(spark: SparkSession, source) -> DataFrame:
    """Company names shared by several ids once case and spacing are ignored."""
    t = catalog(spark, source)
    named = t.companies.select("company_id", "name", normalize_name(F.col("name")).alias("normalized_name"))
    return (
        named.groupBy("normalized_name")
        .agg(F.count_distinct("company_id").alias("company_ids"), F.count_distinct("name").alias("spellings"))
        .where(F.col("company_ids") >= 2)
    )


_RE2_WS = "[" + "".join(f"\\x{{{ord(ch):04X}}}" for ch in UNICODE_WHITESPACE) + "]+"

COMPANY_NAME_VARIANTS_SQL = over_raw(f"""
SELECT normalized_name, count(DISTINCT company_id) AS company_ids, count(DISTINCT name) AS spellings FROM (
  SELECT company_id, name, {sql_trim(f"regexp_replace({sql_fold_case('name')}, '{_RE2_WS}', ' ', 'g')")} AS normalized_name
  FROM companies) GROUP BY normalized_name HAVING count(DISTINCT company_id) >= 2""")


def inventor_relocations(spark: SparkSession, source) -> DataFrame:
    """Inventors whose raw records place them in two or more countries."""
    t = catalog(spark, source)
    if not isinstance(t, RawTables):
        raise ValueError("relocations are read from the raw inventor records")
    rows = (
        t.raw("raw_inventor").where(F.col("inventor_id").isNotNull()).select("inventor_id", "location_id")
        .join(t.locations.select("location_id", "country"), "location_id", "left")
    )
    return (
        rows.groupBy("inventor_id")
        .agg(F.count_distinct("country").alias("countries"), F.count_distinct("location_id").alias("locations"))
        .where(F.col("countries") >= 2)
    )


INVENTOR_RELOCATIONS_SQL = over_raw("""
SELECT i.inventor_id, count(DISTINCT l.country) AS countries, count(DISTINCT i.location_id) AS locations
FROM c_inventor i LEFT JOIN locations l ON i.location_id = l.location_id
WHERE i.inventor_id IS NOT NULL GROUP BY i.inventor_id HAVING count(DISTINCT l.country) >= 2""")


def patent_assignee_sets(spark: SparkSession, source) -> DataFrame:
    """Each patent's distinct assignee ids as a sorted list."""
    t = catalog(spark, source)
    if not isinstance(t, RawTables):
        raise ValueError("assignee sets are read from the raw assignee records")
    return assignee_pairs(t.raw("raw_assignee")).groupBy("patent_id").agg(
        F.sort_array(F.collect_list("assignee_id")).alias("assignee_ids")
    )


PATENT_ASSIGNEE_SETS_SQL = over_raw("""
SELECT patent_id, list_sort(list(assignee_id)) AS assignee_ids FROM assignee_pairs GROUP BY patent_id""")


def country_company_concentration(spark: SparkSession, source) -> DataFrame:
    """Per company country: companies, patents, and the share held by the largest company."""
    t = catalog(spark, source)
    pairs = entity_patent_pairs(t.patent_links, "company_id").join(
        t.companies.where(F.col("country").isNotNull()).select("company_id", "country"), "company_id"
    )
    per_company = pairs.groupBy("country", "company_id").agg(F.count(F.lit(1)).alias("total_patents"))
    company_stats = per_company.groupBy("country").agg(
        F.count(F.lit(1)).alias("companies"), F.max("total_patents").alias("top_company_patents")
    )
    patent_stats = pairs.groupBy("country").agg(F.count_distinct("patent_id").alias("country_patents"))
    out = company_stats.join(patent_stats, "country")
    return out.select(
        "country", "companies", "country_patents", "top_company_patents",
        percent(F.col("top_company_patents"), F.col("country_patents"), 2).alias("top_share_pct"),
    )


COUNTRY_COMPANY_CONCENTRATION_SQL = over_raw(f"""
WITH pairs AS (
  SELECT DISTINCT c.country, c.company_id, l.patent_id FROM patent_links l JOIN companies c ON l.company_id = c.company_id
  WHERE c.country IS NOT NULL AND l.patent_id IS NOT NULL),
per_company AS (SELECT country, company_id, count(*) AS n FROM pairs GROUP BY country, company_id),
stats AS (
  SELECT country, count(*) AS companies, max(n) AS top_company_patents,
         (SELECT count(DISTINCT patent_id) FROM pairs p WHERE p.country = pc.country) AS country_patents
  FROM per_company pc GROUP BY country)
SELECT country, companies, country_patents, top_company_patents,
       {sql_percent('top_company_patents', 'country_patents', 2)} AS top_share_pct FROM stats""")


def top_inventors_per_class(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The ``k`` leading inventors of each main class by distinct patents in that class.

    The filter on ``row_number`` lets Spark keep only the first ``k`` rows of each
    class before the shuffle (a partial window group limit), so a dominant
    class never moves all its inventors into one task.
    """
    t = catalog(spark, source)
    pairs = entity_patent_pairs(t.patent_links, "inventor_id").join(
        t.inventors.select("inventor_id"), "inventor_id", "left_semi"
    )
    per = pairs.join(_class_pairs(t), "patent_id").groupBy("mainclass_id", "inventor_id").agg(
        F.count(F.lit(1)).alias("total_patents")
    )
    w = Window.partitionBy("mainclass_id").orderBy(F.col("total_patents").desc(), F.col("inventor_id").asc())
    top = per.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    names = t.inventors.select("inventor_id", F.col("name").alias("inventor"))
    return top.join(names, "inventor_id").select("mainclass_id", "position", "inventor_id", "inventor", "total_patents")


TOP_INVENTORS_PER_CLASS_SQL = over_raw("""
WITH per AS (
  SELECT c.mainclass_id, i.inventor_id, i.name, count(DISTINCT l.patent_id) AS total_patents
  FROM classifications c JOIN patent_links l ON c.patent_id = l.patent_id JOIN inventors i ON l.inventor_id = i.inventor_id
  WHERE c.mainclass_id IS NOT NULL GROUP BY c.mainclass_id, i.inventor_id, i.name)
SELECT mainclass_id, CAST(row_number() OVER (PARTITION BY mainclass_id ORDER BY total_patents DESC, inventor_id) AS INTEGER) AS position,
       inventor_id, name AS inventor, total_patents
FROM per QUALIFY row_number() OVER (PARTITION BY mainclass_id ORDER BY total_patents DESC, inventor_id) <= 5""")


def company_class_mix(spark: SparkSession, source) -> DataFrame:
    """Distinct patents per company and main class, with the class's share of the
    company's classified patents (2 places): each company's technology mix."""
    t = catalog(spark, source)
    owned = entity_patent_pairs(t.patent_links, "company_id").join(
        t.companies.select("company_id"), "company_id", "left_semi"
    )
    classified = owned.join(_class_pairs(t), "patent_id")
    per_class = classified.groupBy("company_id", "mainclass_id").agg(F.count(F.lit(1)).alias("patents"))
    per_company = classified.groupBy("company_id").agg(F.count_distinct("patent_id").alias("classified_patents"))
    return per_class.join(per_company, "company_id").select(
        "company_id", "mainclass_id", "patents",
        percent(F.col("patents"), F.col("classified_patents"), 2).alias("share_pct"),
    )


COMPANY_CLASS_MIX_SQL = over_raw(f"""
WITH owned AS (SELECT DISTINCT l.company_id, l.patent_id FROM patent_links l
               JOIN companies c ON l.company_id = c.company_id WHERE l.patent_id IS NOT NULL),
cls AS (SELECT DISTINCT patent_id, mainclass_id FROM classifications
        WHERE mainclass_id IS NOT NULL AND patent_id IS NOT NULL),
j AS (SELECT o.company_id, o.patent_id, c.mainclass_id FROM owned o JOIN cls c ON o.patent_id = c.patent_id),
tot AS (SELECT company_id, count(DISTINCT patent_id) AS n FROM j GROUP BY company_id)
SELECT j.company_id, j.mainclass_id, count(*) AS patents, {sql_percent('count(*)', 'max(tot.n)', 2)} AS share_pct
FROM j JOIN tot ON j.company_id = tot.company_id GROUP BY j.company_id, j.mainclass_id""")
