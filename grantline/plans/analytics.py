"""The main analytic questions over the curated tables.

Counts are always per id (never per name), distinct patents per entity. Where
an entity's count joins its attributes, the link table is first reduced to
distinct (entity, patent) pairs and counted, and only the counts are joined:
the join then sees one row per entity instead of one per link. Ties at a limit
are broken by the id or the group key so every result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantline.functions.numbers import percent
from grantline.operators.ranking import best_per_group, rank_top_n, top_n
from grantline.plans.catalog import Tables, catalog
from grantline.plans.sqltext import over_raw, sql_percent

# ---------------------------------------------------------------- helpers


def entity_patent_pairs(links: DataFrame, entity: str) -> DataFrame:
    """Distinct (entity id, patent id) pairs of the link table, both present."""
    return (
        links.select(entity, "patent_id")
        .where(F.col(entity).isNotNull() & F.col("patent_id").isNotNull())
        .distinct()
    )


def patents_per(links: DataFrame, entity: str) -> DataFrame:
    """Distinct patents per entity id: ``entity, total_patents``."""
    return entity_patent_pairs(links, entity).groupBy(entity).agg(
        F.count(F.lit(1)).alias("total_patents")
    )


def patent_classes(t: Tables) -> DataFrame:
    """Distinct ``patent_id, mainclass_id`` pairs, both present."""
    present = F.col("mainclass_id").isNotNull() & F.col("patent_id").isNotNull()
    return t.classifications.where(present).select("patent_id", "mainclass_id").distinct()


def linked_patent_total(links: DataFrame, where=None) -> DataFrame:
    """One row, one column ``d``: distinct non-NULL patent ids of the links."""
    rows = links.where(F.col("patent_id").isNotNull())
    if where is not None:
        rows = rows.where(where)
    return rows.agg(F.count_distinct("patent_id").alias("d"))


def patents_in_range(t: Tables, lo: int, hi: int) -> DataFrame:
    return t.patents.where(F.col("year").between(lo, hi)).select("patent_id")


# ---------------------------------------------------------------- leading entities


def top_inventors(spark: SparkSession, source, n: int | None = 15) -> DataFrame:
    """Leading inventors: distinct patents per named inventor id, highest first."""
    t = catalog(spark, source)
    counts = patents_per(t.patent_links, "inventor_id").join(t.inventors, "inventor_id")
    out = top_n(counts, n, F.col("total_patents").desc(), F.col("inventor_id").asc())
    return out.select(F.col("name").alias("inventor"), "country", "total_patents")


TOP_INVENTORS_SQL = over_raw("""
SELECT i.name AS inventor, i.country, c.total_patents FROM (
  SELECT inventor_id, count(DISTINCT patent_id) AS total_patents FROM patent_links
  WHERE inventor_id IS NOT NULL AND patent_id IS NOT NULL GROUP BY inventor_id) c
JOIN inventors i ON c.inventor_id = i.inventor_id
ORDER BY c.total_patents DESC, c.inventor_id LIMIT 15""")


def top_companies(spark: SparkSession, source, n: int | None = 15) -> DataFrame:
    """Leading companies: distinct patents per company id, highest first."""
    t = catalog(spark, source)
    counts = patents_per(t.patent_links, "company_id").join(t.companies, "company_id")
    out = top_n(counts, n, F.col("total_patents").desc(), F.col("company_id").asc())
    return out.select(F.col("name").alias("company"), "country", "type", "total_patents")


TOP_COMPANIES_SQL = over_raw("""
SELECT co.name AS company, co.country, co.type, c.total_patents FROM (
  SELECT company_id, count(DISTINCT patent_id) AS total_patents FROM patent_links
  WHERE company_id IS NOT NULL AND patent_id IS NOT NULL GROUP BY company_id) c
JOIN companies co ON c.company_id = co.company_id
ORDER BY c.total_patents DESC, c.company_id LIMIT 15""")


def top_inventors_in_range(spark: SparkSession, source, lo: int = 1990, hi: int = 2024,
                           n: int | None = 15) -> DataFrame:
    """Leading inventors counting only patents granted between ``lo`` and ``hi``."""
    t = catalog(spark, source)
    pairs = entity_patent_pairs(t.patent_links, "inventor_id").join(
        patents_in_range(t, lo, hi), "patent_id", "left_semi"
    )
    counts = pairs.groupBy("inventor_id").agg(F.count(F.lit(1)).alias("total_patents"))
    counts = counts.join(t.inventors, "inventor_id")
    out = top_n(counts, n, F.col("total_patents").desc(), F.col("inventor_id").asc())
    return out.select("inventor_id", F.col("name").alias("inventor"), "country", "total_patents")


TOP_INVENTORS_IN_RANGE_SQL = over_raw("""
SELECT i.inventor_id, i.name AS inventor, i.country, count(DISTINCT l.patent_id) AS total_patents
FROM patent_links l JOIN patents p ON l.patent_id = p.patent_id
JOIN inventors i ON l.inventor_id = i.inventor_id
WHERE p.year BETWEEN 1990 AND 2024
GROUP BY i.inventor_id, i.name, i.country
ORDER BY total_patents DESC, i.inventor_id LIMIT 15""")


def top_companies_in_range(spark: SparkSession, source, lo: int = 1990, hi: int = 2024,
                           n: int | None = 15) -> DataFrame:
    """Leading companies counting only patents granted between ``lo`` and ``hi``."""
    t = catalog(spark, source)
    pairs = entity_patent_pairs(t.patent_links, "company_id").join(
        patents_in_range(t, lo, hi), "patent_id", "left_semi"
    )
    counts = pairs.groupBy("company_id").agg(F.count(F.lit(1)).alias("total_patents"))
    counts = counts.join(t.companies, "company_id")
    out = top_n(counts, n, F.col("total_patents").desc(), F.col("company_id").asc())
    return out.select("company_id", F.col("name").alias("company"), "country", "type", "total_patents")


TOP_COMPANIES_IN_RANGE_SQL = over_raw("""
SELECT c.company_id, c.name AS company, c.country, c.type, count(DISTINCT l.patent_id) AS total_patents
FROM patent_links l JOIN patents p ON l.patent_id = p.patent_id
JOIN companies c ON l.company_id = c.company_id
WHERE p.year BETWEEN 1990 AND 2024
GROUP BY c.company_id, c.name, c.country, c.type
ORDER BY total_patents DESC, c.company_id LIMIT 15""")


# ---------------------------------------------------------------- countries


def country_share(spark: SparkSession, source, n: int | None = 20, digits: int = 4) -> DataFrame:
    """Distinct patents and inventors per inventor country and share of all linked patents.

    A patent counts fully for each country of its inventors, so shares need not
    add up to 100. The denominator is every distinct linked patent.
    """
    t = catalog(spark, source)
    pairs = entity_patent_pairs(t.patent_links, "inventor_id")
    located = pairs.join(
        t.inventors.where(F.col("country").isNotNull()).select("inventor_id", "country"), "inventor_id"
    )
    per_country = located.groupBy("country").agg(
        F.count_distinct("patent_id").alias("total_patents"),
        F.count_distinct("inventor_id").alias("total_inventors"),
    )
    # Bind the scalar total to a column once; inlined into the percentage it
    # would be planned (and run) once per reference.
    out = per_country.withColumn("_total", linked_patent_total(t.patent_links).scalar())
    out = out.withColumn("share_pct", percent(F.col("total_patents"), F.col("_total"), digits))
    return top_n(out, n, F.col("total_patents").desc(), F.col("country").asc()).select(
        "country", "total_patents", "total_inventors", "share_pct"
    )


COUNTRY_SHARE_SQL = over_raw(f"""
SELECT i.country, count(DISTINCT l.patent_id) AS total_patents,
       count(DISTINCT l.inventor_id) AS total_inventors,
       {sql_percent('count(DISTINCT l.patent_id)', '(SELECT count(DISTINCT patent_id) FROM patent_links)', 4)} AS share_pct
FROM patent_links l JOIN inventors i ON l.inventor_id = i.inventor_id
WHERE i.country IS NOT NULL AND l.patent_id IS NOT NULL
GROUP BY i.country ORDER BY total_patents DESC, i.country LIMIT 20""")


def company_country_share(spark: SparkSession, source, n: int | None = 20, digits: int = 4) -> DataFrame:
    """Distinct patents and companies per company country and share of assigned linked patents."""
    t = catalog(spark, source)
    pairs = entity_patent_pairs(t.patent_links, "company_id")
    located = pairs.join(
        t.companies.where(F.col("country").isNotNull()).select("company_id", "country"), "company_id"
    )
    per_country = located.groupBy("country").agg(
        F.count_distinct("patent_id").alias("total_patents"),
        F.count_distinct("company_id").alias("total_companies"),
    )
    out = per_country.withColumn(
        "_total", linked_patent_total(t.patent_links, F.col("company_id").isNotNull()).scalar()
    )
    out = out.withColumn("share_pct", percent(F.col("total_patents"), F.col("_total"), digits))
    return top_n(out, n, F.col("total_patents").desc(), F.col("country").asc()).select(
        "country", "total_patents", "total_companies", "share_pct"
    )


COMPANY_COUNTRY_SHARE_SQL = over_raw(f"""
SELECT c.country, count(DISTINCT l.patent_id) AS total_patents,
       count(DISTINCT l.company_id) AS total_companies,
       {sql_percent('count(DISTINCT l.patent_id)', '(SELECT count(DISTINCT patent_id) FROM patent_links WHERE company_id IS NOT NULL)', 4)} AS share_pct
FROM patent_links l JOIN companies c ON l.company_id = c.company_id
WHERE c.country IS NOT NULL AND l.patent_id IS NOT NULL
GROUP BY c.country ORDER BY total_patents DESC, c.country LIMIT 20""")


def _company_totals_with_country(t: Tables) -> DataFrame:
    return patents_per(t.patent_links, "company_id").join(
        t.companies.where(F.col("country").isNotNull()), "company_id"
    )


def top_company_per_country(spark: SparkSession, source, n: int | None = 20) -> DataFrame:
    """The company with most patents in each company country (ties to the smaller id)."""
    t = catalog(spark, source)
    counts = _company_totals_with_country(t)
    best = best_per_group(
        counts, "country",
        F.struct((-F.col("total_patents")).alias("neg"), F.col("company_id")),
        ["name", "total_patents"],
    )
    out = top_n(best, n, F.col("total_patents").desc(), F.col("country").asc())
    return out.select("country", F.col("name").alias("company"), "total_patents")


TOP_COMPANY_PER_COUNTRY_SQL = over_raw("""
WITH counts AS (
  SELECT c.company_id, c.name, c.country, count(DISTINCT l.patent_id) AS total_patents
  FROM patent_links l JOIN companies c ON l.company_id = c.company_id
  WHERE c.country IS NOT NULL AND l.patent_id IS NOT NULL
  GROUP BY c.company_id, c.name, c.country)
SELECT country, name AS company, total_patents FROM counts
QUALIFY row_number() OVER (PARTITION BY country ORDER BY total_patents DESC, company_id) = 1
ORDER BY total_patents DESC, country LIMIT 20""")


def top_inventor_per_country(spark: SparkSession, source, n: int | None = 20) -> DataFrame:
    """The inventor with most patents in each inventor country (ties to the smaller id)."""
    t = catalog(spark, source)
    counts = patents_per(t.patent_links, "inventor_id").join(
        t.inventors.where(F.col("country").isNotNull()), "inventor_id"
    )
    best = best_per_group(
        counts, "country",
        F.struct((-F.col("total_patents")).alias("neg"), F.col("inventor_id")),
        ["inventor_id", "name", "total_patents"],
    )
    out = top_n(best, n, F.col("total_patents").desc(), F.col("country").asc())
    return out.select("country", "inventor_id", F.col("name").alias("inventor"), "total_patents")


TOP_INVENTOR_PER_COUNTRY_SQL = over_raw("""
WITH counts AS (
  SELECT i.inventor_id, i.name, i.country, count(DISTINCT l.patent_id) AS total_patents
  FROM patent_links l JOIN inventors i ON l.inventor_id = i.inventor_id
  WHERE i.country IS NOT NULL AND l.patent_id IS NOT NULL
  GROUP BY i.inventor_id, i.name, i.country)
SELECT country, inventor_id, name AS inventor, total_patents FROM counts
QUALIFY row_number() OVER (PARTITION BY country ORDER BY total_patents DESC, inventor_id) = 1
ORDER BY total_patents DESC, country LIMIT 20""")


# ---------------------------------------------------------------- rankings


def inventor_ranking(spark: SparkSession, source, n: int = 30, with_percentage: bool = True) -> DataFrame:
    """Inventors with a country, ranked globally and within their country by distinct patents.

    ``pct_of_all_patents`` is the share of all inventor-patent pairs of the
    ranked population (the sum of every member's count), before the limit.
    """
    t = catalog(spark, source)
    population = patents_per(t.patent_links, "inventor_id").join(
        t.inventors.where(F.col("country").isNotNull()), "inventor_id"
    )
    ranked = rank_top_n(population, n, "total_patents", "inventor_id", "global_rank",
                        {"rank_in_country": ["country"]})
    cols = [F.col("name").alias("inventor"), "country", "total_patents", "global_rank", "rank_in_country"]
    if with_percentage:
        ranked = ranked.withColumn("_total", population.agg(F.sum("total_patents")).scalar())
        cols.append(percent(F.col("total_patents"), F.col("_total"), 4).alias("pct_of_all_patents"))
    return ranked.orderBy("global_rank", "inventor_id").select(*cols)


INVENTOR_RANKING_SQL = over_raw(f"""
WITH counts AS (
  SELECT i.inventor_id, i.name, i.country, count(DISTINCT l.patent_id) AS total_patents
  FROM patent_links l JOIN inventors i ON l.inventor_id = i.inventor_id
  WHERE i.country IS NOT NULL AND l.patent_id IS NOT NULL
  GROUP BY i.inventor_id, i.name, i.country)
SELECT name AS inventor, country, total_patents,
       CAST(rank() OVER (ORDER BY total_patents DESC) AS INTEGER) AS global_rank,
       CAST(rank() OVER (PARTITION BY country ORDER BY total_patents DESC) AS INTEGER) AS rank_in_country,
       {sql_percent('total_patents', '(SELECT sum(total_patents) FROM counts)', 4)} AS pct_of_all_patents
FROM counts ORDER BY global_rank, inventor_id LIMIT 30""")


def company_ranking(spark: SparkSession, source, n: int = 30) -> DataFrame:
    """Companies with a country, ranked globally and within their country by distinct patents."""
    t = catalog(spark, source)
    population = _company_totals_with_country(t)
    ranked = rank_top_n(population, n, "total_patents", "company_id", "global_rank",
                        {"rank_in_country": ["country"]})
    ranked = ranked.withColumn("_total", population.agg(F.sum("total_patents")).scalar())
    return ranked.orderBy("global_rank", "company_id").select(
        "company_id", F.col("name").alias("company"), "country", "total_patents", "global_rank",
        "rank_in_country", percent(F.col("total_patents"), F.col("_total"), 4).alias("pct_of_all_patents"),
    )


COMPANY_RANKING_SQL = over_raw(f"""
WITH counts AS (
  SELECT c.company_id, c.name, c.country, count(DISTINCT l.patent_id) AS total_patents
  FROM patent_links l JOIN companies c ON l.company_id = c.company_id
  WHERE c.country IS NOT NULL AND l.patent_id IS NOT NULL
  GROUP BY c.company_id, c.name, c.country)
SELECT company_id, name AS company, country, total_patents,
       CAST(rank() OVER (ORDER BY total_patents DESC) AS INTEGER) AS global_rank,
       CAST(rank() OVER (PARTITION BY country ORDER BY total_patents DESC) AS INTEGER) AS rank_in_country,
       {sql_percent('total_patents', '(SELECT sum(total_patents) FROM counts)', 4)} AS pct_of_all_patents
FROM counts ORDER BY global_rank, company_id LIMIT 30""")


# ---------------------------------------------------------------- years


def yearly_trend(spark: SparkSession, source, lo: int = 1990, hi: int = 2024) -> DataFrame:
    """Patents granted per year between ``lo`` and ``hi``; years without patents are absent."""
    t = catalog(spark, source)
    return (
        t.patents.where(F.col("year").between(lo, hi))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("total_patents"))
        .orderBy("year")
    )


YEARLY_TREND_SQL = over_raw("""
SELECT year, count(*) AS total_patents FROM patents WHERE year BETWEEN 1990 AND 2024
GROUP BY year ORDER BY year""")


def yearly_trend_yoy(spark: SparkSession, source, lo: int = 1990, hi: int = 2024) -> DataFrame:
    """``yearly_trend`` plus the change from the previous listed year (NULL on the first row).

    The window sees one row per year, a few dozen rows, so one partition is fine.
    """
    yearly = yearly_trend(spark, source, lo, hi)
    w = Window.orderBy("year")
    return yearly.select(
        "year", "total_patents", (F.col("total_patents") - F.lag("total_patents").over(w)).alias("yoy_change")
    ).orderBy("year")


YEARLY_TREND_YOY_SQL = over_raw("""
SELECT year, count(*) AS total_patents, count(*) - lag(count(*)) OVER (ORDER BY year) AS yoy_change
FROM patents WHERE year BETWEEN 1990 AND 2024 GROUP BY year ORDER BY year""")


# ---------------------------------------------------------------- details, classes, totals


def patent_details(spark: SparkSession, source, n: int | None = 50) -> DataFrame:
    """The most recent link rows with patent, inventor and company attributes.

    Links to unknown patents, inventors or companies drop out, and repeated link
    rows stay repeated. The leading links are found by ids and years alone;
    titles and names are attached to those rows only.
    """
    t = catalog(spark, source)
    links = t.patent_links.where(F.col("company_id").isNotNull())
    known = links.join(t.patents.where(F.col("year").isNotNull()).select("patent_id", "year"), "patent_id").join(
        t.inventors.select("inventor_id"), "inventor_id", "left_semi").join(
        t.companies.select("company_id"), "company_id", "left_semi")
    order = [F.col("year").desc(), F.col("patent_id").asc(), F.col("inventor_id").asc(), F.col("company_id").asc()]
    pats = t.patents.select("patent_id", "title", "filing_date")
    inv = t.inventors.select("inventor_id", F.col("name").alias("inventor"), F.col("country").alias("inventor_country"))
    com = t.companies.select("company_id", F.col("name").alias("company"), F.col("country").alias("company_country"))
    out = top_n(known, n, *order).join(pats, "patent_id").join(inv, "inventor_id").join(com, "company_id")
    return out.orderBy(*order).select("patent_id", "title", "year", "filing_date", "inventor", "inventor_country",
                                      "company", "company_country")


PATENT_DETAILS_SQL = over_raw("""
SELECT p.patent_id, p.title, p.year, p.filing_date, i.name AS inventor, i.country AS inventor_country,
       c.name AS company, c.country AS company_country
FROM patent_links l JOIN patents p ON l.patent_id = p.patent_id
JOIN inventors i ON l.inventor_id = i.inventor_id JOIN companies c ON l.company_id = c.company_id
WHERE p.year IS NOT NULL
ORDER BY p.year DESC, p.patent_id, l.inventor_id, l.company_id LIMIT 50""")


def top_categories(spark: SparkSession, source, n: int | None = 10) -> DataFrame:
    """Main classes with the most distinct patents (no join to patents)."""
    t = catalog(spark, source)
    counts = (
        t.classifications.where(F.col("mainclass_id").isNotNull() & F.col("patent_id").isNotNull())
        .groupBy("mainclass_id")
        .agg(F.count_distinct("patent_id").alias("patents"))
    )
    return top_n(counts, n, F.col("patents").desc(), F.col("mainclass_id").asc())


TOP_CATEGORIES_SQL = over_raw("""
SELECT mainclass_id, count(DISTINCT patent_id) AS patents FROM classifications
WHERE mainclass_id IS NOT NULL AND patent_id IS NOT NULL
GROUP BY mainclass_id ORDER BY patents DESC, mainclass_id LIMIT 10""")


def summary_totals(spark: SparkSession, source) -> DataFrame:
    """Row counts of patents, inventors, companies and links (repeats included), as one row."""
    t = catalog(spark, source)

    def rows(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    return spark.range(1).select(
        rows(t.patents).alias("total_patents"),
        rows(t.inventors).alias("total_inventors"),
        rows(t.companies).alias("total_companies"),
        rows(t.patent_links).alias("total_links"),
    )


SUMMARY_TOTALS_SQL = over_raw("""
SELECT (SELECT count(*) FROM patents) AS total_patents, (SELECT count(*) FROM inventors) AS total_inventors,
       (SELECT count(*) FROM companies) AS total_companies, (SELECT count(*) FROM patent_links) AS total_links""")
