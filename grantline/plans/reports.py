"""Report and dashboard datasets built from the analytic questions.

The batch report is one nested row (totals and five ordered lists) plus six
CSV files and a JSON document; the dashboard overview is one row of totals and
the yearly series. The lists are small by construction (each is a top-n or a
year range), so gathering each into one array is bounded.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantline.functions.numbers import percent, scale_to_max
from grantline.plans import analytics
from grantline.plans.catalog import catalog
from grantline.plans.sqltext import over_raw, sql_percent
from grantline.session import together
from grantline.sources.sinks import export_csv, scratch_dir, write_json, write_table


def category_mix(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """Top main classes with each one's share (1 decimal) of the listed classes' total."""
    top = analytics.top_categories(spark, source, n)
    total = F.sum("patents").over(Window.partitionBy())
    return top.select("mainclass_id", "patents", percent(F.col("patents"), total, 1).alias("slice_pct")).orderBy(
        F.col("patents").desc(), F.col("mainclass_id").asc()
    )


CATEGORY_MIX_SQL = over_raw(f"""
WITH top AS (SELECT mainclass_id, count(DISTINCT patent_id) AS patents FROM classifications
             WHERE mainclass_id IS NOT NULL AND patent_id IS NOT NULL
             GROUP BY mainclass_id ORDER BY patents DESC, mainclass_id LIMIT 10)
SELECT mainclass_id, patents, {sql_percent('patents', '(SELECT sum(patents) FROM top)', 1)} AS slice_pct FROM top""")


def yearly_scaled(spark: SparkSession, source, lo: int = 1990, hi: int = 2024, width: int = 30) -> DataFrame:
    """Patents per year in range with a bar length scaled so the peak year gets ``width``."""
    yearly = analytics.yearly_trend(spark, source, lo, hi)
    peak = F.max("total_patents").over(Window.partitionBy())
    return yearly.select("year", "total_patents", scale_to_max(F.col("total_patents"), peak, width).alias("bar_len")
                         ).orderBy("year")


YEARLY_SCALED_SQL = over_raw("""
WITH y AS (SELECT year, count(*) AS total_patents FROM patents WHERE year BETWEEN 1990 AND 2024 GROUP BY year)
SELECT year, total_patents, CAST((30 * total_patents) // (SELECT max(total_patents) FROM y) AS BIGINT) AS bar_len
FROM y ORDER BY year""")


def _as_list(df: DataFrame, order: list[Column], fields: list[Column]) -> Column:
    """A scalar subquery: the rows of ``df`` as an ordered array of structs."""
    numbered = df.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    packed = numbered.agg(F.sort_array(F.collect_list(F.struct(F.col("_pos"), F.struct(*fields).alias("v")))).alias("l"))
    return packed.select(F.transform("l", lambda x: x["v"]).alias("l")).scalar()


def _ranked_list(df: DataFrame, name_col: str) -> Column:
    numbered = df.withColumn("_pos", F.row_number().over(
        Window.orderBy(F.col("total_patents").desc(), F.col("_id").asc())))
    entries = F.struct(
        F.col("_pos").cast("int").alias("rank"), F.col(name_col).alias("name"), F.col("country"),
        F.col("total_patents").alias("patents"),
    )
    return numbered.agg(F.sort_array(F.collect_list(entries)).alias("l")).scalar()


def _top_with_id(spark, source, entity: str, table: str, n: int) -> DataFrame:
    t = catalog(spark, source)
    counts = analytics.patents_per(t.patent_links, entity).join(t.table(table), entity)
    return counts.orderBy(F.col("total_patents").desc(), F.col(entity).asc()).limit(n).withColumnRenamed(entity, "_id")


def _in_order(name: str) -> list[Column]:
    """The order of the rows of a report list."""
    return {
        "top_inventors": [F.col("total_patents").desc(), F.col("_id").asc()],
        "top_companies": [F.col("total_patents").desc(), F.col("_id").asc()],
        "country_trends": [F.col("total_patents").desc(), F.col("country").asc()],
        "yearly_trends": [F.col("year")],
        "top_categories": [F.col("patents").desc(), F.col("mainclass_id").asc()],
    }[name]


def report_lists(spark: SparkSession, source) -> dict[str, DataFrame]:
    """The five lists that the CSV files and the document share, with the ids that order equal counts."""
    t = catalog(spark, source)
    return {
        "top_inventors": _top_with_id(spark, t, "inventor_id", "inventors", 10).select("_id", "name", "country", "total_patents"),
        "top_companies": _top_with_id(spark, t, "company_id", "companies", 10).select("_id", "name", "country", "total_patents"),
        "country_trends": analytics.country_share(spark, t, 15, 4),
        "yearly_trends": analytics.yearly_trend(spark, t, 1990, 2024),
        "top_categories": analytics.top_categories(spark, t, 10),
    }


def report_document(spark: SparkSession, source, lists: dict[str, DataFrame] | None = None) -> DataFrame:
    """The report as one nested row (summary and five ordered lists)."""
    t = catalog(spark, source)
    lists = lists or report_lists(spark, t)

    def rows(df: DataFrame) -> Column:
        return df.agg(F.count(F.lit(1))).scalar()

    def listed(name: str) -> Column:
        return _as_list(lists[name], _in_order(name), [F.col(c) for c in lists[name].columns])

    return spark.range(1).select(
        F.struct(rows(t.patents).alias("total_patents"), rows(t.inventors).alias("total_inventors"),
                 rows(t.companies).alias("total_companies")).alias("summary"),
        _ranked_list(lists["top_inventors"], "name").alias("top_inventors"),
        _ranked_list(lists["top_companies"], "name").alias("top_companies"),
        listed("country_trends").alias("top_countries"),
        listed("yearly_trends").alias("yearly_trends"),
        listed("top_categories").alias("top_categories"),
    )


def report_tables(spark: SparkSession, source, lists: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The six report CSV datasets, by file name."""
    t = catalog(spark, source)
    ordered = {name: df.orderBy(*_in_order(name)) for name, df in (lists or report_lists(spark, t)).items()}
    for name, column in (("top_inventors", "inventor"), ("top_companies", "company")):
        ordered[name] = ordered[name].select(F.col("name").alias(column), "country", F.col("total_patents").alias("patents"))
    ranking = analytics.inventor_ranking(spark, t, 20, with_percentage=False).withColumnRenamed("total_patents", "patents")
    return ordered | {"inventor_ranking": ranking}


def patent_report(spark: SparkSession, source, out_dir: str | None = None, parallel: int = 6) -> DataFrame:
    """Write the six report CSV files and the JSON document; return the document row.

    The lists are computed once, as concurrent jobs, and the files and the document are both made from them.
    """
    root = out_dir or scratch_dir(spark, "report")
    t = catalog(spark, source)
    staged = scratch_dir(spark, "report-lists")
    computed = report_lists(spark, t)
    paths = together([partial(write_table, df, staged, name) for name, df in computed.items()], parallel)
    lists = {name: spark.read.schema(df.schema).parquet(path) for (name, df), path in zip(computed.items(), paths, strict=True)}
    together([partial(export_csv, df, root, name, True) for name, df in report_tables(spark, t, lists).items()], parallel)
    doc = report_document(spark, t, lists)
    write_json(doc, root, "patent_report")
    return spark.read.schema(doc.schema).json(os.path.join(root, "patent_report"))


def dashboard_overview(spark: SparkSession, source) -> DataFrame:
    """The dashboard's first page: four totals and the 1990 to 2024 yearly series."""
    t = catalog(spark, source)
    totals = analytics.summary_totals(spark, t)
    yearly = analytics.yearly_trend(spark, t, 1990, 2024)
    series = yearly.agg(F.sort_array(F.collect_list(F.struct("year", "total_patents"))).alias("y")).scalar()
    return totals.select("*", F.coalesce(series, F.array().cast("array<struct<year:int,total_patents:bigint>>")
                                         ).alias("yearly"))


DASHBOARD_OVERVIEW_SQL = over_raw("""
SELECT (SELECT count(*) FROM patents) AS total_patents, (SELECT count(*) FROM inventors) AS total_inventors,
       (SELECT count(*) FROM companies) AS total_companies, (SELECT count(*) FROM patent_links) AS total_links,
       coalesce((SELECT list({'year': year, 'total_patents': n} ORDER BY year) FROM
                  (SELECT year, count(*) AS n FROM patents WHERE year BETWEEN 1990 AND 2024 GROUP BY year)),
                []) AS yearly""")

PATENT_REPORT_SQL = over_raw(f"""
WITH ic AS (SELECT inventor_id, count(DISTINCT patent_id) AS n FROM patent_links
            WHERE inventor_id IS NOT NULL AND patent_id IS NOT NULL GROUP BY inventor_id),
ti AS (SELECT i.name, i.country, ic.n, row_number() OVER (ORDER BY ic.n DESC, ic.inventor_id) AS pos
       FROM ic JOIN inventors i ON ic.inventor_id = i.inventor_id ORDER BY pos LIMIT 10),
cc AS (SELECT company_id, count(DISTINCT patent_id) AS n FROM patent_links
       WHERE company_id IS NOT NULL AND patent_id IS NOT NULL GROUP BY company_id),
tc AS (SELECT c.name, c.country, cc.n, row_number() OVER (ORDER BY cc.n DESC, cc.company_id) AS pos
       FROM cc JOIN companies c ON cc.company_id = c.company_id ORDER BY pos LIMIT 10),
co AS (SELECT i.country, count(DISTINCT l.patent_id) AS tp, count(DISTINCT l.inventor_id) AS ti,
              {sql_percent('count(DISTINCT l.patent_id)', '(SELECT count(DISTINCT patent_id) FROM patent_links)', 4)} AS sp
       FROM patent_links l JOIN inventors i ON l.inventor_id = i.inventor_id
       WHERE i.country IS NOT NULL AND l.patent_id IS NOT NULL GROUP BY i.country ORDER BY tp DESC, i.country LIMIT 15),
yr AS (SELECT year, count(*) AS n FROM patents WHERE year BETWEEN 1990 AND 2024 GROUP BY year),
cat AS (SELECT mainclass_id, count(DISTINCT patent_id) AS n FROM classifications
        WHERE mainclass_id IS NOT NULL AND patent_id IS NOT NULL GROUP BY mainclass_id ORDER BY n DESC, mainclass_id LIMIT 10)
SELECT {{'total_patents': (SELECT count(*) FROM patents), 'total_inventors': (SELECT count(*) FROM inventors),
        'total_companies': (SELECT count(*) FROM companies)}} AS summary,
       (SELECT list({{'rank': CAST(pos AS INTEGER), 'name': name, 'country': country, 'patents': n}} ORDER BY pos) FROM ti) AS top_inventors,
       (SELECT list({{'rank': CAST(pos AS INTEGER), 'name': name, 'country': country, 'patents': n}} ORDER BY pos) FROM tc) AS top_companies,
       (SELECT list({{'country': country, 'total_patents': tp, 'total_inventors': ti, 'share_pct': sp}} ORDER BY tp DESC, country) FROM co) AS top_countries,
       (SELECT list({{'year': year, 'total_patents': n}} ORDER BY year) FROM yr) AS yearly_trends,
       (SELECT list({{'mainclass_id': mainclass_id, 'patents': n}} ORDER BY n DESC, mainclass_id) FROM cat) AS top_categories""")
