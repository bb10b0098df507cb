"""Ranked word search over patent titles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.functions.text import fold_case
from grantline.operators.ranking import top_n
from grantline.plans.catalog import catalog


def title_words(c: Column) -> Column:
    """The runs of letters and digits of a text, case-folded; none for NULL."""
    return F.regexp_extract_all(fold_case(F.coalesce(c, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def patent_search(spark: SparkSession, source, query: str = "wireless antenna", n: int = 20,
                  saturation: float = 1.2, length_weight: float = 0.75) -> DataFrame:
    """The ``n`` patents whose titles match the words of ``query`` best, by BM25 relevance.

    A word counts more the fewer titles hold it; repeats in a title add less each
    time (``saturation``), and long titles count less (``length_weight``). One
    pass over the titles gives the few corpus figures, a second one the scores.
    """
    t = catalog(spark, source)
    wanted = spark.range(1).select(F.array_distinct(title_words(F.lit(query)))).first()[0]

    def occurrences(word: str) -> Column:
        return F.size(F.filter("words", lambda w: w == word))

    titles = t.patents.select("patent_id", "title", "year", title_words(F.col("title")).alias("words")).select(
        "patent_id", "title", "year", F.size("words").alias("length"), F.array(*map(occurrences, wanted)).alias("found")
    ).where(F.col("length") > 0)
    total, mean_length, *holding = titles.agg(
        F.count(F.lit(1)), F.avg("length"), *[F.count_if(F.col("found")[i] > 0) for i in range(len(wanted))]).first()
    score = F.lit(0.0)
    for i, titles_with in enumerate(holding):
        times = F.col("found")[i]
        rarity = math.log(1 + (total - titles_with + 0.5) / (titles_with + 0.5))
        damping = saturation * (1 - length_weight + length_weight * F.col("length") / F.lit(mean_length))
        score += rarity * (saturation + 1) * times / (times + damping)
    matches = titles.where(F.exists("found", lambda times: times > 0)).select(
        "patent_id", "title", "year", F.round(score, 6).alias("score"))
    return top_n(matches, n, F.col("score").desc(), F.col("patent_id").asc())


def emerging_terms(spark: SparkSession, source, recent: tuple[int, int] = (2020, 2024), earlier: tuple[int, int] = (1990, 2019),
                   n: int = 50) -> DataFrame:
    """The ``n`` terms of two title words that have become much more common among the patents of ``recent`` years.

    ``score`` is the log-likelihood ratio of the term's two rates against one common rate, so a term must be both
    more frequent than before and frequent enough to tell. A patent counts once per term; patents without a title
    count for the rates. Only terms that gained are listed.
    """
    t = catalog(spark, source)
    now, before = F.col("year").between(*recent), F.col("year").between(*earlier)
    patents = t.patents.where(now | before).select(now.alias("now"), title_words(F.col("title")).alias("words"))
    now_total, before_total = (float(x) for x in patents.agg(F.count_if("now"), F.count_if(~F.col("now"))).first())
    pairs = F.zip_with(F.col("words"), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    terms = patents.select("now", F.explode(F.array_distinct(F.array_compact(pairs))).alias("term")).groupBy("term").agg(
        F.count_if("now").alias("recent_patents"), F.count_if(~F.col("now")).alias("earlier_patents"))
    gained = terms.where(F.col("recent_patents") * before_total > F.col("earlier_patents") * now_total)
    rate = (F.col("recent_patents") + F.col("earlier_patents")) / F.lit(now_total + before_total)

    def part(count: str, total: float) -> Column:
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / (rate * F.lit(max(total, 1.0))))).otherwise(0.0)

    score = F.round(2 * (part("recent_patents", now_total) + part("earlier_patents", before_total)), 6).alias("score")
    return top_n(gained.select("*", score), n, F.col("score").desc(), F.col("term").asc())
