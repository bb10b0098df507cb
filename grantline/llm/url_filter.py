"""URL filter: explicit host and path rules, and boosted trees for all other URLs.

The trees learn from labelled URLs, by default those that a rule decides, and
see only the URL's own characters and how its host's last part fares elsewhere.
Everything is a DataFrame expression or one of Spark's own models.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.sources.sinks import Materializer

#: (verdict, host and path prefix) pairs.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

LEXICAL = ("url_length", "host_length", "depth", "host_parts", "digit_ratio", "hyphens", "entropy", "parameters")
FEATURES = (*LEXICAL, "suffix_share", "suffix_block_rate")


def host_of(url: Column) -> Column:
    """What follows the first ``://``, in ASCII lower case; empty without one."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """``struct<verdict, rule>`` of the longest rule that fits, or null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda x: len(x[1])):
        at, slash, below = rule.partition("/")
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(slash + below)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found.cast("struct<verdict:string,rule:string>")


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    each = F.transform(F.array_distinct(F.filter(F.split(text, ""), lambda c: c != "")), share)
    return -F.aggregate(each, F.lit(0.0), lambda total, p: total + p * F.log2(p))


def _lexical(url: Column, host: Column, path: Column) -> list[Column]:
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))
    count = lambda text, c: F.length(text) - F.length(F.translate(text, c, ""))
    values = (F.length(url), F.length(host), count(path, "/"), count(host, ".") + 1, digits / F.greatest(F.length(url), F.lit(1)),
              count(host, "-"), _entropy(url), count(url, "=&"))
    return [F.coalesce(x.cast("double"), F.lit(0.0)).alias(name) for name, x in zip(LEXICAL, values, strict=True)]


def _different(known: DataFrame, most: int | None) -> DataFrame:
    """Every different labelled URL, with ``weight`` 1.

    A URL counts once, however often it occurs, and is blocked if any of its labels says so. If ``most`` is given,
    only that many are taken, half of each kind if there are enough, and the weights restore the kinds' proportion.
    """
    label = F.struct("blocked", "suffix", "suffix_share", *LEXICAL)
    each = known.groupBy("key").agg(F.max(label).alias("label")).select("key", "label.*", F.lit(1.0).alias("weight"))
    if most is None:
        return each.orderBy("blocked", "key")  # in a fixed order, reruns give the same trees
    count = {r.blocked: r["count"] for r in each.groupBy("blocked").count().collect()}
    half = max(1, most // 2)
    taken = [each.where(F.col("blocked") == kind).orderBy("key").limit(half).withColumn("weight", F.lit(max(1.0, n / half)))
             for kind, n in count.items()]
    return reduce(DataFrame.unionByName, taken, each.limit(0))


def _train(labels: DataFrame, trees: int) -> Callable[[DataFrame], DataFrame] | None:
    """A function that adds ``block_score``, the probability that a URL is to be blocked, or None without both kinds."""
    bad, kinds = labels.agg(F.sum(F.when(F.col("blocked"), F.col("weight")).otherwise(0)) / F.sum("weight"), F.count_distinct("blocked")).first()
    if kinds < 2:
        return None
    blocked = F.when(F.col("blocked"), F.col("weight")).otherwise(0.0)
    # Suffixes with few labels, or none, are taken to be like all others.
    rates = labels.groupBy("suffix").agg(((F.sum(blocked) + 20 * bad) / (F.sum("weight") + 20)).alias("rate"))
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def described(rows: DataFrame) -> DataFrame:
        return assemble.transform(rows.join(rates, "suffix", "left").withColumn("suffix_block_rate", F.coalesce("rate", F.lit(bad))).drop("rate"))

    model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=trees, maxDepth=4, stepSize=0.3, seed=7).fit(
        described(labels).withColumn("label", F.col("blocked").cast("double")))
    return lambda rows: model.transform(described(rows)).withColumn("block_score", vector_to_array("probability")[1])


def _threshold(labels: DataFrame, trees: int, precision: float) -> float:
    """The least score above which ``precision`` of the URLs of suffixes not trained on are rightly blocked.

    The suffix with most labels is judged by a model of the others, and the others by a model of that one. It is
    1 or more if no score is that safe, and 0.5 if there is nothing to compare.
    """
    largest = labels.groupBy("suffix").count().orderBy(F.desc("count"), "suffix").first()["suffix"]
    halves = [labels.where(F.col("suffix") == largest), labels.where(F.col("suffix") != largest)]
    judged = [score(other) for half, other in (halves, halves[::-1]) if (score := _train(half, trees))]
    if not judged:
        return 0.5
    step = F.floor(F.col("block_score") * 50).alias("step")
    right = F.sum(F.when(F.col("blocked"), F.col("weight")).otherwise(0.0)).alias("right")
    steps = reduce(DataFrame.unionByName, [j.select(step, "blocked", "weight") for j in judged]).groupBy("step").agg(right, F.sum("weight").alias("all"))
    safe, good, total = 1.01, 0.0, 0.0
    for r in steps.where("step >= 25").orderBy(F.desc("step")).collect():
        good, total = good + r["right"], total + r["all"]
        safe = r["step"] / 50 if good >= precision * total else safe
    return safe


def judge_urls(pages: DataFrame, store: Materializer, rules: tuple[tuple[str, str], ...] = RULES, labelled: DataFrame | None = None,
               train_rows: int | None = None, trees: int = 10, precision: float = 0.9) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every row of ``pages``.

    A URL that a rule fits gets the rule's verdict. The others are judged by
    boosted trees trained on ``labelled`` (``url``, ``blocked`` boolean), or on the
    URLs that a rule decides, in either case on all of them unless ``train_rows`` sets a limit.
    They are blocked if their score, a probability, reaches a level at which ``precision`` of
    such verdicts were right on host suffixes that the trees had not seen. Labels of a single kind (or none)
    decide nothing, so those URLs are allowed. A null URL counts as an empty one; repeated rows are judged alike.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    parts = lambda rows, *keep: rows.select(*keep, url.alias("url")).select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    described = (F.xxhash64("url").alias("key"), F.substring_index("host", ".", -1).alias("suffix"), *_lexical(F.col("url"), F.col("host"), F.col("path")))
    match = matched_rule(F.col("host"), F.col("path"), rules).alias("match")
    rows = store.write(parts(pages, "page_id").select("page_id", "host", "path", match, *described))
    known = rows.select("*", (F.col("match.verdict") == "block").alias("blocked")) if labelled is None else parts(labelled, "blocked").select("blocked", *described)
    shares = rows.groupBy("suffix").agg((F.count(F.lit(1)) / F.lit(float(max(rows.count(), 1)))).alias("suffix_share"))
    shared = lambda x: x.join(shares, "suffix", "left").fillna(0.0, "suffix_share")
    labels = store.write(_different(shared(known.where(F.col("blocked").isNotNull())), train_rows))
    score = _train(labels, trees)
    scored = score(shared(rows)) if score else rows.withColumn("block_score", F.lit(0.0))
    guess = F.when(F.col("block_score") >= (_threshold(labels, trees, precision) if score else 1.0), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", guess).alias("verdict"), "block_score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, matching rule and verdict."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), Materializer(spark, "url-filter"))
