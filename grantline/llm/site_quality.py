"""Quality classifier that weighs a document's own evidence with that of its site.

A logistic model of the text counts gives each document's evidence. The mean
evidence of a host and of each path below it are then shrunk towards the level
above, the more so the fewer documents they have (empirical Bayes), and shift
the document's log-odds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.llm.textstats import with_counts
from grantline.sources.sinks import Materializer


def _inputs() -> list[Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    symbols, repeats = F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("n_repeat_words") / words)
    return [F.log(words) / 5, F.log(chars / words), symbols, F.least(symbols, F.lit(0.15)) * 5, repeats, repeats * repeats,
            F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))), F.log(words / F.greatest("n_lines", F.lit(1))) / 5]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(rows: DataFrame, keys: list[str], parent: Column, name: str) -> DataFrame:
    """Posterior mean quality of each site of a level, ``parent`` being its prior mean.

    The prior's strength follows from how much sites differ beyond what their
    documents' own variance explains: equal sites shrink fully.
    """
    sites = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("good"), F.first(parent).alias("prior"))
    excess = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2) - F.col("prior") * (1 - F.col("prior")))
    between = F.greatest(excess / F.sum("n"), F.lit(1e-4))
    spread = sites.agg(F.least(F.greatest(F.avg(F.col("prior") * (1 - F.col("prior"))) / between, F.lit(2.0)), F.lit(1e4)).alias("strength"))
    strength = F.lit(spread.first()[0] or 1e4)
    return sites.select(*keys, ((F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)).alias(name))


def _site(host: str, path: str) -> tuple[Column, Column]:
    """``site_host`` and ``site_path``, in which null is a value like others."""
    return F.to_json(F.struct(F.col(host).alias("h"))).alias("site_host"), F.to_json(F.struct(F.col(path).alias("p"))).alias("site_path")


def _stats(docs: DataFrame, host: str, path: str) -> DataFrame:
    return with_counts(docs.select("doc_id", "text", *_site(host, path)), "doc_id", "site_host", "site_path")


def _fit_sites(stats: DataFrame, labels: DataFrame, store: Materializer, train_rows: int) -> tuple[Column, DataFrame] | None:
    """The score as an expression of the text counts and ``path_mean``, and the ``path_mean`` of each site.

    None when the labels hold fewer than two classes.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, train_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = stats.join(chosen, "doc_id").select("quality", F.array(*_inputs()).alias("x")).toPandas()
    if sample["quality"].nunique() < 2:
        return None
    *weights, constant = fit_logistic(np.stack(sample["x"]), sample["quality"].to_numpy(float)).tolist()
    own = sum((F.lit(w) * x for w, x in zip(weights, _inputs(), strict=True)), F.lit(constant))
    own = F.greatest(F.least(own, F.lit(30.0)), F.lit(-30.0))
    rows = stats.select("site_host", "site_path", (1 / (1 + F.exp(-own))).alias("p"))
    overall = rows.agg(F.avg("p")).first()[0] or 0.5
    hosts = store.write(_shrunk(rows, ["site_host"], F.lit(overall), "host_mean"))
    paths = store.write(_shrunk(rows.join(hosts, "site_host"), ["site_host", "site_path"], F.col("host_mean"), "path_mean"))
    # The overall rate is already in the constant of the document model.
    log_odds = own + _logit(F.col("path_mean")) - _logit(F.lit(overall))
    return 1 / (1 + F.exp(-log_odds)), paths


def judge_quality(docs: DataFrame, labels: DataFrame, store: Materializer, host: str = "source", path: str = "lang",
                  train_rows: int = 20_000, threshold: float = 0.05) -> DataFrame:
    """``doc_id, score, kept`` per row of ``docs``: the probability that its quality is good.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) train the document model, on a
    hash-chosen sample of about ``train_rows`` of them. ``host`` and ``path`` name the
    columns of a document's site and of the part of it; nulls are a value of
    their own. Everything is kept when the labels hold fewer than two classes.
    A null or empty text is scored as a text without words.
    """
    stats = store.write(_stats(docs, host, path))
    fitted = _fit_sites(stats, labels, store, train_rows)
    if fitted is None:
        return stats.select("doc_id", F.lit(1.0).alias("score"), F.lit(True).alias("kept"))
    score, sites = fitted
    return stats.join(sites, ["site_host", "site_path"]).select("doc_id", score.alias("score"), (score >= threshold).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, store: Materializer, host: str = "source", path: str = "lang",
              train_rows: int = 20_000, threshold: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps.

    Texts are counted a second time rather than joined to verdicts written
    before: only the means of the sites, far fewer than the documents, are joined.
    """
    fitted = _fit_sites(store.write(_stats(docs, host, path)), labels, store, train_rows)
    if fitted is None:
        return docs
    score, sites = fitted
    others = [c for c in docs.columns if c != "text"]
    whole = docs.select("text", F.struct(*others).alias("other_columns"), *_site(host, path))
    rows = with_counts(whole, "text", "other_columns", "site_host", "site_path").join(store.finish(sites), ["site_host", "site_path"])
    return rows.where(score >= threshold).select(*(c if c == "text" else F.col("other_columns")[c].alias(c) for c in docs.columns))


def site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score and verdict; the source is its site, the language its section."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"),
                         Materializer(spark, "site-quality"))
