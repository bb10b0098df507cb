"""Quality rules: texts whose statistics are outliers among texts of their kind.

Texts of one language and source are compared with each other. A
minimum-covariance-determinant estimate gives the centre and spread of the
ordinary three quarters of them, and a text is rejected when its Mahalanobis
distance from that centre is larger than chance allows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.llm.textstats import with_counts
from grantline.sources.sinks import Materializer

#: Transformed statistics, and for each the least spread that counts as variation.
#: Most texts have no symbols or repeats at all, so their own spread there is 0.
FEATURES = {"log_words": 0.5, "log_word_length": 0.08, "root_symbols": 0.05, "root_dup_lines": 0.2, "root_repeats": 0.15}
_P = len(FEATURES)
_PAIRS = [(i, j) for i in range(_P) for j in range(i, _P)]
_ESTIMATE = [f"m{i}" for i in range(_P)] + [f"c{i}{j}" for i, j in _PAIRS]


def _features() -> list[Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [x.alias(name) for name, x in zip(FEATURES, (
        F.log(words), F.log(chars / words), F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))), F.sqrt(F.col("n_repeat_words") / words),
    ), strict=True)]


def mcd(x: np.ndarray, support: float = 0.75) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the ``support`` share of rows that lie closest together.

    Concentration steps start from the coordinate-wise median and stop when the
    chosen rows no longer change; each step lowers the determinant.
    """
    floor = np.array(list(FEATURES.values()))
    h = max(int(np.ceil(support * len(x))), min(len(x), 2))
    centre = np.median(x, axis=0)
    spread = np.maximum(1.4826 * np.median(np.abs(x - centre), axis=0), floor)
    cov, chosen = np.diag(spread**2), None
    for _ in range(100):
        d = x - centre
        near = np.sort(np.argpartition(np.einsum("ij,ij->i", d @ np.linalg.inv(cov), d), h - 1)[:h])
        if chosen is not None and np.array_equal(near, chosen):
            break
        chosen = near
        centre, cov = x[near].mean(axis=0), np.cov(x[near], rowvar=False, bias=True) + np.diag(floor**2)
    return centre, cov


def _fit_block(rows: pd.DataFrame) -> pd.DataFrame:
    centre, cov = mcd(rows[list(FEATURES)].to_numpy())
    return pd.DataFrame([[rows["kind"].iloc[0], len(rows), *centre, *(cov[i, j] for i, j in _PAIRS)]],
                        columns=["kind", "n", *_ESTIMATE])


def _invert(frames):
    for rows in frames:
        for k in rows.index:
            cov = np.zeros((_P, _P))
            for i, j in _PAIRS:
                cov[i, j] = cov[j, i] = rows.at[k, f"c{i}{j}"]
            inverse = np.linalg.inv(cov)
            for i, j in _PAIRS:
                rows.at[k, f"c{i}{j}"] = inverse[i, j]
        yield rows


def reject_outliers(docs: DataFrame, store: Materializer, limit: float = 30.0, least_rows: int = 50,
                    block_rows: int = 8192) -> DataFrame:
    """``doc_id``, the text counts, ``base_failed``, ``distance`` and ``kept`` per row of ``docs``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    3-word windows. Such texts are rejected and take no part in the estimates.
    Any other text is rejected when its squared Mahalanobis distance exceeds
    ``limit``. Languages and sources with fewer than ``least_rows`` texts are
    judged together; if even all of those are fewer, they are kept.

    Every text takes part in its group's estimate. Large groups are dealt into
    blocks of about ``block_rows`` texts, and the estimates of the blocks are
    averaged, so no task holds a whole group. A null language or source is a
    value of its own; null and empty texts have no words and fail.
    """
    stats = store.write(with_counts(docs, "doc_id", "lang", "source"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    own = F.to_json(F.struct("lang", "source"))
    stats = stats.select("*", failed.alias("base_failed"), own.alias("group"), *_features())
    sound = stats.where(~F.col("base_failed"))
    kinds = sound.groupBy("group").agg(F.count(F.lit(1)).alias("n")).select(
        "group", "n", F.when(F.col("n") >= least_rows, F.col("group")).otherwise("rest").alias("kind"))
    sizes = kinds.groupBy("kind").agg(F.sum("n").alias("rows")).where(F.col("rows") >= least_rows)
    kinds = store.write(kinds.join(sizes, "kind").select("group", "kind", "rows"))
    blocks = F.ceil(F.col("rows") / block_rows)
    fits = (
        sound.join(kinds, "group")
        .select("kind", F.pmod(F.xxhash64("doc_id", "word_chars"), blocks).alias("block"), *FEATURES)
        .groupBy("kind", "block").applyInPandas(_fit_block, "kind string, n long, " + ", ".join(f"{c} double" for c in _ESTIMATE))
    )
    merged = fits.groupBy("kind").agg(*(F.expr(f"sum(n * {c}) / sum(n)").alias(c) for c in _ESTIMATE))
    estimates = store.write(kinds.join(merged.mapInPandas(_invert, merged.schema), "kind").drop("kind", "rows"))
    off = [F.col(name) - F.col(f"m{i}") for i, name in enumerate(FEATURES)]
    distance = sum((1 if i == j else 2) * off[i] * off[j] * F.col(f"c{i}{j}") for i, j in _PAIRS)
    return stats.join(estimates, "group", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(distance <= limit, F.lit(True))).alias("kept"), distance.alias("distance"),
    )


def outlier_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text counts and whether the quality rules keep it."""
    return reject_outliers(spark.read.parquet(f"{folder}/documents.parquet"), Materializer(spark, "outliers"))
