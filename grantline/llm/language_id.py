"""Language identification with interpolated Kneser-Ney models of characters.

Each language has a 4-gram model, learned from all its labelled texts and kept as
sorted arrays of n-gram keys. A text gets the language that needs the fewest
bits a character; texts that fit none of them are marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.llm.bpe import slices
from grantline.sources.sinks import Materializer

_ORDER, _BITS = 4, 6
_START = 63
_KEYS = 1 << (_ORDER * _BITS)


@lru_cache(1)
def letter_classes() -> np.ndarray:
    """The class of each code point: 0 for all but letters, 1 to 26 for a to z, and 27 to 62 for other letters.

    Neighbouring letters of an alphabet fall into different classes.
    """
    code = np.arange(0x110000)
    letter = np.fromiter((chr(c).isalpha() for c in code), bool, len(code))
    classes = np.where(letter, 27 + code % 36, 0).astype(np.uint8)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return classes


def gram_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A key for each character and the three before it, and how many each text has.

    Case is folded, and what lies between letters counts as one character.
    """
    lowered = [f" {t.lower()} " for t in texts]
    code = letter_classes()[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)]
    text = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    keep = (code > 0) | np.append(True, code[:-1] > 0) | np.append(True, text[1:] != text[:-1])
    code, text = code[keep].astype(np.int32), text[keep]
    keys = code.copy()
    for back in range(1, _ORDER):
        before = np.full(len(code), _START, dtype=np.int32)
        inside = text[back:] == text[:-back]
        before[back:][inside] = code[:-back][inside]
        keys |= before << (_BITS * back)
    return keys, np.bincount(text, minlength=len(texts))


class KneserNey:
    """An interpolated Kneser-Ney model of one language."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys`` are the distinct 4-grams, sorted, with their counts."""
        self.levels = []
        for order in range(_ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, at = np.unique(keys >> _BITS, return_inverse=True)
            total = np.bincount(at, counts)
            kept = discount * np.bincount(at)
            self.levels.append((keys, ((counts - discount) / total[at]).astype(np.float32), contexts, (kept / total).astype(np.float32)))
            # Lower orders count in how many contexts an n-gram occurs, not how often.
            keys, counts = np.unique(keys & ((1 << (_BITS * (order - 1))) - 1), return_counts=True)

    def log2(self, keys: np.ndarray) -> np.ndarray:
        """The binary logarithm of the probability of each key's last character."""
        p = np.full(len(keys), 2.0**-_BITS)
        for order, (grams, own, contexts, backoff) in zip(range(1, _ORDER + 1), reversed(self.levels), strict=True):
            part = keys & ((1 << (_BITS * order)) - 1)
            p = _lookup(grams, own, part, 0.0) + _lookup(contexts, backoff, part >> _BITS, 1.0) * p
        return np.log2(p)


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


def bits_per_character(models: list[KneserNey], texts: list[str]) -> np.ndarray:
    """A row for each text with its cross-entropy under each model."""
    keys, sizes = gram_keys(texts)
    present = np.zeros(_KEYS, dtype=bool)
    present[keys] = True
    distinct = np.flatnonzero(present)
    place = np.zeros(_KEYS, dtype=np.int32)
    place[distinct] = np.arange(len(distinct))
    at, starts = place[keys], np.cumsum(sizes) - sizes
    return np.column_stack([-np.add.reduceat(m.log2(distinct)[at], starts) / sizes for m in models])


def _count_grams(docs: DataFrame) -> DataFrame:
    """``lang, key, n``: 4-grams of the texts of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                for texts in slices(batch.column(1).filter(pa.array(langs == lang))):
                    keys = np.bincount(gram_keys(texts)[0], minlength=_KEYS)
                    found = np.flatnonzero(keys)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(keys[found])],
                                                     names=["lang", "key", "n"])

    counted = docs.select("lang", "text").mapInArrow(run, "lang string, key int, n long")
    return counted.groupBy("lang", "key").agg(F.sum("n").alias("n"))


class Identifier:
    """The models of all languages, and the calibration of their scores."""

    def __init__(self, models: dict[str, KneserNey]):
        self.names, self.models = list(models), list(models.values())
        self.sharpness, self.limit = 10.0, float("inf")

    def calibrate(self, texts: list[str], langs: list[str]) -> None:
        """Fit how sharply scores favour the best language, and the most bits a character that pass."""
        if not texts:
            return
        bits, truth = bits_per_character(self.models, texts), np.array([self.names.index(x) for x in langs])
        rows = np.arange(len(texts))
        loss = {s: -np.log(np.maximum(_shares(bits, s)[rows, truth], 1e-9)).mean() for s in (1, 2, 5, 10, 20, 50)}
        self.sharpness = min(loss, key=loss.get)
        own = bits[rows, truth]
        self.limit = float(own.mean() + 6 * own.std() + 0.1)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, score from 0 to 1 and acceptance; ``und``, 0 and false without letters or models."""
        out = [("und", 0.0, False)] * len(texts)
        rows = [k for k, t in enumerate(texts) if t and self.models and any(map(str.isalpha, t))]
        if rows:
            bits = bits_per_character(self.models, [texts[k] for k in rows])
            best, share = bits.argmin(axis=1), _shares(bits, self.sharpness)
            for k, b, own, p in zip(rows, best, bits, share, strict=True):
                out[k] = (self.names[b], float(p[b]), bool(own[b] <= self.limit))
        return out


def _shares(bits: np.ndarray, sharpness: float) -> np.ndarray:
    weight = np.exp2(-sharpness * (bits - bits.min(axis=1, keepdims=True)))
    return weight / weight.sum(axis=1, keepdims=True)


def learn_languages(labelled: DataFrame, store: Materializer, calibration_rows: int = 2000) -> Identifier:
    """Models of every non-null ``lang`` of ``labelled``, from all its texts with letters.

    A language has at most 64**4 distinct 4-grams, so its model fits a task. About
    ``calibration_rows`` texts, chosen by hash, set the scale of the scores.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = store.write(_count_grams(labelled))
    models = {}
    for lang in sorted(r[0] for r in counts.select("lang").distinct().collect()):
        of = counts.where(F.col("lang") == lang).select("key", "n").toPandas().sort_values("key")
        models[lang] = KneserNey(of["key"].to_numpy(np.int64), of["n"].to_numpy(np.int64))
    found = Identifier(models)
    share = min(1.0, calibration_rows / max(labelled.count(), 1))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = sample.select("text", "lang").toPandas()
    found.calibrate(rows["text"].tolist(), rows["lang"].tolist())
    return found


def identify(docs: DataFrame, identifier: Identifier, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred``, ``score`` and ``accepted`` for its whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for texts in slices(batch.column(len(keep))) for x in identifier.predict(texts)]
            columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*keep, "lang_pred", "score", "accepted"])

    kept = docs.select(*keep, "text")
    return kept.mapInArrow(run, kept.drop("text").schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of them, chosen by the checksum of their id, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    identifier = learn_languages(docs.where(~F.col("held_out")), Materializer(spark, "language-id"))
    return identify(docs, identifier, "doc_id", "held_out")
