"""Scores whole texts with a unigram model and a recurrent model of the same corpus.

Words are counted over all training texts. Frequent words, of which there are
only so many, are looked up within the tasks; the counts of all others are
joined to the texts that hold them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.llm.bpe import slices
from grantline.llm.recurrent_lm import END, OTHER, WORDS, RecurrentLM
from grantline.sources.sinks import Materializer

_END_WORD = b""
_PARTS = 64


def tokens(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8 with A to Z lower-cased, and its end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), _END_WORD]


def count_words(texts: DataFrame, most: int = 500_000) -> DataFrame:
    """``word, n`` over all of ``texts``, ends of texts included as the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(tokens(text.as_py()))
                if len(seen) > most:
                    yield flush()
                    seen.clear()
        yield flush()

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon:
    """The counts of frequent words, and the network's entry for each."""

    def __init__(self, counts: dict[bytes, int], total: int, distinct: int):
        """``counts`` are those of the frequent words and of ends, ``total`` and ``distinct`` those of all."""
        self.total, self.distinct = total, distinct
        ranked = sorted((w for w in counts if w != _END_WORD), key=lambda w: (-counts[w], w))
        self.place = {w: k for k, w in enumerate([_END_WORD, *ranked])}
        n = np.array([counts.get(w, 0) for w in self.place], dtype=float)
        self.seen, self.log_count = n > 0, np.log10(n + 0.1)
        own = min(len(n), WORDS - 1)
        self.entry = np.where(np.arange(len(n)) < own, np.arange(len(n)) + END, OTHER)
        # What the words outside the network's vocabulary weigh together, one unseen word included.
        self.log_other = float(np.log10(max(total - n[:own].sum(), 0) + 0.1 * (max(distinct - own, 0) + 1)))
        self.log_all = float(np.log10(total + 0.1 * (distinct + 1)))

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words, -1 for those that aren't frequent, and entries of the network."""
        find = self.place.get
        at = np.array([find(w, -1) for w in words], dtype=np.int64)
        return at, np.where(at < 0, OTHER, self.entry[at])


def _train(texts: DataFrame, lexicon: Lexicon, start: np.ndarray | None) -> DataFrame:
    """``task, part, n, weights``: the network as trained by each task on its own texts, in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = RecurrentLM(), 0
        if start is not None:
            model.load(start)
        for batch in batches:
            for some in slices(batch.column(0), 16_000_000):
                words = [lexicon.look_up(tokens(t))[1] for t in some if t]
                model.train(words)
                seen += sum(map(len, words))
        parts = [p.tobytes() for p in np.array_split(model.flat(), _PARTS)] if seen else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([seen] * len(parts), pa.int64()), pa.array(parts, pa.binary())],
                                         names=["part", "n", "weights"])

    trained = texts.select("text").mapInArrow(run, "part int, n long, weights binary")
    return trained.select((F.spark_partition_id() % 256).alias("task"), "part", "n", "weights")


def _average(rows: pd.DataFrame) -> pd.DataFrame:
    of = np.stack([np.frombuffer(w, np.float32) for w in rows["weights"]])
    mean = np.average(of, axis=0, weights=rows["n"]).astype(np.float32)
    return pd.DataFrame({"task": [rows["task"].iloc[0]], "part": [rows["part"].iloc[0]], "n": [rows["n"].sum()], "weights": [mean.tobytes()]})


def first_texts(texts: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the ``texts``, chosen by hash, in one partition and in order, which decides the weights.

    All tasks filter, and only the texts chosen move.
    """
    share = min(1.0, rows / max(texts.count(), 1))
    chosen = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return chosen.repartition(1).sortWithinPartitions("doc_id", "text")


def train_network(texts: DataFrame, lexicon: Lexicon, warm_rows: int = 2000) -> RecurrentLM:
    """A network trained on ``texts`` by all tasks at once.

    About ``warm_rows`` texts, chosen by hash, give common first weights. From
    these each task trains on all of its texts, and the tasks' weights are averaged
    by their numbers of words.
    """
    schema = "task int, part int, n long, weights binary"

    def merged(parts: DataFrame) -> np.ndarray | None:
        once = parts.groupBy("task", "part").applyInPandas(_average, schema).withColumn("task", F.lit(0))
        rows = sorted(once.groupBy("part").applyInPandas(_average, schema).select("part", "weights").collect())
        return np.concatenate([np.frombuffer(r["weights"], np.float32) for r in rows]) if rows else None

    first = merged(_train(first_texts(texts, warm_rows), lexicon, None))
    final = merged(_train(texts, lexicon, first))
    return RecurrentLM() if final is None else RecurrentLM().load(final)


def _score(docs: DataFrame, lexicon: Lexicon, network: np.ndarray) -> DataFrame:
    """What frequent words add to each text's scores, and the other words with their numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = RecurrentLM().load(network)
        for batch in batches:
            start = 0
            for texts in slices(batch.column(2)):
                words = [tokens(t) for t in texts]
                found = [lexicon.look_up(w) for w in words]
                network_score = model.score([entries for _, entries in found]) / np.log(10)
                rows = []
                for own, (at, entries) in zip(words, found, strict=True):
                    known = at[at >= 0]
                    counts = lexicon.log_count[known]
                    outside = entries[at >= 0] == OTHER
                    rows.append((len(own), lexicon.seen[known].sum(), counts.sum(), counts[outside].sum() - lexicon.log_other * (entries == OTHER).sum()))
                rare = [Counter([own[k] for k in np.flatnonzero(at < 0)]) for own, (at, _) in zip(words, found, strict=True)]
                n, known, base, inside = (np.array(x) for x in zip(*rows, strict=True))
                offsets = pa.array(np.append(0, np.cumsum([len(r) for r in rare])), pa.int32())
                lists = pa.StructArray.from_arrays([pa.array([w for r in rare for w in r], pa.binary()), pa.array([c for r in rare for c in r.values()], pa.int32())], ["word", "times"])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(start, len(texts)) for c in batch.columns[:2]), pa.array(n, pa.int64()), pa.array(known, pa.int64()),
                     pa.array(base - n * lexicon.log_all), pa.array(network_score + inside), pa.ListArray.from_arrays(offsets, lists)],
                    names=["doc_id", "held_out", "n_tokens", "known", "base", "network", "rare"])
                start += len(texts)

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, known long, base double, network double, rare array<struct<word:binary,times:int>>")


def score_texts(docs: DataFrame, store: Materializer, frequent: int = 500_000) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Rows that are not ``held_out`` train both models. ``base_score`` is the log10
    probability under their word counts, 0.1 added to each and to one unseen word;
    ``score`` that under the recurrent network, which splits what it gives to
    words outside its vocabulary by the same counts. A null text is an empty one:
    its end alone is scored. A word is looked up in the tasks if it makes up a
    share of at least 1 in ``frequent``, which holds for ``frequent`` words at most.
    """
    training = docs.where(~F.col("held_out"))
    counts = store.write(count_words(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    often = counts.where((F.col("n") * frequent >= total) | (F.col("word") == F.lit(_END_WORD))).toPandas()
    lexicon = Lexicon({bytes(w): int(n) for w, n in zip(often["word"], often["n"], strict=True)}, total, distinct)
    network = train_network(training, lexicon).flat()
    scored = store.write(_score(docs, lexicon, network).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.inline("rare")).join(counts, "word", "left")
    log_count = F.log10(F.coalesce("n", F.lit(0)) + 0.1) * F.col("times")
    rest = rare.groupBy("row").agg(F.sum(log_count).alias("more"), F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("more_known"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("network") + more).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's scores; a tenth of them, chosen by the checksum of their id, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out), Materializer(spark, "lm-scoring"))
