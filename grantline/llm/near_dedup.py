"""Near-duplicate texts by ProbMinHash signatures, banding and verification.

A text is its set of 5-word shingles, weighted by how often each occurs. Every
shingle is a Poisson process whose rate is its weight; an arrival falls into one
of the signature's registers, which keeps its earliest. Two signatures agree in
a register with the probability Jaccard similarity of the texts. A text that
repeats shingles has a second signature, in which each weighs the same, so that
copies which differ in how often a passage occurs are found too. Texts that
agree in a whole band of registers are compared by their distinct shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.llm.textstats import WORD
from grantline.operators.graph import smallest_labels
from grantline.sources.sinks import Materializer

SHINGLE = 5
BANDS, ROWS = 25, 5
_M = BANDS * ROWS
_MIX = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hashes(words: list[str], hashes: dict[str, int]) -> np.ndarray:
    """A hash for each run of five words; a shorter text is one shingle, and one without words has none."""
    if not words:
        return np.empty(0, np.uint64)
    values = np.array(list(map(hashes.__getitem__, words)), dtype=np.uint64)
    width = min(SHINGLE, len(words))
    out = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        out = out * _MIX + values[k : k + len(out)]
    return scramble(out)


def signatures(shingles: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each text, which has at least one shingle; up to 2**20 texts."""
    text = np.repeat(np.arange(len(shingles), dtype=np.uint64), [len(s) for s in shingles])
    keys = np.sort((text << np.uint64(44)) | (np.concatenate(shingles) >> np.uint64(20)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    weight = np.diff(np.append(first, len(keys))).astype(float)
    text, element = (keys[first] >> np.uint64(44)).astype(np.int64), keys[first] & np.uint64(2**44 - 1)
    earliest = np.full(len(shingles) * _M, np.inf)
    winner = np.zeros(len(shingles) * _M, dtype=np.uint64)
    time, state = np.zeros(len(element)), scramble(element + _MIX)
    while len(element):
        state = state + _MIX
        drawn = scramble(state)
        time = time - np.log(((drawn >> np.uint64(20)) + np.uint64(1)) / 2.0**44) / weight
        register = text * _M + ((drawn & np.uint64(2**20 - 1)) * np.uint64(_M) >> np.uint64(20)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        winner[register[won]] = element[won]
        # Later arrivals of an element can't win once its time is past every register's.
        going = time < earliest.reshape(-1, _M).max(axis=1)[text]
        element, text, weight, time, state = element[going], text[going], weight[going], time[going], state[going]
    return winner.reshape(-1, _M)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash per band of each row of registers."""
    parts, out = registers.reshape(len(registers), BANDS, ROWS), np.arange(1, BANDS + 1, dtype=np.uint64) * _MIX
    for k in range(ROWS):
        out = scramble(out + parts[:, :, k])
    return out


def text_bands(shingles: list[np.ndarray]) -> list[np.ndarray]:
    """The distinct band keys of each text: those of its counted shingles, and those of its distinct ones."""
    out = list(band_keys(signatures(shingles)))
    sets = {k: one for k, s in enumerate(shingles) if len(one := np.unique(s)) < len(s)}
    if sets:
        for k, keys in zip(sets, band_keys(signatures(list(sets.values()))), strict=True):
            out[k] = np.union1d(out[k], keys)
    return out


def _sign(docs: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``doc_id, text_key, bands`` of every text that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()

        def flush() -> pa.RecordBatch:
            bands = text_bands(shingles)
            offsets = pa.array(np.append(0, np.cumsum([len(b) for b in bands])), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(bands).astype(np.int64)))],
                                              names=["doc_id", "text_key", "bands"])

        ids, keys, shingles, size = [], [], [], 0
        for batch in batches:
            for i, text in zip(batch.column(0), batch.column(1), strict=True):
                text = text.as_py()
                found = shingle_hashes(WORD.findall(text or ""), hashes)
                if len(found):
                    ids.append(i.as_py())
                    keys.append(hashlib.md5(text.encode(), usedforsecurity=False).digest())
                    shingles.append(found)
                    size += len(found)
                if size >= most:
                    yield flush()
                    ids, keys, shingles, size = [], [], [], 0
        if ids:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text_key binary, bands array<long>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, shingles``: the sorted distinct shingle hashes, 32 bits each, of at least the texts of ``wanted`` (``k``).

    The ids wanted are marked in 2**24 bits, which every task can hold, so that
    only few other texts are worked on and no text is shuffled.
    """
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(2**24)) + 1
    marks = wanted.groupBy(F.bitmap_bucket_number(place("k")).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place("k"))).alias("bits"))
    marked = np.zeros((512, 2**15), dtype=bool)
    for part, bits in marks.collect():
        marked[part - 1] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    packed = np.packbits(marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, marked = _WordHashes(), np.unpackbits(packed).astype(bool)
        for batch in batches:
            rows = pa.array(marked[batch.column(2).to_numpy() - 1])
            words = (WORD.findall(t.as_py() or "") for t in batch.column(1).filter(rows))
            sets = [np.unique((shingle_hashes(w, hashes) >> np.uint64(32)).astype(np.uint32)).tobytes() for w in words]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(rows), pa.array(sets, pa.binary())], names=["id", "shingles"])

    sets = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text", place("doc_id").alias("place")).mapInArrow(run, "id long, shingles binary")
    return sets.dropDuplicates(["id"])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two arrays of distinct values."""
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return shared / (len(a) + len(b) - shared)


def _verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (``a, b``) whose texts have a similarity of ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = [[np.frombuffer(x.as_py(), np.uint32) for x in batch.column(k)] for k in (2, 3)]
            near = pa.array([similarity(x, y) >= least for x, y in zip(*of, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([c.filter(near) for c in batch.columns[:2]], names=["a", "b"])

    size_a, size_b = F.length("set_a"), F.length("set_b")
    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b").where(F.least(size_a, size_b) >= least * F.greatest(size_a, size_b))
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def shared_values(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two of ``sets`` share, as sums of matrix products over ``columns`` values each."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    column = np.unique(values, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, column[-1] + 1, columns):
        low, high = np.searchsorted(column, [start, start + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        total += part @ part.T
    return total


def _links_in_tiles(members: DataFrame, sets: DataFrame, least: float, part_rows: int) -> DataFrame:
    """``a, b``: a link for each two classes of a bucket that have one.

    ``members`` has ``bucket, id, label, n``, ``n`` being the bucket's size. A bucket is cut
    into parts of about ``part_rows`` texts, and each two parts are one task's
    work, so that pairs of texts are never rows of their own.
    """

    def link(table: pa.Table) -> pa.Table:
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        of = [np.frombuffer(x.as_py(), np.uint32) for x in table["shingles"]]
        sizes, shared = np.array([len(x) for x in of]), shared_values(of)
        near = (shared >= least * (sizes[:, None] + sizes - shared)) & (labels[:, None] < labels)
        x, y = np.nonzero(near)
        first = np.unique(np.stack([labels[x], labels[y]]), axis=1, return_index=True)[1]
        return pa.table({"a": ids[x[first]], "b": ids[y[first]]})

    parts = F.ceil(F.col("n") / part_rows)
    own = members.withColumn("part", F.pmod(F.xxhash64("id"), parts)).select(
        "bucket", "id", "label", "part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
    tiles = own.join(sets, "id").select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "label", "shingles")
    return tiles.groupBy("bucket", "low", "high").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, store: Materializer, least: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs``: texts linked by a similarity of ``least`` share a class.

    ``class_id`` is the smallest ``doc_id`` of the class. Equal texts are always of
    one class, and take part in the search once. Texts without words (null, empty)
    and rows without a ``doc_id`` are classes of their own.

    The members of a bucket are first compared with its smallest. Where that
    leaves a bucket in several classes, all its members are compared in tiles, so
    no link between classes is missed.
    """
    signed = store.write(_sign(docs.where(F.col("doc_id").isNotNull())))
    texts = store.write(signed.groupBy("text_key").agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")))
    entries = texts.select("id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    buckets = store.write(entries.join(shared, "bucket"))
    compared = store.write(buckets.where(F.col("id") != F.col("first")).select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    nodes = store.write(compared.select(F.explode(F.array("a", "b")).alias("k")).distinct())
    sets = store.write(_shingle_sets(docs, nodes))
    links = store.write(_verified(compared, sets, least))
    labels = smallest_labels(links, nodes, store)
    member = buckets.join(labels.withColumnRenamed("k", "id"), "id").select("bucket", "id", "label", "n")
    split = member.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max("n").alias("size")).where(
        # A bucket of two was compared in full.
        (F.col("low") < F.col("high")) & (F.col("size") > 2))
    more = store.write(_links_in_tiles(member.join(split.select("bucket"), "bucket"), sets, least, part_rows=1024))
    if not more.isEmpty():
        labels = smallest_labels(links.unionByName(more), nodes, store)
    classes = texts.join(labels.withColumnRenamed("k", "id"), "id", "left").select("text_key", F.coalesce("label", "id").alias("class_id"))
    of_texts = signed.select("doc_id", "text_key").join(classes, "text_key").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return docs.select("doc_id").join(of_texts, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, store: Materializer, least: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each class: that of its smallest ``doc_id``. Rows without a ``doc_id`` stay."""
    classes = near_duplicates(docs, store, least).where(F.col("doc_id") == F.col("class_id")).select("doc_id").distinct()
    # The ids kept are nearly as many as the documents: hash them, and let the texts stream past unsorted.
    first = docs.join(store.finish(classes).hint("shuffle_hash"), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return first.unionByName(docs.where(F.col("doc_id").isNull()))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near-duplicates that it belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), Materializer(spark, "near-dedup"))
