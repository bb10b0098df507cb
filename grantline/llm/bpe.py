"""Byte-pair encoding and decoding with a trained word vocabulary.

Reads the vocabulary file of a tokenizer that composes and lower-cases text,
splits it into words, and merges each word's bytes. Words are merged many at a
time: their symbols lie in one flat array, and each round merges the
lowest-ranked pair of every word, found by binary search over sorted pair keys.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

_PIECE_OR_LINE = regex.compile(r"\p{L}+|'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+|\n")
_RUN = regex.compile(r"\S+")
_END = "</w>"
_NEVER = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Token strings, special tokens and merges of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        ids = file["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        chars = byte_characters()
        self.inner = np.array([ids[c] for c in chars])
        self.last = np.array([ids[c + _END] for c in chars])
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in file["model"]["merges"]]
        made: dict[int, int] = {}
        for rank, (a, b, new) in enumerate(merges):
            if max(made.get(a, -1), made.get(b, -1)) > rank or new in made:
                raise ValueError("a pair is ranked before the merge that makes its parts")
            made[new] = rank
        left, right, self.made = np.array(merges, dtype=np.int64).T
        keys = left * len(self.tokens) + right
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each position of ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pairs = symbols[at] * len(self.tokens) + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where((self.keys[found] == pairs) & (word[at] == word[after]) & (after > at), self.rank[found], _NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all (non-empty) words in one array, and the number of ids of each."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols, ends = self.inner[data], np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        rank = self._ranks(symbols, word, np.arange(len(symbols)))
        done = [(word[:0], symbols[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            left = lowest != _NEVER
            done.append((word[~left], symbols[~left]))
            chosen = np.flatnonzero((rank == lowest) & left)
            if len(chosen):  # of overlapping pairs, as in "aaa", every other one from the left is merged
                first = np.append(True, np.diff(chosen) != 1)
                chosen = chosen[(chosen - chosen[first][np.cumsum(first) - 1]) % 2 == 0]
            symbols[chosen] = self.made[rank[chosen]]
            left[chosen + 1] = False
            at = np.cumsum(left)[chosen] - 1
            symbols, word, rank = symbols[left], word[left], rank[left]
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = self._ranks(symbols, word, changed)
        words_of, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        return ids[np.argsort(words_of, kind="stable")], np.bincount(words_of, minlength=len(words))

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` as written in the vocabulary, with a space between them."""
        return " ".join([self.tokens[i] for i in ids])


class Encoder:
    """Encodes texts, remembering the ids of the up to ``remembered`` runs of characters seen last."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 1_000_000):
        self.vocabulary, self.remembered = vocabulary, remembered
        self.specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self._forget()

    def _forget(self) -> None:
        self.place = {x: k for k, x in enumerate(self.vocabulary.special)}
        self.ids = np.array(list(self.vocabulary.special.values()), dtype=np.uint32)
        self.sizes = np.ones(len(self.ids), dtype=np.int64)

    def _runs(self, text: str) -> list[str]:
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            return [r for k, part in enumerate(parts) for r in ([part] if k % 2 else _RUN.findall(part))]
        # str.split() also splits at the four separators from U+001C on, which are no white space here.
        return _RUN.findall(text) if regex.search("[\x1c-\x1f]", text) else text.split()

    def _learn(self, runs: list[str]) -> None:
        # All runs as one text of a run a line; no run holds a line feed, and none changes across one.
        text = unicodedata.normalize("NFC", "\n".join(runs)).replace("Σ", "σ").lower()
        pieces = _PIECE_OR_LINE.findall(text)
        breaks = np.append(np.flatnonzero(np.array(pieces, dtype=object) == "\n"), len(pieces))
        words = [p.encode() for p in pieces if p != "\n"]
        ids, sizes = self.vocabulary.merge(words)
        upto = np.append(0, np.cumsum(sizes))[breaks - np.arange(len(breaks))]
        self.place.update(zip(runs, range(len(self.sizes), len(self.sizes) + len(runs)), strict=True))
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.sizes = np.concatenate([self.sizes, np.diff(upto, prepend=0)])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for a null text."""
        if len(self.place) > self.remembered:
            self._forget()
        runs = [self._runs(t) if t else [] for t in texts]
        if new := set().union(*runs).difference(self.place):
            self._learn(list(new))
        starts = np.cumsum(self.sizes) - self.sizes
        out = []
        for x in runs:
            at = np.array(list(map(self.place.__getitem__, x)), dtype=np.int64)
            size = self.sizes[at]
            shift = starts[at] - (np.cumsum(size) - size)
            out.append(self.ids[np.repeat(shift, size) + np.arange(size.sum())])
        return out


def slices(texts: pa.Array, most: int = 4_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``most`` characters or one text."""
    part, size = [], 0
    for x in texts:
        part.append(x.as_py())
        size += len(part[-1] or "")
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``docs``; a null or empty text has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            start = 0
            for texts in slices(batch.column(1)):
                ids = encoder.encode(texts)
                sizes = np.array([len(x) for x in ids])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(sizes), lists], names=["doc_id", "n_tokens", "ids"])
                start += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids array<int>")


def digest_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of the ids and of the text they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            sizes, of_ids, of_text = [], [], []
            for texts in slices(batch.column(1)):
                for ids in encoder.encode(texts):
                    sizes.append(len(ids))
                    of_ids.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                    of_text.append(hashlib.sha256(vocabulary.decode(ids.tolist()).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary ``word_bpe_49k.json`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens and the digests of its ids and decoded text."""
    return digest_texts(spark.read.parquet(f"{folder}/documents.parquet"), word_vocabulary())
