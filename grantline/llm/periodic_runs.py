"""Stretches of a text that repeat a few words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are the
same) that holds at least four periods and six words, and that no neighbouring
word extends. So each of its words occurs four times or more within it. A text
is split at the words that occur less often, each part at those that are too
rare in the part, and so on until nothing changes. Prose falls apart that way;
only what is left is searched, lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grantline.llm.textstats import WORD

PERIODS, WORDS = 4, 6
_BASE = 0x9E3779B97F4A7C15
#: Pairs of blocks compared at once.
_AT_ONCE = 1 << 20


def frequent_parts(words: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of the parts in which every word occurs often enough to be in a run."""
    parts, todo = [], [(0, len(words))]
    while todo:
        start, end = todo.pop()
        if end - start < WORDS:
            continue
        _, which, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[which] < PERIODS)
        if not len(rare):
            parts.append((start, end))
            continue
        cuts = np.concatenate([[start - 1], start + rare, [end]])
        long = np.flatnonzero(np.diff(cuts) > WORDS)
        todo += zip((cuts[long] + 1).tolist(), cuts[long + 1].tolist(), strict=True)
    return parts


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many places ``a`` and ``b`` have in common before they first differ."""
    size, done, step = min(len(a), len(b)), 0, 64
    while done < size:
        upto = min(size, done + step)
        differ = np.flatnonzero(a[done:upto] != b[done:upto])
        if len(differ):
            return done + int(differ[0])
        done, step = upto, 2 * step
    return size


def _thrice(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(lags, starts)``, both ascending, of places that are multiples of a lag and where a block as
    long as the lag stands three times in a row.

    A run of lag ``q`` has a start at one of these places, as it agrees with itself, shifted by ``q``, over
    three blocks or more. Blocks are compared by a rolling hash, so that all lags together
    take ``n log n`` steps; different blocks may rarely look equal.
    """
    n = len(words)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(n + 1, _BASE, dtype=np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((words.astype(np.uint64) + np.uint64(1)) * power[:n])])
        lag = 1
        while PERIODS * lag <= n:
            last = min(n // PERIODS, lag + max(0, _AT_ONCE * lag // n))
            lags = np.arange(lag, last + 1)
            counts = n // lags - 1
            q = np.repeat(lags, counts)
            s = (np.arange(len(q)) - np.repeat(np.cumsum(counts) - counts, counts)) * q
            middle = sums[s + q]
            twice = (middle - sums[s]) * power[q - 1] == sums[s + 2 * q] - middle
            hits = np.flatnonzero(twice[:-1] & twice[1:] & (q[:-1] == q[1:]))
            if len(hits):
                yield q[hits], s[hits]
            lag = last + 1


class _Hits:
    """Places found at some lags, of which those already explained are closed."""

    def __init__(self, lags: np.ndarray, starts: np.ndarray, size: int):
        self.lags, self.starts, self.size = lags, starts, size + 1
        self.keys = lags * self.size + starts
        self.open = np.ones(len(lags), dtype=bool)

    def close(self, start: int, end: int, period: int) -> None:
        """Close what lies within a stretch and has a multiple of its period as lag."""
        first = -(-int(self.lags[0]) // period) * period
        lags = np.arange(first, min((end - start) // 3, int(self.lags[-1])) + 1, period)
        lo = np.searchsorted(self.keys, lags * self.size + start)
        hi = np.searchsorted(self.keys, lags * self.size + end - 3 * lags, side="right")
        for k in np.flatnonzero(hi > lo):
            self.open[lo[k] : hi[k]] = False


def _runs_of_part(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of the runs of ``words``, by period."""
    runs: list[tuple[int, int, int]] = []
    for lags, starts in _thrice(words):
        hits = _Hits(lags, starts, len(words))
        for run in runs:
            hits.close(*run)
        for k in range(len(lags)):
            if hits.open[k]:
                q, s = int(lags[k]), int(starts[k])
                start = s - _agree(words[:s][::-1], words[q : s + q][::-1])
                end = s + q + _agree(words[s:], words[s + q :])
                hits.open[k] = False
                hits.close(start, end, q)
                # Shorter periods come first and close their multiples, so this is the smallest.
                if end - start >= max(WORDS, PERIODS * q):
                    runs.append((start, end, q))
    return runs


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``words`` (whole numbers), by start, then period."""
    runs = [(first + start, end - start, period) for first, last in frequent_parts(words)
            for start, end, period in _runs_of_part(words[first:last])]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def runs_of_text(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text's words, and the words outside them joined by a space, each run's first period kept."""
    words = WORD.findall(text or "")
    index = {w: k for k, w in enumerate(dict.fromkeys(words))}
    runs = find_runs(np.array([index[w] for w in words], dtype=np.int64)) if len(words) >= WORDS else []
    if not runs:
        return runs, " ".join(words)
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return runs, " ".join(words[k] for k in np.flatnonzero(keep))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``.

    ``runs`` has ``start`` (word number from 0), ``length`` and ``period`` by start, then period;
    ``collapsed`` is the text without the repeats. A null or empty text has no
    runs and collapses to an empty one; repeated rows are treated alike, and other columns are ignored.
    """
    fields = ("start", "length", "period")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs_of_text(text.as_py()) for text in batch.column(1)]
            places = np.array([r for runs, _ in found for r in runs], dtype=np.int64).reshape(-1, 3)
            ends = np.cumsum([0, *(len(runs) for runs, _ in found)]).astype(np.int32)
            runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(places[:, k]) for k in range(3)], fields))
            yield pa.RecordBatch.from_arrays([batch.column(0), runs, pa.array([text for _, text in found], pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)
