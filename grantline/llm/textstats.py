"""Word, symbol and repetition counts of whole texts, computed in Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^ \t-\r]+")
_SYMBOLS = re.compile(r"[#*$%&|<>]")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[str]) -> int:
    """Words covered by 3-word windows that occur at least twice in ``words``."""
    n = len(words) - 2
    if n < 2:
        return 0
    index = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids, size = np.array([index[w] for w in words], dtype=np.int64), len(index)
    pairs = ids[:-1] * size + ids[1:]
    if size > 2_000_000:  # three ids no longer fit one 64-bit key
        pairs = np.unique(pairs, return_inverse=True)[1]
    keys = pairs[:-1] * size + ids[2:]
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(n, dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(n + 2, dtype=bool)
    for shift in range(3):
        covered[shift : shift + n] |= again
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all 0 for a null or empty text.

    ``n_lines`` counts lines that hold a word; ``n_dup_lines`` those among them
    that equal an earlier line.
    """
    if not text:
        return (0,) * len(COUNTS)
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(_SYMBOLS.findall(text)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words))


def with_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the ``COUNTS`` of its column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count_text(x.as_py()) for x in batch.column("text")]
            found = np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *(pa.array(found[:, i]) for i in range(len(COUNTS)))],
                names=[*keep, *COUNTS],
            )

    schema = docs.select(*keep).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(count, schema)
