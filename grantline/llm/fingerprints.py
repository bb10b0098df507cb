"""Fingerprints of texts that change little when a text changes little.

All byte triplets of a text are hashed into buckets. The fingerprint says of each
bucket in which quarter of all buckets its count lies, and how long the text is,
so its size does not depend on the text's. Two fingerprints are compared by how far
apart their quarters are, measured against what chance would give.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 256
_BLOCK = 1 << 20
_DISTANCE = np.abs(np.subtract.outer(np.arange(4), np.arange(4))).astype(float)


def bucket_counts(data: bytes) -> np.ndarray:
    """How many triplets of ``data``, framed by two zero bytes, fall into each bucket."""
    values = np.frombuffer(b"\0" + data + b"\0", dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(values) - 2, _BLOCK):
        part = values[start : start + _BLOCK + 2].astype(np.uint32)
        triplets = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        counts += np.bincount(triplets * np.uint32(2654435761) >> 24, minlength=BUCKETS)
    return counts


def fingerprint(text: str | None) -> str:
    """Hexadecimal digits: two for the length, eight buckets to every four of the others.

    A null text counts as an empty one.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = bucket_counts(data)
    bounds = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = (counts[:, None] > bounds).sum(axis=1)
    packed = (quarters.reshape(-1, 4) << [6, 4, 2, 0]).sum(axis=1).astype(np.uint8)
    return bytes([min(255, round(8 * math.log2(len(data) + 1)))]).hex() + packed.tobytes().hex()


def _unpack(prints: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lengths and the quarters of fingerprints."""
    values = np.frombuffer(bytes.fromhex("".join(prints)), dtype=np.uint8).reshape(-1, 1 + BUCKETS // 4)
    return values[:, 0].astype(float), (values[:, 1:, None] >> [6, 4, 2, 0] & 3).reshape(-1, BUCKETS)


def likeness(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """How alike fingerprints are, pair by pair: 1 for equal ones, near 0 for texts that share nothing.

    The distance between the quarters is divided by the distance expected if the same
    quarters were dealt out at random. Doubling a text's length costs 1/32.
    """
    (size_a, qa), (size_b, qb) = _unpack(a), _unpack(b)
    shares = lambda q: np.stack([(q == k).mean(axis=1) for k in range(4)], axis=1)
    chance = np.einsum("nu,uv,nv->n", shares(qa), _DISTANCE, shares(qb)) * BUCKETS
    apart = np.abs(qa.astype(np.int16) - qb).sum(axis=1)
    differ = np.where(chance > 0, apart / np.maximum(chance, 1e-9), np.minimum(apart, 1))
    return np.clip(1 - differ - np.abs(size_a - size_b) / 256, 0, 1)


def with_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` with each text column that ``texts`` names replaced by its fingerprint, under the name given.

    A null text counts as an empty one; all other columns and repeated rows stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array([fingerprint(t.as_py()) for t in c], pa.string()) if name in texts else c
                       for name, c in zip(batch.schema.names, batch.columns, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(
                [(texts.get(f.name, f.name), c.type) for f, c in zip(batch.schema, columns, strict=True)]))

    schema = rows.select(*(F.lit("").alias(texts[c]) if c in texts else F.col(c) for c in rows.columns)).schema
    return rows.mapInArrow(run, schema)


@F.pandas_udf(T.DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    known = a.notna() & b.notna()
    out = pd.Series(np.nan, index=a.index)
    out[known] = likeness(a[known].tolist(), b[known].tolist())
    return out


def likeness_of(a: Column | str, b: Column | str) -> Column:
    """``likeness`` of two columns of fingerprints; null where either is."""
    return _likeness(a, b)
