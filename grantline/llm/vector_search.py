"""Exact top-k search by inner product, as products of tiles.

Queries and candidates are packed into tiles. Each product of two tiles keeps
its best few per query; these lists are merged within a task, and then across
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantline.sources.sinks import Materializer

#: Stands for no score.
_NONE = -(2**63)
_TILE = "ids binary, vectors binary, size int"


def _pack(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """A tile's row; its ids ascend."""
    order = np.argsort(ids, kind="stable")
    return {"ids": ids[order].tobytes(), "vectors": vectors[order].tobytes(), "size": vectors.shape[1]}


def _unpack(tile: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(tile["ids"], np.int64), np.frombuffer(tile["vectors"], np.float64).reshape(-1, tile["size"])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, as integers clipped to 64 bits."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if bound < 2**24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if bound < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = lambda x: np.array([[int(v) for v in row] for row in x], dtype=object).reshape(x.shape)
    return np.clip(whole(a) @ whole(b).T, _NONE + 1, 2**63 - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row and their ids, smaller ids first among equals."""
    if scores.shape[1] > 4 * k:
        # Whatever reaches the k-th highest score stays in; only those few are put in order.
        level = np.partition(scores, -k, axis=1)[:, -k]
        keep = np.flatnonzero((scores >= level[:, None]).any(axis=0))
        scores, ids = scores[:, keep], ids[:, keep]
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def top_k(rows: DataFrame, is_query: Column, store: Materializer, k: int = 5, tile_rows: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best candidates of each query.

    ``rows`` has ``vec_id`` and whole-number ``vector`` (array<double>); rows with a null
    in either take no part. Candidates are all rows but those of the query's own
    id, with vectors of its length. Equal scores go to the smaller id. Repeated
    queries are asked once; repeated candidates count each.
    """
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).withColumn("size", F.size("vector"))
    queries = rows.where(is_query).dropDuplicates(["vec_id"])
    tiles = max(1, -(-queries.count() // 1024))

    def pack_queries(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"tile": group["tile"].iloc[0], **_pack(group["vec_id"].to_numpy(), np.stack(group["vector"]))}])

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, tile_rows):
                part = batch.slice(start, tile_rows)
                ids, sizes = part.column(0).to_numpy(), part.column(2).to_numpy()
                values, ends = part.column(1).flatten().to_numpy(), np.cumsum(sizes)
                packed = [_pack(ids[of], np.concatenate([values[e - n : e] for e in ends[of]] or [values[:0]]).reshape(-1, n))
                          for n in np.unique(sizes) for of in [sizes == n]]
                yield pa.RecordBatch.from_pylist(packed, schema=pa.schema([("ids", pa.binary()), ("vectors", pa.binary()), ("size", pa.int32())]))

    asked = store.write(queries.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles))).groupBy("tile", "size").applyInPandas(
        pack_queries, f"tile long, {_TILE}"))
    shards = store.write(rows.select("vec_id", "vector", "size").mapInArrow(pack_rows, _TILE))
    pairs = shards.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))).alias("tile")).join(
        asked.select("tile", "size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), ["tile", "size"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple] = {}

        def rows_of(tile: tuple) -> pa.RecordBatch:
            asking, scores, ids = found.pop(tile)
            real = scores > _NONE
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(asking, scores.shape[1])[real.ravel()]), pa.array(ids[real]), pa.array(scores[real])],
                                              names=["query_id", "vec_id", "score"])

        for batch in batches:
            for row in batch.to_pylist():
                tile = (row["tile"], row["size"])
                asking, vectors = _unpack({"ids": row["query_ids"], "vectors": row["queries"], "size": row["size"]})
                ids, candidates = _unpack(row)
                scores = products(vectors, candidates)
                scores[asking[:, None] == ids[None, :]] = _NONE
                new = best(scores, np.broadcast_to(ids, scores.shape), k)
                if tile in found:
                    new = best(*(np.concatenate(x, axis=1) for x in zip(found[tile][1:], new, strict=True)), k)
                elif len(found) > 64:
                    yield rows_of(next(iter(found)))
                found[tile] = (asking, *new)
        for tile in list(found):
            yield rows_of(tile)

    lists = pairs.select("tile", "size", "ids", "vectors", "query_ids", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector, components in steps of 1/256.

    Vectors that are null or hold a null or a non-finite component take no part.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    component = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(component(x)) < float("inf")))
    vector = F.when(finite, F.transform("embedding", lambda x: F.floor(F.lit(256.0) * component(x)).cast("double")))
    return top_k(rows.select("vec_id", vector.alias("vector")), F.col("vec_id") % 50 == 0, Materializer(spark, "vector-search"))
