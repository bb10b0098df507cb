"""Citation analyses agree with their SQL restatement; the citation rank with a dense solve."""

import numpy as np
import pytest

from grantline.operators.graph import bounded_reach, page_rank, reach_counts
from grantline.sources.sinks import Materializer


def dense_page_rank(nodes, edges, d=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    m = np.zeros((n, n))
    for s, t in edges:
        m[idx[t], idx[s]] += 1.0 / out[idx[s]]
    dangling = (out == 0).astype(float)
    # r = (1-d)/N + d (M r + (dangling . r)/N)  <=>  (I - d M - d/N 1 dangling^T) r = (1-d)/N
    a = np.eye(n) - d * m - d / n * np.outer(np.ones(n), dangling)
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(nodes, r))


def test_page_rank_small_graph(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "c"), ("e", "d"), ("a", "f")]
    nodes = sorted({x for e in edges for x in e} | {"g"})
    e_df = spark.createDataFrame(edges, "src string, dst string")
    n_df = spark.createDataFrame([(x,) for x in nodes], "id string")
    got = {r["id"]: r["score"] for r in page_rank(e_df, n_df).collect()}
    want = dense_page_rank(nodes, edges)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_page_rank_as_exact_as_the_numbers_allow(spark):
    edges = [(k, (7 * k + j) % 40) for k in range(40) for j in (1, 2, 5) if k % 5]
    edges = sorted({e for e in edges if e[0] != e[1]})
    got = page_rank(spark.createDataFrame(edges, "src long, dst long"), spark.range(40), damping=0.5, tol=1e-18).collect()
    want = dense_page_rank(range(40), edges, 0.5)
    assert {r["id"]: r["score"] for r in got} == pytest.approx(want, abs=1e-14)


def test_bounded_reach_brute_force(spark):
    # a small graph with a cycle, a self-loop and a long chain
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "f"), ("f", "f")]
    e_df = spark.createDataFrame(edges, "src string, dst string")
    for k in (1, 2, 3, 4):
        got = {(r["src"], r["dst"]) for r in bounded_reach(e_df, k, Materializer(spark, "reach")).collect()}
        want = set(edges)
        frontier = set(edges)
        for _ in range(k - 1):
            frontier = {(s, t2) for s, t in frontier for s2, t2 in edges if t == s2}
            want |= frontier
        assert got == want


@pytest.mark.parametrize("most", [3, 100_000])
def test_reach_counts_equal_the_pairs(spark, most):
    # Key 0 is led to by most others and leads on; 1 and 2 are on a circle; many keys have a single edge into them.
    edges = [(k, 0) for k in range(3, 40)] + [(0, 1), (1, 2), (2, 1), (2, 2)] + [(k, k // 3) for k in range(12, 40)] + [(k, 100 + k) for k in range(30)]
    e_df = spark.createDataFrame(sorted(set(edges)), "src long, dst long")
    for k in (1, 2, 3):
        store = Materializer(spark, "reach")
        pairs = bounded_reach(e_df, k, store).where("src != dst").groupBy("dst").count().collect()
        assert {r.k: r.reach for r in reach_counts(e_df, k, store, most).collect() if r.reach} == {r.dst: r["count"] for r in pairs}
        store.close()


def test_only_the_result_of_a_run_stays(spark):
    store = Materializer(spark, "finish")
    first = store.write(spark.range(3))
    result = store.finish(first.selectExpr("id + 1 AS id"))
    assert sorted(r.id for r in result.collect()) == [1, 2, 3]
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store.root)
    steps = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    assert [s.getPath().getName() for s in steps] == ["step-00002"]
    store.close()
