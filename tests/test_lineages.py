"""Chains of citations, against every chain of small graphs and plain Python on whole tables."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from grantline.operators.graph import along_edges
from grantline.plans.catalog import Tables
from grantline.sources.sinks import Materializer


def grouped(pairs):
    """Steps between groups of patents that reach each other, by plain search."""
    out = {}
    for a, b in pairs:
        out.setdefault(a, set()).add(b)

    def reached(start, inside):
        found, todo = {start}, [start]
        while todo:
            new = (out.get(todo.pop(), set()) & inside) - found
            found |= new
            todo += new
        return found

    # Whatever nothing leads to, or leads on from, is on no circle.
    inside = set(out) & {b for _, b in pairs}
    while True:
        led_to = {b for a in inside for b in out[a]}
        kept = {a for a in inside & led_to if out[a] & inside}
        if kept == inside:
            break
        inside = kept
    reach = {a: reached(a, inside) for a in inside}
    name = {a: min(b for b in reach[a] if a in reach[b]) for a in inside}
    return {(name.get(a, a), name.get(b, b)) for a, b in pairs} - {(n, n) for n in name.values()}


def check(rows, pairs):
    steps = grouped({(a, b) for a, b in pairs if a != b})
    after, before = {}, {}
    for a, b in steps:
        after.setdefault(a, []).append(b)
        before.setdefault(b, []).append(a)

    @cache
    def count(k, forward):
        following = (after if forward else before).get(k, [])
        return sum(count(n, forward) for n in following) if following else 1

    @cache
    def best(k):
        return max((count(k, False) * count(n, True) + best(n) for n in after.get(k, [])), default=0)

    got = {(r.citing_group, r.cited_group): r.paths for r in rows}
    assert len(got) == len(rows) and got.keys() == steps
    assert all(paths == pytest.approx(count(a, False) * count(b, True), rel=1e-9) for (a, b), paths in got.items())
    chain = {r.citing_group: r.cited_group for r in rows if r.on_main_path}
    assert len(chain) == sum(r.on_main_path for r in rows)
    if steps:
        place = (chain.keys() - set(chain.values())).pop()
        assert place not in before
        total, length = 0, 0
        while place in chain:
            total, length, place = total + got[place, chain[place]], length + 1, chain[place]
        assert length == len(chain) and place not in after
        assert total == pytest.approx(max(best(k) for k in after), rel=1e-9)


class Citations(Tables):
    def __init__(self, spark, pairs):
        self.citations = spark.createDataFrame(pairs, "patent_id string, citation_patent_id string").withColumn("category", F.lit(None))


def test_rounds_carry_only_keys_that_wait(spark):
    class Counting(Materializer):
        rows = 0

        def write_observed(self, df, *metrics):
            out, seen = super().write_observed(df, *metrics)
            self.rows += out.count()
            return out, seen

    store = Counting(spark, "waiting")
    # 200 keys that are done at once, next to a chain of 12.
    edges = spark.range(11).selectExpr("id src", "id + 1 dst")
    starts = spark.range(212).selectExpr("id k", "cast(id = 0 or id > 11 as double) value")
    final, _, waiting = along_edges(edges, starts, {"value": (F.col("value") * 2, F.sum)}, store)
    assert waiting == 0 and {r.k: r.value for r in final.collect()} == {k: 2.0**k if k < 12 else 1.0 for k in range(212)}
    assert store.rows == 212 + sum(range(12))
    store.close()
