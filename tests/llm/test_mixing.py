"""Source mixing against targets worked out one stop at a time."""

from __future__ import annotations

import pytest

from grantline.llm.mixing import mix, plan_mix


def shares(sizes: dict, most: float = 3.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_targets_and_taken_words(documents, store, prose):
    rows = [(prose(5 + k % 40, k), "en", s) for s, n in (("b", 40), ("a", 3), (None, 200), ("é", 90), ("Z", 1)) for k in range(n)]
    docs = documents([*rows, (None, None, "a"), ("", "en", None)])
    plan = plan_mix(docs, store).collect()
    assert len(plan) == len(rows) + 2
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, target = {}, {}, {}
    for r in plan:
        s = source[r.doc_id]
        sizes[s], taken[s], target[s] = sizes.get(s, 0) + r["size"], taken.get(s, 0) + r.taken, r.target
        assert r.taken <= 3 * r["size"]
    assert target == pytest.approx(shares(sizes))
    assert all(abs(taken[s] - target[s]) <= max(45, 0.05 * target[s]) for s in sizes)
    mixed = mix(docs, store)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan)


def test_no_rows_and_no_words(documents, store):
    assert plan_mix(documents([]), store).count() == 0
    assert [r.taken for r in plan_mix(documents([None, ""]), store).collect()] == [0, 0]
    assert mix(documents([]), store).count() == 0


def test_columns_of_any_name_stay(documents, store):
    docs = documents(["a b c", "d e", None]).selectExpr("*", "1 mix_rate", "2 rate", "3 seed", "4 document", "'x' rate_source")
    mixed = mix(docs, store)
    assert mixed.schema == docs.schema
    assert {r.text: r[5:] for r in mixed.collect()} == {"a b c": (1, 2, 3, 4, "x"), "d e": (1, 2, 3, 4, "x"), None: (1, 2, 3, 4, "x")}
