"""Runs of repeated words, against a search of every lag."""

from __future__ import annotations

import random

import numpy as np

from grantline.llm.periodic_runs import find_runs, frequent_parts, periodic_runs, runs_of_text


def every_run(words):
    """Every maximal stretch of every lag, kept if no shorter lag fits it."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q) and not any(words[start : end + q - p] == words[start + p : end + q] for p in range(1, q)):
                found.append((start, end + q - start, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_lag():
    rng = random.Random(3)
    for _ in range(1500):
        kinds = rng.choice([1, 2, 3, 5])
        words = [rng.randrange(kinds) for _ in range(rng.randint(0, 50))]
        block = [rng.randrange(kinds + 3) for _ in range(rng.randint(1, 9))]
        at = rng.randint(0, len(words))
        words = words[:at] + (block * 8)[: rng.randint(0, 60)] + words[at:]
        assert find_runs(np.array(words, dtype=np.int64)) == every_run(words)


def test_rare_words_split_a_text_until_nothing_changes():
    # The only 5 splits off one of the four 1s, so the 1s become too rare, and only the 2s are left.
    assert frequent_parts(np.array([1, 5, 2, 2, 2, 1, 2, 2, 2, 2, 2, 2, 1, 1])) == [(6, 12)]
    assert frequent_parts(np.arange(100)) == []


def test_texts():
    assert runs_of_text(None) == runs_of_text("") == runs_of_text(" \n ") == ([], "")
    assert runs_of_text("x  y\na b a b a b a b a z") == ([(2, 9, 2)], "x y a b z")
    assert runs_of_text("a a a a a") == ([], "a a a a a")
    assert runs_of_text("no no no no no no") == ([(0, 6, 1)], "no")
    words = " ".join(f"w{k}" for k in range(9000))
    assert runs_of_text(f"start {words} {words} {words} {words} end") == ([(1, 36000, 9000)], f"start {words} end")


def test_rows(spark, documents):
    docs = documents(["a a a a a a b", None, "", "c d"]).selectExpr("*", "'x' runs", "1 collapsed")
    rows = periodic_runs(docs.unionByName(docs.where("doc_id = 0"))).collect()
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in rows) == [
        (0, [(0, 6, 1)], "a b"), (0, [(0, 6, 1)], "a b"), (1, [], ""), (2, [], ""), (3, [], "c d")]
    assert periodic_runs(docs.limit(0)).count() == 0
