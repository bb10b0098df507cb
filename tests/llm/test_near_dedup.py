"""Near-duplicate classes against all pairs of shingle sets."""

from __future__ import annotations

import random

import numpy as np

from grantline.llm.near_dedup import drop_near_duplicates, near_duplicates, shared_values, signatures


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute(rows: dict) -> dict:
    of, label = {i: shingles(t) for i, t in rows.items()}, {i: i for i in rows}
    for _ in rows:
        before = dict(label)
        for i, a in of.items():
            for j, b in of.items():
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    label[i] = min(label[i], label[j])
        if label == before:
            return label
    return label


def edited(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_classes_equal_all_pairs(documents, store, prose):
    base, chain = prose(200, 1), [prose(150, 2)]
    for k in range(6):  # neighbours are near-duplicates, the ends are not
        chain.append(edited(chain[-1], k, 2))
    texts = [base, *(edited(base, k, 1 + k % 5) for k in range(60)), *chain, *(prose(30 + k, 50 + k) for k in range(30)),
             base, base, "one two", "one two", "", None, None, prose(20_000, 9)]
    rows = dict(enumerate(texts))
    docs = documents(texts)
    found = {r.doc_id: r.class_id for r in near_duplicates(docs, store).collect()}
    assert found == brute(rows)
    kept = drop_near_duplicates(docs.unionByName(docs.limit(5)), store)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))


def test_copies_that_repeat_a_line_more_often(documents, store, prose):
    texts = []
    for k in range(12):
        text = prose(200, 100 + k)
        texts += [text, " ".join([text, *[" ".join(text.split()[-10:])] * 40])]
    found = {r.doc_id: r.class_id for r in near_duplicates(documents(texts), store).collect()}
    assert found == {k: k - k % 2 for k in range(24)} == brute(dict(enumerate(texts)))


def test_no_rows(documents, store):
    assert near_duplicates(documents([]), store).count() == 0


def test_registers_estimate_probability_jaccard():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**63, 1200).astype(np.uint64)
    agree = [(signatures([values[k * 10 : 1000 + k], values[k * 10 + 200 : 1200]])[0] == signatures([values[k * 10 + 200 : 1200]])[0]).mean() for k in range(8)]
    real = [len(np.intersect1d(values[k * 10 : 1000 + k], values[k * 10 + 200 : 1200])) / (1200 - k * 10) for k in range(8)]
    assert abs(np.mean(agree) - np.mean(real)) < 0.05


def test_shared_values():
    sets = [np.array(x, np.uint32) for x in ([1, 2, 3], [2, 3, 9], [7])]
    assert shared_values(sets, columns=2).tolist() == [[3, 2, 0], [2, 3, 0], [0, 0, 1]]
