"""Vector search against all products; language and word models on held-out texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from grantline.llm.language_id import identify, learn_languages
from grantline.llm.lm_scoring import Lexicon, first_texts, score_texts, tokens, train_network
from grantline.llm.recurrent_lm import END, WORDS, RecurrentLM
from grantline.llm.vector_search import products, top_k


def test_top_k_equals_all_products(spark, store):
    rng = np.random.default_rng(3)
    rows = [(k, rng.integers(-3, 4, 4).astype(float).tolist()) for k in range(300)]
    table = spark.createDataFrame([*rows, (300, None), (None, [1.0] * 4)], "vec_id long, vector array<double>").repartition(4)
    expected = []
    for i, v in rows[::50]:
        best = sorted((-int(np.dot(v, w)), j) for j, w in rows if j != i)[:5]
        expected += [(i, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert sorted(map(tuple, top_k(table, F.col("vec_id") % 50 == 0, store, tile_rows=32).collect())) == expected
    assert top_k(table.limit(0), F.lit(True), store).count() == 0
    assert products(np.array([[1e17, 1.0]]), np.array([[10.0, 1.0]])).tolist() == [[10**18 + 1]]


def test_languages_of_unseen_texts(documents, store, prose):
    kinds = {"x": "abcdefg", "y": "efghijk", "z": "ñéóabcd"}
    train = documents([(prose(60, k, kinds[x]), x, None) for k in range(30) for x in kinds] + [(None, "x", None), ("abc", None, None)])
    model = learn_languages(train, store)
    tests = documents([*(prose(20, 900 + k, a) for k, a in enumerate(kinds.values())), None, "", "12 - 3"])
    found = identify(tests, model, "doc_id").orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["x", "y", "z", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    assert identify(tests, learn_languages(documents([]), store), "doc_id").first().lang_pred == "und"


def test_scores_and_counts(documents, store, prose):
    texts = ["the cat sat on the mat and " * 6 + prose(5, k) for k in range(60)] + [None, "", "Unseen É"]
    docs = documents(texts).withColumn("held_out", F.col("doc_id") % 10 == 0)
    got = score_texts(docs, store, frequent=20).orderBy("doc_id").collect()
    count = Counter(w for k, t in enumerate(texts) if k % 10 for w in tokens(t))
    total = sum(count.values())
    for r, t in zip(got, texts, strict=True):
        words = tokens(t)
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in count for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert score_texts(docs.limit(0), store).count() == 0


def test_network_learns_what_follows_what():
    texts = [np.array([5 + (k + j) % 4 for j in range(20 + k % 30)] + [END]) for k in range(400)]
    model = RecurrentLM()
    assert math.isclose(np.exp(model.score([np.array([w]) for w in range(WORDS)])).sum(), 1, rel_tol=1e-4)
    for _ in range(10):
        model.train(texts[:300])
    held_out = texts[300:]
    assert model.score(held_out).sum() / sum(map(len, held_out)) > -0.7  # words alone leave over 1.4
    one, window = model.score(held_out[:1], window=64), model.score(held_out[:1], window=7)
    assert math.isclose(one[0], window[0], rel_tol=1e-4)


def test_network_trains_on_all_words(documents, prose):
    texts = [prose(n, n, "abc") for n in (277, 900, 2500)]
    count = Counter(w for t in texts for w in tokens(t))
    lexicon = Lexicon(count, sum(count.values()), len(count))
    whole = RecurrentLM()
    whole.train([lexicon.look_up(tokens(t))[1] for t in texts])
    trained = train_network(documents(texts).coalesce(1), lexicon, warm_rows=0)
    assert np.allclose(trained.flat(), whole.flat(), atol=1e-5)


def test_all_tasks_choose_the_first_texts(documents):
    docs = documents([f"text {k}" for k in range(400)]).repartition(4)
    chosen = first_texts(docs, 100)
    ids = [r.doc_id for r in chosen.collect()]
    assert 50 < len(ids) < 150 and ids == sorted(ids) and chosen.rdd.getNumPartitions() == 1
    assert "Coalesce" not in chosen._jdf.queryExecution().executedPlan().toString()
