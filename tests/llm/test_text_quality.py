"""Text counts, outlier rules and the site-aware classifier."""

from __future__ import annotations

from collections import Counter

from grantline.llm.outliers import reject_outliers
from grantline.llm.site_quality import judge_quality, keep_good
from grantline.llm.textstats import count_text, repeated_words


def brute_repeats(words):
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    count = Counter(windows)
    return len({k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)})


def test_counts():
    for words in ("a a a a".split(), "a b c a b c d".split(), "a b".split(), "a b c d a b x b c d".split(), []):
        assert repeated_words(words) == brute_repeats(words)
    assert count_text(None) == count_text("") == (0,) * 6
    assert count_text("a b\n\na b\n \n#é \x0b") == (5, 6, 1, 3, 1, 0)


def test_junk_goes_and_prose_stays(spark, documents, store, prose):
    good = [prose(80 + k, k) for k in range(80)]
    junk = [" ".join(f"{w}&&&" for w in prose(90, 200 + k).split()) for k in range(8)]
    docs = documents([*good, *junk, None, "", "too short"])
    rows = {r.doc_id: r for r in reject_outliers(docs, store).collect()}
    assert len(rows) == 91
    assert {k for k, r in rows.items() if r.kept} == set(range(80))
    assert {k for k, r in rows.items() if r.base_failed} == {88, 89, 90}


def test_classifier_rejects_what_labels_call_bad(spark, documents, store, prose):
    good = [prose(20 + k, k) for k in range(80)]
    junk = [" ".join(f"{w}&&&" for w in prose(20 + k, 200 + k).split()) for k in range(80)]
    docs = documents([*good, *junk, None, ""])
    labels = spark.createDataFrame([(k, int(k < 80), 0) for k in range(0, 160, 2)], "doc_id long, quality int, toxic int")
    kept = keep_good(docs, labels, store)
    assert kept.columns == docs.columns
    assert set(range(80)) <= {r.doc_id for r in kept.collect()} <= {*range(80), 160, 161}


def test_without_rows_or_labels(spark, documents, store):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert reject_outliers(documents([]), store).count() == 0
    assert judge_quality(documents([]), labels, store).count() == 0
    assert [r.kept for r in judge_quality(documents(["a b", None]), labels, store).collect()] == [True, True]


def test_kept_rows_are_those_judged_good_and_keep_every_column(spark, documents, store, prose):
    good = [(prose(40 + k, k), None if k % 3 else "en", "a" if k % 2 else None) for k in range(40)]
    junk = [(" ".join(f"{w}&&&" for w in prose(40, 90 + k).split()), "en", "b") for k in range(40)]
    docs = documents([*good, *junk, (None, None, None)])
    docs = docs.unionByName(docs.where("doc_id in (1, 50)")).selectExpr("*", "doc_id n_words", "'x' site_host", "array(lang) other_columns")
    labels = spark.createDataFrame([(k, int(k < 40), 0) for k in range(80)], "doc_id long, quality int, toxic int")
    judged = sorted(r.doc_id for r in judge_quality(docs, labels, store).where("kept").collect())
    kept = keep_good(docs, labels, store)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == judged
    assert {1, 39} <= set(judged) and 50 not in judged
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id in judged)
