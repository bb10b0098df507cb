"""Title search and release comparison on small hand-written rows."""

import math
import re

import pytest

from grantline.plans import search as S
from grantline.plans.catalog import catalog
from grantline.plans.changes import table_changes
from grantline.plans.search import patent_search

from golden import write_raw


def test_search_scores_titles(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path / "raw"))
    # Five titles of 1.2 words on average; one holds each word.
    rarity = math.log(1 + 4.5 / 1.5)
    one_word = round(rarity * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 1 / 1.2)), 6)
    two_words = round(rarity * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / 1.2)), 6)
    got = [tuple(r) for r in patent_search(spark, raw, "GEAR, hi! gear").collect()]
    assert got == [("P2", "Gear", 2019, one_word), ("P3", 'Say "hi"', 2021, two_words)]
    assert patent_search(spark, raw, "absent").count() == patent_search(spark, raw, "?").count() == 0


def test_changes_between_tables(spark):
    schema = "k string, name string, city string"
    old = spark.createDataFrame([("a", "x", None), ("b", "x", None), ("c", "x", "y"), ("d", None, None)], schema)
    new = spark.createDataFrame([("a", "x", None), ("b", "X", "y"), ("c", "x", None), ("e", None, None)], schema)
    assert sorted(map(tuple, table_changes(old, new, "k").collect())) == [
        ("b", "changed", ["city", "name"]), ("c", "changed", ["city"]), ("d", "removed", []), ("e", "added", [])]
    assert table_changes(old, old, "k").isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_emerging_terms_equal_plain_counts(spark, request, folder):
    source = request.getfixturevalue(folder)
    counts, totals = {}, [0, 0]
    for r in catalog(spark, source).patents.where("year between 1990 and 2024").collect():
        words = re.findall(r"[^\W_]+", (r.title or "").casefold())
        totals[r.year < 2020] += 1
        for term in {f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}:
            counts.setdefault(term, [0, 0])[r.year < 2020] += 1
    want = []
    for term, pair in counts.items():
        rate = sum(pair) / sum(totals)
        if pair[0] / totals[0] > pair[1] / totals[1]:
            want.append((-round(2 * sum(k * math.log(k / (rate * total)) for k, total in zip(pair, totals, strict=True) if k), 6), term, *pair))
    got = [(-r.score, r.term, r.recent_patents, r.earlier_patents) for r in S.emerging_terms(spark, source).collect()]
    assert [x[1:] for x in got] == [x[1:] for x in sorted(want)[:50]]
    assert [x[0] for x in got] == pytest.approx([x[0] for x in sorted(want)[:50]], abs=1e-5)
    assert S.emerging_terms(spark, source, recent=(1500, 1501)).count() == 0
