"""Fingerprints and their likeness."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from grantline.llm import fingerprints
from grantline.llm.fingerprints import bucket_counts, fingerprint, likeness, likeness_of, with_fingerprints


def test_triplets_are_counted_across_blocks(monkeypatch):
    data = "Zebras, é and 漢字 ".encode() * 9
    framed = b"\0" + data + b"\0"
    triplets = Counter(int.from_bytes(framed[k : k + 3], "little") * 2654435761 % 2**32 >> 24 for k in range(len(framed) - 2))
    assert dict(enumerate(bucket_counts(data))) == {k: triplets[k] for k in range(256)}
    monkeypatch.setattr(fingerprints, "_BLOCK", 7)
    assert dict(enumerate(bucket_counts(data))) == {k: triplets[k] for k in range(256)}


def test_likeness_falls_with_the_share_that_changes(prose):
    for words in (40, 400, 4000):
        text, other = prose(words, 1), prose(words, 2, letters="uvwxyzabcd")
        cut = [text[: len(text) * (10 - k) // 10] + other[len(other) * (10 - k) // 10 :] for k in (0, 1, 3, 6, 10)]
        found = likeness([fingerprint(text)] * 5, [fingerprint(x) for x in cut])
        assert found[0] == 1 and all(a > b for a, b in zip(found, found[1:], strict=False)) and found[4] < 0.4


def test_short_and_odd_texts():
    prints = [fingerprint(x) for x in (None, "", "a", "b", "\ud800", "a" * 5_000_000)]
    assert prints[0] == prints[1] and len(set(prints)) == 5 and {len(p) for p in prints} == {130}
    found = likeness([prints[0], prints[0], prints[2]], [prints[1], prints[2], prints[3]])
    assert found[0] == 1 and all(0 <= x < 1 for x in found[1:])


def test_rows(spark, documents):
    docs = documents(["one text", "one text", None, "another"]).selectExpr("*", "'x' fingerprint_of", "text copy")
    rows = with_fingerprints(docs, {"text": "print", "copy": "copy_print"})
    assert rows.columns == ["doc_id", "print", "lang", "source", "n_chars", "fingerprint_of", "copy_print"]
    rows = rows.select("*", likeness_of("print", "copy_print").alias("same"), likeness_of("print", F.lit(None).cast("string")).alias("unknown"))
    got = {r.doc_id: r for r in rows.collect()}
    assert got[0].print == got[1].print == fingerprint("one text") and got[2].print == fingerprint("")
    assert {(r.same, r.unknown) for r in got.values()} == {(1.0, None)}
    assert with_fingerprints(docs.limit(0), {"text": "print"}).count() == 0
