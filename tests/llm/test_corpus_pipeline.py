"""The corpus pipeline from documents to token ids. Texts and identifiers are made up for the test."""

from __future__ import annotations

import os

import corpus_pipeline
from tokenizers import Tokenizer


def write(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_all_stages_take_effect(spark, documents, prose, tmp_path):
    good = [(f"{prose(60 + k, k)} call +1 555 010 {k:04d} now", "en", "a" if k % 3 else "b") for k in range(90)]
    junk = [(" ".join(f"{w}&&&" for w in prose(60, 500 + k).split()), "en", "c") for k in range(90)]
    copies = [(f"{good[k][0]} and so on", "en", "a") for k in range(10)] + [good[20]] * 5
    docs = documents([*good, *junk, *copies, (None, None, None), ("", "en", "a")]).selectExpr("*", "1 mix_rate", "'x' personal_data")
    folder = write(spark, tmp_path, docs, [(k, int(k < 90), 0) for k in range(180)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns, name
    texts = [r.text for r in docs.collect()]
    kept = {t for t in texts if t}
    assert not any("&&&" in t or "555" in t for t in kept) and all("[PHONE]" in t for t in kept)
    # The copies are gone: each text starts differently, however often the mix takes it.
    assert len({t[:40] for t in kept}) == len(kept) > 60
    vocabulary = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) == len(texts)
    assert {tuple(r.ids) for r in rows if r.ids} == {tuple(vocabulary.encode(t, add_special_tokens=False).ids) for t in kept}


def test_no_documents(spark, documents, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, documents([]), [])).count() == 0
