"""Raw readers and sinks: TSV edge cases, cleaning rules, CSV and JSON round trips."""

import os

import pytest

from grantline.functions.text import MISSING_TOKENS, UNICODE_WHITESPACE
from grantline.plans import load
from grantline.schemas import CURATED_SCHEMAS
from grantline.sources.raw import clean_strings, read_tsv
from grantline.sources.sinks import read_csv_export

from golden import write_raw


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_whitespace_is_every_python_space():
    assert len(UNICODE_WHITESPACE) == 29
    assert all(ch.isspace() for ch in UNICODE_WHITESPACE)
    assert " " in UNICODE_WHITESPACE and "　" in UNICODE_WHITESPACE


def test_tsv_ragged_quoted_and_shuffled(spark, tmp_path):
    text = (
        "num_claims\tpatent_title\tpatent_id\tline_no\textra\n"
        '3\t"tab\there"\tP1\t1\tx\n'
        '2\t"line\nbreak"\tP2\t2\n'
        '1\t"say ""hi"""\tP3\t3\tx\ttoo\tmany\n'
        "4\tshort\n"
        "5\t NA \tNA\t5\tx\n"
        "6\t  　\t\t6\tx\n"
    )
    path = write_text(str(tmp_path / "raw" / "patent.tsv"), text)
    df = read_tsv(spark, path, ["line_no", "patent_id", "patent_title", "num_claims"])
    got = sorted([tuple(r) for r in df.collect()], key=lambda r: (r[0] is None, r[0] or 0, r[3]))
    assert got[0] == (1, "P1", "tab\there", "3")
    assert got[1] == (2, "P2", "line\nbreak", "2")
    assert got[2] == (3, "P3", 'say "hi"', "1")
    assert got[3] == (5, None, "NA", "5")  # token before trim: ' NA ' becomes 'NA', 'NA' becomes NULL
    assert (None, None, "short", "4") in got
    assert (6, None, "", "6") in got  # an empty id is a token; a blank title trims to ''
    assert len(got) == 6


def test_tsv_missing_column_raises(spark, tmp_path):
    path = write_text(str(tmp_path / "raw" / "p.tsv"), "a\tb\n1\t2\n")
    with pytest.raises(ValueError):
        read_tsv(spark, path, ["a", "missing"])


def test_clean_strings_tokens_and_trim(spark):
    rows = [(t,) for t in MISSING_TOKENS] + [(" NA ",), ("  ",), ("\t x y\u001f",), ("na",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in clean_strings(df).collect()]
    assert got[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert got[len(MISSING_TOKENS):] == ["NA", "", "x y", "na"]
    kept = [r[0] for r in clean_strings(df, tokens=[t for t in MISSING_TOKENS if t != "NA"]).collect()]
    assert "NA" in kept


def test_clean_csv_round_trip(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path / "raw"))
    out = str(tmp_path / "exports")
    counts = {r["file_name"]: r["row_count"] for r in load.export_clean_csv(spark, raw, out).collect()}
    assert counts == {"clean_patents": 5, "clean_inventors": 4, "clean_companies": 3}
    from grantline.plans.catalog import catalog

    t = catalog(spark, raw)
    for name in ("patents", "inventors", "companies"):
        back = read_csv_export(spark, os.path.join(out, f"clean_{name}"), CURATED_SCHEMAS[name])
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, t.table(name).collect()), key=repr)


def test_csv_keeps_blank_apart_from_null(spark, tmp_path):
    from grantline.sources.sinks import export_csv

    df = spark.createDataFrame([("a", ""), ("b", None), ("c", 'q"uote,\nnl')], "k string, v string")
    path = export_csv(df, str(tmp_path), "t")
    back = read_csv_export(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == [("a", ""), ("b", None), ("c", 'q"uote,\nnl')]


def test_load_writes_six_tables_and_reruns(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path / "raw"))
    out = str(tmp_path / "warehouse")
    first = {r["table_name"]: r["row_count"] for r in load.load_curated_tables(spark, raw, out).collect()}
    assert first == {"patents": 5, "inventors": 4, "companies": 3, "patent_links": 11,
                     "classifications": 5, "citations": 2}
    again = {r["table_name"]: r["row_count"] for r in load.load_curated_tables(spark, raw, out).collect()}
    assert again == first
    for name in first:
        assert spark.read.parquet(os.path.join(out, name)).count() == first[name]
    from grantline.plans import analytics

    # The written folder is itself a source.
    assert [tuple(r) for r in analytics.summary_totals(spark, out).collect()] == [(5, 4, 3, 11)]


def test_split_input_keeps_file_order(spark, tmp_path):
    """The first record wins whatever the split into files and partitions."""
    from golden import TABLES
    from grantline.plans.catalog import catalog

    raw = str(tmp_path / "raw")
    write_raw(spark, raw)
    schema, rows = TABLES["raw_patent"]
    split = str(tmp_path / "split")
    write_raw(spark, split)
    target = os.path.join(split, "raw_patent.parquet")
    df = spark.createDataFrame(list(reversed(rows)), schema).repartition(4)
    df.write.mode("overwrite").parquet(target)
    a = sorted(map(tuple, catalog(spark, raw).patents.collect()), key=repr)
    b = sorted(map(tuple, catalog(spark, split).patents.collect()), key=repr)
    assert a == b


def test_several_tasks_read_one_file_of_citations(spark, tmp_path):
    from grantline.plans.catalog import RawTables

    lines = ["patent_id\tcitation_patent_id\tcitation_category", *(f"P{k}\t{k}\tcited by examiner" for k in range(50_000))]
    (tmp_path / "raw_citation.tsv").write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 200_000)
        rows = RawTables(spark, str(tmp_path)).citations
        assert rows.rdd.getNumPartitions() > 4
        assert rows.selectExpr("count(*)", "count(distinct patent_id)", "max(int(citation_patent_id))").first()[:] == (50_000, 50_000, 49_999)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
