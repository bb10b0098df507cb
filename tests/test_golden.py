"""Hand-derived results over the tiny golden raw tables."""

import datetime as dt

import pytest

from grantline.plans import analytics, audits, reports
from grantline.plans.catalog import catalog

from golden import write_raw

D = dt.date


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    return write_raw(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_patents(spark, raw):
    got = sorted(rows(catalog(spark, raw).patents))
    assert got == [
        ("P1", "Widget", D(2016, 3, 2), D(2019, 1, 8), 2019),
        ("P2", "Gear", None, D(2019, 6, 4), 2019),
        ("P3", 'Say "hi"', None, D(2021, 3, 2), 2021),
        ("P4", "Lens", D(2020, 1, 15), None, None),
        ("P5", "Old", None, D(1989, 12, 26), 1989),
    ]


def test_inventors_and_companies(spark, raw):
    t = catalog(spark, raw)
    assert sorted(rows(t.inventors)) == [
        ("I1", "Ann Lee", "Austin", "TX", "US"),
        ("I2", "Ken Ito", "Osaka", None, "JP"),
        ("I3", "Roe", "Windhoek", None, None),
        ("I5", "Ann Lee", "Berlin", None, "DE"),
    ]
    assert sorted(rows(t.companies)) == [
        ("C1", "Acme", "2", "Austin", "TX", "US"),
        ("C2", "Kobe KK", "3", "Osaka", None, "JP"),
        ("C3", "Joe Poe", "4", "Austin", "TX", "US"),
    ]


def test_links(spark, raw):
    got = sorted(rows(catalog(spark, raw).patent_links), key=repr)
    want = [("P1", "I1", "C1"), ("P1", "I1", "C2"), ("P1", "I2", "C1"), ("P1", "I2", "C2"),
            ("P2", "I1", "C1"), ("P2", "I1", "C1"), ("P3", "I1", "C3"), ("P3", "I3", "C3"),
            ("P4", "I4", None), ("P4", "I5", None), ("P9", "I2", "C4")]
    assert got == sorted(want, key=repr)


def test_classifications_and_citations(spark, raw):
    t = catalog(spark, raw)
    assert t.classifications.count() == 5
    assert sorted(rows(t.citations), key=repr) == sorted(
        [("P2", "P1", " cited by examiner"), ("P3", "X7", None)], key=repr)


def test_leading_entities(spark, raw):
    assert rows(analytics.top_inventors(spark, raw)) == [
        ("Ann Lee", "US", 3), ("Ken Ito", "JP", 2), ("Roe", None, 1), ("Ann Lee", "DE", 1)]
    assert rows(analytics.top_companies(spark, raw)) == [
        ("Acme", "US", "2", 2), ("Kobe KK", "JP", "3", 1), ("Joe Poe", "US", "4", 1)]
    assert rows(analytics.summary_totals(spark, raw)) == [(5, 4, 3, 11)]


def test_country_share_and_ranking(spark, raw):
    assert rows(analytics.country_share(spark, raw)) == [
        ("US", 3, 1, 60.0), ("JP", 2, 1, 40.0), ("DE", 1, 1, 20.0)]
    assert rows(analytics.inventor_ranking(spark, raw)) == [
        ("Ann Lee", "US", 3, 1, 1, 50.0), ("Ken Ito", "JP", 2, 2, 1, 33.3333), ("Ann Lee", "DE", 1, 3, 1, 16.6667)]
    assert rows(analytics.top_company_per_country(spark, raw)) == [("US", "Acme", 2), ("JP", "Kobe KK", 1)]


def test_years_and_details(spark, raw):
    assert rows(analytics.yearly_trend_yoy(spark, raw)) == [(2019, 2, None), (2021, 1, -1)]
    assert rows(reports.yearly_scaled(spark, raw)) == [(2019, 2, 30), (2021, 1, 15)]
    details = rows(analytics.patent_details(spark, raw))
    assert details[0] == ("P3", 'Say "hi"', 2021, None, "Ann Lee", "US", "Joe Poe", "US")
    assert len(details) == 8


def test_categories(spark, raw):
    assert rows(analytics.top_categories(spark, raw)) == [("257", 2), ("002", 1)]
    assert rows(reports.category_mix(spark, raw)) == [("257", 2, 66.7), ("002", 1, 33.3)]


def test_integrity_audit(spark, raw):
    got = {(r["table_name"], r["column_name"], r["rule"]): r["violations"]
           for r in audits.integrity_audit(spark, raw).collect()}
    assert len(got) == 10
    assert got[("patent_links", "patent_id", "foreign_key")] == 1
    assert got[("patent_links", "inventor_id", "foreign_key")] == 1
    assert got[("patent_links", "company_id", "foreign_key")] == 1
    assert got[("citations", "patent_id", "foreign_key")] == 0
    assert sum(got.values()) == 3


def test_query_tables_binds_parameters(spark, raw):
    from grantline.plans.catalog import query_tables

    df = query_tables(spark, raw, "SELECT year, count(*) AS n FROM patents WHERE year BETWEEN :lo AND :hi "
                                  "GROUP BY year ORDER BY year LIMIT :n", {"lo": 1990, "hi": 2024, "n": 5})
    assert rows(df) == [(2019, 2), (2021, 1)]


def write_tsv_folder(spark, root, drop_line_no):
    """The golden tables as tab-separated files, columns reversed."""
    import csv
    import os

    from golden import TABLES

    os.makedirs(root, exist_ok=True)
    for name, (schema, data) in TABLES.items():
        cols = [c.split()[0] for c in schema.split(",")]
        keep = [i for i, c in enumerate(cols) if not (drop_line_no and c == "line_no")]
        keep.reverse()
        with open(os.path.join(root, f"{name}.tsv"), "w", encoding="utf-8", newline="") as f:
            w = csv.writer(f, delimiter="\t", quotechar='"', lineterminator="\n")
            w.writerow([cols[i] for i in keep])
            for row in data:
                w.writerow(["" if row[i] is None else row[i] for i in keep])
    return root


@pytest.mark.parametrize("drop_line_no", [False, True])
def test_load_from_tsv_files(spark, tmp_path, drop_line_no):
    from grantline.plans import load

    raw = write_tsv_folder(spark, str(tmp_path / "tsv"), drop_line_no)
    counts = {r["table_name"]: r["row_count"]
              for r in load.load_curated_tables(spark, raw, str(tmp_path / "wh")).collect()}
    assert counts == {"patents": 5, "inventors": 4, "companies": 3, "patent_links": 11,
                      "classifications": 5, "citations": 2}
    assert rows(analytics.top_inventors(spark, str(tmp_path / "wh"))) == [
        ("Ann Lee", "US", 3), ("Ken Ito", "JP", 2), ("Roe", None, 1), ("Ann Lee", "DE", 1)]
    titles = dict(rows(catalog(spark, raw).patents.select("patent_id", "title")))
    assert titles["P1"] == "Widget" and titles["P3"] == 'Say "hi"'
