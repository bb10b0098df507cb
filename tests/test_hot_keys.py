"""Jobs stay exact when one key holds a third of all rows (ids are made up)."""

import os
from collections import defaultdict

import pytest

from grantline.plans import analytics, profiles


@pytest.fixture(scope="module")
def hot(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hot"))
    inventors, assignees, citing = [], [], []
    line = 0
    for p in range(300):
        team = ["I0"] + [f"I{p % 40 + 1}", f"I{(p * 7) % 40 + 1}"]
        if p < 5:
            team += [f"I{k}" for k in range(41, 140)]  # a few very large teams
        for inv in team:
            line += 1
            inventors.append((line, f"P{p}", "0", inv, "First", f"Last{inv}", "L1"))
        assignees.append((p + 1, f"P{p}", "0", "C0" if p % 3 else f"C{p % 17}", None, None, "Org", "2", "L1"))
        for c in range(6):
            citing.append((f"P{p}", str(c), "P0" if c < 2 else f"P{(p + c * 13) % 300}", "cited by examiner"))
    spark.createDataFrame(inventors, "line_no long, patent_id string, inventor_sequence string, inventor_id string, "
                          "disambig_inventor_name_first string, disambig_inventor_name_last string, "
                          "location_id string").write.parquet(os.path.join(root, "raw_inventor.parquet"))
    spark.createDataFrame(assignees, "line_no long, patent_id string, assignee_sequence string, assignee_id string, "
                          "disambig_assignee_individual_name_first string, disambig_assignee_individual_name_last string, "
                          "disambig_assignee_organization string, assignee_type string, location_id string"
                          ).write.parquet(os.path.join(root, "raw_assignee.parquet"))
    spark.createDataFrame(citing, "patent_id string, citation_sequence string, citation_patent_id string, "
                          "citation_category string").write.parquet(os.path.join(root, "raw_citation.parquet"))
    spark.createDataFrame([(p + 1, f"P{p}", "utility", f"{1990 + p % 30}-01-02", "Title", "1") for p in range(300)],
                          "line_no long, patent_id string, patent_type string, patent_date string, "
                          "patent_title string, num_claims string").write.parquet(os.path.join(root, "raw_patent.parquet"))
    spark.createDataFrame([("A1", "P0", "1", "1989-01-01")], "application_id string, patent_id string, "
                          "series_code string, filing_date string").write.parquet(os.path.join(root, "raw_application.parquet"))
    spark.createDataFrame([(1, "L1", "Town", None, "US")], "line_no long, location_id string, disambig_city string, "
                          "disambig_state string, disambig_country string"
                          ).write.parquet(os.path.join(root, "raw_location.parquet"))
    return root, inventors, citing


def test_top_inventors_with_a_dominant_inventor(spark, hot):
    root, inventors, _ = hot
    per = defaultdict(set)
    for _, p, _, inv, *_ in inventors:
        per[inv].add(p)
    want = sorted(((len(v), k) for k, v in per.items()), key=lambda x: (-x[0], x[1]))[:5]
    got = analytics.top_inventors(spark, root, 5).collect()
    assert [r["total_patents"] for r in got] == [c for c, _ in want]
    assert got[0]["inventor"] == "First LastI0" and got[0]["total_patents"] == 300


def test_profile_of_a_dominant_company(spark, hot):
    root, *_ = hot
    rows = {r["company_id"]: r for r in profiles.company_profile(spark, root).collect()}
    owners = {f"P{p}": "C0" if p % 3 else f"C{p % 17}" for p in range(300)}
    assert rows["C0"]["total_patents"] == sum(1 for c in owners.values() if c == "C0")
    assert rows["C0"]["first_year"] == 1990 and rows["C0"]["last_year"] == 2019
