"""Networks and report datasets agree with their SQL restatement or a brute-force answer."""

import glob
import json
import os

import pytest
from grantline.plans import reports as R


def union_find_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_patent = {}
    for patent, inventor in pairs:
        parent.setdefault(inventor, inventor)
        by_patent.setdefault(patent, []).append(inventor)
    for members in by_patent.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        smallest = min(members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


def test_patent_report_writes_csv_and_json(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    doc = R.patent_report(spark, sf001, out)
    assert doc.count() == 1
    for name in ("top_inventors", "top_companies", "country_trends", "yearly_trends", "top_categories",
                 "inventor_ranking"):
        parts = glob.glob(os.path.join(out, name, "part-*.csv"))
        assert len(parts) == 1
        with open(parts[0], encoding="utf-8") as f:
            header = f.readline().strip()
        assert header
    assert "type" not in open(glob.glob(os.path.join(out, "top_companies", "part-*.csv"))[0]).readline()
    assert open(glob.glob(os.path.join(out, "inventor_ranking", "part-*.csv"))[0]).readline().strip() == \
        "inventor,country,patents,global_rank,rank_in_country"
    parts = glob.glob(os.path.join(out, "patent_report", "part-*.json"))
    record = json.loads(open(parts[0], encoding="utf-8").readline())
    assert list(record) == ["summary", "top_inventors", "top_companies", "top_countries", "yearly_trends",
                            "top_categories"]
    assert all("country" in e for e in record["top_inventors"])
