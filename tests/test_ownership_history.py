"""Ownership of patents through sales and mergers, against hand-derived rows and a plain restatement."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from grantline.functions.dates import parse_date
from grantline.plans.catalog import Tables, catalog
from grantline.plans.ownership import ownership_history


class Transfers(Tables):
    """Patent p, granted in 2000 to A and B; q, granted to nobody; r, without a date."""

    def __init__(self, spark, deeds):
        self.patents = spark.createDataFrame([("p", dt.date(2000, 1, 1)), ("q", dt.date(2000, 1, 1)), ("r", None)], "patent_id string, grant_date date")
        self.tables = {
            "raw_assignee": spark.createDataFrame([("p", "A"), ("p", "B"), ("p", "B"), ("p", None), ("r", "A")], "patent_id string, assignee_id string"),
            "raw_transfer": spark.createDataFrame(
                [(n, *d) for n, d in enumerate(deeds)],
                "line_no long, patent_id string, from_assignee_id string, to_assignee_id string, conveyance string, execution_date string"),
        }

    def raw(self, name):
        return self.tables[name]


def history(spark, deeds, folder):
    rows = ownership_history(spark, Transfers(spark, deeds), str(folder)).collect()
    periods = sorted((r.patent_id, r.company_id, str(r.from_date), str(r.to_date)) for r in rows)
    return periods, {r.line_no: r.reason for r in spark.read.parquet(str(folder)).collect()}


def test_sales_in_order_of_date_then_line(spark, tmp_path):
    periods, rejected = history(spark, [
        ("p", "C", "D", "MERGER", "2003-1-1"), ("p", "A", "C", "assignment", "2001-01-01"), ("p", "D", "E", "Assignment", "2003-01-01"),
        ("p", "B", "E", "license", "2002-01-01"), ("p", "E", "B", "merger", "2004-01-01")], tmp_path / "q")
    assert rejected == {}
    assert periods == [("p", "A", "2000-01-01", "2001-01-01"), ("p", "B", "2000-01-01", "None"), ("p", "C", "2001-01-01", "2003-01-01"),
                       ("p", "E", "2003-01-01", "2004-01-01")]


def test_a_patent_that_comes_back(spark, tmp_path):
    periods, rejected = history(spark, [
        ("p", "A", "C", "merger", "2001-01-01"), ("p", "C", "A", "merger", "2001-01-01"), ("p", "B", "C", "merger", "2002-01-01"),
        ("p", "C", "B", "merger", "2003-01-01"), ("p", "A", "D", "merger", "2000-01-01")], tmp_path / "q")
    assert rejected == {0: "seller is no owner", 1: "seller is no owner"}
    assert periods == [("p", "B", "2000-01-01", "2002-01-01"), ("p", "B", "2003-01-01", "None"), ("p", "C", "2002-01-01", "2003-01-01"),
                       ("p", "D", "2000-01-01", "None")]
    periods, rejected = history(spark, [("p", "A", "C", "merger", "2001-01-01"), ("p", "C", "A", "merger", "2001-01-01")], tmp_path / "r")
    assert rejected == {} and periods == [("p", "A", "2000-01-01", "None"), ("p", "B", "2000-01-01", "None")]


def test_deeds_without_effect(spark, tmp_path):
    periods, rejected = history(spark, [
        (None, "A", "C", "merger", "2001-01-01"), ("p", None, "C", "merger", "2001-01-01"), ("p", "A", "A", "merger", "2001-01-01"),
        ("p", "A", "C", "merger", "2001-02-30"), ("p", "A", "C", "merger", "1999-12-31"), ("p", "X", "C", "merger", "2001-01-01"),
        ("q", "A", "C", "merger", "2001-01-01"), ("r", "A", "C", "merger", "2001-01-01"), ("p", "A", "C", None, "2001-01-01")], tmp_path / "q")
    assert periods == [("p", "A", "2000-01-01", "None"), ("p", "B", "2000-01-01", "None")]
    assert rejected == {0: "missing id", 1: "missing id", 2: "same company", 3: "invalid date", 4: "before the grant",
                        5: "seller is no owner", 6: "seller is no owner"}


def test_whole_tables_day_by_day(spark, odd):
    """Owners are sets that change per deed; the days on which each set holds give the periods."""
    t = catalog(spark, odd)
    granted = {r.patent_id: r.grant_date for r in t.patents.where("grant_date is not null").collect()}
    owners, deeds = defaultdict(set), defaultdict(list)
    for r in t.raw("raw_assignee").select("patent_id", "assignee_id").where("assignee_id is not null").collect():
        if r.patent_id in granted:
            owners[r.patent_id].add(r.assignee_id)
    for r in t.raw("raw_transfer").withColumn("day", parse_date(F.col("execution_date"))).collect():
        if r.day and r.conveyance and r.conveyance.lower() in ("assignment", "merger") and r.patent_id in granted:
            deeds[r.patent_id].append((r.day, r.line_no, r.from_assignee_id, r.to_assignee_id))
    want = Counter()
    for patent, now in owners.items():
        on = {granted[patent]: set(now)}
        for day, _, seller, buyer in sorted(deeds[patent], key=lambda d: d[:2]):
            if seller and buyer and seller != buyer and day >= granted[patent] and seller in now:
                now = now - {seller} | {buyer}
                on[day] = now
        days = sorted(on)
        for company in set().union(*on.values()):
            since = None
            for day in days:
                if company in on[day] and since is None:
                    since = day
                elif company not in on[day] and since is not None:
                    want[patent, company, since, day] += 1
                    since = None
            if since is not None:
                want[patent, company, since, None] += 1
    got = Counter(tuple(r) for r in ownership_history(spark, odd).collect())
    assert got == want and any(to for *_, to in got)
