"""Property tests: the Spark builders against a plain-Python statement of the same
rules, over random small raw tables (ids, names and locations are made up)."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from grantline.functions.text import MISSING_TOKENS
from grantline.plans import curate
from grantline.plans.analytics import patents_per
from grantline.operators.ranking import rank_top_n
from grantline.sources.raw import clean_strings

IDS = st.sampled_from([None, "", "NA", " P1", "P1", "P2", "P3 ", "p3", "　P4"])
PEOPLE = st.sampled_from([None, "I1", " I1", "I2", "I3", "null", "I4"])
NAMES = st.sampled_from([None, "", "  ", "Ann", "Lee ", "NaN", "Kim"])
ASSIGNEES = st.sampled_from([None, "C1", "C2", "C2 ", "N/A", "C3"])
LOCS = st.sampled_from([None, "L1", "L2", "L3", " L1"])

inventor_rows = st.lists(st.tuples(IDS, PEOPLE, NAMES, NAMES, LOCS), min_size=0, max_size=25)
assignee_rows = st.lists(st.tuples(IDS, ASSIGNEES), min_size=0, max_size=15)
location_rows = st.lists(st.tuples(LOCS, st.sampled_from(["US", "JP", None, "NA"])), min_size=0, max_size=6)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def clean(v):
    return None if v is None or v in MISSING_TOKENS else v.strip()


def frames(spark, inv, asg, loc, parts):
    i = spark.createDataFrame(
        [(n, *r) for n, r in enumerate(inv, start=1)],
        "line_no long, patent_id string, inventor_id string, disambig_inventor_name_first string, "
        "disambig_inventor_name_last string, location_id string").repartition(parts)
    a = spark.createDataFrame([(n, *r) for n, r in enumerate(asg, start=1)],
                              "line_no long, patent_id string, assignee_id string").repartition(parts)
    loc_df = spark.createDataFrame(
        [(n, r[0], "City", None, r[1]) for n, r in enumerate(loc, start=1)],
        "line_no long, location_id string, disambig_city string, disambig_state string, disambig_country string",
    ).repartition(parts)
    return clean_strings(i), clean_strings(a), clean_strings(loc_df)


def expected(inv, asg, loc):
    last_loc = {}
    for lid, country in loc:
        if clean(lid) is not None:
            last_loc[clean(lid)] = clean(country)
    firsts = {}
    for pid, iid, first, last, lid in inv:
        iid = clean(iid)
        name = ((clean(first) or "") + " " + (clean(last) or "")).strip()
        if iid is not None and name != "" and iid not in firsts:
            firsts[iid] = (name, last_loc.get(clean(lid)))
    pairs = defaultdict(set)
    for pid, aid in asg:
        if clean(pid) is not None and clean(aid) is not None:
            pairs[clean(pid)].add(clean(aid))
    links = Counter()
    for pid, iid, *_ in inv:
        pid, iid = clean(pid), clean(iid)
        if pid is None or iid is None:
            continue
        for cid in sorted(pairs[pid]) or [None]:
            links[(pid, iid, cid)] += 1
    return firsts, links


@SETTINGS
@given(inv=inventor_rows, asg=assignee_rows, loc=location_rows, parts=st.sampled_from([1, 3]))
def test_inventors_and_links_match_the_rules(spark, inv, asg, loc, parts):
    ri, ra, rl = frames(spark, inv, asg, loc, parts)
    locations = curate.locations_table(rl)
    firsts, links = expected(inv, asg, loc)
    got_inv = {r["inventor_id"]: (r["name"], r["country"]) for r in curate.inventors_table(ri, locations).collect()}
    assert got_inv == firsts
    got_links = Counter(tuple(r) for r in curate.patent_links_table(ri, ra).collect())
    assert got_links == links


@SETTINGS
@given(inv=inventor_rows, asg=assignee_rows, n=st.integers(min_value=1, max_value=6))
def test_ranks_are_exact_on_the_head(spark, inv, asg, n):
    ri, ra, rl = frames(spark, inv, asg, [], 2)
    links = curate.patent_links_table(ri, ra)
    counts = patents_per(links, "inventor_id").withColumn("country", F.lit("X"))
    everything = sorted(((r["total_patents"], r["inventor_id"]) for r in counts.collect()),
                        key=lambda x: (-x[0], x[1]))
    head = rank_top_n(counts, n, "total_patents", "inventor_id", "global_rank",
                      {"rank_in_country": ["country"]}).orderBy("global_rank", "inventor_id").collect()
    assert [(r["total_patents"], r["inventor_id"]) for r in head] == everything[:n]
    for r in head:
        larger = sum(1 for c, _ in everything if c > r["total_patents"])
        assert r["global_rank"] == larger + 1
        assert r["rank_in_country"] <= r["global_rank"]


def test_heads_rank_with_ties_and_groups(spark):
    rows = [(f"id{i:03d}", i % 7, "A" if i % 3 else "B") for i in range(60)]
    df = spark.createDataFrame(rows, "id string, v long, country string")
    out = rank_top_n(df, 25, "v", "id", "global_rank", {"rank_in_country": ["country"]})
    head = sorted(rows, key=lambda r: (-r[1], r[0]))[:25]
    expected = [(i, v, 1 + sum(w > v for _, w, _ in rows), 1 + sum(w > v and d == c for _, w, d in rows)) for i, v, c in head]
    assert [tuple(r) for r in out.select("id", "v", "global_rank", "rank_in_country").collect()] == expected
