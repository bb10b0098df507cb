"""Similar sets and company groups, against comparisons of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from grantline.operators.similarity import similar_sets
from grantline.plans.catalog import catalog
from grantline.plans.ownership import company_groups
from grantline.sources.sinks import Materializer


def similar(a, b, threshold):
    return len(a & b) + 1e-9 >= threshold * len(a | b)


@pytest.mark.parametrize("threshold,most", [(0.8, 1000), (0.8, 3), (0.5, 5), (1.0, 2)])
def test_similar_sets_equal_all_pairs(spark, threshold, most):
    rng = random.Random(4)
    sets = []
    for _ in range(60):
        base = {f"e{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randint(1, 14))} | {"everywhere"}
        sets += [base, base ^ {f"e{rng.randint(0, 300)}"}, base ^ {f"e{rng.randint(0, 300)}", "x"}]
    rows = spark.createDataFrame([(k, sorted(s)) for k, s in enumerate(sets) if s], "id long, elements array<string>")
    got = similar_sets(rows, threshold, Materializer(spark, "test"), most=most).collect()
    want = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if a and b and similar(a, b, threshold)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_an_element_of_all_sets_brings_nobody_together(spark):
    rows = spark.range(20_000).select("id", F.transform(F.sequence(F.lit(0), F.lit(5)), lambda i: F.when(i == 0, "all").otherwise(
        F.concat_ws("-", "id", i))).alias("elements"))
    assert similar_sets(rows, 0.8, Materializer(spark, "test")).count() == 0


def plain_groups(companies, links):
    """Groups by merging every pair of matching names."""
    grams, group = {}, {}
    for company_id, name in companies:
        bare = re.sub(r"[\W_]+", "", name.casefold())
        grams[company_id] = {bare[i : i + 3] for i in range(max(1, len(bare) - 2))} if bare else set()
        group[company_id] = {company_id}
    ids = sorted(grams)
    for j, b in enumerate(ids):
        for a in ids[:j]:
            if grams[a] and grams[b] and group[a] is not group[b] and similar(grams[a], grams[b], 0.8):
                group[a] |= group[b]
                for member in group[b]:
                    group[member] = group[a]
    patents = {}
    for patent, company in links:
        patents.setdefault(company, set()).add(patent)
    return {(c, min(g), len(set().union(*(patents.get(m, set()) for m in g)))) for c, g in group.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_company_groups_equal_all_pairs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    t = catalog(spark, folder)
    companies = [tuple(r) for r in t.companies.select("company_id", "name").collect()]
    links = [tuple(r) for r in t.patent_links.select("patent_id", "company_id").where("company_id is not null").distinct().collect()]
    got = company_groups(spark, folder).collect()
    assert {tuple(r) for r in got} == plain_groups(companies, links) and len(got) == len(companies)
    assert len({r.group_id for r in got}) < len(got)
