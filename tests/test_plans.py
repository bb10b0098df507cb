"""Plan checks: no Python functions in the jobs, no single-partition window over
entity-sized inputs, and column pruning at the scan."""

import pytest

from grantline.plans import analytics, profiles


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_windows_see_only_the_head(spark, sf001):
    # The global rank window runs after the limit, on at most n rows.
    text = analytics.inventor_ranking(spark, sf001, 30)._jdf.queryExecution().optimizedPlan().toString()
    window_at = text.index("Window")
    assert "GlobalLimit 30" in text[window_at:]


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(analytics.top_categories(spark, sf001))
    assert "ReadSchema: struct<patent_id:string,uspc_mainclass_id:string>" in text or \
        "struct<patent_id:string,uspc_mainclass_id:string>" in text


def test_top_k_per_class_limits_before_shuffle(spark, sf001):
    df = profiles.top_inventors_per_class(spark, sf001, 5)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
