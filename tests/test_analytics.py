"""The main analytic questions agree with their SQL restatement over the raw tables."""

import pytest

from grantline.plans import analytics as A

from support import assert_same

CASES = [
    (A.top_inventors, A.TOP_INVENTORS_SQL),
    (A.top_companies, A.TOP_COMPANIES_SQL),
    (A.top_inventors_in_range, A.TOP_INVENTORS_IN_RANGE_SQL),
    (A.top_companies_in_range, A.TOP_COMPANIES_IN_RANGE_SQL),
    (A.country_share, A.COUNTRY_SHARE_SQL),
    (A.company_country_share, A.COMPANY_COUNTRY_SHARE_SQL),
    (A.top_company_per_country, A.TOP_COMPANY_PER_COUNTRY_SQL),
    (A.top_inventor_per_country, A.TOP_INVENTOR_PER_COUNTRY_SQL),
    (A.inventor_ranking, A.INVENTOR_RANKING_SQL),
    (A.company_ranking, A.COMPANY_RANKING_SQL),
    (A.yearly_trend, A.YEARLY_TREND_SQL),
    (A.yearly_trend_yoy, A.YEARLY_TREND_YOY_SQL),
    (A.patent_details, A.PATENT_DETAILS_SQL),
    (A.top_categories, A.TOP_CATEGORIES_SQL),
    (A.summary_totals, A.SUMMARY_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
