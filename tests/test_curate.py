"""Curated tables and raw-table checks agree with their SQL restatement."""

import pytest

from grantline.plans import audits as Q
from grantline.plans import curate as C

from support import assert_same

CASES = [
    (C.build_locations, C.BUILD_LOCATIONS_SQL),
    (C.build_filing_dates, C.BUILD_FILING_DATES_SQL),
    (C.build_patents, C.BUILD_PATENTS_SQL),
    (C.build_inventors, C.BUILD_INVENTORS_SQL),
    (C.build_companies, C.BUILD_COMPANIES_SQL),
    (C.build_patent_links, C.BUILD_PATENT_LINKS_SQL),
    (C.build_classifications, C.BUILD_CLASSIFICATIONS_SQL),
    (C.build_citations, C.BUILD_CITATIONS_SQL),
    (C.clean_raw_strings, C.CLEAN_RAW_STRINGS_SQL),
    (Q.integrity_audit, Q.INTEGRITY_AUDIT_SQL),
    (Q.orphan_links, Q.ORPHAN_LINKS_SQL),
    (Q.rejected_raw_rows, Q.REJECTED_RAW_ROWS_SQL),
    (Q.date_validity_report, Q.DATE_VALIDITY_REPORT_SQL),
    (Q.duplicate_key_report, Q.DUPLICATE_KEY_REPORT_SQL),
    (Q.unmatched_locations, Q.UNMATCHED_LOCATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
