"""Helpers that write the cleaning rules as portable SQL text.

The SQL restatement kept beside each job (``*_SQL`` constants) restates what the
job returns over the raw tables, registered as views under their own names,
for an independent SQL engine (DuckDB). Tests run both and compare.
"""

from __future__ import annotations

from grantline.functions.dates import DATE_MAX, DATE_MIN
from grantline.functions.text import FOLDS_TO_ONE, FOLDS_TO_SEVERAL, MISSING_TOKENS, UNICODE_WHITESPACE

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = " || ".join(f"chr({ord(ch)})" for ch in UNICODE_WHITESPACE)


def sql_untrimmed(col: str) -> str:
    """Token to NULL, no trimming."""
    return f"(CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END)"


def sql_clean(col: str) -> str:
    """Token to NULL, then strip Unicode whitespace at both ends."""
    return f"trim({sql_untrimmed(col)}, {_WS})"


def sql_trim(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def sql_calendar_date(col: str) -> str:
    """DATE for year-month-day text naming a real day, NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN "
        f"try_cast(split_part({col}, '-', 1) || '-' || lpad(split_part({col}, '-', 2), 2, '0') || '-' || "
        f"lpad(split_part({col}, '-', 3), 2, '0') AS DATE) END)"
    )


def sql_date(col: str) -> str:
    """A valid date: a real calendar day within the supported range."""
    d = sql_calendar_date(col)
    return f"(CASE WHEN {d} BETWEEN DATE '{DATE_MIN}' AND DATE '{DATE_MAX}' THEN {d} END)"


def sql_date_status(col: str) -> str:
    d = sql_calendar_date(col)
    return (
        f"(CASE WHEN {col} IS NULL THEN 'missing' WHEN {d} IS NULL THEN 'malformed' "
        f"WHEN NOT ({d} BETWEEN DATE '{DATE_MIN}' AND DATE '{DATE_MAX}') THEN 'out_of_range' "
        f"ELSE 'valid' END)"
    )


def sql_percent(part: str, total: str, digits: int) -> str:
    """Exact half-away-from-zero rounding of 100 * part / total, as a DOUBLE."""
    s = 10 ** digits
    return (
        f"(CASE WHEN ({total}) > 0 THEN CAST((200 * {s} * CAST({part} AS HUGEINT) + ({total})) "
        f"// (2 * CAST({total} AS HUGEINT)) AS DOUBLE) / {s} END)"
    )


def sql_full_name(first: str, last: str) -> str:
    return sql_trim(f"(coalesce({first}, '') || ' ' || coalesce({last}, ''))")


# Cleaned raw tables and the curated tables, as common table expressions.
CLEAN_RAW_CTES = f"""
c_location AS (
  SELECT line_no, {sql_clean('location_id')} AS location_id, {sql_clean('disambig_city')} AS city,
         {sql_clean('disambig_state')} AS state, {sql_clean('disambig_country')} AS country
  FROM raw_location),
c_application AS (
  SELECT {sql_clean('application_id')} AS application_id, {sql_clean('patent_id')} AS patent_id,
         {sql_clean('filing_date')} AS filing_date
  FROM raw_application),
c_patent AS (
  SELECT line_no, {sql_clean('patent_id')} AS patent_id, {sql_clean('patent_type')} AS patent_type,
         {sql_clean('patent_date')} AS patent_date, {sql_clean('patent_title')} AS patent_title
  FROM raw_patent),
c_inventor AS (
  SELECT line_no, {sql_clean('patent_id')} AS patent_id, {sql_clean('inventor_id')} AS inventor_id,
         {sql_full_name(sql_clean('disambig_inventor_name_first'), sql_clean('disambig_inventor_name_last'))} AS name,
         {sql_clean('location_id')} AS location_id
  FROM raw_inventor),
c_assignee_raw AS (
  SELECT line_no, {sql_clean('patent_id')} AS patent_id, {sql_clean('assignee_id')} AS assignee_id,
         {sql_clean('disambig_assignee_organization')} AS org,
         {sql_clean('disambig_assignee_individual_name_first')} AS first_name,
         {sql_clean('disambig_assignee_individual_name_last')} AS last_name,
         {sql_clean('assignee_type')} AS type, {sql_clean('location_id')} AS location_id
  FROM raw_assignee),
c_assignee AS (
  SELECT line_no, patent_id, assignee_id,
         CASE WHEN org IS NOT NULL AND org <> '' THEN org
              ELSE {sql_full_name('first_name', 'last_name')} END AS name,
         type, location_id
  FROM c_assignee_raw),
locations AS (
  SELECT location_id, city, state, country FROM c_location WHERE location_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY line_no DESC) = 1),
filing_dates AS (
  SELECT patent_id, min({sql_date('filing_date')}) AS filing_date FROM c_application
  WHERE patent_id IS NOT NULL AND {sql_date('filing_date')} IS NOT NULL GROUP BY patent_id),
patent_first AS (
  SELECT * FROM c_patent WHERE patent_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY line_no) = 1),
patents AS (
  SELECT p.patent_id, p.patent_title AS title, f.filing_date, {sql_date('p.patent_date')} AS grant_date,
         CAST(year({sql_date('p.patent_date')}) AS INTEGER) AS year
  FROM patent_first p LEFT JOIN filing_dates f ON p.patent_id = f.patent_id),
inventor_first AS (
  SELECT inventor_id, name, location_id FROM c_inventor WHERE inventor_id IS NOT NULL AND name <> ''
  QUALIFY row_number() OVER (PARTITION BY inventor_id ORDER BY line_no) = 1),
inventors AS (
  SELECT i.inventor_id, i.name, l.city, l.state, l.country
  FROM inventor_first i LEFT JOIN locations l ON i.location_id = l.location_id),
company_first AS (
  SELECT assignee_id, name, type, location_id FROM c_assignee WHERE assignee_id IS NOT NULL AND name <> ''
  QUALIFY row_number() OVER (PARTITION BY assignee_id ORDER BY line_no) = 1),
companies AS (
  SELECT c.assignee_id AS company_id, c.name, c.type, l.city, l.state, l.country
  FROM company_first c LEFT JOIN locations l ON c.location_id = l.location_id),
assignee_pairs AS (
  SELECT DISTINCT patent_id, assignee_id FROM c_assignee
  WHERE patent_id IS NOT NULL AND assignee_id IS NOT NULL),
patent_links AS (
  SELECT i.patent_id, i.inventor_id, a.assignee_id AS company_id
  FROM c_inventor i LEFT JOIN assignee_pairs a ON i.patent_id = a.patent_id
  WHERE i.patent_id IS NOT NULL AND i.inventor_id IS NOT NULL),
classifications AS (
  SELECT {sql_clean('patent_id')} AS patent_id, {sql_clean('uspc_mainclass_id')} AS mainclass_id,
         {sql_clean('uspc_subclass_id')} AS subclass_id
  FROM raw_uspc),
citations AS (
  SELECT {sql_untrimmed('patent_id')} AS patent_id, {sql_untrimmed('citation_patent_id')} AS citation_patent_id,
         {sql_untrimmed('citation_category')} AS category
  FROM raw_citation),
citation_pairs AS (
  SELECT DISTINCT patent_id, citation_patent_id FROM citations
  WHERE patent_id IS NOT NULL AND citation_patent_id IS NOT NULL)
"""


def over_raw(select_sql: str) -> str:
    """A complete statement: the cleaned and curated CTEs, then ``select_sql``.

    ``select_sql`` may start with its own ``WITH``; it runs as a subquery that
    sees every curated table by name.
    """
    return f"WITH {CLEAN_RAW_CTES}, result AS (\n{select_sql}\n) SELECT * FROM result"


def sql_fold_case(expr: str) -> str:
    """Unicode case folding of a text expression."""
    folded = f"translate({expr}, '{''.join(FOLDS_TO_ONE)}', '{''.join(FOLDS_TO_ONE.values())}')"
    for char, to in FOLDS_TO_SEVERAL.items():
        folded = f"replace({folded}, '{char}', '{to}')"
    return folded
