"""Raw column lists, curated table schemas and the keys the curated model declares."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw bulk tables: the columns each builder reads, by name.
RAW_COLUMNS: dict[str, list[str]] = {
    "raw_location": ["line_no", "location_id", "disambig_city", "disambig_state", "disambig_country"],
    "raw_application": ["application_id", "patent_id", "filing_date"],
    "raw_patent": ["line_no", "patent_id", "patent_type", "patent_date", "patent_title"],
    "raw_inventor": [
        "line_no", "patent_id", "inventor_id",
        "disambig_inventor_name_first", "disambig_inventor_name_last", "location_id",
    ],
    "raw_assignee": [
        "line_no", "patent_id", "assignee_id",
        "disambig_assignee_individual_name_first", "disambig_assignee_individual_name_last",
        "disambig_assignee_organization", "assignee_type", "location_id",
    ],
    "raw_uspc": ["patent_id", "uspc_mainclass_id", "uspc_subclass_id"],
    "raw_citation": ["patent_id", "citation_patent_id", "citation_category"],
}

RAW_TABLES = tuple(RAW_COLUMNS)

# Raw tables that single jobs read and the load does without.
OTHER_RAW_COLUMNS: dict[str, list[str]] = {
    "raw_transfer": ["line_no", "patent_id", "from_assignee_id", "to_assignee_id", "conveyance", "execution_date"],
}


_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
}


def _struct(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


# The six curated tables, in column order.
CURATED_SCHEMAS: dict[str, T.StructType] = {
    "patents": _struct("patent_id string, title string, filing_date date, grant_date date, year int"),
    "inventors": _struct("inventor_id string, name string, city string, state string, country string"),
    "companies": _struct(
        "company_id string, name string, type string, city string, state string, country string"
    ),
    "patent_links": _struct("patent_id string, inventor_id string, company_id string"),
    "classifications": _struct("patent_id string, mainclass_id string, subclass_id string"),
    "citations": _struct("patent_id string, citation_patent_id string, category string"),
}

CURATED_TABLES = tuple(CURATED_SCHEMAS)

# Keys declared by the curated model; nothing enforces them, the audit counts violations.
PRIMARY_KEYS = [("patents", "patent_id"), ("inventors", "inventor_id"), ("companies", "company_id")]
NOT_NULL = [("inventors", "name"), ("companies", "name")]
FOREIGN_KEYS = [
    ("patent_links", "patent_id", "patents", "patent_id"),
    ("patent_links", "inventor_id", "inventors", "inventor_id"),
    ("patent_links", "company_id", "companies", "company_id"),
    ("classifications", "patent_id", "patents", "patent_id"),
    ("citations", "patent_id", "patents", "patent_id"),
]
