"""A tiny hand-written set of raw tables with known curated results.

The names, titles and ids are made up for the tests.
"""

from __future__ import annotations

import os

N = None  # an empty field

LOCATION = ("line_no long, location_id string, disambig_city string, disambig_state string, "
            "disambig_country string", [
                (1, "L1", "Austin", "TX", "US"),
                (2, "L2", "Osaka", N, "JP"),
                (3, "L3", "Windhoek", N, "NA"),
                (4, "L4", "Bonn", N, "DE"),
                (5, "L4", "Berlin", N, "DE"),
            ])
APPLICATION = ("application_id string, patent_id string, filing_date string", [
    ("A1", "P1", "2017-05-01"),
    ("A2", "P1", "2016-03-02"),
    ("A3", "P2", "1074-08-14"),
    ("A4", "P3", "2019-13-01"),
    ("A5", "P4", "2020-01-15"),
    ("A6", N, "2020-01-01"),
])
PATENT = ("line_no long, patent_id string, patent_type string, patent_date string, patent_title string, "
          "num_claims string", [
              (1, "P1", "utility", "2019-01-08", " Widget ", "3"),
              (2, "P1", "utility", "2020-02-04", "Duplicate", "3"),
              (3, "P2", "utility", "2019-06-04", "Gear", "1"),
              (4, "P3", "design", "2021-03-02", 'Say "hi"', "1"),
              (5, "P4", "utility", "not-a-date", "Lens", "2"),
              (6, "P5", "plant", "1989-12-26", "Old", "1"),
              (7, N, "utility", "2019-01-01", "NoId", "1"),
          ])
INVENTOR = ("line_no long, patent_id string, inventor_sequence string, inventor_id string, "
            "disambig_inventor_name_first string, disambig_inventor_name_last string, location_id string", [
                (1, "P1", "0", "I1", "Ann", "Lee", "L1"),
                (2, "P1", "1", "I2", "Ken", "Ito", "L2"),
                (3, "P2", "0", "I1", "Ann", "Lee", "L2"),
                (4, "P2", "0", "I1", "Ann", "Lee", "L2"),
                (5, "P3", "0", "I3", N, "Roe", "L3"),
                (6, "P3", "1", "I1", "Ann", "Lee", "L1"),
                (7, "P4", "0", "I4", N, N, "L1"),
                (8, "P4", "1", "I5", "Ann", "Lee", "L4"),
                (9, "P9", "0", "I2", "Ken", "Ito", "L2"),
                (10, "P5", "0", N, "No", "Id", "L1"),
            ])
ASSIGNEE = ("line_no long, patent_id string, assignee_sequence string, assignee_id string, "
            "disambig_assignee_individual_name_first string, disambig_assignee_individual_name_last string, "
            "disambig_assignee_organization string, assignee_type string, location_id string", [
                (1, "P1", "0", "C1", N, N, "Acme", "2", "L1"),
                (2, "P1", "1", "C2", N, N, "Kobe KK", "3", "L2"),
                (3, "P1", "0", "C1", N, N, "Acme", "2", "L1"),
                (4, "P2", "0", "C1", N, N, "Acme", "2", "L1"),
                (5, "P3", "0", "C3", "Joe", "Poe", "  ", "4", "L1"),
                (6, "P9", "0", "C4", N, N, N, "2", "L9"),
                (7, "P5", "0", "C2", N, N, "Kobe KK", "3", "L2"),
            ])
USPC = ("patent_id string, uspc_mainclass_id string, uspc_subclass_id string, uspc_sequence string", [
    ("P1", "257", "257/1", "0"),
    ("P1", "257", "257/2", "1"),
    ("P2", "257", "257/1", "0"),
    ("P3", "002", "002/9", "0"),
    ("P4", N, N, "0"),
])
CITATION = ("patent_id string, citation_sequence string, citation_patent_id string, citation_category string", [
    ("P2", "0", "P1", " cited by examiner"),
    ("P3", "0", "X7", N),
])

TABLES = {
    "raw_location": LOCATION,
    "raw_application": APPLICATION,
    "raw_patent": PATENT,
    "raw_inventor": INVENTOR,
    "raw_assignee": ASSIGNEE,
    "raw_uspc": USPC,
    "raw_citation": CITATION,
}


def write_raw(spark, root: str) -> str:
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
