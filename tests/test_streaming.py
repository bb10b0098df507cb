"""Streaming loads over test-built batches: stop, restart, and the batch result."""

import os

from grantline.plans.catalog import catalog
from grantline.streaming import loads

from golden import TABLES, write_raw


def write_parts(spark, rows, schema, folder, parts):
    """Write ``rows`` as consecutive files, one per part, in the given order."""
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part{i:02d}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(paths, live, upto):
    os.makedirs(live, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(live, f"{i}-{name}")):
                os.link(os.path.join(path, name), os.path.join(live, f"{i}-{name}"))


def test_stream_load_patents_restart(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path / "raw"))
    p_schema, p_rows = TABLES["raw_patent"]
    a_schema, a_rows = TABLES["raw_application"]
    p_parts = write_parts(spark, p_rows, p_schema, str(tmp_path / "p"), 3)
    a_parts = write_parts(spark, list(reversed(a_rows)), a_schema, str(tmp_path / "a"), 3)
    live_p, live_a = str(tmp_path / "live_p"), str(tmp_path / "live_a")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for upto in (1, 2, 3, 3):  # a stop after each part, then a rerun with nothing new
        feed(p_parts, live_p, upto)
        feed(a_parts, live_a, upto)
        out = loads.stream_load_patents(spark, live_p, live_a, table, ckpt, max_files=1)
    want = sorted(map(tuple, catalog(spark, raw).patents.collect()), key=repr)
    assert sorted(map(tuple, out.collect()), key=repr) == want


def test_stream_counts_restart(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path / "raw"))
    p_schema, p_rows = TABLES["raw_patent"]
    s_schema, s_rows = TABLES["raw_assignee"]
    p_parts = write_parts(spark, p_rows, p_schema, str(tmp_path / "p"), 3)
    s_parts = write_parts(spark, s_rows, s_schema, str(tmp_path / "s"), 3)
    for upto in (2, 3):
        feed(p_parts, str(tmp_path / "live_p"), upto)
        feed(s_parts, str(tmp_path / "live_s"), upto)
        years = loads.stream_yearly_counts(spark, str(tmp_path / "live_p"), str(tmp_path / "ty"),
                                           str(tmp_path / "cy"), max_files=1)
        companies = loads.stream_company_patent_counts(spark, str(tmp_path / "live_s"), str(tmp_path / "tc"),
                                                       str(tmp_path / "cc"), max_files=1)
    assert sorted(map(tuple, years.collect())) == [(1989, 1), (2019, 2), (2021, 1)]
    assert sorted(map(tuple, companies.collect())) == [("C1", 2), ("C2", 2), ("C3", 1), ("C4", 1)]
    assert catalog(spark, raw).patents.count() == 5
