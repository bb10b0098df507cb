"""Command line: ``python -m grantline <command> ...``.

    load   RAW_DIR OUT_DIR [--file TABLE=NAME ...] [--missing VALUE ...]
                                      build and write the six curated tables and the CSV exports
    report SOURCE OUT_DIR             write the report CSV files and JSON document
    run    JOB SOURCE [--out PATH] [--param key=value ...]
                                      run one job; show it, or write it as Parquet to PATH

SOURCE is a raw folder or a folder written by ``load``. Runs on the session
that ``spark-submit`` provides, or on one with Spark's defaults when started directly.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from grantline.functions.text import MISSING_TOKENS
from grantline.plans import (
    analytics,
    approx,
    audits,
    citations,
    cube,
    curate,
    histories,
    influence,
    load,
    networks,
    ownership,
    profiles,
    refresh,
    reports,
    search,
    trends,
)
from grantline.plans.catalog import RawTables
from grantline.session import configure

MODULES = (analytics, approx, audits, citations, cube, curate, histories, influence, load, networks, ownership, profiles, refresh, reports, search, trends)


def jobs() -> dict:
    """Every public job: a function of (spark, source, ...) defined in a plans module."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "source"):
                    found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def session() -> SparkSession:
    """The session of the platform that runs the command, such as ``spark-submit``."""
    return configure(SparkSession.builder.getOrCreate())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="grantline")
    sub = parser.add_subparsers(dest="command", required=True)
    p_load = sub.add_parser("load")
    p_load.add_argument("raw_dir")
    p_load.add_argument("out_dir")
    p_load.add_argument("--file", action="append", default=[], help="raw table=file name in raw_dir, such as raw_patent=g_patent.tsv")
    p_load.add_argument("--missing", action="append", help="a value read as missing, instead of the usual ones; may repeat")
    p_report = sub.add_parser("report")
    p_report.add_argument("source")
    p_report.add_argument("out_dir")
    p_run = sub.add_parser("run")
    p_run.add_argument("job", choices=sorted(jobs()))
    p_run.add_argument("source")
    p_run.add_argument("--out")
    p_run.add_argument("--param", action="append", default=[], help="key=value, value parsed as JSON when it can be")
    args = parser.parse_args(argv)

    spark = session()
    if args.command == "load":
        raw = RawTables(spark, args.raw_dir, MISSING_TOKENS if args.missing is None else args.missing, dict(f.split("=", 1) for f in args.file))
        load.load_curated_tables(spark, raw, args.out_dir).show(truncate=False)
    elif args.command == "report":
        reports.patent_report(spark, args.source, args.out_dir).show(truncate=False)
    else:
        params = dict(p.split("=", 1) for p in args.param)
        df = jobs()[args.job](spark, args.source, **{k: _value(v) for k, v in params.items()})
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
