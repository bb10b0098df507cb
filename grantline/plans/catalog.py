"""Where a job's tables come from.

``catalog(spark, source)`` returns a ``Tables`` object for:

* a folder of raw bulk tables (``raw_patent.parquet`` ...): the curated tables
  are built lazily from them, and only the parts a job needs are planned;
* a folder written by ``load_curated_tables`` (``patents/`` ...), or the newest
  version in one kept by ``refresh_curated_tables``: the curated tables are
  read as they were written;
* a ``Tables`` object, returned as it is.

In production the load runs once and every report reads the curated folder;
building from the raw folder gives the same rows.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from grantline.functions.text import MISSING_TOKENS
from grantline.plans import curate
from grantline.schemas import CURATED_TABLES, OTHER_RAW_COLUMNS, RAW_COLUMNS
from grantline.sources.raw import MULTILINE_TABLES, UNTRIMMED_TABLES, clean_strings, read_tsv
from grantline.sources.versions import newest_version


class Tables:
    """The curated tables (and the two lookups the builders use) of one source."""

    spark: SparkSession

    def raw(self, name: str) -> DataFrame:
        raise NotImplementedError("this source holds curated tables only")

    patents: DataFrame
    inventors: DataFrame
    companies: DataFrame
    patent_links: DataFrame
    classifications: DataFrame
    citations: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class RawTables(Tables):
    """Curated tables planned from a folder of raw bulk tables.

    Each raw table is ``<name>.parquet`` or ``<name>.tsv`` in ``raw_dir`` (a file
    or a folder of files); ``files`` maps a raw table name to another file name
    in the folder, such as the bulk download's own names.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, tokens=MISSING_TOKENS,
                 files: dict[str, str] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.tokens = tuple(tokens)
        self.files = dict(files or {})
        self._raw: dict[str, DataFrame] = {}

    def _read(self, name: str) -> DataFrame:
        given = self.files.get(name)
        wanted = (RAW_COLUMNS | OTHER_RAW_COLUMNS)[name]
        candidates = [given] if given else [f"{name}.parquet", f"{name}.tsv"]
        for file_name in candidates:
            path = os.path.join(self.raw_dir, file_name)
            if not path_exists(self.spark, path):
                continue
            if file_name.endswith(".parquet"):
                columns = self.spark.read.parquet(path).select(*wanted)
                return clean_strings(columns, self.tokens, trim=name not in UNTRIMMED_TABLES)
            if file_name.endswith((".tsv", ".tsv.gz", ".txt")):
                return read_tsv(self.spark, path, wanted, tokens=self.tokens,
                                trim=name not in UNTRIMMED_TABLES, multiline=name in MULTILINE_TABLES)
        raise FileNotFoundError(f"no raw input for {name} in {self.raw_dir}")

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = self._read(name)
        return self._raw[name]

    @cached_property
    def locations(self) -> DataFrame:
        return curate.locations_table(self.raw("raw_location"))

    @cached_property
    def filing_dates(self) -> DataFrame:
        return curate.filing_dates_table(self.raw("raw_application"))

    @cached_property
    def patents(self) -> DataFrame:
        return curate.patents_table(self.raw("raw_patent"), self.filing_dates)

    @cached_property
    def inventors(self) -> DataFrame:
        return curate.inventors_table(self.raw("raw_inventor"), self.locations)

    @cached_property
    def companies(self) -> DataFrame:
        return curate.companies_table(self.raw("raw_assignee"), self.locations)

    @cached_property
    def patent_links(self) -> DataFrame:
        return curate.patent_links_table(self.raw("raw_inventor"), self.raw("raw_assignee"))

    @cached_property
    def classifications(self) -> DataFrame:
        return curate.classifications_table(self.raw("raw_uspc"))

    @cached_property
    def citations(self) -> DataFrame:
        return curate.citations_table(self.raw("raw_citation"))


class CuratedTables(Tables):
    """Curated tables read from a folder written by the load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in CURATED_TABLES:
            df = self.spark.read.parquet(os.path.join(self.root, name))
            self.__dict__[name] = df
            return df
        raise AttributeError(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can read (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def catalog(spark: SparkSession, source) -> Tables:
    """The ``Tables`` of ``source``: a raw folder, a curated folder (its newest version) or a ``Tables``."""
    if isinstance(source, Tables):
        return source
    path = str(source)
    if path_exists(spark, os.path.join(path, "patents")) and not path_exists(
        spark, os.path.join(path, "raw_patent.parquet")
    ):
        return CuratedTables(spark, path)
    newest = newest_version(spark, path)
    return CuratedTables(spark, newest) if newest else RawTables(spark, path)


def query_tables(spark: SparkSession, source, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL text over the curated tables, each registered as a temporary view.

    Parameters are bound, never interpolated: ``query_tables(spark, src,
    "SELECT * FROM patents WHERE year BETWEEN :lo AND :hi LIMIT :n",
    {"lo": 1990, "hi": 2024, "n": 10})``.
    """
    t = catalog(spark, source)
    for name in CURATED_TABLES:
        t.table(name).createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
