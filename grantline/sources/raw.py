"""Raw bulk inputs: Parquet tables or tab-separated files, read by column name.

Every raw column is text. Cleaning (``clean_strings``) turns missing-value
tokens into NULL and strips Unicode whitespace, column by column, without adding
or dropping rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantline.functions.text import MISSING_TOKENS, clean_string

# Tables whose values keep their whitespace; only the tokens become NULL.
UNTRIMMED_TABLES = frozenset({"raw_citation"})
# Tables with free text, whose quoted values may hold line breaks. The files of all others, the
# largest among them, hold one row per line, so several tasks can read parts of one file.
MULTILINE_TABLES = frozenset({"raw_location", "raw_patent", "raw_inventor", "raw_assignee"})


def clean_strings(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS, trim: bool = True) -> DataFrame:
    """Apply the token and trimming rule to every string column; others pass as they are."""
    tokens = list(tokens)
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            cols.append(clean_string(F.col(field.name), tokens, trim).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_tsv(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    tokens: Iterable[str] = MISSING_TOKENS,
    trim: bool = True,
    multiline: bool = True,
    long_columns: Sequence[str] = ("line_no",),
    position: str = "line_no",
) -> DataFrame:
    """Read tab-separated bulk files with a header row, selecting ``columns`` by name.

    Each file's own header counts, so files may order their columns differently.
    Fields may be quoted with double quotes (inner quotes doubled) and hold tabs
    or newlines. A short line is padded with NULLs and a long one keeps its first
    fields, so no data line is lost. ``multiline=False`` lets Spark split large
    files across tasks when they are known to hold one record per line.
    Listed ``long_columns`` that are present become BIGINT. When ``position`` is
    requested but the files lack it (the bulk files carry no line numbers), it
    is taken from the scan as (file, block start, row order within the block),
    which orders rows as they stand in the files however the files are split.
    Any other missing column raises an error.
    """
    reader = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
    )
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in map(unquote, spark.read.text(path if isinstance(path, str) else list(path)).inputFiles()):
        by_header.setdefault(tuple(reader.csv(file).columns), []).append(file)
    parts = [_select_tsv(reader.csv(files), columns, position) for files in by_header.values()]
    if len({part.schema[position].dataType.typeName() for part in parts if position in columns}) > 1:
        raise ValueError(f"only some of the files have the column {position}")
    out = clean_strings(reduce(DataFrame.unionByName, parts), tokens, trim)
    return out.select(*[
        F.col(c).try_cast("long").alias(c) if c in long_columns and out.schema[c].dataType.typeName() == "string" else F.col(c)
        for c in columns
    ])


def _select_tsv(df: DataFrame, columns: Sequence[str], position: str) -> DataFrame:
    """``columns`` of files that share one header, ``position`` made up if they lack it."""
    missing = [c for c in columns if c not in df.columns and c != position]
    if missing:
        raise ValueError(f"columns not in the file header: {missing}")
    place = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    ).alias(position)
    return df.select(*[F.col(c) if c in df.columns else place for c in columns])
