"""From raw documents to the token ids of a training corpus.

Each stage takes ``(spark, docs, folder)`` and returns what the next one takes as
``docs``; ``folder`` holds the tables, of which ``labels`` trains the classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantline.llm import bpe, mixing, near_dedup, pii, site_quality
from grantline.sources.sinks import Materializer


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text and site speak for good quality."""
    return site_quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"), Materializer(spark, "site-quality"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs, Materializer(spark, "near-dedup"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.mask_personal_data(docs, Materializer(spark, "pii"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or dropped to bring each source near its target share."""
    return mixing.mix(docs, Materializer(spark, "mixing"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode_texts(docs, bpe.word_vocabulary())


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    store = Materializer(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        written = store.write(stage(spark, docs, folder))
        store.release(docs)
        docs = written
    return docs
