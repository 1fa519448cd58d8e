"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept and is written as
Parquet before the next one reads it, so a lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.decontamination import find_leaks
from shelfwatch.llm.language import UNKNOWN, identify, train
from shelfwatch.llm.near_duplicates import near_duplicate_groups
from shelfwatch.llm.packing import pack_documents
from shelfwatch.llm.secrets import find_secrets, redact_live
from shelfwatch.llm.staging import staged
from shelfwatch.llm.tokens import tokenizer_file


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows without an id stay."""
    return docs.join(staged(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents have; empty ones and noise go."""
    found = identify(docs, train(docs), "doc_id", "text", host=F.col("source"))
    return _without(docs, found.where(F.col("language") == UNKNOWN))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that copy no benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials masked."""
    found = find_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    return redact_live(docs, found).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep={"ids_crc32": F.crc32("ids")})


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
