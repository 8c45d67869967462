"""Cleaning of a document corpus, from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes (spark, docs, tables_dir) and
returns a DataFrame; all but the last return the columns of ``docs``.  ``run``
writes every stage's result to the shared folder before the next one reads it,
so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paybatch.llm import exact_dedup, packing, secret_scan, simhash, toxicity, word_tokens
from paybatch.llm.jobs import DOCUMENT_END
from paybatch.session import scratch_dir
from paybatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.fit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return docs.filter(toxicity.score_column(spark, docs["text"], model) < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, letter case aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with found secrets masked and n_chars counted anew."""
    masked = secret_scan.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all pieces, with their places in training sequences."""
    return packing.pack_documents(docs, word_tokens.default_vocabulary(), DOCUMENT_END)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the last stage's result."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
