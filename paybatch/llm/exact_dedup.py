"""Exact deduplication of texts by skew-safe combining.

Copies are combined in three steps: within each input partition, then within
salted digest groups, then over the few winners that the salts leave.  Every
step groups by the digest *and* the whole text, so two texts are only ever
called equal because they are.  A text copied a billion times reaches the last
step as one row per salt.

Defined results: texts are compared after lowering A-Z; a null text equals an
empty one; the copy with the largest id stays.  A row without an id stays only
if none of its copies has an id.  Marks go by id: copies that share the largest
id are all marked as kept, while dropping leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paybatch.llm.columns import ascii_lower
from paybatch.llm.rows import keep_rows, with_row_keys

SALTS = 16


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = SALTS) -> DataFrame:
    """One row per distinct text: text_sha256, n_chars, keep_id, group_size."""
    rows = _with_digest(docs, id_col, text_col)
    # the salt is one value per input partition: copies in a partition are
    # combined before the shuffle, and a text's rows spread over the salts
    rows = rows.withColumn("salt", F.spark_partition_id() % salts)
    salted = rows.groupBy("text_sha256", "salt", "content").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("n"))
    return salted.groupBy("text_sha256", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")).select(
        "text_sha256", F.length("content").alias("n_chars"), "keep_id", "group_size")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = SALTS) -> DataFrame:
    """One row per document: id_col, keep_id, group_size, kept, text_sha256."""
    rows = _with_digest(docs, id_col, text_col).select(
        "id", "text_sha256", F.length("content").alias("n_chars"))
    groups = copy_groups(docs, id_col, text_col, salts)
    return rows.join(groups, ["text_sha256", "n_chars"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = SALTS) -> DataFrame:
    """``docs`` with one row of each text, also where ids are null or repeated."""
    keyed, key = with_row_keys(docs)
    rows = _with_digest(keyed, id_col, text_col, key).withColumn("salt", F.spark_partition_id() % salts)
    # max_by passes over null ids; they count only where a text has no other
    salted = rows.groupBy("text_sha256", "salt", "content").agg(
        F.max("id").alias("id"), F.max_by(key, "id").alias("with_id"), F.max(key).alias("any"))
    kept = salted.groupBy("text_sha256", "content").agg(
        F.coalesce(F.max_by("with_id", "id"), F.max("any")).alias(key))
    return keep_rows(keyed, key, kept.select(key))


def _with_digest(docs: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    content = docs.select(*others, F.col(id_col).alias("id"),
                          ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("content"))
    return content.withColumn("text_sha256", F.sha2("content", 256))
