"""The operators applied to the shared tables: functions of (spark, tables_dir).

Nothing is collected; each returns one row per document, page, piece or hit.
Files and intermediate tables go to the shared folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paybatch.llm import (byte_bpe, centroids, collocations, exact_dedup, line_dedup, minhash, packing, page_text,
                          secret_scan, simhash, token_files, top_k, toxicity, word_tokens)
from paybatch.session import scratch_dir, ship_package
from paybatch.sources.tables import read_table

DOCUMENT_END = 1
FILE_DOCUMENT_END = 2


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    ship_package(spark)
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", page_text.extract_text(pages["html"]).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that others repeat: doc_id, n_lines, n_dropped, kept_sha256."""
    docs = read_table(spark, tables_dir, "documents")
    clean = line_dedup.drop_repeated_lines(docs, line_dedup.build_index(docs))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("clean_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, word_tokens.default_vocabulary(), DOCUMENT_END, keep_ids=False).drop("ids")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_copies(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_files_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents read back from freshly written token files: doc_id, start, n_tokens, ids_crc32."""
    path = scratch_dir(spark, f"token-files-{uuid.uuid4().hex}")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, word_tokens.default_vocabulary(),
                                  FILE_DOCUMENT_END)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k best matches of every fiftieth vector among all others: query_id, rank, vec_id, score."""
    vectors = top_k.rounded(read_table(spark, tables_dir, "embeddings"))
    return top_k.top_k(vectors.filter(F.col("id") % 50 == 0), vectors, k).withColumnRenamed("id", "vec_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out: doc_id, held_out, score, predicted."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", toxicity.score_column(spark, docs["text"], model).alias("score"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the spans, and the spans as text."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))

    def count(rule: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["rule"] == rule)).cast("long").alias(f"n_{rule}")

    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level tokens of every document, and the text that they decode to, as digests."""
    vocabulary = byte_bpe.default_vocabulary()
    encoded = byte_bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each text stays: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share at least 85% of their three-word shingles: doc_id, n_shingles, component_id, kept."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, similarity=85)


def vector_clusters(spark: SparkSession, tables_dir: str, k: int = 40) -> DataFrame:
    """The cluster of every vector of 64 components, with distances and a digest of its centroid."""
    order = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    found = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"), k, passes=5, length=64, order=order)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 closest-knit phrases of every language: lang, rank, phrase, a, l, r, n, score."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
