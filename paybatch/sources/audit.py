"""Per-file byte profile and the encoding audit.

``profile_files`` turns each readable file into one row holding its byte
facts (newline style, BOM, NUL, non-ASCII count), its sanitised records as an
array, and the order facts of those records.  Every later per-file rule reads
these columns, and Catalyst prunes whichever a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paybatch.functions.text import compact
from paybatch.sources.text import NON_ASCII, has_bom, latin1, split_records, without_bom


def profile_files(readable_files: DataFrame) -> DataFrame:
    """One row per readable file: byte facts, sanitised text facts and records.

    Input rows hold file_id and data; other columns are carried.  Output adds
    newline, has_bom, has_nul, n_non_ascii, n_body_bytes, recs, and the order
    facts n_records, first_header, first_trailer, n_headers, n_details,
    n_trailers, last_type, detail_lines.
    """
    carried = [c for c in readable_files.columns if c != "data"]
    raw = latin1(F.col("data"))
    body = latin1(without_bom(F.col("data")))
    step1 = readable_files.select(
        *carried,
        F.when(raw.contains("\r\n"), "CRLF").when(raw.contains("\n"), "LF")
        .otherwise("NONE").alias("newline"),
        F.coalesce(has_bom(F.col("data")), F.lit(False)).alias("has_bom"),
        raw.rlike(r"\x00").alias("has_nul"),
        body.alias("body"),
    )
    # a byte above 127 is one character of two bytes here
    counted = step1.select("*", F.length("body").cast("long").alias("n_body_bytes"),
                           (F.octet_length("body") - F.length("body")).cast("long").alias("n_non_ascii"))
    is_ascii = F.col("n_non_ascii") == 0
    text = counted.select("*", F.when(is_ascii, F.col("body")).otherwise(F.regexp_replace("body", NON_ASCII, "?")).alias("text"))
    step2 = text.select(
        *carried, "newline", "has_bom", "has_nul", "n_non_ascii", "n_body_bytes",
        split_records(F.col("text")).alias("recs"),
        F.when(~is_ascii,
               F.transform(F.regexp_extract_all("body", F.lit(f"({NON_ASCII})"), 1),
                           lambda ch: F.ascii(ch)))
        .otherwise(F.array().cast("array<int>")).alias("codepoints"),
    )
    types = F.transform("recs", lambda r: F.substring(r, 1, 3))
    step3 = step2.select("*", types.alias("types"))
    return step3.select(
        *carried, "newline", "has_bom", "has_nul", "n_non_ascii", "n_body_bytes", "recs",
        "codepoints",
        F.size("recs").cast("long").alias("n_records"),
        F.array_position("types", "100").alias("first_header"),
        F.array_position("types", "300").alias("first_trailer"),
        F.size(F.filter("types", lambda t: t == "100")).cast("long").alias("n_headers"),
        F.size(F.filter("types", lambda t: t == "200")).cast("long").alias("n_details"),
        F.size(F.filter("types", lambda t: t == "300")).cast("long").alias("n_trailers"),
        F.when(F.size("types") > 0, F.element_at("types", -1)).alias("last_type"),
        F.when(F.array_position("types", "100") > 0,
               F.element_at("recs", F.array_position("types", "100").cast("int"))).alias("header_rec"),
        # line numbers of the details in order: detail ordinal k is element k
        F.filter(F.sequence(F.lit(1), F.greatest(F.size("types"), F.lit(1)).cast("int")),
                 lambda i: F.try_element_at("types", i) == "200").alias("detail_lines"),
    )


ENCODING_SEVERITY = {"nul_byte": "C", "no_records": "C", "bom": "W", "non_ascii": "W",
                     "length_not_multiple": "W"}


def encoding_rules() -> F.Column:
    """Sorted names of the encoding rules that fire for a profiled file."""
    return F.array_sort(compact(
        F.when(F.col("has_nul"), F.lit("nul_byte")),
        F.when(F.col("has_bom"), F.lit("bom")),
        F.when(F.col("n_non_ascii") > 0, F.lit("non_ascii")),
        F.when((F.col("newline") == "NONE") & (F.col("n_body_bytes") % 240 != 0),
               F.lit("length_not_multiple")),
        F.when(F.col("n_records") == 0, F.lit("no_records")),
    ))


def audit_encoding(profile: DataFrame) -> DataFrame:
    """Columns: file_id, newline, has_bom, has_nul, n_non_ascii, rules, status."""
    audited = profile.select("file_id", "newline", "has_bom", "has_nul", "n_non_ascii",
                             encoding_rules().alias("rules"))
    critical = F.arrays_overlap("rules", F.array(F.lit("nul_byte"), F.lit("no_records")))
    status = (F.when(critical, "ERROR").when(F.size("rules") > 0, "WARN").otherwise("OK"))
    return audited.withColumn("status", status)
