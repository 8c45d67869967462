"""Field rules of the generic layout and the control totals of each file.

Header: date 10-17, service id 28-35.  Detail: movement date 10-17, cents
18-32.  Trailer: detail count 10-17, total cents 18-32.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paybatch.functions.text import compact, field, parse_date_rule, parse_number_rule, strip_blank

# Severity of each field rule; every rule but the blank service id is critical.
FIELD_SEVERITY = {"blank_date": "C", "bad_date": "C", "blank_number": "C",
                  "not_numeric": "C", "blank_service": "W"}


def with_field_checks(records: DataFrame) -> DataFrame:
    """Adds the_date, n, cents and rules (fired field rules in field order)."""
    is_h, is_d, is_t = (F.col("rec_type") == t for t in ("100", "200", "300"))
    date_val, date_rule = parse_date_rule(field("line", 10, 17))
    n_val, n_rule = parse_number_rule(field("line", 10, 17), "long")
    cents_val, cents_rule = parse_number_rule(field("line", 18, 32))
    blank_service = F.when(strip_blank(field("line", 28, 35)) == "", F.lit("blank_service"))
    rules = (F.when(is_h, compact(date_rule, blank_service))
             .when(is_d, compact(date_rule, cents_rule))
             .when(is_t, compact(n_rule, cents_rule)))
    return records.select(
        "*",
        F.when(is_h | is_d, date_val).alias("the_date"),
        F.when(is_t, n_val).alias("n"),
        F.when(is_d | is_t, cents_val).alias("cents"),
        rules.alias("rules"),
    )


def check_fields(records: DataFrame) -> DataFrame:
    """Columns: file_id, line_no, rec_type, the_date, n, cents, rules."""
    typed = records.filter(F.col("rec_type").isin("100", "200", "300"))
    return with_field_checks(typed).select(
        "file_id", "line_no", "rec_type", "the_date", "n", "cents", "rules")


def file_totals(checked: DataFrame) -> DataFrame:
    """Per file with records: detail count and sum, first trailer's figures.

    Input: records with field checks and file facts.  Output: file_id,
    n_details, detail_sum, trailer_count, trailer_sum, has_trailer,
    trailer_count_ok, trailer_sum_ok.  One small shuffle: the aggregate is
    combined map-side, where a file's records all live.
    """
    is_d = F.col("rec_type") == "200"
    first_trailer = F.col("line_no") == F.col("first_trailer")
    totals = checked.groupBy("file_id").agg(
        F.count_if(is_d).alias("n_details"),
        F.sum(F.when(is_d, F.coalesce("cents", F.lit(0).cast("decimal(38,0)")))).alias("detail_sum"),
        F.max(F.when(first_trailer, F.col("n"))).alias("trailer_count"),
        F.max(F.when(first_trailer, F.col("cents"))).alias("trailer_sum"),
        F.max(first_trailer).alias("has_trailer"),
    )
    return totals.select(
        "file_id", "n_details",
        F.coalesce("detail_sum", F.lit(0)).cast("decimal(38,0)").alias("detail_sum"),
        "trailer_count", F.col("trailer_sum").cast("decimal(38,0)").alias("trailer_sum"),
        F.coalesce("has_trailer", F.lit(False)).alias("has_trailer"),
    )


def mismatch_flags(totals: DataFrame) -> list[Column]:
    return [
        F.coalesce(F.col("trailer_count") != F.col("n_details"), F.lit(False)).alias("count_mismatch"),
        F.coalesce(F.col("trailer_sum") != F.col("detail_sum"), F.lit(False)).alias("sum_mismatch"),
    ]


def check_control_totals(totals: DataFrame) -> DataFrame:
    """Columns: file_id, n_details, detail_sum, trailer_count, trailer_sum,
    count_mismatch, sum_mismatch."""
    return totals.select("file_id", "n_details", "detail_sum", "trailer_count", "trailer_sum",
                         *mismatch_flags(totals))


def sub_batch_control_totals(batched: DataFrame) -> DataFrame:
    """Control totals of every header-to-trailer sub-batch against its own trailer.

    Input: records of sub-batches (file_id, batch_no, line_no, line).  A file
    with several sub-batches is otherwise checked only against its first
    trailer, so errors in later sub-batches would go unseen.

    Columns: file_id, batch_no, n_details, detail_sum, has_trailer,
    trailer_count, trailer_sum, count_mismatch, sum_mismatch.  One
    aggregation per (file, sub-batch), combined map-side where the file's
    records already are.
    """
    checked = with_field_checks(batched.select(
        "file_id", "batch_no", "line_no", "line", F.substring("line", 1, 3).alias("rec_type")))
    is_d = F.col("rec_type") == "200"
    is_t = F.col("rec_type") == "300"
    zero = F.lit(0).cast("decimal(38,0)")
    totals = checked.groupBy("file_id", "batch_no").agg(
        F.count_if(is_d).alias("n_details"),
        F.coalesce(F.sum(F.when(is_d, F.coalesce("cents", zero))), zero)
        .cast("decimal(38,0)").alias("detail_sum"),
        F.max(is_t).alias("has_trailer"),
        F.max(F.when(is_t, F.col("n"))).alias("trailer_count"),
        F.max(F.when(is_t, F.col("cents"))).cast("decimal(38,0)").alias("trailer_sum"),
    )
    return totals.select(
        "file_id", "batch_no", "n_details", "detail_sum", "has_trailer", "trailer_count",
        "trailer_sum", *mismatch_flags(totals))
