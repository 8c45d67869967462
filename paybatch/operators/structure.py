"""Record shape, envelope order and sub-batches of type3 files.

Input records carry the order facts of their file (``first_header``,
``first_trailer``, counts, ``last_type``) computed when the file was framed,
so shape, order and envelope rules are plain projections and filters: no
record is shuffled to recover file order.  Only sub-batch splitting needs a
running count and uses a window over each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paybatch.functions.text import compact

RECORD_TYPES = ("100", "200", "300")


def issue(rule: str, severity: str, line_no: Column | None = None) -> Column:
    """An issue struct: rule, severity ('C' critical, 'W' warning), line_no."""
    return F.struct(F.lit(rule).alias("rule"), F.lit(severity).alias("severity"),
                    (line_no if line_no is not None else F.lit(None)).cast("long").alias("line_no"))


def when_issue(cond: Column, rule: str, severity: str, line_no: Column | None = None) -> Column:
    return F.when(cond, issue(rule, severity, line_no))


def shape_issues() -> Column:
    """Per record: wrong length and unknown type (both critical)."""
    return compact(
        when_issue(F.length("line") != 240, "bad_length", "C", F.col("line_no")),
        when_issue(~F.col("rec_type").isin(*RECORD_TYPES), "unknown_type", "C", F.col("line_no")),
    )


def order_issues() -> Column:
    """Per record: the five envelope-order rules (all critical)."""
    line_no, ftr, fhd = F.col("line_no"), F.col("first_trailer"), F.col("first_header")
    is_h, is_d, is_t = (F.col("rec_type") == t for t in RECORD_TYPES)
    trailer_before = (ftr > 0) & (ftr < line_no)
    return compact(
        when_issue(is_h & (line_no != 1), "header_not_first", "C", line_no),
        when_issue(is_h & trailer_before, "header_after_trailer", "C", line_no),
        when_issue(is_d & trailer_before, "detail_after_trailer", "C", line_no),
        when_issue(is_t & (line_no > ftr), "extra_trailer", "C", line_no),
        when_issue(is_t & ((fhd == 0) | (fhd > line_no)), "trailer_before_header", "C", line_no),
    )


def _issue_rows(records: DataFrame, issues: Column) -> DataFrame:
    return (records.select("file_id", F.explode(issues).alias("i"))
            .select("file_id", "i.line_no", "i.rule", "i.severity"))


def check_record_shape(records: DataFrame) -> DataFrame:
    """Columns: file_id, line_no, rule, severity."""
    return _issue_rows(records, shape_issues())


def check_record_order(records: DataFrame) -> DataFrame:
    """Columns: file_id, line_no, rule, severity."""
    return _issue_rows(records, order_issues())


def envelope_rules() -> Column:
    """Per profiled file: envelope rules in fixed order, or ['empty_file']."""
    return F.when(F.col("n_records") == 0, F.array(F.lit("empty_file"))).otherwise(compact(
        F.when(F.col("n_headers") == 0, F.lit("no_header")),
        F.when(F.col("n_details") == 0, F.lit("no_detail")),
        F.when(F.col("n_trailers") == 0, F.lit("no_trailer")),
        F.when(F.col("last_type") != "300", F.lit("last_not_trailer")),
    ))


def check_envelope(profile: DataFrame) -> DataFrame:
    """Columns: file_id, n_records, n_headers, n_details, n_trailers, rules."""
    return profile.select("file_id", "n_records", "n_headers", "n_details", "n_trailers",
                          envelope_rules().alias("rules"))


def split_sub_batches(records: DataFrame) -> DataFrame:
    """Records inside header-to-trailer batches: file_id, line_no, batch_no, line.

    A header opens a batch; the batch's first trailer (kept), the next header
    or the end of the file closes it.  Records before the first header and
    between a closing trailer and the next header are dropped.
    """
    in_file = Window.partitionBy("file_id").orderBy("line_no")
    upto = in_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    is_h = (F.col("rec_type") == "100").cast("int")
    is_t = (F.col("rec_type") == "300").cast("int")
    step = records.select(
        "file_id", "line_no", "line", "rec_type",
        F.sum(is_h).over(upto).alias("batch_no"),
        F.coalesce(F.sum(is_t).over(before), F.lit(0)).alias("trailers_before"),
    )
    # trailers seen before the batch's header: the running value at the last header
    step = step.withColumn(
        "trailers_at_open",
        F.max(F.when(F.col("rec_type") == "100", F.col("trailers_before"))).over(upto))
    kept = step.filter((F.col("batch_no") > 0)
                       & (F.col("trailers_before") == F.col("trailers_at_open")))
    return kept.select("file_id", "line_no", F.col("batch_no").cast("int").alias("batch_no"), "line")
