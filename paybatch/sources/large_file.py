"""One file too large for a task: its records, numbered and split into sub-batches.

Spark reads such a file in splits.  Whatever depends on the records before a
split (their number, the open sub-batch) comes from one small row per split,
added up in file order, so no task holds more than a split's records and the
result does not depend on where the splits begin.

The file may also lie in parts, in a folder, whose names sort in file order.
It needs line breaks: a file without any is one line, and a compressed one is
one split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from paybatch.functions.joins import broadcast_if_small
from paybatch.operators.structure import order_issues
from paybatch.session import stored
from paybatch.sources.text import NON_ASCII, RECORD_SEPARATORS, latin1

SPLIT = ("part", "split_start")
BOM = b"\xEF\xBB\xBF".decode("latin-1")


def _earlier_splits() -> WindowSpec:
    return Window.orderBy(*SPLIT).rowsBetween(Window.unboundedPreceding, -1)


def _add_up(splits: DataFrame, *totals: Column) -> DataFrame:
    """``totals`` over all splits before each one; there is one row per split, so one task can add them up."""
    return broadcast_if_small(splits.select(*SPLIT, *totals))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the file at ``path``: part, split_start, line_no (from 1), line, rec_type.

    Bytes above 127 become '?', a leading byte-order mark and empty lines are
    left out, as in files that are read whole.  The records are written once
    with their place, so a second reading cannot cut the file differently.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("part"), F.col("_metadata.file_block_start").alias("split_start"),
        F.explode(F.split(latin1(F.col("value").cast("binary")), RECORD_SEPARATORS, -1)).alias("line"))
    # the first characters lie beside the line, for steps that need no more than the record's type
    records = stored(lines.filter(F.col("line") != "").select(
        *SPLIT, F.monotonically_increasing_id().alias("place"), "line", F.substring("line", 1, 6).alias("head")))
    splits = records.groupBy(*SPLIT).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(_earlier_splits()), F.lit(0))
    shift = _add_up(splits, (earlier - F.col("first") + 1).alias("shift"))
    numbered = records.join(shift, [*SPLIT]).withColumn("line_no", F.col("place") + F.col("shift"))

    def clean(text: str) -> Column:
        marked = (F.col("line_no") == 1) & F.col(text).startswith(BOM)
        whole = F.when(marked, F.substring(text, len(BOM) + 1, 2147483647)).otherwise(F.col(text))
        return F.regexp_replace(whole, NON_ASCII, "?")

    return numbered.select(*SPLIT, "line_no", clean("line").alias("line"),
                           F.substring(clean("head"), 1, 3).alias("rec_type"))


def with_file_order(records: DataFrame) -> DataFrame:
    """Adds the numbers of the whole file's first header and first trailer (0: none), which order rules need."""
    def first(kind: str) -> Column:
        return F.coalesce(F.min(F.when(F.col("rec_type") == kind, F.col("line_no"))), F.lit(0))

    header, trailer = records.agg(first("100"), first("300")).first()
    return records.withColumns({"first_header": F.lit(header), "first_trailer": F.lit(trailer)})


def check_record_order(records: DataFrame) -> DataFrame:
    """Records out of envelope order in the file as a whole: line_no, rule, severity."""
    return with_file_order(records).select(F.inline(order_issues())).select("line_no", "rule", "severity")


def split_sub_batches(records: DataFrame) -> DataFrame:
    """The records inside header-to-trailer batches, with their batch_no (from 1) in file order.

    A record belongs to a batch if it is a header, or if the last header or
    trailer before it is a header.
    """
    is_header = F.col("rec_type") == "100"
    mark = F.when(F.col("rec_type").isin("100", "300"), F.col("rec_type"))
    splits = records.groupBy(*SPLIT).agg(
        F.count_if(is_header).alias("n"), F.max_by(mark, F.when(mark.isNotNull(), F.col("line_no"))).alias("mark"))
    state = _add_up(splits, F.coalesce(F.sum("n").over(_earlier_splits()), F.lit(0)).alias("headers_before"),
                    F.last("mark", ignorenulls=True).over(_earlier_splits()).alias("mark_before"))
    in_split = Window.partitionBy(*SPLIT).orderBy("line_no")
    placed = records.select(
        "*", F.count_if(is_header).over(in_split.rowsBetween(Window.unboundedPreceding, 0)).alias("headers"),
        F.last(mark, ignorenulls=True).over(in_split.rowsBetween(Window.unboundedPreceding, -1)).alias("mark"))
    inside = is_header | (F.coalesce("mark", "mark_before") == "100")
    return placed.join(state, [*SPLIT]).filter(inside).select(
        *records.columns, (F.col("headers_before") + F.col("headers")).alias("batch_no"))


def check_large_file(spark: SparkSession, path: str) -> DataFrame:
    """The sub-batches of the file at ``path``: batch_no, first_line, last_line, n_details, n_order_issues."""
    return split_sub_batches(with_file_order(read_records(spark, path))).groupBy("batch_no").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
        F.count_if(F.col("rec_type") == "200").alias("n_details"),
        F.sum(F.size(order_issues())).alias("n_order_issues"))
