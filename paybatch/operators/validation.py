"""Validation of whole files: structure, encoding and content issues.

Issues are rows (structs), never exceptions.  Every record's issues are
computed in one projection over the exploded records; one ``groupBy`` per
file then gathers them with the file's totals, and file-level rules are added
on the aggregated row.  Because a file's records are produced by the task
that framed it, the aggregate is complete map-side and only one row per file
crosses the shuffle.

Sections: ``estrutura`` (structure), ``encoding`` and ``conteudo`` (content).
Severities: ``C`` critical and ``W`` warning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paybatch.functions.text import compact
from paybatch.operators.fields import with_field_checks
from paybatch.operators.structure import RECORD_TYPES, envelope_rules, order_issues, shape_issues
from paybatch.sources.audit import encoding_rules

SECTIONS = ("estrutura", "encoding", "conteudo")

# MAC content rule parameters: the expected number of details and the detail
# ordinals that are always flagged for review.
EXPECTED_DETAILS = 10
FLAG_ORDINALS = (2, 5)

# English wording of each rule, used in report messages.
MESSAGES = {
    "bad_length": "record length is not 240",
    "unknown_type": "unknown record type",
    "header_not_first": "header is not the first record",
    "header_after_trailer": "header after a trailer",
    "detail_after_trailer": "detail after a trailer",
    "extra_trailer": "further trailer",
    "trailer_before_header": "trailer before any header",
    "empty_file": "file has no records",
    "no_header": "no header record",
    "no_detail": "no detail record",
    "no_trailer": "no trailer record",
    "last_not_trailer": "last record is not a trailer",
    "nul_byte": "file contains NUL bytes",
    "bom": "file starts with a UTF-8 byte-order mark",
    "non_ascii": "non-ASCII bytes replaced by '?'",
    "length_not_multiple": "no line breaks and length is not a multiple of 240",
    "no_records": "no records found",
    "blank_date": "date is blank",
    "bad_date": "date is not a valid yyyyMMdd date",
    "blank_number": "required number is blank",
    "not_numeric": "number is not numeric",
    "blank_service": "service id is blank",
    "extra_header": "further header ignored",
    "count_mismatch": "trailer detail count differs from the details",
    "sum_mismatch": "trailer total differs from the sum of the details",
    "bad_amount": "detail amount is not numeric",
    "bad_header_date": "header date is invalid",
    "detail_count": "unexpected number of details",
    "bad_trailer_field": "trailer count or total is not numeric",
    "flagged_detail": "detail flagged for review",
    "no_block_marker": "no detail carries a block marker",
    "unmatched_detail": "detail has no grant record",
    "occurrence_16": "CPF and account differ from the grant record (code 16)",
    "occurrence_17": "CPF differs from the grant record (code 17)",
}


def make_issue(section: str, rule: Column | str, severity: Column | str,
               line_no: Column | None) -> Column:
    rule = F.lit(rule) if isinstance(rule, str) else rule
    severity = F.lit(severity) if isinstance(severity, str) else severity
    return F.struct(
        F.lit(section).alias("section"), rule.alias("rule"), severity.alias("severity"),
        (line_no if line_no is not None else F.lit(None)).cast("long").alias("line_no"))


def _restamp(issues: Column, section: str) -> Column:
    """Structure helpers give (rule, severity, line_no); add the section."""
    return F.transform(issues, lambda i: make_issue(section, i["rule"], i["severity"], i["line_no"]))


def _field_issues(section: str) -> Column:
    return F.transform("rules", lambda r: make_issue(
        section, r, F.when(r == "blank_service", "W").otherwise("C"), F.col("line_no")))


def is_mac_name(name: Column) -> Column:
    return F.upper(name).contains("MAC")


def record_issue_array(flag_ordinals: Sequence[int] = FLAG_ORDINALS) -> Column:
    """All record-level issues of one checked record, both content rule sets."""
    line_no = F.col("line_no")
    is_h, is_d, is_t = (F.col("rec_type") == t for t in RECORD_TYPES)
    first_h = line_no == F.col("first_header")
    first_t = line_no == F.col("first_trailer")
    mac = F.col("mac_rules")
    extra = [
        F.when(is_h & ~first_h, make_issue("conteudo", "extra_header", "W", line_no)),
        F.when(is_t & ~first_t, make_issue("conteudo", "extra_trailer", "C", line_no)),
    ]
    generic = F.concat(
        F.when(first_h | is_d | first_t, _field_issues("conteudo"))
        .otherwise(F.array().cast(_ISSUE_ARRAY)),
        compact(*extra))
    cents_rule = F.try_element_at(F.filter("rules", lambda r: r.isin("blank_number", "not_numeric")), F.lit(-1))
    trailer_bad = F.size(F.filter("rules", lambda r: r.isin("blank_number", "not_numeric")))
    mac_rules = F.concat(
        compact(
            *extra,
            F.when(~F.col("rec_type").isin(*RECORD_TYPES),
                   make_issue("conteudo", "unknown_type", "C", line_no)),
            F.when(is_d & cents_rule.isNotNull(), make_issue("conteudo", "bad_amount", "C", line_no)),
            F.when(first_h & F.exists("rules", lambda r: r.isin("blank_date", "bad_date")),
                   make_issue("conteudo", "bad_header_date", "C", line_no)),
            F.when(is_d & F.array_contains("flagged_lines", line_no),
                   make_issue("conteudo", "flagged_detail", "W", line_no)),
        ),
        F.when(first_t, F.array_repeat(make_issue("conteudo", "bad_trailer_field", "C", line_no),
                                       trailer_bad))
        .otherwise(F.array().cast(_ISSUE_ARRAY)),
    )
    structure = F.concat(_restamp(shape_issues(), "estrutura"),
                         _restamp(order_issues(), "estrutura"))
    return F.concat(structure, F.when(mac, mac_rules).otherwise(generic))


_ISSUE_ARRAY = "array<struct<section:string,rule:string,severity:string,line_no:bigint>>"


def with_flagged_lines(profile: DataFrame, flag_ordinals: Sequence[int] = FLAG_ORDINALS) -> DataFrame:
    """Adds flagged_lines: line numbers of the flagged detail ordinals, ascending.

    The list has at most ``len(flag_ordinals)`` entries, so it is cheap to
    repeat on every record of the file.
    """
    flagged = F.array_sort(F.filter(
        F.array(*[F.try_element_at("detail_lines", F.lit(k)) for k in flag_ordinals]),
        lambda x: x.isNotNull()))
    return profile.withColumn("flagged_lines", flagged.cast("array<bigint>")).withColumn(
        "company", F.substring("header_rec", 18, 10)).withColumn("mac_rules", is_mac_name(F.col("name")))


# Per-file values repeated on each record: scalars and the short flagged list
# only.  Arrays that grow with the file never ride along with its records.
PER_FILE_FACTS = ("lot_id", "name", "newline", "has_bom", "has_nul", "n_non_ascii", "n_body_bytes",
                  "n_records", "first_header", "first_trailer", "n_headers", "n_details",
                  "n_trailers", "last_type", "company", "flagged_lines", "mac_rules")


def file_summary(profile: DataFrame, expected_details: int = EXPECTED_DETAILS,
                 flag_ordinals: Sequence[int] = FLAG_ORDINALS) -> DataFrame:
    """One row per profiled file with all its issues and totals.

    Columns: file_id, the per-file facts, n_details_checked, detail_sum,
    trailer_count, trailer_sum, count_mismatch, sum_mismatch, is_mac and
    ``issues`` (array of section/rule/severity/line_no structs).
    """
    prof = with_flagged_lines(profile, flag_ordinals)
    facts = [c for c in PER_FILE_FACTS if c in prof.columns]
    exploded = prof.select("file_id", *facts, F.posexplode_outer("recs").alias("pos", "line"))
    records = exploded.select(
        "*", (F.col("pos") + 1).cast("long").alias("line_no"),
        F.substring("line", 1, 3).alias("rec_type"))
    has_line = F.col("line").isNotNull()
    checked = with_field_checks(records).withColumn("found", F.when(has_line, record_issue_array(flag_ordinals)))
    is_d = F.col("rec_type") == "200"
    first_t = F.col("line_no") == F.col("first_trailer")
    agg = checked.groupBy("file_id").agg(
        *[F.any_value(c).alias(c) for c in facts],
        F.flatten(F.collect_list(F.when(F.size("found") > 0, F.col("found")))).alias("rec_issues"),
        F.sum(F.when(is_d, F.coalesce("cents", F.lit(0).cast("decimal(38,0)")))).alias("detail_sum"),
        F.max(F.when(first_t, F.col("n"))).alias("trailer_count"),
        F.max(F.when(first_t, F.col("cents"))).alias("trailer_sum"),
        F.array_sort(F.collect_list(F.when(is_d & (F.substring("line", 36, 3) == "BLQ"),
                                           F.col("line_no")))).alias("blocked_lines"),
    )
    agg = agg.select(
        "*",
        F.coalesce("detail_sum", F.lit(0)).cast("decimal(38,0)").alias("detail_sum_"),
        is_mac_name(F.col("name")).alias("is_mac"),
    ).drop("detail_sum").withColumnRenamed("detail_sum_", "detail_sum")
    agg = agg.withColumn("trailer_sum", F.col("trailer_sum").cast("decimal(38,0)"))
    count_mismatch = F.coalesce(F.col("trailer_count") != F.col("n_details"), F.lit(False))
    sum_mismatch = F.coalesce(F.col("trailer_sum") != F.col("detail_sum"), F.lit(False))
    agg = agg.withColumn("count_mismatch", count_mismatch).withColumn("sum_mismatch", sum_mismatch)

    has_records = F.col("n_records") > 0
    envelope = F.transform(envelope_rules(), lambda r: make_issue("estrutura", r, "C", None))
    encoding = F.transform(encoding_rules(), lambda r: make_issue(
        "encoding", r, F.when(r.isin("nul_byte", "no_records"), "C").otherwise("W"), None))
    generic_file = compact(
        F.when(has_records & (F.col("n_headers") == 0), make_issue("conteudo", "no_header", "C", None)),
        F.when(has_records & (F.col("n_trailers") == 0), make_issue("conteudo", "no_trailer", "C", None)),
        F.when(has_records & F.col("count_mismatch"), make_issue("conteudo", "count_mismatch", "C", None)),
        F.when(has_records & F.col("sum_mismatch"), make_issue("conteudo", "sum_mismatch", "C", None)),
    )
    mac_file = compact(
        F.when(F.col("n_headers") == 0, make_issue("conteudo", "no_header", "C", None)),
        F.when(F.col("n_details") != expected_details,
               make_issue("conteudo", "detail_count", "C", None)),
        F.when(F.col("count_mismatch"), make_issue("conteudo", "count_mismatch", "C", None)),
        F.when(F.col("sum_mismatch"), make_issue("conteudo", "sum_mismatch", "C", None)),
        F.when(F.size("blocked_lines") == 0, make_issue("conteudo", "no_block_marker", "W", None)),
    )
    issues = F.concat(
        F.coalesce("rec_issues", F.array().cast(_ISSUE_ARRAY)),
        envelope, encoding,
        F.when(F.col("is_mac"), mac_file).otherwise(generic_file))
    return agg.withColumn("issues", issues).drop("rec_issues", "mac_rules")


# ------------------------------------------------------------------ views

def section_issues(summary: DataFrame, section: str) -> Column:
    return F.filter("issues", lambda i: i["section"] == section)


def count_severity(issues: Column, severity: str) -> Column:
    return F.size(F.filter(issues, lambda i: i["severity"] == severity)).cast("long")


def section_status(issues: Column) -> Column:
    return (F.when(F.exists(issues, lambda i: i["severity"] == "C"), "ERROR")
            .when(F.size(issues) > 0, "WARN").otherwise("OK"))


def status_code(*statuses: Column) -> Column:
    worst = F.greatest(*[F.when(s == "ERROR", 2).when(s == "WARN", 1).otherwise(0) for s in statuses])
    return worst.cast("int")


def rollup_status(summary: DataFrame) -> DataFrame:
    """Columns: file_id, estrutura, encoding, conteudo, status_code."""
    out = summary.select("file_id", *[section_status(section_issues(summary, s)).alias(s)
                                      for s in SECTIONS])
    return out.withColumn("status_code", status_code(*[F.col(s) for s in SECTIONS]))


def _content_view(summary: DataFrame) -> DataFrame:
    content = section_issues(summary, "conteudo")
    return summary.select(
        "*",
        count_severity(content, "C").alias("n_critical"),
        count_severity(content, "W").alias("n_warning"),
        F.array_sort(F.array_distinct(F.transform(content, lambda i: i["rule"]))).alias("rules"))


def validate_generic(summary: DataFrame) -> DataFrame:
    """Columns: file_id, n_critical, n_warning, rules, detail_sum, trailer_sum."""
    generic = summary.filter(~F.col("is_mac") & (F.col("n_records") > 0))
    return _content_view(generic).select("file_id", "n_critical", "n_warning", "rules",
                                         "detail_sum", "trailer_sum")


def validate_mac(summary: DataFrame) -> DataFrame:
    """Columns: file_id, n_critical, n_warning, rules, flagged_lines, blocked_lines."""
    mac = summary.filter(F.col("is_mac"))
    return _content_view(mac).select("file_id", "n_critical", "n_warning", "rules",
                                     "flagged_lines", "blocked_lines")


def message(issue: Column) -> Column:
    """Report text of one issue, prefixed 'Linha N: ' when it has a line."""
    text = F.coalesce(F.element_at(F.create_map(*[x for k, v in MESSAGES.items()
                                                  for x in (F.lit(k), F.lit(v))]), issue["rule"]),
                      issue["rule"])
    text = F.concat(text, F.lit(" ["), issue["rule"], F.lit("]"))
    return F.when(issue["line_no"].isNotNull(),
                  F.concat(F.lit("Linha "), issue["line_no"].cast("string"), F.lit(": "), text)
                  ).otherwise(text)


def ordered_messages(issues: Column, severity: str) -> Column:
    """Messages of one severity: sections in order, then by line (file-level last)."""
    rank = F.create_map(*[x for i, s in enumerate(SECTIONS) for x in (F.lit(s), F.lit(i))])
    keyed = F.transform(F.filter(issues, lambda i: i["severity"] == severity), lambda i: F.struct(
        F.element_at(rank, i["section"]).alias("s"),
        F.coalesce(i["line_no"], F.lit(2 ** 62)).alias("l"),
        message(i).alias("m")))
    return F.transform(F.sort_array(keyed), lambda k: k["m"])


def collect_issues(summary: DataFrame) -> DataFrame:
    """Columns: file_id, n_errors, n_warnings, errors, warnings."""
    return summary.select(
        "file_id",
        count_severity(F.col("issues"), "C").alias("n_errors"),
        count_severity(F.col("issues"), "W").alias("n_warnings"),
        ordered_messages(F.col("issues"), "C").alias("errors"),
        ordered_messages(F.col("issues"), "W").alias("warnings"),
    )



def check_control_totals(summary: DataFrame) -> DataFrame:
    """Columns: file_id, n_details, detail_sum, trailer_count, trailer_sum,
    count_mismatch, sum_mismatch (files with at least one record)."""
    return summary.filter(F.col("n_records") > 0).select(
        "file_id", "n_details", "detail_sum", "trailer_count", "trailer_sum",
        "count_mismatch", "sum_mismatch")
