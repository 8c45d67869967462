"""Dashboards over the reconciliation and validation results.

All of these are aggregations over tables the other operators produce.  Keys
that can be hot (a benefit number, a month, a lot) are only ever grouped with
partial aggregation, never collected whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paybatch.functions.text import digits_to_cents
from paybatch.operators.structure import envelope_rules, order_issues, shape_issues
from paybatch.sources.audit import encoding_rules
from paybatch.sources.lots import is_data_file


def _mac_files(pairs: DataFrame, listing: DataFrame) -> DataFrame:
    """lot_id, file_id and mtime of every pair's MAC file."""
    return pairs.select("lot_id", F.col("mac_file_id").alias("file_id")).join(
        listing.select("file_id", "mtime"), "file_id")


def discrepancies_by_month(pairs: DataFrame, listing: DataFrame, by_lot: DataFrame) -> DataFrame:
    """Columns: month, occurrence, n_rows, total_cents."""
    months = _mac_files(pairs, listing).select(
        "lot_id", F.trunc("mtime", "month").alias("month"))
    return (by_lot.join(months, "lot_id")
            .groupBy("month", "occurrence")
            .agg(F.count("*").alias("n_rows"),
                 F.sum(digits_to_cents(F.col("valor"))).cast("decimal(38,0)").alias("total_cents")))


def repeat_discrepancy_benefits(by_lot: DataFrame) -> DataFrame:
    """Columns: nb, n_lots, n_16, n_17, total_cents (benefits coded in 2+ lots)."""
    coded = by_lot.filter(F.col("occurrence").isin("16", "17"))
    # one row per (nb, lot) first, so the distinct-lot count is a plain count
    per_lot = coded.groupBy("nb", "lot_id").agg(
        F.count_if(F.col("occurrence") == "16").alias("n_16"),
        F.count_if(F.col("occurrence") == "17").alias("n_17"),
        F.sum(digits_to_cents(F.col("valor"))).alias("cents"))
    per_nb = per_lot.groupBy("nb").agg(
        F.count("*").alias("n_lots"), F.sum("n_16").alias("n_16"), F.sum("n_17").alias("n_17"),
        F.sum("cents").cast("decimal(38,0)").alias("total_cents"))
    return per_nb.filter(F.col("n_lots") >= 2)


def duplicate_payload_copies(payloads: DataFrame) -> DataFrame:
    """Columns: file_id, first_file_id, n_copies (byte-identical contents).

    Contents are keyed by their length and two independent digests (SHA-256
    and MD5); files agree on all three only when their bytes are equal, short
    of a simultaneous collision of both digests.  Only the small key rows are
    shuffled, never the contents, and no group is collected into one row.
    """
    keyed = payloads.filter(F.col("content").isNotNull() & (F.length("content") > 0)).select(
        "file_id", F.sha2("content", 256).alias("sha"), F.md5("content").alias("md5"),
        F.length("content").alias("n"))
    key = ["sha", "md5", "n"]
    groups = (keyed.groupBy(*key)
              .agg(F.min("file_id").alias("first_file_id"), F.count("*").alias("n_copies"))
              .filter(F.col("n_copies") >= 2))
    return keyed.join(groups, key).select("file_id", "first_file_id", "n_copies")


def rule_frequency_by_lot(profile: DataFrame) -> DataFrame:
    """Columns: lot_id, rule, n_issues, n_files.

    Record rules (shape, order) and file rules (envelope, encoding) come out
    of one pass: file rules ride on each file's first record (or on the empty
    file's single outer row).
    """
    facts = ["file_id", "lot_id", "n_records", "first_header", "first_trailer", "n_headers",
             "n_details", "n_trailers", "last_type", "newline", "has_bom", "has_nul",
             "n_non_ascii", "n_body_bytes"]
    rows = profile.select(*facts, F.posexplode_outer("recs").alias("pos", "line")).select(
        *facts, "pos", "line", (F.col("pos") + 1).cast("long").alias("line_no"),
        F.substring("line", 1, 3).alias("rec_type"))
    record_rules = F.when(F.col("line").isNotNull(), F.transform(
        F.concat(shape_issues(), order_issues()), lambda i: i["rule"])).otherwise(
        F.array().cast("array<string>"))
    file_rules = F.when(F.col("pos").isNull() | (F.col("pos") == 0),
                        F.concat(envelope_rules(), encoding_rules())).otherwise(
        F.array().cast("array<string>"))
    issues = rows.select(
        "lot_id", "file_id", F.explode(F.concat(record_rules, file_rules)).alias("rule"))
    per_file = issues.groupBy("lot_id", "rule", "file_id").agg(F.count("*").alias("n"))
    return per_file.groupBy("lot_id", "rule").agg(
        F.sum("n").cast("long").alias("n_issues"), F.count("*").alias("n_files"))


def control_total_failures_by_company(summary: DataFrame) -> DataFrame:
    """Columns: company, n_files, n_count_mismatch, n_sum_mismatch, abs_diff."""
    rows = summary.filter(F.col("n_records") > 0).select(
        "company", "count_mismatch", "sum_mismatch",
        F.when(F.col("trailer_sum").isNotNull(),
               F.abs(F.col("trailer_sum") - F.col("detail_sum"))).alias("diff"))
    return rows.groupBy("company").agg(
        F.count("*").alias("n_files"),
        F.count_if("count_mismatch").alias("n_count_mismatch"),
        F.count_if("sum_mismatch").alias("n_sum_mismatch"),
        F.coalesce(F.sum("diff"), F.lit(0)).cast("decimal(38,0)").alias("abs_diff"))


def reconciler_disagreement(by_benefit: DataFrame, by_lot: DataFrame) -> DataFrame:
    """Columns: lot_id, line_no, lote, nb, benefit_code, lot_code."""
    benefit = by_benefit.select("lot_id", "line_no", F.substring("line", 9, 2).alias("lote"), "nb",
                                F.col("occurrence").alias("benefit_code"))
    lot = by_lot.select("lot_id", "lote", "nb", F.col("occurrence").alias("lot_code"))
    joined = benefit.join(lot, ["lot_id", "lote", "nb"], "left")
    return joined.filter(~F.col("benefit_code").eqNullSafe(F.col("lot_code"))).select(
        "lot_id", "line_no", "lote", "nb", "benefit_code", "lot_code")


def lot_discrepancy_rates(pairs: DataFrame, cogrouped: DataFrame, by_lot: DataFrame) -> DataFrame:
    """Columns: lot_id, records_mac, n_16, n_17, n_99, rate.

    records_mac is the number of deduplicated MAC keys: co-grouped lot keys
    that the MAC side holds.
    """
    records = cogrouped.groupBy("lot_id").agg(F.count_if(F.col("n_mac") > 0).alias("records_mac"))
    codes = by_lot.groupBy("lot_id").agg(
        *[F.count_if(F.col("occurrence") == c).alias(f"n_{c}") for c in ("16", "17", "99")])
    out = pairs.select("lot_id").join(records, "lot_id", "left").join(codes, "lot_id", "left")
    zero = F.lit(0).cast("long")
    out = out.select("lot_id", F.coalesce("records_mac", zero).alias("records_mac"),
                     *[F.coalesce(f"n_{c}", zero).alias(f"n_{c}") for c in ("16", "17", "99")])
    rate = F.when(F.col("records_mac") > 0,
                  (F.col("n_16") + F.col("n_17")).cast("double") / F.col("records_mac"))
    return out.withColumn("rate", rate)


def unpaired_lots(discovered: DataFrame, listing: DataFrame, pairs: DataFrame) -> DataFrame:
    """Columns: lot_id, n_data_files, has_mac, has_con."""
    data = listing.filter(is_data_file(F.col("name"))).groupBy("lot_id").agg(
        F.max(F.upper("name").contains("MAC")).alias("has_mac"),
        F.max(F.upper("name").contains("CON")).alias("has_con"))
    out = (discovered.join(pairs.select("lot_id"), "lot_id", "left_anti")
           .join(data, "lot_id", "left"))
    return out.select("lot_id", "n_data_files",
                      F.coalesce("has_mac", F.lit(False)).alias("has_mac"),
                      F.coalesce("has_con", F.lit(False)).alias("has_con"))


def encoding_profile_by_lot(listing_flags: DataFrame, profile: DataFrame) -> DataFrame:
    """Columns: lot_id, n_files, n_unreadable, n_zip, n_crlf, n_lf, n_none, n_bom, n_nul, n_cp500.

    ``listing_flags`` holds lot_id, unreadable and is_zip per payloads row;
    ``profile`` holds lot_id, newline, has_bom, has_nul and charset per
    readable file.
    """
    files = listing_flags.groupBy("lot_id").agg(
        F.count("*").alias("n_files"),
        F.count_if("unreadable").alias("n_unreadable"),
        F.count_if(F.coalesce("is_zip", F.lit(False))).alias("n_zip"))
    audited = profile.groupBy("lot_id").agg(
        F.count_if(F.col("newline") == "CRLF").alias("n_crlf"),
        F.count_if(F.col("newline") == "LF").alias("n_lf"),
        F.count_if(F.col("newline") == "NONE").alias("n_none"),
        F.count_if("has_bom").alias("n_bom"),
        F.count_if("has_nul").alias("n_nul"),
        F.count_if(F.col("charset") == "cp500").alias("n_cp500"))
    zero = F.lit(0).cast("long")
    cols = ["n_crlf", "n_lf", "n_none", "n_bom", "n_nul", "n_cp500"]
    return files.join(audited, "lot_id", "left").select(
        "lot_id", "n_files", "n_unreadable", "n_zip", *[F.coalesce(c, zero).alias(c) for c in cols])


def sender_rule_trend(summary: DataFrame, listing: DataFrame) -> DataFrame:
    """Columns: company, month, rule, n_files, n_sender_files, share.

    Per sending company (columns 18-27 of a file's first header, null
    without one) and month of the file's modification time: for every rule
    that fired in the file's structure, encoding or content section, how many
    of the sender's files that month broke it, out of all its readable files.
    Rules are made distinct per file before counting, and both counts are
    partial aggregations, so a sender with a large share of all files is
    never gathered into one task.
    """
    files = summary.select("file_id", "company", "issues").join(
        listing.select("file_id", F.trunc("mtime", "month").alias("month")), "file_id")
    senders = files.groupBy("company", "month").agg(F.count("*").alias("n_sender_files"))
    rules = (files.select("company", "month", "file_id",
                          F.explode_outer(F.array_distinct(F.transform("issues", lambda i: i["rule"])))
                          .alias("rule"))
             .filter(F.col("rule").isNotNull())
             .groupBy("company", "month", "rule").agg(F.count("*").alias("n_files")))
    # files without a header form their own sender group (null company), so
    # the join must treat null as a value
    r, s = rules.alias("r"), senders.alias("s")
    joined = r.join(s, F.col("r.company").eqNullSafe(F.col("s.company"))
                    & (F.col("r.month") == F.col("s.month")))
    return joined.select(
        "r.company", "r.month", "r.rule", "r.n_files", "s.n_sender_files",
        (F.col("r.n_files") / F.col("s.n_sender_files")).alias("share"))


def ledger_latest_status(ledger: DataFrame) -> DataFrame:
    """Columns: lot_id, ts, mac, con, status, n_runs."""
    rank = F.when(F.col("status") == "ERROR", 2).when(F.col("status") == "WARN", 1).otherwise(0)
    latest = ledger.groupBy("lot_id").agg(
        F.max_by(F.struct("ts", "mac", "con", "status"),
                 F.struct("ts", rank.alias("rank"), "mac", "con")).alias("l"),
        F.count("*").alias("n_runs"))
    return latest.select("lot_id", "l.ts", "l.mac", "l.con", "l.status", "n_runs")


def benefit_account_conflicts(mac_deduped: DataFrame) -> DataFrame:
    """Columns: nb, n_files, n_accounts, accounts (sorted distinct).

    Distinct (nb, account) and (nb, file) pairs are counted separately, so a
    benefit number seen in very many files never gathers those files in one
    task; the only list built is the output's list of accounts.
    """
    accounts = (mac_deduped.select("nb", "conta").distinct().groupBy("nb")
                .agg(F.count("*").alias("n_accounts"),
                     F.sort_array(F.collect_list("conta")).alias("accounts"))
                .filter(F.col("n_accounts") >= 2))
    files = mac_deduped.select("nb", "file_id").distinct().groupBy("nb").agg(
        F.count("*").alias("n_files"))
    return accounts.join(files, "nb").select("nb", "n_files", "n_accounts", "accounts")


def approx_distinct_benefits_by_month(mac_details: DataFrame) -> DataFrame:
    """Columns: month, est_distinct, n_rows (details of paired MAC files).

    ``approx_count_distinct`` with a 1% relative standard deviation keeps
    estimates well inside 5% while merging fixed-size sketches per month.
    """
    return mac_details.groupBy(F.trunc("mtime", "month").alias("month")).agg(
        F.approx_count_distinct("nb", 0.01).cast("double").alias("est_distinct"),
        F.count("*").alias("n_rows"))


def amount_quantiles_by_kind(checked_details: DataFrame) -> DataFrame:
    """Columns: kind, p50, p90, p99, n_values (check_fields cents of details)."""
    values = checked_details.filter(F.col("cents").isNotNull()).select(
        F.substring(F.upper("name"), 1, 8).alias("kind"), "cents")
    q = F.percentile_approx("cents", [0.5, 0.9, 0.99], 10000)
    return values.groupBy("kind").agg(q.alias("q"), F.count("*").alias("n_values")).select(
        "kind", *[F.col("q")[i].cast("decimal(38,0)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
        "n_values")


# The same results stated in DuckDB SQL (tables as views by name); the tests
# compare the jobs with them.
LEDGER_LATEST_STATUS_SQL = """
SELECT lot_id, ts, mac, con, status, n_runs FROM (
  SELECT *, count(*) OVER (PARTITION BY lot_id) AS n_runs,
         row_number() OVER (PARTITION BY lot_id ORDER BY ts DESC,
             CASE status WHEN 'ERROR' THEN 2 WHEN 'WARN' THEN 1 ELSE 0 END DESC,
             mac DESC, con DESC) AS rn
  FROM lot_ledger)
WHERE rn = 1
"""

DUPLICATE_PAYLOAD_COPIES_SQL = """
SELECT file_id, first_file_id, n_copies FROM (
  SELECT file_id,
         min(file_id) OVER (PARTITION BY content) AS first_file_id,
         count(*) OVER (PARTITION BY content) AS n_copies
  FROM payloads WHERE content IS NOT NULL AND octet_length(content) > 0)
WHERE n_copies >= 2
"""
