"""Jobs that deliver files: return files, CSV, summaries, reports and ledger rows.

Each function builds the same DataFrames as the query of the same name in
:mod:`paybatch.plans.jobs`, writes them under ``out_dir`` and returns the
query's result.  Inputs are never moved or deleted.  All files of paired lots
together, with their manifest, are written by :mod:`paybatch.plans.lot_files`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paybatch.operators import repair as RP
from paybatch.operators import reports as REP
from paybatch.operators import returns as RT
from paybatch.plans import batch as B
from paybatch.plans import validate as VL
from paybatch.plans.inbound import Inbound
from paybatch.sinks import files as S


def _run_date(run_date: str | None) -> str:
    return run_date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d")


def _names(inbound: Inbound, id_col: str, name_col: str) -> DataFrame:
    return inbound.listing.select(F.col("file_id").alias(id_col), F.col("name").alias(name_col))


def _write_overflow(totals: DataFrame, path: str) -> None:
    """The return files left out because a number is wider than its field."""
    totals.filter("overflow").drop("overflow").write.mode("overwrite").json(path)


def deliver_pair_returns(spark: SparkSession, tables_dir: str, out_dir: str,
                         run_date: str | None = None, two_file_lots: bool = True) -> DataFrame:
    """Exception return, exceptions CSV, JSON summary and text manifest per pair.

    With ``two_file_lots`` the pairs are the roles of lots holding exactly
    two visible files; otherwise the name-based pairs.
    """
    rd = _run_date(run_date)
    base = Inbound(spark, tables_dir)
    inbound = Inbound(spark, tables_dir, pairs=B.two_file_pairs(base)) if two_file_lots else base
    macs = inbound.pairs.join(_names(inbound, "mac_file_id", "mac"), "mac_file_id")
    file_name = F.concat(REP.name_stem(F.col("mac")), F.lit(f".{rd}.FHMLRET11_final.d"))
    totals = RT.exception_totals(inbound.by_lot)
    lines = RT.exception_return(inbound.pairs, inbound.by_lot, rd, totals=totals).join(
        macs.select("lot_id", file_name.alias("file")), "lot_id")
    S.write_ordered_text(lines.select("file", "line_no", "line"), "file", f"{out_dir}/returns")
    _write_overflow(totals, f"{out_dir}/overflow")
    csv = RT.exceptions_csv(inbound.by_lot)
    S.write_csv(csv, "lot_id", f"{out_dir}/csv", ["ord"], ["lote", "nb", "cs_ocorrencia", "valor"])
    summary = B.finalize_pair_returns(inbound)
    S.write_json_rows(summary.withColumn("run", F.lit(rd)), "lot_id", f"{out_dir}/summary")
    manifest = summary.select("lot_id", F.concat_ws(
        "\n", F.concat(F.lit("MAC: "), F.col("mac")), F.concat(F.lit("CON: "), F.col("con")),
        F.concat(F.lit("details written: "), F.col("details_written").cast("string")),
        F.concat(F.lit("total: "), F.col("total_valor").cast("string"))).alias("value"))
    manifest.write.mode("overwrite").partitionBy("lot_id").text(f"{out_dir}/manifest")
    return summary


def deliver_validation(spark: SparkSession, tables_dir: str, out_dir: str,
                       run_id: str | None = None) -> DataFrame:
    """Reports per file, mirror return per reconciled MAC, refreshed history."""
    run_id = run_id or datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d_%H%M%S")
    inbound = Inbound(spark, tables_dir)
    validated = VL.validated_files(inbound)
    reports = VL.validation_reports(validated, inbound.profile.select("file_id", "codepoints"))
    S.write_reports(reports, f"{out_dir}/reports", run_id)
    totals = RT.mirror_totals(inbound.by_benefit)
    mirror = RT.mirror_return(inbound.pairs, inbound.by_benefit, inbound.mac_headers, totals)
    macs = inbound.pairs.join(_names(inbound, "mac_file_id", "mac"), "mac_file_id")
    named = mirror.join(macs.select("lot_id", F.concat(REP.name_stem(F.col("mac")),
                                                       F.lit("_RET11.d")).alias("file")), "lot_id")
    S.write_ordered_text(named.select("file", "line_no", "line"), "file", f"{out_dir}/mirror")
    _write_overflow(totals, f"{out_dir}/overflow")
    stored = inbound.table("report_files").select("report_path", "body")
    new = reports.select(
        F.concat(F.lit("/reports/"), F.col("stem"), F.lit(f"/{run_id}/"), F.col("stem"),
                 F.lit(".json")).alias("report_path"), F.col("report_json").alias("body"))
    history = REP.rollup_history(stored.unionByName(new))
    history.write.mode("overwrite").json(f"{out_dir}/history")
    return validated


def deliver_repairs(spark: SparkSession, tables_dir: str, out_dir: str,
                    run_date: str | None = None) -> DataFrame:
    """Repaired batches of every file as '<stem>_fixed_NNN.d'; overflows reported."""
    inbound = Inbound(spark, tables_dir)
    repaired = RP.repair_batches(inbound.records, run_date)
    names = inbound.listing.select("file_id", "name")
    lines = repaired.filter(~F.col("overflow")).join(names, "file_id").select(
        RP.fixed_name(REP.name_stem(F.col("name")), F.col("batch_no")).alias("file"), "line_no", "line")
    S.write_ordered_text(lines, "file", f"{out_dir}/fixed")
    overflow = repaired.filter("overflow").select("file_id", "batch_no")
    overflow.write.mode("overwrite").json(f"{out_dir}/overflow")
    return repaired


def deliver_simple_returns(spark: SparkSession, tables_dir: str, out_dir: str,
                           run_date: str | None = None) -> DataFrame:
    """One ordered simple return file per requested return name."""
    requests = Inbound(spark, tables_dir).table("return_requests")
    totals = RT.simple_totals(requests)
    lines = RT.simple_return(requests, _run_date(run_date), totals=totals)
    lines = lines.checkpoint(eager=True)
    S.write_ordered_text(lines, "ret_name", out_dir)
    # the underscore keeps the table out of reads of the folder with the files
    _write_overflow(totals, f"{out_dir}/_overflow")
    return lines
