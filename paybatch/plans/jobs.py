"""Jobs over an inbound area: each takes ``(spark, tables_dir)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  They only build
plans; nothing is collected to the driver.  Jobs that also deliver files
(return files, reports, CSV) have writer functions in :mod:`paybatch.plans.deliver`.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paybatch.operators import analytics as AN
from paybatch.operators import content as C
from paybatch.operators import fields as FL
from paybatch.operators import reconcile as R
from paybatch.operators import repair as RP2
from paybatch.operators import reports as RP
from paybatch.operators import returns as RT
from paybatch.operators import structure as S
from paybatch.operators import validation as V
from paybatch.plans import batch as B
from paybatch.plans import grants as GR
from paybatch.plans import lot_files as LF
from paybatch.plans import payments as PM
from paybatch.plans import validate as VL
from paybatch.plans.inbound import Inbound
from paybatch.session import scratch_dir
from paybatch.sources import audit as A
from paybatch.streaming import intake as ST
from paybatch.streaming import overdue as OD
from paybatch.sources import lots as L
from paybatch.sources import payloads as P
from paybatch.sources import text as T


# ----------------------------------------------------------------- ingest

def scan_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inbound file with provenance; unreadable files become error values."""
    return P.scan_payloads(Inbound(spark, tables_dir).payloads)


def expand_zip_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's readable bytes: the chosen archive member, or the file itself."""
    return Inbound(spark, tables_dir).expanded.select("file_id", "from_zip", "member", "data", "error")


def audit_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newline style, BOM, NUL, non-ASCII count, framing and record presence per file."""
    return Inbound(spark, tables_dir).audit


def sanitize_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII text of each file and the byte values replaced by '?'."""
    return Inbound(spark, tables_dir).sanitized


def frame_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered records of every file: file_id, line_no, line, rec_type."""
    return Inbound(spark, tables_dir).records.select("file_id", "line_no", "line", "rec_type")


def decode_charset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latin-1 or EBCDIC (cp500) per file, by which reading yields details."""
    return Inbound(spark, tables_dir).charsets


# ------------------------------------------------------------------- lots

def discover_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot folders to process, plus the inbound root when it holds data files."""
    inbound = Inbound(spark, tables_dir)
    return L.discover_lots(inbound.table("lots"), inbound.listing)


def pair_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most one MAC/CON pair per lot, from the file names."""
    return Inbound(spark, tables_dir).pairs


def assign_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAC and CON roles in lots holding exactly two visible files."""
    return B.two_file_roles(Inbound(spark, tables_dir))


def gate_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission of each pair: final MAC and no broken encoding on either side."""
    inbound = Inbound(spark, tables_dir)
    return L.gate_intake(inbound.pairs, inbound.listing, inbound.audit.select("file_id", "status"))


# -------------------------------------------------------------- reconcile

def parse_reconciliation_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed type1 details of every paired MAC and CON file."""
    return Inbound(spark, tables_dir).paired_details.select(
        "file_id", "ord", "lote", "nb", "cpf", "valor", "conta", "line")


def dedupe_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One detail per (file, lote, nb): last values at the first position."""
    return Inbound(spark, tables_dir).deduped


def reconcile_by_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence codes '99', '16' and '17' per (lote, nb) of every pair."""
    return Inbound(spark, tables_dir).by_lot


def reconcile_by_benefit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every MAC detail against the last CON detail with the same benefit number."""
    return Inbound(spark, tables_dir).by_benefit.drop("line", "detail_ord")


def missing_counterparts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAC keys without a CON record, under the lot key and the benefit key."""
    inbound = Inbound(spark, tables_dir)
    return R.missing_by_lot_key(inbound.cogrouped).unionByName(
        R.missing_by_benefit_key(inbound.paired_records))


def diff_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account, tax id and amount differences of every matched key."""
    return R.diff_fields(Inbound(spark, tables_dir).cogrouped)


def preview_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five deduplicated details of every paired file."""
    return R.preview_records(Inbound(spark, tables_dir).deduped)


# -------------------------------------------------------------- structure

def check_record_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the wrong length or of an unknown type."""
    return S.check_record_shape(Inbound(spark, tables_dir).records)


def check_record_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers, details and trailers out of envelope order."""
    return S.check_record_order(Inbound(spark, tables_dir).records)


def check_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts by type and missing-envelope rules per file."""
    return S.check_envelope(Inbound(spark, tables_dir).profile)


def split_sub_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each header-to-trailer sub-batch."""
    return S.split_sub_batches(Inbound(spark, tables_dir).records)


def check_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates and numbers of headers, details and trailers (generic layout)."""
    return FL.check_fields(Inbound(spark, tables_dir).records)


def sub_batch_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail count and amount sum of every sub-batch against its own trailer."""
    return FL.sub_batch_control_totals(S.split_sub_batches(Inbound(spark, tables_dir).records))


def check_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail count and amount sum against the first trailer."""
    return V.check_control_totals(Inbound(spark, tables_dir).summary)


# ---------------------------------------------------------------- content

def validate_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content validation of non-MAC files."""
    return V.validate_generic(Inbound(spark, tables_dir).summary)


def validate_mac(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content validation of MAC payment files."""
    return V.validate_mac(Inbound(spark, tables_dir).summary)


def rollup_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status per section and overall status code per file."""
    return V.rollup_status(Inbound(spark, tables_dir).summary)


def collect_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered error and warning messages per file."""
    return V.collect_issues(Inbound(spark, tables_dir).summary)


def check_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked details of block files and whether they carry the right response."""
    inbound = Inbound(spark, tables_dir)
    return C.check_blocks(inbound.profile, inbound.records)


def check_irregularities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Irregular details of irregularity files with code, description and severity."""
    inbound = Inbound(spark, tables_dir)
    return C.check_irregularities(inbound.profile, inbound.records)


def check_regularization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regularisation files against the irregular lines of their lot."""
    inbound = Inbound(spark, tables_dir)
    return C.check_regularization(inbound.profile, inbound.records)


def check_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation details against the original ids supplied per file."""
    inbound = Inbound(spark, tables_dir)
    return C.check_cancellations(inbound.profile, inbound.records, inbound.table("cancel_refs"))


# ---------------------------------------------------------- return files

def mirror_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror return lines of every pair, benefit-key codes stamped in 112-113."""
    inbound = Inbound(spark, tables_dir)
    inbound.store_by_benefit()
    return RT.mirror_return(inbound.pairs, inbound.by_benefit, inbound.mac_headers)


def exception_return(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Exception return lines of every pair: only '16' and '17' lot-key rows."""
    inbound = Inbound(spark, tables_dir)
    return RT.exception_return(inbound.pairs, inbound.by_lot, run_date)


def exceptions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'16' and '17' lot-key discrepancies as CSV rows."""
    return RT.exceptions_csv(Inbound(spark, tables_dir).by_lot).drop("ord")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: inputs, deduplicated record counts, details written, totals, codes."""
    inbound = Inbound(spark, tables_dir)
    return RT.run_summary(inbound.pairs, inbound.listing, inbound.cogrouped, inbound.by_lot)


def write_simple_returns(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Simple return lines built from requested (benefit number, amount) rows."""
    return RT.simple_return(Inbound(spark, tables_dir).table("return_requests"), run_date)


def return_overflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return files left out because a number is wider than its field: kind, file, n, total, widest.

    ``file`` is the return name of a simple return and the lot of the others.
    """
    inbound = Inbound(spark, tables_dir)
    parts = [("simple", "ret_name", RT.simple_totals(inbound.table("return_requests"))),
             ("exception", "lot_id", RT.exception_totals(inbound.by_lot)),
             ("mirror", "lot_id", RT.mirror_totals(inbound.by_benefit))]
    tables = [totals.filter("overflow").select(
        F.lit(kind).alias("kind"), F.col(key).cast("string").alias("file"), "n",
        F.col("total").cast("decimal(38,0)").alias("total"), F.col("widest").cast("decimal(38,0)").alias("widest"))
        for kind, key, totals in parts]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


# --------------------------------------------------------- stored reports

def diagnosis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readiness verdict and tagged messages of every stored JSON report."""
    return RP.diagnosis_report(Inbound(spark, tables_dir).table("report_files"))


def rollup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input stem: worst status ever and sorted artefact lists."""
    return RP.rollup_history(Inbound(spark, tables_dir).table("report_files"))


def latest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored JSON report of every inbound file."""
    inbound = Inbound(spark, tables_dir)
    return RP.latest_report(inbound.listing, inbound.table("report_files"))


def return_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence codes and detail lines of every inbound return file."""
    return RP.return_stats(Inbound(spark, tables_dir).profile)


# -------------------------------------------------------------- analytics

def discrepancies_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts and amounts of lot-key discrepancy codes."""
    inbound = Inbound(spark, tables_dir)
    return AN.discrepancies_by_month(inbound.pairs, inbound.listing, inbound.by_lot)


def repeat_discrepancy_benefits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benefit numbers flagged '16' or '17' in two or more lots."""
    return AN.repeat_discrepancy_benefits(Inbound(spark, tables_dir).by_lot)


def duplicate_payload_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once with identical bytes."""
    return AN.duplicate_payload_copies(Inbound(spark, tables_dir).payloads)


def rule_frequency_by_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure and encoding issues by rule in every lot."""
    return AN.rule_frequency_by_lot(Inbound(spark, tables_dir).profile)


def control_total_failures_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending company, files failing their trailer count or total."""
    return AN.control_total_failures_by_company(Inbound(spark, tables_dir).summary)


def sender_rule_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender and month, the share of files breaking each validation rule."""
    inbound = Inbound(spark, tables_dir)
    return AN.sender_rule_trend(inbound.summary, inbound.listing)


def reconciler_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAC details on which the two reconcilers assign different codes."""
    inbound = Inbound(spark, tables_dir)
    return AN.reconciler_disagreement(inbound.by_benefit, inbound.by_lot)


def lot_discrepancy_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, the share of deduplicated MAC keys carrying a discrepancy code."""
    inbound = Inbound(spark, tables_dir)
    return AN.lot_discrepancy_rates(inbound.pairs, inbound.cogrouped, inbound.by_lot)


def unpaired_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots that cannot be reconciled because a MAC or CON file is missing."""
    inbound = Inbound(spark, tables_dir)
    discovered = L.discover_lots(inbound.table("lots"), inbound.listing)
    return AN.unpaired_lots(discovered, inbound.listing, inbound.pairs)


def encoding_profile_by_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lot: zipped, unreadable, BOM, newline styles, NUL and EBCDIC files."""
    inbound = Inbound(spark, tables_dir)
    flags = inbound.payloads.select("lot_id", F.col("content").isNull().alias("unreadable"),
                                    P.is_zip(F.col("content")).alias("is_zip"))
    files = A.profile_files(T.with_charset(inbound.readable)).select(
        "lot_id", "newline", "has_bom", "has_nul", "charset")
    return AN.encoding_profile_by_lot(flags, files)


def ledger_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest outcome and number of runs of every lot in the ledger."""
    return AN.ledger_latest_status(Inbound(spark, tables_dir).table("lot_ledger"))


def benefit_account_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benefit numbers paid to different accounts in different MAC files."""
    inbound = Inbound(spark, tables_dir)
    macs = inbound.pairs.select(F.col("mac_file_id").alias("file_id"))
    return AN.benefit_account_conflicts(inbound.deduped.join(macs, "file_id", "left_semi"))


def approx_distinct_benefits_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct benefit numbers paid per month over paired MAC files."""
    inbound = Inbound(spark, tables_dir)
    macs = inbound.pairs.select(F.col("mac_file_id").alias("file_id"))
    details = inbound.paired_details.join(macs, "file_id", "left_semi")
    return AN.approx_distinct_benefits_by_month(details)


def amount_quantiles_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of detail amounts per kind of file."""
    inbound = Inbound(spark, tables_dir)
    details = inbound.records.filter(F.col("rec_type") == "200")
    return AN.amount_quantiles_by_kind(FL.with_field_checks(details))


# ----------------------------------------------------------------- repair

def repair_batches(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Every sub-batch rebuilt with a header, its details and a recomputed trailer."""
    return RP2.repair_batches(Inbound(spark, tables_dir).records, run_date)


def repair_until_stable(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Re-applies the repair to repaired batches until they stop changing."""
    return RP2.repair_until_stable(RP2.repair_batches(Inbound(spark, tables_dir).records, run_date),
                                   run_date)


# ------------------------------------------------------------ composites

def validate_inbound_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inbound file validated end to end: sections, status and counts."""
    return VL.validated_files(Inbound(spark, tables_dir)).select(
        "file_id", "estrutura", "encoding", "conteudo", "status_code", "n_errors", "n_warnings",
        "detalhes")


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON and text report of every readable inbound file."""
    inbound = Inbound(spark, tables_dir)
    return VL.validation_reports(VL.validated_files(inbound),
                                 inbound.profile.select("file_id", "codepoints"))


def validation_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields in which a file's newest stored report and a fresh validation disagree."""
    reports = Inbound(spark, tables_dir).table("report_files")
    return RP.validation_drift(latest_report(spark, tables_dir), reports, validate_inbound_files(spark, tables_dir))


def finalize_pair_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot-key reconciliation summary of every lot holding exactly a MAC and a CON."""
    base = Inbound(spark, tables_dir)
    return B.finalize_pair_returns(Inbound(spark, tables_dir, pairs=B.two_file_pairs(base)))


def repair_and_revalidate(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Each lot's earlier return file repaired, with status before and after."""
    return B.repair_and_revalidate(Inbound(spark, tables_dir), run_date)


def run_lot_batch(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """One outcome per lot: pair, validate, repair the mirror return, revalidate."""
    return B.run_lot_batch(Inbound(spark, tables_dir), run_date)


def deliver_lots(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """All output files of every pair, written to a new folder and listed from there."""
    folder = scratch_dir(spark, f"lots-{uuid.uuid4().hex}")
    return LF.deliver_lots(LF.paired_inbound(spark, tables_dir), folder, 1, run_date)


def return_file_roundtrip(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Exception returns written, read back and compared with their discrepancies."""
    folder = scratch_dir(spark, f"returns-{uuid.uuid4().hex}")
    return LF.return_file_roundtrip(LF.paired_inbound(spark, tables_dir), folder, run_date)


def lot_outcomes(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """One status and reason per lot from a lot batch run now."""
    folder = scratch_dir(spark, f"outcomes-{uuid.uuid4().hex}")
    now = F.lit(datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None))
    return LF.run_lots(Inbound(spark, tables_dir), folder, 1, now, run_date)


# --------------------------------------------------------------- payments

def load_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details of all payment files, loaded into a table by month that starts empty."""
    folder = scratch_dir(spark, f"payments-{uuid.uuid4().hex}")
    PM.load_payments(Inbound(spark, tables_dir), folder, version=1)
    return PM.payments(spark, folder)


def double_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benefits with more than one payment in the same month, within a file or across files."""
    return PM.double_payments(load_payments(spark, tables_dir))


def reconcile_unpaired_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment files outside any pair, reconciled with the newest grants from all folders."""
    return PM.reconcile_unpaired_payments(spark, tables_dir)


def grant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grant's versions and when they were valid, from a table of grants that starts empty."""
    folder = scratch_dir(spark, f"grants-{uuid.uuid4().hex}")
    GR.load_grants(Inbound(spark, tables_dir), folder, version=1)
    return GR.grant_history(spark, folder)


# -------------------------------------------------------------- streaming
# Each of these runs its stream once over the notifications available now,
# in a fresh folder under the checkpoint folder, and returns the final table.

def dedupe_file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated watcher notifications collapsed into one row per event."""
    out = ST.fresh_run_dir(spark, "dedupe")
    ST.dedupe_events_stream(spark, tables_dir, out)
    return ST.dedupe_file_events(spark, out)


def daily_intake_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving files and bytes per lot and day, late notifications included."""
    out = ST.fresh_run_dir(spark, "intake")
    ST.created_files_stream(spark, tables_dir, out)
    return ST.daily_intake_counts(spark, out, Inbound(spark, tables_dir).listing)


def stream_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file validated once, at its first notification."""
    out = ST.fresh_run_dir(spark, "validation")
    ST.file_validation_stream(spark, tables_dir, out)
    return ST.stream_file_validation(spark, out)


def watch_inbound_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots processed by the intake stream, once their admitted pair arrived."""
    out = ST.fresh_run_dir(spark, "watch")
    ST.watch_lots_stream(spark, tables_dir, out)
    return ST.watch_inbound_lots(spark, out)


def late_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that reached a lot after the intake stream had finished it."""
    done = watch_inbound_lots(spark, tables_dir)
    return ST.late_file_arrivals(Inbound(spark, tables_dir).table("file_events"), done)


def stream_pair_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot-key reconciliation of every pair the intake stream completed."""
    done = watch_inbound_lots(spark, tables_dir)
    files = done.select(F.col("mac_file_id").alias("file_id")).unionByName(
        done.select(F.col("con_file_id").alias("file_id")))
    return Inbound(spark, tables_dir, pairs=ST.done_pairs(done), only_files=files).by_lot


def overdue_lot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots whose payment or grant file was still missing a day after the other one arrived."""
    out = ST.fresh_run_dir(spark, "overdue")
    OD.overdue_lots_stream(spark, tables_dir, out)
    return OD.overdue_lot_files(spark, out)
