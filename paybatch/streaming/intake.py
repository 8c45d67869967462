"""Structured Streaming intake over the watcher's notifications.

Every query reads ``file_events`` with ``readStream`` and hands each
micro-batch to ``foreachBatch``.  Outputs are written to one folder per
``batch_id`` with overwrite, so a batch replayed after a failure replaces its
own earlier attempt; the stream checkpoint records which batches are done, so
a restart neither repeats nor loses work.  Final results are plain tables
read back from those folders, and do not depend on the trigger or on how the
notifications were cut into batches.

No watermark is used: a lot may wait for its second file for ever, and late
notifications still count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paybatch.functions.joins import broadcast_if_small
from paybatch.operators import returns as RT
from paybatch.plans import lot_files as LF
from paybatch.plans import validate as VL
from paybatch.plans.inbound import Inbound
from paybatch.sinks import files as S
from paybatch.sources import lots as L
from paybatch.sources.tables import read_table, table_path
from paybatch.session import UNION_PARTITIONING, materialize, scratch_dir, stored

EVENTS = "file_events"


# ------------------------------------------------------------ plumbing

def read_events_stream(spark: SparkSession, tables_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """``file_events`` as a streaming DataFrame, stored as one file or as a folder of parts."""
    schema = read_table(spark, tables_dir, EVENTS).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a glob matches a single file as well; a plain path must be a folder here
    return reader.load(table_path(tables_dir, EVENTS).removesuffix(".parquet") + "[.]parquet")


def batch_path(out_dir: str, table: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/{table}/batch_id={batch_id}"


def write_batch(df: DataFrame, out_dir: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows of a table; a replay overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(out_dir, table, batch_id))


def read_output(spark: SparkSession, out_dir: str, table: str, schema: str) -> DataFrame:
    """All batches written so far of an output table (empty when none)."""
    path = f"{out_dir.rstrip('/')}/{table}"
    try:
        return spark.read.schema(schema + ", batch_id long").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema + ", batch_id long")  # no batch written yet


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", available_now: bool = True,
               processing_time: str = "5 seconds"):
    """Start ``stream`` with ``handler`` per micro-batch; wait when run once."""
    stream.sparkSession.conf.set(UNION_PARTITIONING, "false")
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time).start()


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for one run of a stream."""
    return scratch_dir(spark, f"streams/{name}-{uuid.uuid4().hex[:12]}")


# --------------------------------------------------------- dedupe events

DEDUPE_SCHEMA = ("file_id long, event string, event_ts timestamp_ntz, lot_id long, path string, "
                 "first_seen_ts timestamp_ntz, n_copies long")


def dedupe_events_stream(spark: SparkSession, tables_dir: str, out_dir: str, **run) -> None:
    """Stateful aggregation per (file_id, event, event_ts); updates written per batch."""
    events = read_events_stream(spark, tables_dir, run.pop("max_files_per_trigger", None))
    agg = events.groupBy("file_id", "event", "event_ts").agg(
        F.min("lot_id").alias("lot_id"), F.min("path").alias("path"),
        F.min("seen_ts").alias("first_seen_ts"), F.count("*").alias("n_copies"))

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out_dir, "dedupe", batch_id)

    run_stream(agg, handle, f"{out_dir}/_checkpoint_dedupe", output_mode="update", **run)


def latest_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """The row of the highest batch_id per key (updates of a running aggregate)."""
    cols = [c for c in df.columns if c not in key and c != "batch_id"]
    best = df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("v"))
    return best.select(*key, *[F.col(f"v.{c}").alias(c) for c in cols])


def dedupe_file_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Columns: file_id, event, event_ts, lot_id, path, first_seen_ts, n_copies."""
    rows = read_output(spark, out_dir, "dedupe", DEDUPE_SCHEMA)
    return latest_per_key(rows, ["file_id", "event", "event_ts"])


# ------------------------------------------------------ daily intake

CREATED_SCHEMA = "file_id long, lot_id long, first_event_ts timestamp_ntz, first_seen_ts timestamp_ntz"


def created_files_stream(spark: SparkSession, tables_dir: str, out_dir: str, **run) -> None:
    """Per file: earliest 'created' event time and earliest sighting."""
    events = read_events_stream(spark, tables_dir, run.pop("max_files_per_trigger", None))
    agg = events.filter(F.col("event") == "created").groupBy("file_id").agg(
        F.min("lot_id").alias("lot_id"), F.min("event_ts").alias("first_event_ts"),
        F.min("seen_ts").alias("first_seen_ts"))

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out_dir, "created", batch_id)

    run_stream(agg, handle, f"{out_dir}/_checkpoint_created", output_mode="update", **run)


def daily_intake_counts(spark: SparkSession, out_dir: str, listing: DataFrame) -> DataFrame:
    """Columns: lot_id, day, n_files, n_bytes, n_late."""
    files = latest_per_key(read_output(spark, out_dir, "created", CREATED_SCHEMA), ["file_id"])
    sized = files.join(listing.select("file_id", "size_bytes"), "file_id", "left")
    late = F.col("first_seen_ts") > F.col("first_event_ts") + F.expr("INTERVAL 24 HOURS")
    return sized.groupBy("lot_id", F.to_date("first_event_ts").alias("day")).agg(
        F.count("*").alias("n_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("n_bytes"),
        F.count_if(late).alias("n_late"))


# ------------------------------------------------ per-file validation

SIGHTED_SCHEMA = "file_id long, first_seen_ts timestamp_ntz"
VALIDATED_SCHEMA = "file_id long, status_code int, n_errors long, n_warnings long"


def file_validation_stream(spark: SparkSession, tables_dir: str, out_dir: str, **run) -> None:
    """Validate each file once, at its first notification, and write its report."""
    events = read_events_stream(spark, tables_dir, run.pop("max_files_per_trigger", None))

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(df.groupBy("file_id").agg(F.min("seen_ts").alias("first_seen_ts")), out_dir, "sighted", batch_id)
        done = read_output(spark, out_dir, "validated", VALIDATED_SCHEMA).filter(
            F.col("batch_id") < batch_id).select("file_id")
        new = spark.read.parquet(batch_path(out_dir, "sighted", batch_id)).select("file_id").join(done, "file_id", "left_anti")
        inbound = Inbound(spark, tables_dir, only_files=_with_partners(spark, tables_dir, new))
        validated = stored(VL.validated_files(inbound).join(new, "file_id", "left_semi"))
        reports = VL.validation_reports(validated, inbound.profile.select("file_id", "codepoints"))
        write_batch(reports, out_dir, "reports", batch_id)
        write_batch(validated.select("file_id", "status_code", "n_errors", "n_warnings"), out_dir, "validated", batch_id)

    run_stream(events, handle, f"{out_dir}/_checkpoint_validated", **run)


def _with_partners(spark: SparkSession, tables_dir: str, files: DataFrame) -> DataFrame:
    """The files plus the other side of any pair they belong to."""
    listing = read_table(spark, tables_dir, "payloads").select("file_id", "lot_id", "name")
    pairs = L.pair_files(listing)
    roles = L.pair_roles(pairs)
    partners = (roles.join(files.select("file_id"), "file_id", "left_semi").select("lot_id")
                .join(roles, "lot_id").select("file_id"))
    return files.select("file_id").unionByName(partners).distinct()


def stream_file_validation(spark: SparkSession, out_dir: str) -> DataFrame:
    """Columns: file_id, first_seen_ts, status_code, n_errors, n_warnings."""
    first = read_output(spark, out_dir, "sighted", SIGHTED_SCHEMA).groupBy("file_id").agg(
        F.min("first_seen_ts").alias("first_seen_ts"))
    return first.join(read_output(spark, out_dir, "validated", VALIDATED_SCHEMA).drop("batch_id"), "file_id")


# ------------------------------------------------------------ lot intake

SEEN_SCHEMA = "file_id long, lot_id long, seen_ts timestamp_ntz"
DONE_SCHEMA = ("lot_id long, mac_file_id long, con_file_id long, done_ts timestamp_ntz, "
               "status_code int")
REJECTED_SCHEMA = "lot_id long, mac_file_id long, con_file_id long, seen_ts timestamp_ntz, reason string"


def first_admitted_pairs(seen: DataFrame, refused: DataFrame, listing: DataFrame,
                         audit_status: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The first event after which a lot's seen files give an admitted pair.

    ``seen`` holds every file seen so far of the candidate lots (file_id,
    lot_id, seen_ts); ``refused`` the pairs that the gate refused before
    (lot_id, mac_file_id, con_file_id).  At each point the pair is the one pair_files would choose among files seen up to it: the exact
    pair (its MAC has a CON twin already seen) with the smallest MAC name,
    else the smallest MAC and smallest CON.  Running minima over each lot's
    sightings give that choice at every point in one ordered pass.

    Returns (done, rejected): done holds lot_id, mac_file_id, con_file_id,
    done_ts; rejected the pairs that the gate refuses now, with the reason.
    """
    files = seen.join(listing.select("file_id", "name"), "file_id").filter(
        L.is_data_file(F.col("name")))
    files = files.withColumn("upper", F.upper("name"))
    order = F.struct("seen_ts", "file_id")
    macs = files.filter(F.col("upper").contains("MAC"))
    cons = files.filter(F.col("upper").contains("CON"))
    twins = (macs.select("lot_id", F.col("file_id").alias("m_id"), F.col("name").alias("m_name"),
                         F.replace("upper", F.lit("MAC"), F.lit("CON")).alias("twin"),
                         F.struct("seen_ts", "file_id").alias("m_key"))
             .join(cons.select("lot_id", F.col("upper").alias("twin"), F.col("file_id").alias("c_id"),
                               F.col("name").alias("c_name"),
                               F.struct("seen_ts", "file_id").alias("c_key")),
                   ["lot_id", "twin"])
             .select("lot_id", F.greatest("m_key", "c_key").alias("key"),
                     F.struct("m_name", "c_name", "m_id", "c_id").alias("exact"),
                     F.lit(None).cast("struct<name:string,id:long>").alias("mac"),
                     F.lit(None).cast("struct<name:string,id:long>").alias("con")))
    singles = files.select(
        "lot_id", order.alias("key"),
        F.lit(None).cast(twins.schema["exact"].dataType).alias("exact"),
        F.when(F.col("upper").contains("MAC"), F.struct("name", F.col("file_id").alias("id"))).alias("mac"),
        F.when(F.col("upper").contains("CON"), F.struct("name", F.col("file_id").alias("id"))).alias("con"))
    points = singles.unionByName(twins)
    upto = (Window.partitionBy("lot_id").orderBy("key")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    chosen = points.select(
        "lot_id", "key",
        F.min("exact").over(upto).alias("exact"),
        F.min("mac").over(upto).alias("mac"),
        F.min("con").over(upto).alias("con"))
    chosen = chosen.select(
        "lot_id", F.col("key.seen_ts").alias("seen_ts"), F.col("key.file_id").alias("point_file"),
        F.coalesce("exact.m_id", "mac.id").alias("mac_file_id"),
        F.coalesce("exact.c_id", "con.id").alias("con_file_id"),
        F.coalesce("exact.m_name", "mac.name").alias("mac_name"),
        F.when(F.col("exact").isNotNull() | (F.col("mac").isNotNull() & F.col("con").isNotNull()),
               F.lit(True)).alias("paired"))
    open_points = chosen.filter("paired").join(
        refused, ["lot_id", "mac_file_id", "con_file_id"], "left_anti").dropDuplicates(["lot_id", "seen_ts", "point_file"])
    candidates = open_points.select("mac_file_id", "con_file_id")
    status = audit_status(candidates.select(F.col("mac_file_id").alias("file_id")).unionByName(
        candidates.select(F.col("con_file_id").alias("file_id"))).distinct())
    gated = L.gate_intake(open_points.select("lot_id", "mac_file_id", "con_file_id").distinct(),
                          listing, status)
    # one small row per candidate point; written once because both the done
    # lots and the rejections read it, and the gate reads file contents
    gated = materialize(gated.join(
        open_points.select("lot_id", "mac_file_id", "con_file_id", "seen_ts", "point_file"),
        ["lot_id", "mac_file_id", "con_file_id"]))
    first = (gated.filter("admitted").groupBy("lot_id")
             .agg(F.min_by(F.struct("mac_file_id", "con_file_id", "seen_ts"),
                           F.struct("seen_ts", "point_file")).alias("d"))
             .select("lot_id", "d.mac_file_id", "d.con_file_id", F.col("d.seen_ts").alias("done_ts")))
    rejected = gated.filter(~F.col("admitted")).select(
        "lot_id", "mac_file_id", "con_file_id", "seen_ts", "reason").distinct()
    return first, rejected


def _first_sightings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_id").agg(F.min("lot_id").alias("lot_id"), F.min("seen_ts").alias("seen_ts"))


def watch_lots_stream(spark: SparkSession, tables_dir: str, out_dir: str, **run) -> None:
    """Process each lot once, as soon as its admitted pair has arrived.

    Under ``out_dir`` lie the stream's progress, the returns, CSV and reports
    of done lots (``files``), the lots done (``done``), their ledger rows and
    the pairs refused.  Started again with the same folder, the stream goes on
    where it stopped.
    """
    events = read_events_stream(spark, tables_dir, run.pop("max_files_per_trigger", None))
    ledger_lots = read_table(spark, tables_dir, "lot_ledger").select("lot_id").distinct()
    listing = read_table(spark, tables_dir, "payloads").select("file_id", "lot_id", "name")

    def audit_status(file_ids: DataFrame) -> DataFrame:
        inbound = Inbound(spark, tables_dir, only_files=file_ids)
        return inbound.audit.select("file_id", "status")

    def before(table: str, schema: str, batch_id: int) -> DataFrame:
        return read_output(spark, out_dir, table, schema).filter(F.col("batch_id") < batch_id).drop("batch_id")

    def handle(df: DataFrame, batch_id: int) -> None:
        closed = ledger_lots.unionByName(before("done", DONE_SCHEMA, batch_id).select("lot_id")).distinct()
        # notifications may come out of order: an earlier sighting of a file counts whenever it arrives
        now = materialize(_first_sightings(df).join(closed, "lot_id", "left_anti"))
        earlier = before("seen", SEEN_SCHEMA, batch_id).join(now.select("lot_id").distinct(), "lot_id", "left_semi")
        refused = before("rejected", REJECTED_SCHEMA, batch_id).select("lot_id", "mac_file_id", "con_file_id").distinct()
        done, rejected = first_admitted_pairs(_first_sightings(earlier.unionByName(now)), refused, listing, audit_status)
        done = materialize(done)
        pairs = done_pairs(done)
        inbound = Inbound(spark, tables_dir, pairs=pairs, only_files=L.pair_roles(pairs))
        mac_ids = done.select(F.col("mac_file_id").alias("file_id"))
        partners = Inbound(spark, tables_dir, only_files=_with_partners(spark, tables_dir, mac_ids))
        validated = stored(VL.validated_files(partners).join(mac_ids, "file_id", "left_semi"))
        # a lot's files come first, its ledger row last: a batch that stops between
        # them runs again as a whole and writes the same folders
        inbound.store_by_benefit()
        mirror = stored(RT.mirror_return(inbound.pairs, inbound.by_benefit, inbound.mac_headers))
        S.write_ordered_text(LF.return_lines(inbound, mirror, validated), LF.FILE_KEY, batch_path(out_dir, "files", batch_id))
        write_batch(now.select("file_id", "lot_id", "seen_ts"), out_dir, "seen", batch_id)
        write_batch(rejected, out_dir, "rejected", batch_id)
        status = validated.select(F.col("file_id").alias("mac_file_id"), "status_code")
        write_batch(done.join(status, "mac_file_id", "left").select(
            "lot_id", "mac_file_id", "con_file_id", "done_ts", "status_code"), out_dir, "done", batch_id)
        finished = spark.read.parquet(batch_path(out_dir, "done", batch_id))
        write_batch(finished.withColumnRenamed("done_ts", "ts"), out_dir, "ledger", batch_id)

    run_stream(events, handle, f"{out_dir}/_checkpoint_watch", **run)


def watch_inbound_lots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Columns: lot_id, mac_file_id, con_file_id, done_ts, status_code."""
    return read_output(spark, out_dir, "done", DONE_SCHEMA).drop("batch_id")


def late_file_arrivals(events: DataFrame, done: DataFrame) -> DataFrame:
    """Columns: lot_id, file_id, first_seen_ts, done_ts (files first seen after the lot was done)."""
    first = events.groupBy("file_id").agg(F.min("lot_id").alias("lot_id"),
                                          F.min("seen_ts").alias("first_seen_ts"))
    return (first.join(done.select("lot_id", "done_ts"), "lot_id")
            .filter(F.col("first_seen_ts") > F.col("done_ts"))
            .select("lot_id", "file_id", "first_seen_ts", "done_ts"))


def done_pairs(done: DataFrame) -> DataFrame:
    """Done lots' recorded pairs in the shape pair_files gives."""
    return broadcast_if_small(done.select("lot_id", "mac_file_id", "con_file_id"))
