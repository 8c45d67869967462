"""Alerts for lots whose payment or grant file is still missing after a wait.

The stream keeps every lot's first sighting of either role in Spark's state
store.  Lots that wait for one role are carried from batch to batch in a table
of their own, so a lot's alert is raised when the stream's clock (the newest
sighting) passes its due time, although nothing new came for that lot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paybatch.session import materialize
from paybatch.sources.lots import is_data_file
from paybatch.streaming import intake as ST

WAIT = "24 hours"
LOT_SCHEMA = "lot_id long, mac_ts timestamp_ntz, con_ts timestamp_ntz, newest_ts timestamp_ntz"
ALERT_SCHEMA = "lot_id long, missing string, first_ts timestamp_ntz, due_ts timestamp_ntz"


def _due(wait: str) -> Column:
    return F.least("mac_ts", "con_ts") + F.expr(f"INTERVAL {wait}")


def _overdue(lots: DataFrame, wait: str) -> DataFrame:
    """Lots of which only one role was seen by their due time, whether or not that has come."""
    missing = (F.when(F.coalesce(F.col("con_ts") > F.col("due_ts"), F.col("mac_ts").isNotNull() & F.col("con_ts").isNull()), "CON")
               .when(F.coalesce(F.col("mac_ts") > F.col("due_ts"), F.col("con_ts").isNotNull() & F.col("mac_ts").isNull()), "MAC"))
    return lots.withColumn("due_ts", _due(wait)).withColumn("missing", missing).filter(F.col("missing").isNotNull())


def overdue_lots_stream(spark: SparkSession, tables_dir: str, out_dir: str, wait: str = WAIT, **run) -> None:
    """Write an alert once for every lot that waits longer than ``wait`` for its second file.

    Started again with the same ``out_dir``, the stream goes on where it stopped.
    """
    events = ST.read_events_stream(spark, tables_dir, run.pop("max_files_per_trigger", None))
    name = F.element_at(F.split("path", "/"), -1)
    upper = F.upper(name)
    counts = is_data_file(name) & ~upper.contains("RET11")
    lots = events.groupBy("lot_id").agg(
        F.min(F.when(counts & upper.contains("MAC"), F.col("seen_ts"))).alias("mac_ts"),
        F.min(F.when(counts & upper.contains("CON"), F.col("seen_ts"))).alias("con_ts"),
        F.max("seen_ts").alias("newest_ts"))

    def handle(df: DataFrame, batch_id: int) -> None:
        ST.write_batch(df, out_dir, "lots", batch_id)
        touched = spark.read.schema(LOT_SCHEMA).parquet(ST.batch_path(out_dir, "lots", batch_id))
        last = F.col("batch_id") == batch_id - 1
        waiting = ST.read_output(spark, out_dir, "waiting", LOT_SCHEMA).filter(last).drop("batch_id")
        clock = F.lit(touched.unionByName(ST.read_output(spark, out_dir, "clock", LOT_SCHEMA).filter(last).drop("batch_id"))
                      .agg(F.max("newest_ts")).first()[0]).cast("timestamp_ntz")
        ST.write_batch(spark.range(1).select(clock.alias("newest_ts")), out_dir, "clock", batch_id)
        now = materialize(_overdue(waiting.join(touched, "lot_id", "left_anti").unionByName(touched), wait))
        raised = ST.read_output(spark, out_dir, "alerts", ALERT_SCHEMA).filter(F.col("batch_id") < batch_id)
        alerts = now.filter(F.col("due_ts") <= clock).join(raised, "lot_id", "left_anti")
        ST.write_batch(alerts.select("lot_id", "missing", F.least("mac_ts", "con_ts").alias("first_ts"), "due_ts"),
                       out_dir, "alerts", batch_id)
        ST.write_batch(now.filter(F.col("due_ts") > clock).select(*touched.columns), out_dir, "waiting", batch_id)

    ST.run_stream(lots, handle, f"{out_dir}/_checkpoint_overdue", output_mode="update", **run)


def overdue_lot_files(spark: SparkSession, out_dir: str, wait: str = WAIT) -> DataFrame:
    """Alerts with what is known by now: lot_id, missing, first_ts, due_ts, arrived_ts (null: still missing).

    An alert goes if a notification that came out of order shows that the file was in time.
    """
    lots = ST.latest_per_key(ST.read_output(spark, out_dir, "lots", LOT_SCHEMA), ["lot_id"])
    alerts = ST.read_output(spark, out_dir, "alerts", ALERT_SCHEMA).select("lot_id")
    return _overdue(lots, wait).join(alerts, "lot_id", "left_semi").select(
        "lot_id", "missing", F.least("mac_ts", "con_ts").alias("first_ts"), "due_ts",
        F.when(F.col("missing") == "MAC", F.col("mac_ts")).otherwise(F.col("con_ts")).alias("arrived_ts"))
