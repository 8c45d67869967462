"""Every grant's versions over time, from all grant files received.

The table keeps each file's grants as they came, with the file's time.  When a
version was valid follows from the versions around it, so it is worked out on
reading: a file that is loaded late takes its place by its time, and no file
has to be read or written again for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paybatch.operators import reconcile as R
from paybatch.plans.inbound import Inbound
from paybatch.plans.payments import grant_files
from paybatch.sinks import versions

KEY = ("lote", "nb")
GRANTS_SCHEMA = "file_id long, lote string, nb string, cpf string, valor string, conta string, mtime timestamp_ntz"


def load_grants(inbound: Inbound, folder: str, version: int) -> None:
    """Add the grant files of ``inbound`` to the table in ``folder``; a file loaded before is replaced."""
    files = grant_files(inbound.listing)
    if inbound.only_files is not None:
        files = files.join(inbound.only_files, "file_id", "left_semi")
    chosen = Inbound(inbound.spark, inbound.tables_dir, only_files=files)
    grants = R.dedupe_last_wins(R.keyed_details(chosen.readable), ("file_id", "mtime", *KEY))
    versions.replace_rows(grants.select("file_id", *KEY, *R.DETAIL_FIELDS, "mtime"), files, "file_id", folder, version)


def grant_history(spark: SparkSession, folder: str) -> DataFrame:
    """Columns: lote, nb, file_id, cpf, valor, conta, valid_from, valid_to.

    A version equal to the one before it is left out; the last one has no
    ``valid_to``.  A key has at most one version per file, so the rows that are
    put in order together are small and no more than the files received.
    """
    in_time = Window.partitionBy(*KEY).orderBy("mtime", "file_id")
    values = F.struct(*R.DETAIL_FIELDS)
    changed = versions.current_rows(spark, folder, "file_id", GRANTS_SCHEMA).withColumn(
        "same", values.eqNullSafe(F.lag(values).over(in_time))).filter(~F.col("same"))
    return changed.select(*KEY, "file_id", *R.DETAIL_FIELDS, F.col("mtime").alias("valid_from"),
                          F.lead("mtime").over(in_time).alias("valid_to"))


def valid_on(history: DataFrame, day: str) -> DataFrame:
    """The version of every grant that held at the end of ``day`` (yyyy-MM-dd)."""
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    return history.filter((F.col("valid_from") < end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end)))
