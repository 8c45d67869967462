"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()

# Settings a job needs regardless of cluster size.  Partition counts are left
# to the cluster (and to AQE, which coalesces small shuffles at runtime).
UNION_PARTITIONING = "spark.sql.unionOutputPartitioning"
_DEFAULTS = {
    # Spark 4.1 lets a union keep its inputs' partitioning, and then rejects
    # plans in which it adapted the partition counts of those inputs.
    UNION_PARTITIONING: "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Payload rows carry whole files; keep Arrow batches for the ZIP step small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    # A file is one row: never split a row group of blobs across many readers.
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
}


def build_session(app_name: str = "paybatch", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the defaults above; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(_DEFAULTS)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write intermediate tables to.

    It comes from ``spark.checkpoint.dir`` and is set once per Spark context.
    A local session without that setting gets a fresh temporary folder; a
    cluster session without it is an error, because executors could not see
    each other's files in a machine-local folder.
    """
    sc = spark.sparkContext
    if current := sc.getCheckpointDir():
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="paybatch-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint folder.

    Used for reduced tables (one row per key or per file) that several
    branches of one job read: each branch then reads the written table
    instead of decoding the inbound files again, and a lost executor costs a
    re-read rather than a recomputation from the raw files.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A path under the shared folder for an intermediate written table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder, and read from there.

    For tables with whole lines or reports; unlike a checkpoint, only the
    columns that a reader asks for are read back.
    """
    path = scratch_dir(df.sparkSession, f"stored/{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Jobs that run Python on executors (archive expansion) pickle functions
    of this package by reference.  A cluster job submitted with
    ``--py-files`` already has it; an interactive session does not, so the
    package is zipped once per SparkContext and added with ``addPyFile``,
    which Spark's file server hands to every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="paybatch-pyfiles-"), "paybatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("paybatch", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
