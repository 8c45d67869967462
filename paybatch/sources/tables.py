"""Reading the inbound tables.

Each table is one Parquet dataset under a folder.  Readers select the columns
a job needs so that Parquet column pruning keeps file contents off the wire
whenever a job only looks at names and paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("lots", "payloads", "file_events", "report_files", "return_requests",
          "cancel_refs", "lot_ledger")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One inbound table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def payload_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File listing without contents: id, lot, path, name, size, mtime."""
    return read_table(spark, tables_dir, "payloads").select(
        "file_id", "lot_id", "path", "name", "size_bytes", "mtime")
