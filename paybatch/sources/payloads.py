"""Inbound files as rows: provenance and ZIP expansion.

``payloads`` holds one row per listed file with its raw bytes.  Archives are
recognised by their first four bytes, never by name.  Only the bytes of
archives are sent to Python (:mod:`zipfile` on the executors); every other
file's contents stay in the JVM.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paybatch.session import ship_package

ZIP_MAGIC_HEX = "504B0304"  # local file header signature 'PK\x03\x04'

#: Bytes of a member that are unpacked at once when it is only checked.
PIECE_BYTES = 1 << 20


def is_zip(content: Column) -> Column:
    """True when the bytes start with a ZIP local header; null for null bytes."""
    return F.hex(F.substring(content, 1, 4)) == F.lit(ZIP_MAGIC_HEX)


def spread_rows(rows: DataFrame, factor: int = 2) -> DataFrame:
    """Redistribute file rows when the scan gives fewer tasks than cores.

    A file is one row and all of its decoding happens in the task holding
    that row.  A table stored as a few large row groups would otherwise put
    every file of a run into one or two tasks.  When the input already has
    at least as many partitions as the cluster has cores (the normal case for
    a large table), rows stay where they are and nothing is shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= cores:
        return rows
    return rows.repartition(cores * factor)


def scan_payloads(payloads: DataFrame) -> DataFrame:
    """Every listed file with its provenance; unreadable files keep their row."""
    return payloads.select(
        "file_id", "lot_id", "path", "name",
        F.length("content").cast("long").alias("n_bytes"),
        is_zip(F.col("content")).alias("is_zip"),
        F.when(F.col("content").isNull(), F.col("read_error")).alias("error"),
    )


def _pick_member(blob: bytes) -> tuple[str | None, bytes | None, str | None]:
    """Choose the member a validator reads from one archive: name, bytes, error.

    The choice needs the archive's directory only.  Directory entries are
    skipped and names are cut to their last part.  A later member with the same
    cut name replaces the earlier one's bytes but keeps its place, as extracting
    both into one folder would.  The first name ending in '.d' (any case) wins,
    else the first member.  The other members are read through in small pieces,
    since one damaged member makes the whole archive corrupt.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(blob)) as archive:
            files = [info for info in archive.infolist() if not info.filename.endswith("/")]
            members = {info.filename.rsplit("/", 1)[-1]: info for info in files}
            if not members:
                return None, None, "zip_empty"
            chosen = next((n for n in members if n.lower().endswith(".d")), next(iter(members)))
            for info in files:
                if info is not members[chosen]:
                    with archive.open(info) as member:
                        while member.read(PIECE_BYTES):
                            pass
            return chosen, archive.read(members[chosen]), None
    except Exception:  # any unreadable archive is reported, never raised
        return None, None, "zip_corrupt"


def _pick_members(archives: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(None,) * 3 if blob is None else _pick_member(bytes(blob)) for blob in archives],
                        columns=["member", "data", "error"], dtype=object)


def expand_zip_payloads(payloads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per file: the bytes a validator should read, or an error.

    Columns: file_id, from_zip, member, data, error, then the ``carry``
    columns of ``payloads`` passed through unchanged (so later steps need no
    join back to the listing).  The contents are scanned once.
    """
    ship_package(payloads.sparkSession)
    rows = spread_rows(payloads.select("file_id", "content", *carry))
    zipped = F.coalesce(is_zip(F.col("content")), F.lit(False))
    # without this mark, a filter on the result would unpack every archive a second time
    pick = F.pandas_udf(_pick_members, "member string, data binary, error string").asNondeterministic()
    picked = rows.select("*", zipped.alias("from_zip"), pick(F.when(zipped, F.col("content"))).alias("picked"))
    return picked.select(
        "file_id", "from_zip", "picked.member",
        F.when(F.col("from_zip"), F.col("picked.data")).otherwise(F.col("content")).alias("data"),
        F.when(F.col("from_zip"), F.col("picked.error")).when(F.col("content").isNull(), "unreadable").alias("error"),
        *carry)


def readable(expanded: DataFrame) -> DataFrame:
    """Files whose expansion gave bytes to read (no error)."""
    return expanded.filter(F.col("error").isNull()).drop("error", "member")


# scan_payloads stated in DuckDB SQL (tables as views by name); the tests
# compare the job with it.
SCAN_PAYLOADS_SQL = """
SELECT file_id, lot_id, path, name,
       CAST(octet_length(content) AS BIGINT) AS n_bytes,
       CASE WHEN content IS NULL THEN NULL
            ELSE substr(hex(content), 1, 8) = '504B0304' END AS is_zip,
       CASE WHEN content IS NULL THEN read_error END AS error
FROM payloads
"""
