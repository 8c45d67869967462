"""The inbound area as a set of derived DataFrames.

``Inbound`` wires the sources and operators together once per job.  Each
property is built lazily and memoised, so a job that needs, say, the records
in three branches refers to one DataFrame and its plan holds one subtree
(identical exchanges are then reused by Spark).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paybatch.functions.joins import broadcast_if_small
from paybatch.operators import reconcile as R
from paybatch.operators import validation as V
from paybatch.sources import audit as A
from paybatch.sources import lots as L
from paybatch.sources import payloads as P
from paybatch.sources import text as T
from paybatch.session import materialize, stored
from paybatch.sources.tables import read_table


class Inbound:
    """Derived tables of one inbound area (a folder of Parquet tables)."""

    def __init__(self, spark: SparkSession, tables_dir: str, pairs: DataFrame | None = None,
                 only_files: DataFrame | None = None):
        """``pairs`` (lot_id, mac_file_id, con_file_id) replaces the name-based
        pairing, e.g. roles chosen among a lot's two files or by the intake
        stream.  ``only_files`` (file_id) limits which files have their
        contents read; the listing and pairing still see every file."""
        self.spark = spark
        self.tables_dir = tables_dir
        self._pairs = pairs
        self.only_files = only_files

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # ------------------------------------------------------------- files
    @cached_property
    def payloads(self) -> DataFrame:
        return self.table("payloads")

    @cached_property
    def listing(self) -> DataFrame:
        """Files without contents."""
        return self.payloads.select("file_id", "lot_id", "path", "name", "size_bytes", "mtime")

    @cached_property
    def content_payloads(self) -> DataFrame:
        """Payload rows whose contents are read (all, unless limited)."""
        if self.only_files is None:
            return self.payloads
        ids = broadcast_if_small(self.only_files.select("file_id").distinct())
        return self.payloads.join(ids, "file_id", "left_semi")

    @cached_property
    def expanded(self) -> DataFrame:
        """ZIP-expanded bytes, carrying lot, name and modification time."""
        return P.expand_zip_payloads(self.content_payloads, carry=("lot_id", "name", "mtime"))

    @cached_property
    def readable(self) -> DataFrame:
        return P.readable(self.expanded)

    @cached_property
    def profile(self) -> DataFrame:
        """One row per readable file: byte facts, records array, order facts."""
        return A.profile_files(self.readable)

    @cached_property
    def audit(self) -> DataFrame:
        return A.audit_encoding(self.profile)

    @cached_property
    def sanitized(self) -> DataFrame:
        return T.sanitize_payloads(self.readable)

    @cached_property
    def records(self) -> DataFrame:
        """Type3 records with file facts, name and lot."""
        return explode_profile(self.profile)

    @cached_property
    def summary(self) -> DataFrame:
        """One row per readable file with all issues and totals."""
        return V.file_summary(self.profile)

    @cached_property
    def charsets(self) -> DataFrame:
        return T.decode_charset(self.readable)

    @cached_property
    def charset_details(self) -> DataFrame:
        """file_id and n_details: type1 details under each file's chosen charset."""
        return self.charsets.select(
            "file_id", F.when(F.col("charset") == "cp500", F.col("n_cp500"))
            .otherwise(F.col("n_latin1")).alias("n_details"))

    # -------------------------------------------------------------- lots
    @cached_property
    def pairs(self) -> DataFrame:
        if self._pairs is not None:
            return self._pairs
        return L.pair_files(self.listing)

    @cached_property
    def roles(self) -> DataFrame:
        """(file_id, lot_id, role) of every paired file; broadcast when small."""
        return broadcast_if_small(L.pair_roles(self.pairs))

    @cached_property
    def paired_readable(self) -> DataFrame:
        """Readable paired files tagged with role; a file may hold both roles."""
        return self.readable.drop("lot_id").join(self.roles, "file_id")

    @cached_property
    def paired_profile(self) -> DataFrame:
        """Profiles of paired files tagged with lot_id and role.

        Roles are joined first, so a branch for one role decodes that side's files only.
        """
        return A.profile_files(self.paired_readable)

    @cached_property
    def paired_records(self) -> DataFrame:
        """Type3 detail records of paired files with lot_id, role and detail_ord."""
        return explode_details(self.paired_profile)

    @cached_property
    def mac_headers(self) -> DataFrame:
        """lot_id and the first '100' record of each pair's MAC file."""
        mac = self.paired_profile.filter(F.col("role") == "mac")
        return mac.select("lot_id", F.when(F.col("first_header") > 0,
                                           F.element_at("recs", F.col("first_header").cast("int"))).alias("header"))

    # --------------------------------------------------------- reconcile
    @cached_property
    def role_details(self) -> DataFrame:
        """Type1 details of paired files, tagged with lot_id and role."""
        return R.keyed_details(self.paired_readable)

    @cached_property
    def cogrouped(self) -> DataFrame:
        """One row per (lot, lote, nb) with both deduplicated sides.

        Written once: codes, counts, differences and return files of a job
        all read it, so the paired files are decoded a single time.
        """
        return materialize(R.cogroup_pairs(self.role_details))

    @cached_property
    def by_lot(self) -> DataFrame:
        return R.reconcile_by_lot(self.cogrouped)

    @cached_property
    def by_benefit(self) -> DataFrame:
        return R.reconcile_by_benefit(self.paired_records)

    def store_by_benefit(self) -> None:
        """Write the benefit-key rows once, for jobs that read them in several branches."""
        self.by_benefit = stored(self.by_benefit)

    @cached_property
    def paired_details(self) -> DataFrame:
        """Type1 details of every file holding a pair role, once per file."""
        files = self.roles.select("file_id")
        return R.keyed_details(self.readable.join(files, "file_id", "left_semi"))

    @cached_property
    def deduped(self) -> DataFrame:
        return R.dedupe_last_wins(self.paired_details)


def explode_profile(profile: DataFrame) -> DataFrame:
    """One row per record of profiled files, carrying the scalar file columns.

    Array and binary columns (the records themselves, detail positions, raw
    bytes) stay behind: repeating them on every record would grow with the
    square of the file.
    """
    carried = [f.name for f in profile.schema.fields
               if f.dataType.typeName() not in ("array", "binary", "map")]
    # The outer form plus a null filter gives the same rows as a plain
    # posexplode, but keeps the optimizer from inferring a "non-empty array"
    # filter that it would push below the scan's redistribution, where the
    # whole decode would run a second time in the few scan tasks.
    exploded = (profile.select(*carried, F.posexplode_outer("recs").alias("pos", "line"))
                .filter(F.col("pos").isNotNull()))
    return exploded.select(
        *carried,
        (F.col("pos") + 1).cast("long").alias("line_no"),
        "line",
        F.substring("line", 1, 3).alias("rec_type"),
    )


def explode_details(profile: DataFrame) -> DataFrame:
    """One row per type3 detail ('200' record) of profiled files.

    Explodes the detail positions, so each row knows its ordinal among the
    file's details (``detail_ord``) without a window over the file.
    """
    carried = [f.name for f in profile.schema.fields
               if f.dataType.typeName() not in ("array", "binary", "map")]
    details = F.transform("detail_lines", lambda i: F.struct(
        i.cast("long").alias("line_no"), F.element_at("recs", i).alias("line")))
    exploded = (profile.select(*carried, F.posexplode_outer(details).alias("pos", "d"))
                .filter(F.col("pos").isNotNull()))
    return exploded.select(
        *carried,
        (F.col("pos") + 1).cast("long").alias("detail_ord"),
        "d.line_no", "d.line",
        F.lit("200").alias("rec_type"),
    )
