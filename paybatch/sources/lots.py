"""Lots and pairs: which folders to process and which files form a pair.

All of this works on file names only, so the listing is read without the
``content`` column.  Per-lot choices are aggregations over name-keyed rows
(``min``/``max_by`` with map-side partial aggregation), which stay cheap even
when one catch-all folder holds a large share of all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INBOUND_ROOT = "/srv/inbound"
DATA_SUFFIXES = (".zip", ".txt", ".d")


def last_suffix(name: Column) -> Column:
    """Lower-cased last suffix of a file name ('' when there is none).

    A leading dot does not start a suffix, so '.processed' has none.
    """
    return F.lower(F.regexp_extract(name, r"^.+(\.[^.]+)$", 1))


def is_data_file(name: Column) -> Column:
    return last_suffix(name).isin(*DATA_SUFFIXES)


def discover_lots(lots: DataFrame, listing: DataFrame, root: str = INBOUND_ROOT) -> DataFrame:
    """Lots to process: every lot folder, plus the inbound ``root`` when it holds data files.

    Columns: lot_id, lot_path, n_data_files, is_root.
    """
    counts = (listing.filter(is_data_file(F.col("name")))
              .groupBy("lot_id").agg(F.count("*").alias("n_data_files")))
    out = lots.join(counts, "lot_id", "left").select(
        "lot_id", "lot_path", F.coalesce("n_data_files", F.lit(0)).cast("long").alias("n_data_files"),
        (F.col("lot_path") == root.rstrip("/")).alias("is_root"))
    return out.filter(~F.col("is_root") | (F.col("n_data_files") > 0))


def pair_files(listing: DataFrame) -> DataFrame:
    """At most one MAC/CON pair per lot, chosen from file names.

    Candidates have a '.zip', '.txt' or '.d' suffix; MAC candidates hold
    'MAC' in the upper-cased name, CON candidates 'CON'.  The exact pair is
    the MAC with the smallest name whose upper-cased name with 'MAC' replaced
    by 'CON' is a CON candidate's upper-cased name; otherwise the smallest
    MAC and the smallest CON ('fallback').

    Columns: lot_id, mac_file_id, con_file_id, match_kind.
    """
    cand = listing.filter(is_data_file(F.col("name"))).select(
        "lot_id", "file_id", "name", F.upper("name").alias("upper_name"))
    macs = cand.filter(F.col("upper_name").contains("MAC"))
    cons = cand.filter(F.col("upper_name").contains("CON"))

    exact = (macs.select("lot_id", F.col("file_id").alias("mac_file_id"),
                         F.col("name").alias("mac_name"),
                         F.replace("upper_name", F.lit("MAC"), F.lit("CON")).alias("twin"))
             .join(cons.select("lot_id", F.col("upper_name").alias("twin"),
                               F.col("file_id").alias("con_file_id"),
                               F.col("name").alias("con_name")),
                   ["lot_id", "twin"])
             .groupBy("lot_id")
             .agg(F.min_by(F.struct("mac_file_id", "con_file_id"),
                           F.struct("mac_name", "con_name")).alias("p"))
             .select("lot_id", "p.mac_file_id", "p.con_file_id", F.lit("exact").alias("match_kind")))

    first_mac = macs.groupBy("lot_id").agg(
        F.min_by("file_id", "name").alias("mac_file_id"))
    first_con = cons.groupBy("lot_id").agg(
        F.min_by("file_id", "name").alias("con_file_id"))
    fallback = first_mac.join(first_con, "lot_id").withColumn("match_kind", F.lit("fallback"))

    return (fallback.join(exact.select("lot_id"), "lot_id", "left_anti")
            .unionByName(exact))


def pair_roles(pairs: DataFrame) -> DataFrame:
    """One row per (file, role) of a pair: file_id, lot_id, role ('mac'/'con')."""
    return pairs.select(
        "lot_id",
        F.explode(F.array(
            F.struct(F.col("mac_file_id").alias("file_id"), F.lit("mac").alias("role")),
            F.struct(F.col("con_file_id").alias("file_id"), F.lit("con").alias("role")),
        )).alias("r"),
    ).select("r.file_id", "lot_id", "r.role")


def _roles_by_name(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of lots with exactly two visible files: the roles that names decide, and the files of the other lots."""
    visible = listing.filter(~F.col("name").startswith(".")).select(
        "lot_id", "file_id", "name", F.lower("name").alias("lower_name"))
    two = (visible.groupBy("lot_id")
           .agg(F.count("*").alias("n"),
                F.max_by(F.when(F.col("lower_name").contains("mac"), F.col("file_id")),
                         F.when(F.col("lower_name").contains("mac"),
                                F.struct("lower_name", "name"))).alias("mac_by_name"),
                F.max_by(F.when(F.col("lower_name").contains("con"), F.col("file_id")),
                         F.when(F.col("lower_name").contains("con"),
                                F.struct("lower_name", "name"))).alias("con_by_name"))
           .filter(F.col("n") == 2))

    named = two.filter(F.col("mac_by_name").isNotNull() & F.col("con_by_name").isNotNull()
                       & (F.col("mac_by_name") != F.col("con_by_name"))).select(
        "lot_id", F.col("mac_by_name").alias("mac_file_id"),
        F.col("con_by_name").alias("con_file_id"), F.lit(True).alias("by_name"))
    undecided = two.join(named.select("lot_id"), "lot_id", "left_anti").select("lot_id")
    return named, visible.join(undecided, "lot_id", "left_semi")


def files_without_role(listing: DataFrame) -> DataFrame:
    """The files (file_id) whose details :func:`assign_roles` has to compare."""
    return _roles_by_name(listing)[1].select("file_id")


def assign_roles(listing: DataFrame, detail_counts: DataFrame) -> DataFrame:
    """MAC and CON roles in lots with exactly two visible files.

    ``detail_counts`` holds file_id and n_details, the type1 detail count of
    the file under its chosen charset (files missing from it count 0).

    Columns: lot_id, mac_file_id, con_file_id, by_name, error.
    """
    all_lots = listing.select("lot_id").distinct()
    named, undecided = _roles_by_name(listing)
    counted = (undecided.join(detail_counts.select("file_id", "n_details"), "file_id", "left")
               .withColumn("n_details", F.coalesce("n_details", F.lit(0))))
    # exactly two rows per lot here: more details first, then the smaller name
    by_count = counted.groupBy("lot_id").agg(
        F.sort_array(F.collect_list(F.struct(F.negate("n_details").alias("k"), "name", "file_id")))
        .alias("ranked"),
    ).select("lot_id",
             F.col("ranked")[0]["file_id"].alias("mac_file_id"),
             F.col("ranked")[1]["file_id"].alias("con_file_id"),
             F.lit(False).alias("by_name"))

    decided = named.unionByName(by_count).withColumn("error", F.lit(None).cast("string"))
    failed = all_lots.join(decided.select("lot_id"), "lot_id", "left_anti").select(
        "lot_id", F.lit(None).cast("long").alias("mac_file_id"),
        F.lit(None).cast("long").alias("con_file_id"), F.lit(None).cast("boolean").alias("by_name"),
        F.lit("need_two_files").alias("error"))
    return decided.unionByName(failed)


def gate_intake(pairs: DataFrame, listing: DataFrame, audit_status: DataFrame,
                final_suffix: str = "_final.d") -> DataFrame:
    """Admission of each pair: the MAC must be final and both encodings sound.

    ``audit_status`` holds file_id and status from the encoding audit; a file
    without an audit row (unreadable or a bad archive) counts as broken.

    Columns: lot_id, mac_file_id, con_file_id, admitted, reason.
    """
    names = listing.select(F.col("file_id").alias("mac_file_id"), F.col("name").alias("mac_name"))
    mac_status = audit_status.select(F.col("file_id").alias("mac_file_id"),
                                     F.col("status").alias("mac_status"))
    con_status = audit_status.select(F.col("file_id").alias("con_file_id"),
                                     F.col("status").alias("con_status"))
    joined = (pairs.join(names, "mac_file_id", "left")
              .join(mac_status, "mac_file_id", "left")
              .join(con_status, "con_file_id", "left"))
    broken = (F.coalesce(F.col("mac_status"), F.lit("ERROR")) == "ERROR") | (
        F.coalesce(F.col("con_status"), F.lit("ERROR")) == "ERROR")
    reason = (F.when(~F.lower("mac_name").endswith(final_suffix.lower()), F.lit("not_final"))
              .when(broken, F.lit("encoding_error")))
    return joined.select("lot_id", "mac_file_id", "con_file_id",
                         reason.isNull().alias("admitted"), reason.alias("reason"))


# discover_lots and pair_files stated in DuckDB SQL (tables as views by name);
# the tests compare the jobs with them.
DISCOVER_LOTS_SQL = r"""
WITH data AS (
  SELECT lot_id, count(*) AS n FROM payloads
  WHERE lower(regexp_extract(name, '^.+(\.[^.]+)$', 1)) IN ('.zip', '.txt', '.d')
  GROUP BY lot_id)
SELECT l.lot_id, l.lot_path, CAST(coalesce(d.n, 0) AS BIGINT) AS n_data_files,
       l.lot_path = '/srv/inbound' AS is_root
FROM lots l LEFT JOIN data d ON d.lot_id = l.lot_id
WHERE l.lot_path <> '/srv/inbound' OR coalesce(d.n, 0) > 0
"""

PAIR_FILES_SQL = r"""
WITH cand AS (
  SELECT lot_id, file_id, name, upper(name) AS u FROM payloads
  WHERE lower(regexp_extract(name, '^.+(\.[^.]+)$', 1)) IN ('.zip', '.txt', '.d')),
macs AS (SELECT * FROM cand WHERE contains(u, 'MAC')),
cons AS (SELECT * FROM cand WHERE contains(u, 'CON')),
exact AS (
  SELECT lot_id, mac_file_id, con_file_id FROM (
    SELECT m.lot_id, m.file_id AS mac_file_id, c.file_id AS con_file_id,
           row_number() OVER (PARTITION BY m.lot_id ORDER BY m.name, c.name) AS rn
    FROM macs m JOIN cons c ON m.lot_id = c.lot_id AND replace(m.u, 'MAC', 'CON') = c.u)
  WHERE rn = 1),
first_mac AS (SELECT lot_id, arg_min(file_id, name) AS mac_file_id FROM macs GROUP BY lot_id),
first_con AS (SELECT lot_id, arg_min(file_id, name) AS con_file_id FROM cons GROUP BY lot_id)
SELECT lot_id, mac_file_id, con_file_id, 'exact' AS match_kind FROM exact
UNION ALL
SELECT m.lot_id, m.mac_file_id, c.con_file_id, 'fallback' AS match_kind
FROM first_mac m JOIN first_con c ON m.lot_id = c.lot_id
WHERE m.lot_id NOT IN (SELECT lot_id FROM exact)
"""
