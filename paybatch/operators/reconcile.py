"""Reconciling payment (MAC) files against grant (CON) files.

Two rule sets exist and are kept apart on purpose:

* the **lot key** ``(lote, nb)`` over deduplicated type1 details
  (``reconcile_by_lot``), which drives the exception return file;
* the **benefit key** ``nb`` over every type3 detail record
  (``reconcile_by_benefit``), which drives the mirror return and MAC
  validation.

The lot-key match is one co-grouping aggregation: MAC and CON details of a
pair are tagged with their role and grouped once on ``(lot_id, lote, nb)``.
Deduplication (last values, first position) and matching then happen in the
same shuffle, with map-side partial aggregation collapsing repeated keys
before they move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paybatch.functions.fixed import pad_min_width
from paybatch.functions.text import field
from paybatch.sources.text import chosen_charset, decode_with, type1_pieces

DETAIL_FIELDS = ("cpf", "valor", "conta")


def keyed_details(role_files: DataFrame) -> DataFrame:
    """Type1 details of files with data, decoded with each file's charset.

    Input rows hold file_id, name and data (plus any other columns, which are
    carried).  Output: one row per kept piece with ord, lote, nb, cpf, valor,
    conta and line (padded to at least 240 characters).
    """
    carried = [c for c in role_files.columns if c not in ("data", "name", "from_zip")]
    decoded = role_files.withColumn("charset", chosen_charset(F.col("data"), F.col("name"))).select(
        *carried, type1_pieces(decode_with(F.col("data"), F.col("charset"))).alias("pieces"))
    # outer form and null filter: see paybatch.plans.inbound.explode_profile
    exploded = (decoded.select(*carried, F.posexplode_outer("pieces").alias("pos", "piece"))
                .filter(F.col("pos").isNotNull()))
    line = pad_min_width(F.col("piece"))
    return exploded.select(
        *carried,
        (F.col("pos") + 1).cast("long").alias("ord"),
        line.alias("line"),
    ).select(
        *carried, "ord",
        field("line", 9, 10).alias("lote"),
        field("line", 11, 20).alias("nb"),
        field("line", 49, 59).alias("cpf"),
        field("line", 51, 62).alias("valor"),
        field("line", 83, 92).alias("conta"),
        "line",
    )


def dedupe_last_wins(details: DataFrame, keys: tuple[str, ...] = ("file_id", "lote", "nb")) -> DataFrame:
    """One row per key: the last row's values at the first row's position.

    Columns: keys, ord (smallest), cpf, valor, conta, line (from the largest
    ord) and n_seen.
    """
    return (details.groupBy(*keys)
            .agg(F.min("ord").alias("ord"),
                 F.max_by(F.struct("cpf", "valor", "conta", "line"), F.col("ord")).alias("last"),
                 F.count("*").alias("n_seen"))
            .select(*keys, "ord", "last.cpf", "last.valor", "last.conta", "last.line", "n_seen"))


def _role(col: Column, role: str) -> Column:
    return F.when(F.col("role") == role, col)


def cogroup_pairs(role_details: DataFrame) -> DataFrame:
    """Deduplicated MAC and CON sides of every ``(lot_id, lote, nb)`` key.

    Input: keyed details tagged with lot_id and role ('mac' or 'con').
    Output: lot_id, lote, nb, n_mac, n_con, mac_ord, mac (struct of the last
    MAC cpf/valor/conta), con (same for CON).
    """
    last = F.struct(*DETAIL_FIELDS)
    return role_details.groupBy("lot_id", "lote", "nb").agg(
        F.count_if(F.col("role") == "mac").alias("n_mac"),
        F.count_if(F.col("role") == "con").alias("n_con"),
        F.min(_role(F.col("ord"), "mac")).alias("mac_ord"),
        F.max_by(_role(last, "mac"), _role(F.col("ord"), "mac")).alias("mac"),
        F.max_by(_role(last, "con"), _role(F.col("ord"), "con")).alias("con"),
    )


def lot_key_code(cogrouped: DataFrame) -> Column:
    """'99' unmatched; '16' lote 20 with another account; '17' lote 21 with another CPF."""
    return (F.when(F.col("n_con") == 0, F.lit("99"))
            .when((F.col("lote") == "20") & (F.col("mac.conta") != F.col("con.conta")), F.lit("16"))
            .when((F.col("lote") == "21") & (F.col("mac.cpf") != F.col("con.cpf")), F.lit("17")))


def reconcile_by_lot(cogrouped: DataFrame) -> DataFrame:
    """Coded MAC keys: lot_id, lote, nb, occurrence, valor, ord."""
    coded = cogrouped.filter(F.col("n_mac") > 0).withColumn("occurrence", lot_key_code(cogrouped))
    return coded.filter(F.col("occurrence").isNotNull()).select(
        "lot_id", "lote", "nb", "occurrence",
        F.col("mac.valor").alias("valor"), F.col("mac_ord").alias("ord"))


def missing_by_lot_key(cogrouped: DataFrame) -> DataFrame:
    """MAC lot keys without a CON row: lot_id, key_kind, lote, nb."""
    return cogrouped.filter((F.col("n_mac") > 0) & (F.col("n_con") == 0)).select(
        "lot_id", F.lit("lot").alias("key_kind"), "lote", "nb")


def diff_fields(cogrouped: DataFrame) -> DataFrame:
    """Matched keys' differing fields: lot_id, lote, nb, field, mac_value, con_value."""
    both = cogrouped.filter((F.col("n_mac") > 0) & (F.col("n_con") > 0))
    order = ("conta", "cpf", "valor")
    diffs = F.filter(
        F.array(*[F.struct(F.lit(name).alias("field"),
                           F.col(f"mac.{name}").alias("mac_value"),
                           F.col(f"con.{name}").alias("con_value")) for name in order]),
        lambda d: d["mac_value"] != d["con_value"])
    return both.select("lot_id", "lote", "nb", F.inline(diffs))


# ------------------------------------------------------------ benefit key

def benefit_fields(records: DataFrame) -> DataFrame:
    """Type3 detail records with the benefit-key fields sliced from the line."""
    return records.filter(F.col("rec_type") == "200").select(
        "*",
        field("line", 11, 20).alias("nb"),
        field("line", 49, 59).alias("cpf"),
        field("line", 83, 92).alias("conta"),
    )


def reconcile_by_benefit(role_records: DataFrame) -> DataFrame:
    """Every MAC detail against the last CON detail with its benefit number.

    Input: type3 records of paired files with lot_id, role and detail_ord.
    Output: lot_id, line_no, nb, matched, occurrence, plus the MAC detail's
    ordinal and line.
    """
    details = benefit_fields(role_records)
    con_last = (details.filter(F.col("role") == "con")
                .groupBy("lot_id", "nb")
                .agg(F.max_by(F.struct("cpf", "conta"), F.col("line_no")).alias("con")))
    mac = details.filter(F.col("role") == "mac").select(
        "lot_id", "line_no", "detail_ord", "nb", "cpf", "conta", "line")
    joined = mac.join(con_last, ["lot_id", "nb"], "left")
    zeros_cpf, zeros_conta = "0" * 11, "0" * 10
    cpf_differs = F.col("cpf") != F.col("con.cpf")
    occurrence = (F.when(F.col("con").isNull(), F.lit(None))
                  .when((F.col("cpf") == zeros_cpf) & (F.col("con.cpf") == zeros_cpf), F.lit(None))
                  .when(cpf_differs & (F.col("conta") != F.col("con.conta")), F.lit("16"))
                  .when(cpf_differs & ((F.col("conta") != zeros_conta)
                                       | (F.col("con.conta") != zeros_conta)), F.lit("17")))
    return joined.select("lot_id", "line_no", "nb", F.col("con").isNotNull().alias("matched"),
                         occurrence.cast("string").alias("occurrence"), "detail_ord", "line")


def missing_by_benefit_key(role_records: DataFrame) -> DataFrame:
    """Distinct MAC benefit numbers with no CON detail: lot_id, key_kind, lote, nb."""
    details = benefit_fields(role_records).select("lot_id", "role", "nb")
    mac = details.filter(F.col("role") == "mac").select("lot_id", "nb").distinct()
    con = details.filter(F.col("role") == "con").select("lot_id", "nb").distinct()
    return mac.join(con, ["lot_id", "nb"], "left_anti").select(
        "lot_id", F.lit("benefit").alias("key_kind"), F.lit(None).cast("string").alias("lote"), "nb")


def preview_records(deduped: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` deduplicated details of each file by position.

    Columns: file_id, rank, lote, nb, cpf, valor, conta.  The rank filter is
    pushed below the shuffle as a per-partition top-k.
    """
    ranked = deduped.withColumn(
        "rank", F.row_number().over(Window.partitionBy("file_id").orderBy("ord")))
    return ranked.filter(F.col("rank") <= k).select(
        "file_id", "rank", "lote", "nb", "cpf", "valor", "conta")
