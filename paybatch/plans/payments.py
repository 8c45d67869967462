"""The payments table, and reconciliation of payment files outside any pair.

Payment files are recognised by name, like the MAC side of a pair, and belong
here whether or not a grant file came with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paybatch.functions.joins import broadcast_if_small
from paybatch.functions.text import is_all_digits, strip_blank
from paybatch.operators import reconcile as R
from paybatch.plans.inbound import Inbound
from paybatch.session import materialize
from paybatch.sinks import versions
from paybatch.sources import lots as L

PAYMENTS_SCHEMA = ("file_id long, ord long, lot_id long, lote string, nb string, conta string, cents long, "
                   "line string, reason string, accepted boolean, month date")


def payment_files(listing: DataFrame) -> DataFrame:
    """Files that hold payments by their name: a data file with MAC, but no return file."""
    upper = F.upper("name")
    return listing.filter(L.is_data_file(F.col("name")) & upper.contains("MAC") & ~upper.contains("RET11"))


def grant_files(listing: DataFrame) -> DataFrame:
    """Files that hold grants by their name: a data file with CON, neither payment nor return file."""
    upper = F.upper("name")
    return listing.filter(L.is_data_file(F.col("name")) & upper.contains("CON")
                          & ~upper.contains("MAC") & ~upper.contains("RET11"))


def payment_details(inbound: Inbound) -> DataFrame:
    """Every detail of ``inbound``'s readable files, and one row per file that cannot be read.

    ``accepted`` rows have their amount in cents.  The others carry the reason
    and, where there is one, the line as it came; whole files have no ``ord``.
    """
    month = F.trunc("mtime", "MM").alias("month")
    details = R.keyed_details(inbound.readable)
    amount = strip_blank(F.col("valor"))
    accepted = is_all_digits(amount)
    reason = F.when(amount == "", "blank_amount").when(~accepted, "amount_not_numeric")
    rows = details.select(
        "file_id", "ord", "lot_id", "lote", "nb", "conta", F.when(accepted, amount).cast("long").alias("cents"),
        F.when(~accepted, F.col("line")).alias("line"), reason.alias("reason"), accepted.alias("accepted"), month)
    files = inbound.expanded.filter(F.col("error").isNotNull()).select(
        "file_id", "lot_id", F.col("error").alias("reason"), F.lit(False).alias("accepted"), month)
    return rows.unionByName(files, allowMissingColumns=True)


def load_payments(inbound: Inbound, folder: str, version: int) -> None:
    """Load ``inbound``'s payment files into the table in ``folder``, by month.

    A file loaded before has its rows replaced, in whatever month they lay.
    """
    files = payment_files(inbound.listing)
    if inbound.only_files is not None:
        files = files.join(inbound.only_files, "file_id", "left_semi")
    chosen = Inbound(inbound.spark, inbound.tables_dir, only_files=files)
    versions.replace_rows(payment_details(chosen), files, "file_id", folder, version, ["accepted", "month"])


def payments(spark: SparkSession, folder: str) -> DataFrame:
    """Columns: file_id, ord, lot_id, month, lote, nb, conta, cents."""
    rows = versions.current_rows(spark, folder, "file_id", PAYMENTS_SCHEMA)
    return rows.filter("accepted").select("file_id", "ord", "lot_id", "month", "lote", "nb", "conta", "cents")


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected details and files: file_id, ord (null for a whole file), lot_id, month, line, reason."""
    rows = versions.current_rows(spark, folder, "file_id", PAYMENTS_SCHEMA)
    return rows.filter("not accepted").select("file_id", "ord", "lot_id", "month", "line", "reason")


def double_payments(paid: DataFrame) -> DataFrame:
    """Benefits paid more than once in a month, among the rows of ``payments``.

    Columns: month, lote, nb, n_details, n_files, total_cents, file_ids.  A file
    delivered twice counts twice, since it would be paid twice.
    """
    return (paid.groupBy("month", "lote", "nb").agg(
        F.count("*").alias("n_details"), F.sum(F.col("cents").cast("decimal(28,0)")).alias("total_cents"),
        F.sort_array(F.collect_set("file_id")).alias("file_ids")).filter(F.col("n_details") > 1)
        .select("month", "lote", "nb", "n_details", F.size("file_ids").cast("long").alias("n_files"),
                "total_cents", "file_ids"))


def newest_grants(inbound: Inbound) -> DataFrame:
    """The newest grant of each (lote, nb) among ``inbound``'s files: lote, nb, con, grant_file_id."""
    age = F.struct("mtime", "file_id", "ord")
    newest = F.max_by(F.struct(F.struct(*R.DETAIL_FIELDS).alias("con"), F.col("file_id").alias("grant_file_id")), age)
    return R.keyed_details(inbound.readable).groupBy("lote", "nb").agg(newest.alias("g")).select("lote", "nb", "g.*")


def reconcile_unpaired_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of files outside any pair against the newest grants from all folders.

    Columns: file_id, lote, nb, lot_id, occurrence, valor, ord, grant_file_id.
    Grants are one row per key, so a key found in very many payment files only
    makes the payment side uneven, which an adaptive join splits.
    """
    listing = Inbound(spark, tables_dir).listing
    paired = L.pair_roles(L.pair_files(listing)).select("file_id").distinct()
    unpaired = materialize(payment_files(listing).join(broadcast_if_small(paired), "file_id", "left_anti").select("file_id"))
    details = R.keyed_details(Inbound(spark, tables_dir, only_files=unpaired).readable)
    keys = R.dedupe_last_wins(details, ("file_id", "lot_id", "lote", "nb"))
    grants = newest_grants(Inbound(spark, tables_dir, only_files=grant_files(listing)))
    both = keys.join(grants, ["lote", "nb"], "left").withColumns({
        "mac": F.struct(*R.DETAIL_FIELDS), "n_con": F.when(F.col("grant_file_id").isNull(), 0).otherwise(1)})
    return both.withColumn("occurrence", R.lot_key_code(both)).filter(F.col("occurrence").isNotNull()).select(
        "file_id", "lote", "nb", "lot_id", "occurrence", "valor", "ord", "grant_file_id")
