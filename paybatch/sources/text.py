"""From bytes to records: encoding audit, sanitising, framing and charsets.

A file is one row, so splitting it into records happens on that row, inside
the task that read the file (see :mod:`paybatch.sources.audit` for the
per-file profile built on :func:`split_records`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paybatch.functions.text import BLANK_CLASS, TYPE1_DETAIL

BOM_HEX = "EFBBBF"
RECORD_SEPARATORS = r"[\n\r\x0B\f\x1C\x1D\x1E]"
TYPE1_SEPARATORS = r"[\n\r]"
NON_ASCII = r"[\x{80}-\x{FF}]"


def has_bom(data: Column) -> Column:
    return F.hex(F.substring(data, 1, 3)) == F.lit(BOM_HEX)


def without_bom(data: Column) -> Column:
    """The bytes after a leading UTF-8 byte-order mark, if any."""
    return F.when(has_bom(data), F.substring(data, 4, 2147483647)).otherwise(data)


def latin1(data: Column) -> Column:
    """Bytes as text, one character per byte."""
    return F.decode(data, "ISO-8859-1")


# ---------------------------------------------------------------- sanitising

def sanitize_payloads(readable_files: DataFrame) -> DataFrame:
    """ASCII text of each readable file and the replaced byte values.

    Input: file_id, data.  A leading BOM is dropped; bytes above 127 become
    '?' and are listed, in order with repeats, in ``codepoints``.
    """
    raw = readable_files.select("file_id", latin1(without_bom(F.col("data"))).alias("raw"))
    return raw.select(
        "file_id",
        F.regexp_replace("raw", NON_ASCII, "?").alias("text"),
        F.when(F.col("raw").rlike(NON_ASCII),
               F.transform(F.regexp_extract_all("raw", F.lit(f"({NON_ASCII})"), 1),
                           lambda ch: F.ascii(ch)))
        .otherwise(F.array().cast("array<int>")).alias("codepoints"),
    )


# ------------------------------------------------------------------- framing

def split_records(text: Column) -> Column:
    """The records of a sanitised text, as an array in file order.

    With any record separator the text is split at each one and empty pieces
    are dropped; otherwise a length that is a positive multiple of 240 gives
    240-character chunks, any other non-empty text is one record.
    """
    n = F.length(text)
    return (F.when(text.rlike(RECORD_SEPARATORS),
                   F.array_remove(F.split(text, RECORD_SEPARATORS, -1), ""))
            .when((n > 0) & (n % 240 == 0), F.regexp_extract_all(text, F.lit("(?s)(.{240})"), 1))
            .when(n > 0, F.array(text))
            .otherwise(F.array().cast("array<string>")))


# ------------------------------------------------------------------ charsets

def _cp500_translation() -> tuple[str, str]:
    """Latin-1 characters of bytes 1-255 and their EBCDIC (cp500) meaning.

    Decoding the bytes as Latin-1 and translating character by character is
    the same as decoding them as cp500.  NUL maps to NUL in both and is left
    out, because Spark's ``translate`` treats it specially.
    """
    raw = bytes(range(1, 256))
    return raw.decode("latin-1"), raw.decode("cp500")


_CP500_FROM, _CP500_TO = _cp500_translation()


def cp500_text(data: Column) -> Column:
    """Bytes decoded as EBCDIC code page 500."""
    return F.translate(latin1(data), _CP500_FROM, _CP500_TO)


def decode_with(data: Column, charset: Column) -> Column:
    """Bytes decoded with the per-row charset ('latin-1' or 'cp500')."""
    return F.when(charset == "cp500", cp500_text(data)).otherwise(latin1(data))


def count_type1_details(text: Column) -> Column:
    """Pieces between LF/CR breaks whose first non-blank character is '2'."""
    return F.regexp_count(F.concat(F.lit("\n"), text), F.lit(r"[\n\r]" + BLANK_CLASS + "*2")).cast("long")


def _as_cp500(characters: str) -> str:
    """A character class of the Latin-1 characters whose bytes mean ``characters`` in EBCDIC (cp500)."""
    return "[" + "".join(rf"\x{{{byte:02X}}}" for byte in characters.encode("cp500")) + "]"


_CP500_DETAIL = _as_cp500("\n\r") + _as_cp500("\t\x0B\f\x1C\x1D\x1E\x1F \x85\xA0") + "*" + _as_cp500("2")


def count_cp500_details(raw: Column) -> Column:
    """:func:`count_type1_details` of an EBCDIC file, whose bytes ``raw`` holds as Latin-1, without decoding it."""
    line_feed = "\n".encode("cp500").decode("latin-1")
    return F.regexp_count(F.concat(F.lit(line_feed), raw), F.lit(_CP500_DETAIL)).cast("long")


def with_charset(readable_files: DataFrame) -> DataFrame:
    """Adds n_latin1, n_cp500 and the chosen charset to rows with data and name.

    Files whose lower-cased name holds 'mac' or 'con' take the first charset
    giving any detail, else Latin-1; other files the charset giving more
    details, ties to Latin-1.
    """
    text = latin1(without_bom(F.col("data")))
    counted = readable_files.select(
        "*",
        count_type1_details(text).alias("n_latin1"),
        count_cp500_details(text).alias("n_cp500"),
    )
    lower = F.lower("name")
    by_role = lower.contains("mac") | lower.contains("con")
    charset = (F.when(by_role & (F.col("n_latin1") > 0), "latin-1")
               .when(by_role & (F.col("n_cp500") > 0), "cp500")
               .when(by_role, "latin-1")
               .when(F.col("n_cp500") > F.col("n_latin1"), "cp500")
               .otherwise("latin-1"))
    return counted.withColumn("charset", charset)


def has_type1_detail(text: Column) -> Column:
    """True when some piece between LF/CR breaks starts (after blanks) with '2'."""
    return text.rlike(r"(?:^|[\n\r])" + BLANK_CLASS + "*2")


def chosen_charset(data: Column, name: Column) -> Column:
    """The charset :func:`with_charset` chooses, without the counts.

    For a file named as a payment or grant file only "does Latin-1 give any
    detail" matters, and the EBCDIC reading is tried only when it does not;
    ``CASE WHEN`` evaluates its branches lazily, so most files are scanned
    once by a regex that stops at the first detail.  Other files still
    compare both counts.
    """
    body = without_bom(data)
    lower = F.lower(name)
    by_role = lower.contains("mac") | lower.contains("con")
    return (F.when(by_role & has_type1_detail(latin1(body)), F.lit("latin-1"))
            .when(by_role & has_type1_detail(cp500_text(body)), F.lit("cp500"))
            .when(by_role, F.lit("latin-1"))
            .when(count_cp500_details(latin1(body)) > count_type1_details(latin1(body)),
                  F.lit("cp500"))
            .otherwise(F.lit("latin-1")))


def decode_charset(readable_files: DataFrame) -> DataFrame:
    """Per readable file (file_id, name, data): file_id, n_latin1, n_cp500, charset."""
    return with_charset(readable_files).select("file_id", "n_latin1", "n_cp500", "charset")


def type1_pieces(text: Column) -> Column:
    """The type1 details of a decoded text, in file order."""
    return F.filter(F.split(text, TYPE1_SEPARATORS, -1), lambda x: x.rlike(TYPE1_DETAIL))
