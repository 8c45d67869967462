"""Fixed-width field access and the parsing rules of the record layouts.

All helpers return Columns, so every rule runs inside Spark's generated code.
Columns are 1-based and inclusive, as in the layout descriptions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as blank when stripping a field: Java's \s plus the
# information separators 1C-1F.
STRIPPED = " \t\n\x0B\f\r\x1C\x1D\x1E\x1F"

# Characters skipped before the first non-blank character of a line: the
# same set plus NEL and no-break space, which can appear after a Latin-1 or
# EBCDIC decode.  Line breaks never occur inside a split piece.
BLANK_CLASS = r"[\t\x0B\f\x1C-\x1F \x{85}\x{A0}]"

# A "type1" detail: a piece whose first non-blank character is '2'.
TYPE1_DETAIL = "^" + BLANK_CLASS + "*2"


def field(line: Column | str, start: int, end: int) -> Column:
    """Columns ``start..end`` (1-based, inclusive); shorter lines give less."""
    line = F.col(line) if isinstance(line, str) else line
    return F.substring(line, start, end - start + 1)


def strip_blank(value: Column) -> Column:
    """Remove leading and trailing whitespace and 1C-1F characters."""
    return F.btrim(value, F.lit(STRIPPED))


def is_all_digits(value: Column) -> Column:
    """True when the value is one or more ASCII digits and nothing else."""
    return value.rlike(r"^[0-9]+\z")


def digits_only(value: Column) -> Column:
    """Keep only the ASCII digits of a value."""
    return F.regexp_replace(value, "[^0-9]", "")


def digits_to_cents(value: Column) -> Column:
    """Digits of ``value`` as an exact decimal; no digit at all gives 0."""
    digits = digits_only(value)
    return F.when(F.length(digits) > 0, digits.try_cast("decimal(38,0)")).otherwise(
        F.lit(0).cast("decimal(38,0)"))


def parse_date_rule(raw: Column) -> tuple[Column, Column]:
    """Date rule of the generic layout.

    Returns ``(date, rule)``: blank gives rule ``blank_date``; anything that is
    not eight digits forming a calendar date with year at least 1 gives
    ``bad_date``; the date is null whenever a rule fires.
    """
    value = strip_blank(raw)
    parsed = F.try_to_date(value, "yyyyMMdd")
    # most numbers in a date's place have no such month or day; parsing them costs an exception each
    valid = (value.rlike(r"^[0-9]{4}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])\z") & parsed.isNotNull()
             & (F.substring(value, 1, 4) != "0000"))
    rule = (F.when(value == "", F.lit("blank_date"))
            .when(~valid, F.lit("bad_date")))
    return F.when(valid, parsed), rule


def parse_number_rule(raw: Column, cast_to: str = "decimal(38,0)") -> tuple[Column, Column]:
    """Required unsigned number: ``(value, rule)``.

    Blank gives ``blank_number``, anything but digits (signs included) gives
    ``not_numeric``; the value is null whenever a rule fires.
    """
    value = strip_blank(raw)
    ok = is_all_digits(value)
    rule = (F.when(value == "", F.lit("blank_number"))
            .when(~ok, F.lit("not_numeric")))
    return F.when(ok, value.try_cast(cast_to)), rule


def compact(*items: Column) -> Column:
    """An array of the non-null items, in order."""
    return F.filter(F.array(*items), lambda x: x.isNotNull())
