"""Building fixed-width output lines from Columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_WIDTH = 240


def _as_col(value: Column | str) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def compose_line(fields: Sequence[tuple[int, int, Column | str]],
                 width: int = RECORD_WIDTH) -> Column:
    """A line of ``width`` characters with each field at its 1-based start.

    ``fields`` holds ``(start, field_width, value)``; each value is cut or
    right-padded with spaces to its width, gaps are spaces.  Fields must not
    overlap.
    """
    parts: list[Column] = []
    pos = 1
    for start, size, value in sorted(fields, key=lambda f: f[0]):
        if start < pos:
            raise ValueError(f"field at column {start} overlaps the previous one")
        if start > pos:
            parts.append(F.lit(" " * (start - pos)))
        parts.append(F.rpad(_as_col(value), size, " "))
        pos = start + size
    if pos <= width:
        parts.append(F.lit(" " * (width - pos + 1)))
    return F.concat(*parts)


def zero_pad(value: Column, size: int) -> Column:
    """Unsigned number as ``size`` digits, zero-padded on the left.

    ``lpad`` cuts longer values, so callers check :func:`fits` first.
    """
    return F.lpad(value.cast("string"), size, "0")


def whole_digits(value: Column, size: int, what: str) -> Column:
    """``zero_pad`` that fails, naming ``what``, when the number is wider than its field.

    A return file with a cut count or amount would be paid as it stands, so no
    file is better than a wrong one.
    """
    return F.when(value.isNull() | fits(value, size), zero_pad(value, size)).otherwise(F.raise_error(
        F.concat(F.lit(f"{what} does not fit {size} digits: "), value.cast("string"))))


def fits(value: Column, size: int) -> Column:
    """True when the decimal form of ``value`` needs at most ``size`` digits."""
    return F.length(value.cast("string")) <= size


def fit_to_width(line: Column, width: int = RECORD_WIDTH) -> Column:
    """Right-pad with spaces or cut a line to exactly ``width`` characters."""
    return F.rpad(line, width, " ")


def pad_min_width(line: Column, width: int = RECORD_WIDTH) -> Column:
    """Right-pad shorter lines with spaces; longer lines are kept whole."""
    return F.rpad(line, F.greatest(F.length(line), F.lit(width)), " ")
