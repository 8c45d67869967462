"""Column helpers that several operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that running totals combine at a time.
BLOCK = 128


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lowered and every other character as it is.

    ``lower`` would change accented capitals as well, so it serves only texts
    of one byte per character; the rest go through the slower ``translate``.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def free_name(df: DataFrame, base: str) -> str:
    """``base``, led by underscores until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def with_value(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)``, with ``value`` computed once however often the result uses it.

    Inside the function of ``transform`` or ``filter``, a column from outside
    would be computed again for every element.
    """
    return F.get(F.transform(F.array(value), result), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of whole numbers from 0 up: element i combines all values up to i.

    Blocks are combined first, so that an element needs only the blocks before
    its own and the values before it in its own.
    """
    def total(own: Column, start: Column | int, length: Column | int) -> Column:
        return F.aggregate(F.slice(own, start, length), F.lit(0), combine)

    def from_blocks(own: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(own) / BLOCK).cast("int")),
                             lambda b: total(own, b * BLOCK + 1, F.lit(BLOCK)))
        before = with_value(blocks, lambda sums: F.transform(sums, lambda _, b: total(sums, F.lit(1), b)))
        return with_value(before, lambda sums: F.transform(own, lambda _, i: combine(
            F.get(sums, F.floor(i / BLOCK).cast("int")), total(own, i - i % BLOCK + 1, i % BLOCK + 1))))

    return with_value(values, from_blocks)
