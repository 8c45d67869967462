"""Column helpers shared by all jobs: fixed-width fields, parsing and padding."""

from paybatch.functions.fixed import compose_line, zero_pad
from paybatch.functions.text import (
    BLANK_CLASS,
    TYPE1_DETAIL,
    digits_only,
    field,
    is_all_digits,
    parse_date_rule,
    parse_number_rule,
    strip_blank,
)

__all__ = [
    "BLANK_CLASS",
    "TYPE1_DETAIL",
    "compose_line",
    "digits_only",
    "field",
    "is_all_digits",
    "parse_date_rule",
    "parse_number_rule",
    "strip_blank",
    "zero_pad",
]
