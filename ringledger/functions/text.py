"""Text helpers shared by the parsers and searches."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPLACEMENT_CHAR = "\ufffd"


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs, CR and LF."""
    return F.btrim(text, F.lit(" \t\r\n"))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Return capture group 1 of the first match, or null if it is empty or nothing matches."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def contains_text(columns: Sequence[str], term: Column) -> Column:
    """Check whether any of the columns contains ``term`` as a literal substring, ignoring case."""
    return reduce(
        operator.or_, (F.lower(name).contains(F.lower(term)) for name in columns)
    )


def parse_hex(digits: Column) -> Column:
    """Parse hex digits as a bigint, returning null for empty input or on overflow."""
    return F.when(
        digits.rlike(r"\A0*.{1,16}\z"), F.conv(digits, 16, 10).try_cast("bigint")
    )


def strip_invalid_utf8(text: Column) -> Column:
    """Remove invalid UTF-8 bytes from the text.

    Spark can only replace such bytes with U+FFFD, so existing U+FFFD characters are escaped first
    and restored afterwards.
    """

    def replace_all(column: Column, *replacements: tuple[str, str]) -> Column:
        for old, new in replacements:
            column = F.replace(column, F.lit(old), F.lit(new))
        return column

    escaped = replace_all(text, ("%", "%p"), (_REPLACEMENT_CHAR, "%r"))
    sanitized = replace_all(
        F.make_valid_utf8(escaped),
        (_REPLACEMENT_CHAR, ""),
        ("%r", _REPLACEMENT_CHAR),
        ("%p", "%"),
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(sanitized)
