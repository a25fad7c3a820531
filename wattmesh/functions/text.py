"""Text normalisation expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts (29 in all): the white space that
# record values are stripped of and that ends an export link.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def _regex_class_body(chars: str) -> str:
    return "".join(f"\\x{{{ord(c):x}}}" for c in chars)


WHITESPACE_CLASS = _regex_class_body(UNICODE_WHITESPACE)


def ustrip(col: Column) -> Column:
    """Strip leading and trailing Unicode white space, as Python's str.strip() does."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def is_space_blank(col: Column) -> Column:
    """True when the value is NULL or only spaces (ASCII 32); tabs do not count as blank."""
    return col.isNull() | (F.trim(col) == "")


def has_text(col: Column) -> Column:
    """Not NULL and not empty after trimming spaces."""
    return col.isNotNull() & (F.trim(col) != "")
