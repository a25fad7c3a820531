"""Parsing of power values kept as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optionally followed by '.' and digits. Anything else ('9,84', 'k.A.',
# '10 kW') is not a number and leaves the totals.
NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


def is_number(raw: Column) -> Column:
    """True when the text is digits, optionally followed by '.' and digits."""
    return raw.rlike(NUMBER_PATTERN)


def parse_power(raw: Column, scale: int = 0) -> Column:
    """Text to DECIMAL(38, scale), rounded half away from zero in one step; NULL when
    the text is not a number (or does not fit)."""
    return F.when(is_number(raw), raw.try_cast(f"decimal(38,{scale})"))


def power_as_double(raw: Column) -> Column:
    """The exact value of a numeric text as a double, NULL when not a number."""
    return F.when(is_number(raw), raw.try_cast("double"))
