"""Calendar dates kept as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_date(text: Column) -> Column:
    """The date that ``yyyyMMdd`` text names; NULL when it names none ('unknown_date', '20250230')."""
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))


def iso_date(text: Column) -> Column:
    """The date that ``yyyy-MM-dd`` text names; NULL when it names none."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
