"""Record fingerprints."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SEPARATOR = "\u001f"


def record_hash(values: Iterable[Column]) -> Column:
    """Lower-case SHA-256 hex of the values joined by U+001F, NULL written as ''.

    ``concat_ws`` would skip NULLs and shift the positions, so every value is
    coalesced first. Values are expected to be stripped already.
    """
    return F.sha2(F.concat_ws(UNIT_SEPARATOR, *[F.coalesce(v, F.lit("")) for v in values]), 256)


def hash_differs(a: Column, b: Column) -> Column:
    """Change predicate of the upsert: hashes compared with NULL as ''."""
    return F.coalesce(a, F.lit("")) != F.coalesce(b, F.lit(""))
