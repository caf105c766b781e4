"""Reproducible hash sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_sample(row_id: Column, modulus: int = 10) -> Column:
    """True for about 1/``modulus`` of ids, the same on every run and engine.

    An id is sampled when the first 8 hex digits of md5(decimal text of id), read as an
    unsigned 32-bit integer, are divisible by ``modulus``.  Hash the row id, never the key
    being counted, so the sample does not depend on the key.
    """
    head = F.conv(F.substring(F.md5(row_id.cast("string")), 1, 8), 16, 10).cast("long")
    return head % modulus == 0
