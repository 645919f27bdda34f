"""Decoding of binary record values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def be_int64(value: Column | str) -> Column:
    """Big-endian two's-complement 64-bit integer of an 8-byte value, else null.

    ``conv(hex(v), 16, -10)`` reads the 16 hex digits as a signed 64-bit
    number, so no Python is involved.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.when(F.length(col) == 8, F.conv(F.hex(col), 16, -10).cast("long"))


def utf8(value: Column | str) -> Column:
    """Text of a binary value, null where the bytes are not valid UTF-8."""
    col = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(col.cast("string"))
