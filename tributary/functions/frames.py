"""Column expressions over framed message values.

A framed value is a 5-byte header - magic byte ``0x00`` and the writer schema id
as a big-endian unsigned 32-bit integer - followed by the record body. These
expressions read the header without leaving the JVM, so scans that only need
the header never decode a body.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5
MAGIC_BYTE = 0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_length(value: Column | str) -> Column:
    """Length of a binary value in bytes (NULL for NULL)."""
    return F.octet_length(_col(value))


def has_header(value: Column | str) -> Column:
    """True when the value is long enough to hold a header; NULL for NULL."""
    return value_length(value) >= HEADER_BYTES


def magic_byte(value: Column | str) -> Column:
    """Byte 0 as 0-255, NULL when the value is NULL or shorter than a header."""
    v = _col(value)
    return F.when(has_header(v), F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int"))


def schema_id(value: Column | str) -> Column:
    """Bytes 1-4 as an unsigned big-endian integer, NULL when too short."""
    v = _col(value)
    return F.when(has_header(v), F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint"))


def body(value: Column | str) -> Column:
    """Bytes from the sixth on (empty for a header-only value)."""
    v = _col(value)
    return F.when(has_header(v), F.substring(v, HEADER_BYTES + 1, 2147483647))


def framed_schema_id(value: Column | str) -> Column:
    """The header's schema id when the frame is well formed (magic ``0x00``), else NULL."""
    v = _col(value)
    return F.when(magic_byte(v) == MAGIC_BYTE, schema_id(v))
