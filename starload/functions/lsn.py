"""Log sequence numbers (LSNs).

An LSN is a 10-byte binary value whose byte order is log order. Spark compares
binary values as unsigned bytes, so LSN columns sort and compare directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lsn_hex(c: Column | str) -> Column:
    """LSN as text: '0x' followed by lowercase hex digits, two per byte."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("0x"), F.lower(F.hex(c)))


def lsn_literal(value: bytes | bytearray | str) -> Column:
    """A binary literal for an LSN given as bytes or hex text ('0x...' or bare)."""
    return F.lit(bytearray(lsn_bytes(value)))


def lsn_bytes(value: bytes | bytearray | str) -> bytes:
    if isinstance(value, str):
        text = value[2:] if value.lower().startswith("0x") else value
        return bytes.fromhex(text)
    return bytes(value)


def lsn_from_hex(c: Column | str) -> Column:
    """Inverse of :func:`lsn_hex`."""
    c = F.col(c) if isinstance(c, str) else c
    return F.unhex(F.regexp_replace(c, "^0x", ""))
