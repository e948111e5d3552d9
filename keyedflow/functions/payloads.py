"""Binary payload codecs for 64-bit counts and text, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_LENGTH = "bad length"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_from_bytes(c: Column | str) -> Column:
    """Read 8 bytes as a big-endian two's-complement integer; null for any other length.

    ``conv`` with a negative target base reads the 16 hex digits as a signed
    64-bit value, which is exactly the two's-complement reading.
    """
    b = _col(c)
    return F.when(F.octet_length(b) == 8,
                  F.conv(F.hex(b), 16, -10).cast("long"))


def long_error(c: Column | str) -> Column:
    """'bad length' when a value is present but not 8 bytes long, else null."""
    b = _col(c)
    return F.when(b.isNotNull() & (F.octet_length(b) != 8), F.lit(BAD_LENGTH))


def long_hex(c: Column | str) -> Column:
    """16 upper-case hex digits of a 64-bit integer (two's complement for negatives)."""
    return F.lpad(F.hex(_col(c).cast("long")), 16, "0")


def long_to_bytes(c: Column | str) -> Column:
    """Encode a 64-bit integer as 8 big-endian bytes."""
    return F.unhex(long_hex(c))
