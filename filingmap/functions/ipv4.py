"""IPv4 parsing in native expressions.

Addresses and networks are parsed with regular expressions and ``try_cast`` so
that malformed text gives NULL instead of failing the task (ANSI casts raise).
An address is valid when it is four dot-separated decimal numbers of one to
three digits, each 0 to 255, with nothing else around them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTETS = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"
NETWORK = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})/(\d{1,2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_to_long(address: str | Column) -> Column:
    """The address as an unsigned 32-bit number, NULL when not a valid IPv4 address.

    One regular-expression check of the shape, then the octets come from a
    single-character split, which is much cheaper than four group extractions.
    """
    addr = _col(address)
    parts = F.split(addr, r"\.", 4)
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(addr.rlike(_OCTETS) & (F.greatest(*octets) <= 255), value)


def is_valid_ipv4(address: str | Column) -> Column:
    """True for a valid dotted IPv4 address, False otherwise (NULL input gives NULL)."""
    addr = _col(address)
    return F.when(addr.isNull(), F.lit(None).cast("boolean")).otherwise(
        ipv4_to_long(addr).isNotNull())


def _shr(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def network_key(address: Column, prefix_len: Column) -> Column:
    """The leading prefix_len bits of an unsigned 32-bit address."""
    return _shr(address, F.lit(32) - prefix_len)
