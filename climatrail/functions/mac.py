"""MAC address format.

A valid address is exactly 17 characters: six pairs of hex digits (either
case) separated by ':'.  The explicit length test matters: a regex ``$`` also
matches before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climatrail.functions.casts import col_of

MAC_PATTERN = r"^([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}$"


def is_valid_mac(c: Column | str) -> Column:
    """True for a well-formed address, NULL for NULL input."""
    c = col_of(c)
    return (F.length(c) == 17) & c.rlike(MAC_PATTERN)


def is_mac_violation(c: Column | str) -> Column:
    """True for a non-NULL value that is not a well-formed address."""
    c = col_of(c)
    return c.isNotNull() & ~F.coalesce(is_valid_mac(c), F.lit(False))
