"""Surrogate keys of history versions.

A version is identified by its entity key and the change time that opened it:
the lower-case hex MD5 of ``<key>|<updated_ts>``, with the timestamp written
as ``YYYY-MM-DD HH:MM:SS`` plus a fraction without trailing zeros.  That is
exactly Spark's text form of a ``timestamp_ntz``; NULL parts count as ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climatrail.functions.casts import col_of


def version_key(key: Column | str, updated_ts: Column | str) -> Column:
    return F.md5(
        F.concat_ws(
            "|",
            F.coalesce(col_of(key).cast("string"), F.lit("")),
            F.coalesce(col_of(updated_ts).cast("string"), F.lit("")),
        )
    )
