"""Deterministic identifiers and pseudo-random draws.

Keys are hashes of natural keys rather than sequences, so reruns on the same
input give the same keys without any coordination between executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Stands in for a NULL key part: a control character that feed text does not contain.
NULL_MARKER = "\u0001"


def hash_key(*cols: Column | str) -> Column:
    """Hex MD5 of the '|'-joined parts; a stable text identifier.

    A NULL part is written as `NULL_MARKER`, so NULL and '' give different keys.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def surrogate_key(*cols: Column | str) -> Column:
    """60-bit non-negative long from the MD5 of the natural key; equal across reruns."""
    return F.conv(F.substring(hash_key(*cols), 1, 15), 16, 10).cast("long")


def stable_uniform(seed: int, salt: str, key: Column | str) -> Column:
    """Value in [0, 1): the first 8 hex digits of MD5(seed, salt, key) over 2^32."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(salt), k))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
