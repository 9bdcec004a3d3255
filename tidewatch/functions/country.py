"""Country spelling standardization shared by customers, transactions and the watchlist."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.config import UK_ALIASES, US_ALIASES


def standardize_country(c: Column) -> Column:
    """Fold UK and US aliases to `UK`/`US`; title-case every other trimmed spelling.

    Title case upper-cases the first letter of each space-separated word and
    lower-cases the rest, so `north korea` and `NORTH KOREA ` both give
    `North Korea`. A value that is blank after trimming stays ''.
    """
    trimmed = F.trim(c)
    key = F.upper(trimmed)
    return (
        F.when(key.isin(*UK_ALIASES), F.lit("UK"))
        .when(key.isin(*US_ALIASES), F.lit("US"))
        .otherwise(F.initcap(trimmed))
    )
