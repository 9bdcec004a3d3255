"""Safe parsing of raw feed text into typed columns.

Every parser returns NULL instead of failing, so one bad value never stops a
load; `flag_unparseable` then tells a blank value apart from a value that was
present but could not be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.config import NULL_TOKENS

# A plain, optionally signed decimal number: no grouping commas, currency or exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

TRUE_TOKENS = ("true", "t", "yes", "y", "on", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "off", "0")


def null_tokens(c: Column) -> Column:
    """NULL where the raw text is exactly one of the null tokens."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_null_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply `null_tokens` to the given (default: all string) columns."""
    cols = columns or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: null_tokens(F.col(c)) for c in cols})


def parse_amount(c: Column) -> Column:
    """Exact money value: decimal(18,2), rounded half up; NULL when not a plain number."""
    exact = F.when(c.rlike(AMOUNT_PATTERN), c).try_cast("decimal(38,18)")
    return F.round(exact, 2).try_cast("decimal(18,2)")


def parse_timestamp(c: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` or `yyyy-MM-ddTHH:mm:ss`, optional fraction; impossible dates give NULL."""
    return F.when(c.rlike(TIMESTAMP_PATTERN), F.regexp_replace(c, "T", " ")).try_cast("timestamp_ntz")


def parse_date(c: Column, us_layout: bool = False) -> Column:
    """`yyyy-MM-dd` (and `M/d/yyyy` when `us_layout`); anything else or an impossible date is NULL."""
    iso = F.when(c.rlike(ISO_DATE_PATTERN), c).try_cast("date")
    if not us_layout:
        return iso
    us = F.try_to_date(F.when(c.rlike(US_DATE_PATTERN), c), "M/d/yyyy")
    return F.coalesce(iso, us)


def parse_boolean(c: Column) -> Column:
    """Boolean from the usual yes/no spellings in any case; anything else is NULL."""
    v = F.lower(c)
    return F.when(v.isin(*TRUE_TOKENS), F.lit(True)).when(v.isin(*FALSE_TOKENS), F.lit(False))


def flag_unparseable(raw: Column, parsed: Column) -> Column:
    """True when a value was present but did not parse; a blank value is not unparseable."""
    return raw.isNotNull() & parsed.isNull()
