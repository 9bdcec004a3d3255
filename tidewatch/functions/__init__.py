"""Column-level helpers: parsing, standardization, keys and deterministic draws."""

from tidewatch.functions.country import standardize_country
from tidewatch.functions.keys import hash_key, stable_uniform, surrogate_key
from tidewatch.functions.parsing import (
    flag_unparseable,
    null_tokens,
    parse_amount,
    parse_boolean,
    parse_date,
    parse_timestamp,
    strip_null_tokens,
)

__all__ = [
    "flag_unparseable",
    "hash_key",
    "null_tokens",
    "parse_amount",
    "parse_boolean",
    "parse_date",
    "parse_timestamp",
    "stable_uniform",
    "standardize_country",
    "strip_null_tokens",
    "surrogate_key",
]
