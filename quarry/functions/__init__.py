"""Column expressions built only from Spark's built-in functions (JVM side, code-generated)."""

from quarry.functions.text import split_fields, tokens, render_pair, render_nested_pair
from quarry.functions.ipv4 import ipv4_to_long, long_to_ipv4, register_ipv4_sql
from quarry.functions.urls import parse_url_columns
from quarry.functions.timeutil import utc_date, compact_utc_timestamp

__all__ = [
    "split_fields", "tokens", "render_pair", "render_nested_pair",
    "ipv4_to_long", "long_to_ipv4", "register_ipv4_sql",
    "parse_url_columns",
    "utc_date", "compact_utc_timestamp",
]
