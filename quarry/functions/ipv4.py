"""Dotted IPv4 text <-> 32-bit address number.

Valid text is exactly four parts separated by '.', each one to three ASCII digits with a
value of 0..255 (leading zeros allowed).  Anything else -- three or five parts, signs,
spaces, letters, IPv6 -- gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Four dot-separated groups of 1-3 ASCII digits; \z so a trailing line break does not match.
IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_to_long(text: Column) -> Column:
    """Address number in 0..4294967295, or NULL for malformed text.

    One split and one fold over the four octets: the number is built as
    ((a*256 + b)*256 + c)*256 + d and becomes NULL as soon as an octet exceeds 255.
    """
    def step(acc: Column, octet: Column) -> Column:
        value = octet.cast("long")
        return F.when(value <= 255, acc * 256 + value)

    number = F.aggregate(F.split(text, r"\.", -1), F.lit(0).cast("long"), step)
    return F.when(text.rlike(IPV4_PATTERN), number)


def long_to_ipv4(number: Column) -> Column:
    """Four decimal octets without leading zeros, e.g. 167904004 -> '10.2.3.4'."""
    return F.concat_ws(".", *[F.shiftright(number, s).bitwiseAND(255).cast("string")
                              for s in (24, 16, 8, 0)])


# The same conversion as SQL, for use inside SQL statements and join conditions.
IPV4_TO_LONG_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS BIGINT
RETURN CASE
  WHEN s RLIKE '^[0-9]{{1,3}}[.][0-9]{{1,3}}[.][0-9]{{1,3}}[.][0-9]{{1,3}}\\z'
   AND TRY_CAST(split_part(s, '.', 1) AS BIGINT) <= 255
   AND TRY_CAST(split_part(s, '.', 2) AS BIGINT) <= 255
   AND TRY_CAST(split_part(s, '.', 3) AS BIGINT) <= 255
   AND TRY_CAST(split_part(s, '.', 4) AS BIGINT) <= 255
  THEN TRY_CAST(split_part(s, '.', 1) AS BIGINT) * 16777216
     + TRY_CAST(split_part(s, '.', 2) AS BIGINT) * 65536
     + TRY_CAST(split_part(s, '.', 3) AS BIGINT) * 256
     + TRY_CAST(split_part(s, '.', 4) AS BIGINT)
END
"""


def register_ipv4_sql(spark: SparkSession, name: str = "ip_to_long") -> str:
    """Register the conversion as a session SQL function; returns its name.

    A SQL function is inlined into the plan, so it stays code-generated and can sit in a
    join condition without becoming a Python call.
    """
    spark.sql(IPV4_TO_LONG_SQL.format(name=name))
    return name
