"""Requests per province expressed in SQL over session views.

Two forms, both using SQL functions registered in the session (inlined by the planner, so
no Python runs per row):

* ``province_requests_sql_join`` -- an inner range join in one SQL statement.  Each rule is
  exploded over the /16 buckets it covers so the join has an equality on the bucket; the
  requests are first counted per address so a hot address is one row in the join.
* ``province_requests_lookup`` -- ``ip_to_province(ip)`` as a SQL function.  Its body is a
  scalar subquery correlated only on the bucket, which Spark turns into an equi-join with
  the per-bucket lists of resolved intervals; the one that holds the address is then picked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.ipv4 import register_ipv4_sql
from quarry.plans.access import requests
from quarry.plans.rules import parse_rules, resolved_rules, usable_rules
from quarry.session import input_tag, read_table, work_dir
from quarry.sinks.files import write_json_lines

BUCKET_BITS = 16

# Inner range join of requests and usable rules, counted per province.  Requests sharing
# an address are pre-counted so the join input is one row per distinct address.
PROVINCE_COUNTS_BY_RANGE_JOIN = """
WITH per_address AS (
  SELECT ip_to_long(client) AS ip_num, count(*) AS n
  FROM requests
  GROUP BY 1
),
rule_buckets AS (
  SELECT lo, hi, province, explode(sequence(lo >> 16, hi >> 16)) AS bucket
  FROM rules
)
SELECT r.province, sum(a.n) AS cnt
FROM per_address a
JOIN rule_buckets r
  ON r.bucket = a.ip_num >> 16 AND a.ip_num BETWEEN r.lo AND r.hi
GROUP BY r.province
"""

# Intervals per bucket and the lookup functions built on them.  Intervals never overlap, so a
# bucket's list is bounded by its addresses and at most one entry holds an address.
LOOKUP_FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY VIEW interval_lists AS
       SELECT bucket, collect_list(named_struct('lo', lo, 'hi', hi, 'province', province)) AS intervals
       FROM (SELECT lo, hi, province, explode(sequence(lo >> 16, hi >> 16)) AS bucket
             FROM rule_intervals WHERE status = 'matched')
       GROUP BY bucket""",
    """CREATE OR REPLACE TEMPORARY FUNCTION ip_intervals(ip BIGINT)
       RETURNS ARRAY<STRUCT<lo: BIGINT, hi: BIGINT, province: STRING>>
       RETURN (SELECT first(l.intervals) FROM interval_lists l WHERE l.bucket = ip >> 16)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION ip_to_province(ip BIGINT) RETURNS STRING
       RETURN get(filter(ip_intervals(ip), i -> ip BETWEEN i.lo AND i.hi), 0).province""",
]

# Requests without a province are dropped by their count: a filter on the province itself would
# be moved below the lookup, which would then run twice.
PROVINCE_COUNTS_BY_LOOKUP = """
SELECT province, cnt
FROM (SELECT province, count(province) AS cnt
      FROM (SELECT ip_to_province(ip_to_long(client)) AS province FROM requests)
      GROUP BY province)
WHERE cnt > 0
"""


def register_request_views(spark: SparkSession, tables_dir: str) -> None:
    """Register ``requests`` (req_id, first_ingest_ts, client: one row per req_id, client
    text of its earliest delivery) and ``rules`` (usable rules) views.

    The client field is cut from the line before the de-duplication shuffle, so only a
    few bytes per request travel instead of the whole line.
    """
    requests(read_table(spark, tables_dir, "access_log"), ["client"]).createOrReplaceTempView(
        "requests")
    rules = usable_rules(parse_rules(read_table(spark, tables_dir, "ip_rules")))
    rules.createOrReplaceTempView("rules")


def register_lookup_functions(spark: SparkSession, tables_dir: str) -> None:
    """Register ``ip_to_long`` and ``ip_to_province``, which reads the stored intervals of the rules."""
    register_ipv4_sql(spark)
    resolved_rules(read_table(spark, tables_dir, "ip_rules")).createOrReplaceTempView("rule_intervals")
    for statement in LOOKUP_FUNCTIONS:
        spark.sql(statement)


def province_requests_sql_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per province from one SQL range-join statement."""
    register_request_views(spark, tables_dir)
    register_ipv4_sql(spark)
    return spark.sql(PROVINCE_COUNTS_BY_RANGE_JOIN)


def province_requests_lookup(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Matched requests per province via the lookup function; written as JSON lines."""
    register_request_views(spark, tables_dir)
    register_lookup_functions(spark, tables_dir)
    counts = spark.sql(PROVINCE_COUNTS_BY_LOOKUP)
    out = output_dir or work_dir(spark, "outputs", "province_requests", input_tag(tables_dir))
    write_json_lines(counts, out)
    return spark.read.schema("province STRING, cnt BIGINT").json(out)
