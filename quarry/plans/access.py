"""Access log jobs: parsing, de-duplication, address lookup and per-province reports.

Access lines are pipe-separated: 0 event time (``yyyyMMddHHmmssSSS`` then extra digits),
1 client IPv4 address, 2 host, 3 path with query, 4 user agent, 5 referrer, 6 status,
7 bytes.  The collector can deliver a request more than once; a *request* is one req_id,
represented by its earliest delivery (earliest ingest_ts, then smallest line).

Address lookup resolves the usable IP rules into disjoint intervals and joins each request's
address number up in them (``quarry.operators.ranges``).  A request is ``malformed`` without a valid address, ``unmatched`` when no rule contains it, ``ambiguous`` when the containing
rules name more than one province, else ``matched``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.ipv4 import ipv4_to_long, long_to_ipv4, register_ipv4_sql
from quarry.functions.text import split_fields
from quarry.functions.timeutil import compact_utc_timestamp, utc_date
from quarry.functions.urls import HOST_PATTERN
from quarry.operators.dedup import first_per_key
from quarry.operators.ranges import DEFAULT_MAX_BROADCAST_ROWS, range_join, range_lookup
from quarry.operators.ranking import top_k, top_n_per_group
from quarry.plans.rules import parse_rules, resolved_rules, usable_rules
from quarry.plans.visits import count_pairs
from quarry.session import input_tag, read_table, work_dir
from quarry.sinks.files import write_parquet, write_partitioned

BLOCK_BITS = 16


def with_line_fields(access: DataFrame, *names: str) -> DataFrame:
    """``access`` plus the named fields parsed from its ``line`` column.

    Fields: event_ts (UTC instant from field 0), client (field 1 text), ip_num (client as
    an address number), host (field 2), path (field 3), agent (field 4), referrer (field 5),
    http_status (field 6 if it is three digits), bytes (field 7 if it is one to twelve
    digits, a carriage return aside), n_fields.  Parsing is staged -- split once, then
    fields, then the address -- so each step is computed once per row.
    """
    base = access.columns
    parts = access.select(*base, split_fields(F.col("line"), "|").alias("_f"))
    n = F.size("_f")
    fields = parts.select(
        *base,
        F.when(F.col("line").isNotNull(), n).alias("n_fields"),
        compact_utc_timestamp(F.get("_f", 0)).alias("event_ts"),
        F.when(F.col("line").isNotNull() & (n >= 2), F.get("_f", 1)).alias("client"),
        F.when(n >= 3, F.get("_f", 2)).alias("host"),
        F.when(n >= 4, F.get("_f", 3)).alias("path"),
        F.get("_f", 4).alias("agent"), F.get("_f", 5).alias("referrer"),
        F.when(F.get("_f", 6).rlike(r"^[0-9]{3}\z"), F.get("_f", 6).try_cast("int")).alias("http_status"),
        F.when(F.get("_f", 7).rlike(r"^[0-9]{1,12}\r?\z"),
               F.regexp_extract(F.get("_f", 7), "^[0-9]+", 0).try_cast("long")).alias("bytes"))
    full = fields.withColumn("ip_num", ipv4_to_long(F.col("client")))
    return full.select(*dict.fromkeys([*base, *names]))


def parse_access(access: DataFrame) -> DataFrame:
    """One row per access row: req_id, ingest_ts, event_ts, client, ip_num, ok."""
    parsed = with_line_fields(access.select("req_id", "ingest_ts", "line"),
                              "event_ts", "client", "ip_num")
    return parsed.select("req_id", "ingest_ts", "event_ts", "client", "ip_num",
                         F.col("ip_num").isNotNull().alias("ok"))


def dedup_access(access: DataFrame) -> DataFrame:
    """One row per req_id: its earliest delivery and the number of deliveries."""
    out = first_per_key(access, ["req_id"],
                        order=["ingest_ts", F.col("line").isNull(), "line"],
                        values=["ingest_ts", "line"], count_as="copies")
    return out.withColumnRenamed("ingest_ts", "first_ingest_ts")


def requests(access: DataFrame, names: list[str]) -> DataFrame:
    """One row per req_id with the ``names`` fields parsed from its earliest delivery.

    Only the parsed fields travel through the shuffle, not the whole line.  Deliveries of
    one req_id with the same ingest_ts are copies of one line, so ordering by ingest_ts and
    then the parsed values picks the same delivery as ordering by ingest_ts and line.
    """
    parsed = with_line_fields(access.select("req_id", "ingest_ts", "line"), "req_id",
                              "ingest_ts", *names).drop("line")
    parsed = parsed.select("req_id", "ingest_ts", *names)
    out = first_per_key(parsed, ["req_id"], order=["ingest_ts", *names],
                        values=["ingest_ts", *names])
    return out.withColumnRenamed("ingest_ts", "first_ingest_ts")


def locate(reqs: DataFrame, intervals: DataFrame,
           max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``province`` and ``status`` to requests carrying ``ip_num``.

    ``intervals`` come from ``resolve_rules``: they never overlap, so each request meets one
    at most and the join gives one row per request without an aggregate.
    """
    found = range_lookup(reqs, "ip_num", intervals.select("lo", "hi", "province", F.col("status").alias("_status")),
                         max_broadcast_rows=max_broadcast_rows)
    status = (F.when(F.col("ip_num").isNull(), F.lit("malformed"))
              .otherwise(F.coalesce("_status", F.lit("unmatched"))))
    return found.select(*reqs.columns, "province", status.alias("status"))


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_rules(parse_rules(read_table(spark, tables_dir, "ip_rules")))


def located_requests(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Requests of the access log with ip_num, province, status and ``extra`` fields."""
    reqs = requests(read_table(spark, tables_dir, "access_log"), ["ip_num", *extra])
    return locate(reqs, resolved_rules(read_table(spark, tables_dir, "ip_rules")))


# ---- table jobs -------------------------------------------------------------------------

def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every access row with its event time, client text and address number."""
    return parse_access(read_table(spark, tables_dir, "access_log"))


def ipv4_to_long_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client texts with their address number, converted by the SQL function."""
    fn = register_ipv4_sql(spark)
    clients = (with_line_fields(read_table(spark, tables_dir, "access_log").select("line"),
                                "client")
               .select("client").where(F.col("client").isNotNull()).distinct())
    return clients.select("client", F.call_function(fn, F.col("client")).alias("ip_num"))


def access_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request, written as a table (a rerun replaces it)."""
    out = dedup_access(read_table(spark, tables_dir, "access_log"))
    return write_parquet(out, work_dir(spark, "tables", "access_requests", input_tag(tables_dir)))


def range_join_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (request, containing rule) pair."""
    reqs = requests(read_table(spark, tables_dir, "access_log"), ["ip_num"])
    return range_join(reqs.select("req_id", "ip_num"), "ip_num", _rules(spark, tables_dir),
                      how="inner").select("req_id", "ip_num", "lo", "hi", "province")


def range_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One province, or the reason for none, per request."""
    return (located_requests(spark, tables_dir)
            .select("req_id", "ip_num", "province", "status"))


def access_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests without a usable client address, with a reason; written as a table."""
    reqs = with_line_fields(dedup_access(read_table(spark, tables_dir, "access_log")),
                            "req_id", "line", "n_fields", "ip_num")
    reason = (F.when(F.col("line").isNull(), F.lit("null_line"))
              .when(F.col("n_fields") < 2, F.lit("few_fields"))
              .when(F.col("ip_num").isNull(), F.lit("bad_address")))
    bad = reqs.select("req_id", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
    return write_parquet(bad, work_dir(spark, "quarantine", "access_log", input_tag(tables_dir)))


def province_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row health report of the address lookup."""
    access = read_table(spark, tables_dir, "access_log").select("req_id", "ingest_ts", "line")
    parsed = with_line_fields(access, "req_id", "ingest_ts", "ip_num")
    per_req = first_per_key(parsed, ["req_id"], ["ingest_ts", "ip_num"], ["ip_num"],
                            count_as="copies")
    located = locate(per_req, resolved_rules(read_table(spark, tables_dir, "ip_rules")))
    parsed_rules = parse_rules(read_table(spark, tables_dir, "ip_rules"))
    usable = usable_rules(parsed_rules).select(F.count(F.lit(1))).scalar()
    rejected = parsed_rules.where("NOT ok").select(F.count(F.lit(1))).scalar()

    def status(name: str) -> Column:
        return F.count_if(F.col("status") == name).alias(name)

    return located.agg(
        F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("requests"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("copies"),
        status("malformed"), status("unmatched"), status("ambiguous"), status("matched"),
    ).select("*", usable.alias("usable_rules"), rejected.alias("rejected_rules"))


def distinct_clients_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client addresses and requests per province (matched requests)."""
    matched = located_requests(spark, tables_dir).where(F.col("status") == "matched")
    return matched.groupBy("province").agg(F.count_distinct("ip_num").alias("clients"),
                                           F.count(F.lit(1)).alias("requests"))


def approx_distinct_clients_per_province(spark: SparkSession, tables_dir: str,
                                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct clients per province, exact request counts.

    The sketch keeps a fixed few kilobytes per province regardless of traffic, merged
    across tasks, so a hot province costs no more memory than a quiet one.
    """
    matched = located_requests(spark, tables_dir).where(F.col("status") == "matched")
    return matched.groupBy("province").agg(
        F.approx_count_distinct("ip_num", rsd).cast("double").alias("est"),
        F.count(F.lit(1)).alias("requests"))


def daily_requests_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched requests per province per UTC day of the event time in the line."""
    matched = (located_requests(spark, tables_dir, "event_ts")
               .where((F.col("status") == "matched") & F.col("event_ts").isNotNull()))
    return (matched.groupBy(utc_date(F.col("event_ts")).alias("day"), "province")
            .agg(F.count(F.lit(1)).alias("cnt")))


def top_client_ips(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k busiest client addresses with their share of all addressed requests."""
    reqs = (requests(read_table(spark, tables_dir, "access_log"), ["ip_num"])
            .where(F.col("ip_num").isNotNull()))
    per_ip = reqs.groupBy("ip_num").agg(F.count(F.lit(1)).alias("cnt"))
    total = reqs.select(F.count(F.lit(1))).scalar()
    best = top_k(per_ip, [F.desc("cnt"), F.asc("ip_num")], k)
    return best.select(F.col("pos").cast("int").alias("pos"), "ip_num",
                       long_to_ipv4(F.col("ip_num")).alias("ip"), "cnt",
                       (F.col("cnt") / total).alias("share"))


def _subject(host: Column) -> Column:
    return F.when(host.contains("."), F.substring_index(host, ".", 1))


def _teacher(path: Column) -> Column:
    return F.when(path.startswith("/"), F.regexp_extract(path, r"^/([^?#]*)", 1))


def requests_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per site subject (host text before its first dot)."""
    reqs = requests(read_table(spark, tables_dir, "access_log"), ["host"])
    return (reqs.select(_subject(F.col("host")).alias("subject"))
            .where(F.col("subject").isNotNull())
            .groupBy("subject").agg(F.count(F.lit(1)).alias("cnt")))


def top_teachers_per_province(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per province, the n most requested (subject, teacher) pages of matched requests."""
    located = located_requests(spark, tables_dir, "host", "path")
    pages = (located.where(F.col("status") == "matched")
             .select("province", _subject(F.col("host")).alias("subject"), _teacher(F.col("path")).alias("teacher"))
             .dropna(subset=["subject", "teacher"]))
    counts = pages.groupBy("province", "subject", "teacher").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = top_n_per_group(counts, ["province"], [F.desc("cnt"), "subject", "teacher"], n)
    return ranked.select("province", F.col("rank").cast("int"), "subject", "teacher", "cnt")


def unmatched_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """/16 address blocks holding requests that no rule covers."""
    unmatched = located_requests(spark, tables_dir).where(F.col("status") == "unmatched")
    block = F.shiftright("ip_num", BLOCK_BITS)
    return (unmatched.groupBy(block.alias("block"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("ip_num").alias("clients"))
            .select("block", long_to_ipv4(F.shiftleft("block", BLOCK_BITS)).alias("block_start"),
                    "requests", "clients"))


def requests_table_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with typed fields and its province, as a table with one folder per day.

    Reports on some days then read only those.  Requests without a readable time share the
    folder of the null day.  A rerun replaces the table.
    """
    def filled(name: str) -> Column:
        return F.nullif(F.col(name), F.lit("")).alias(name)

    located = located_requests(spark, tables_dir, "event_ts", "host", "path", "agent", "referrer",
                               "http_status", "bytes")
    table = located.select(
        "req_id", "event_ts", utc_date(F.col("event_ts")).alias("day"), "ip_num", "province",
        F.col("status").alias("place_status"), _subject(F.col("host")).alias("subject"),
        _teacher(F.col("path")).alias("teacher"), filled("agent"),
        F.nullif(filled("referrer"), F.lit("-")).alias("referrer"), "http_status", "bytes")
    return write_partitioned(table, "day", work_dir(spark, "tables", "requests_by_day", input_tag(tables_dir)))


def client_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each client: a request more than ``gap_minutes`` after the last starts a new one.

    Requests of a client within one time slot as long as the gap always share a session, so
    they are first summed up per slot.  What is then ordered per client grows with the time
    covered and not with its traffic, however busy a crawler is.
    """
    gap = gap_minutes * 60_000_000
    reqs = requests(read_table(spark, tables_dir, "access_log"), ["ip_num", "event_ts"]).dropna(subset=["ip_num", "event_ts"])
    slots = (reqs.groupBy("ip_num", F.floor(F.unix_micros("event_ts") / F.lit(gap)).alias("slot"))
             .agg(F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"), F.count("*").alias("requests")))
    in_time = Window.partitionBy("ip_num").orderBy("slot")
    pause = F.unix_micros("start_ts") - F.unix_micros(F.lag("end_ts").over(in_time))
    begins = F.coalesce(pause > gap, F.lit(True)).cast("long")
    return (slots.withColumn("_begins", begins).withColumn("session_no", F.sum("_begins").over(in_time))
            .groupBy("ip_num", "session_no")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("requests").alias("requests")))


def status_codes_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched requests per province and response status, with the share of the province."""
    matched = located_requests(spark, tables_dir, "http_status").where(F.col("status") == "matched")
    counts = matched.groupBy("province", "http_status").agg(F.count("*").alias("cnt"))
    share = F.col("cnt") / F.sum("cnt").over(Window.partitionBy("province"))
    return counts.withColumn("share", share)


def bytes_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site subject, bytes served and the requests that tell their bytes."""
    reqs = requests(read_table(spark, tables_dir, "access_log"), ["host", "bytes"])
    return (reqs.select(_subject(F.col("host")).alias("subject"), "bytes").dropna(subset=["subject"])
            .groupBy("subject").agg(F.count("bytes").alias("requests"),
                                    F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")))


def top_referrers_per_subject(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The n hosts that most requests of each site subject were referred from."""
    reqs = requests(read_table(spark, tables_dir, "access_log"), ["host", "referrer"])
    hosts = (reqs.select(_subject(F.col("host")).alias("subject"),
                         F.regexp_extract("referrer", HOST_PATTERN, 1).alias("referrer_host"))
             .where("subject IS NOT NULL AND referrer_host <> ''"))
    counts = hosts.groupBy("subject", "referrer_host").agg(F.count("*").alias("cnt"))
    ranked = top_n_per_group(counts, ["subject"], [F.desc("cnt"), "referrer_host"], n)
    return ranked.select("subject", F.col("rank").cast("int"), "referrer_host", "cnt")


def user_agent_crawler_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of the event time, how many requests come from crawler user agents."""
    reqs = requests(read_table(spark, tables_dir, "access_log"), ["event_ts", "agent"]).dropna(subset=["event_ts"])
    days = reqs.groupBy(utc_date(F.col("event_ts")).alias("day")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("agent").rlike("(?i)bot|crawler|spider")).alias("crawler_requests"))
    return days.withColumn("share", F.col("crawler_requests") / F.col("requests"))


def visits_requests_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and requests of every page that either log knows, and their difference."""
    reqs = requests(read_table(spark, tables_dir, "access_log"), ["host", "path"])
    requested = (reqs.select(_subject(F.col("host")).alias("subject"), _teacher(F.col("path")).alias("teacher"))
                 .dropna().groupBy("subject", "teacher").agg(F.count("*").alias("requests")))
    visited = count_pairs(read_table(spark, tables_dir, "visit_log")).withColumnRenamed("cnt", "visits")
    return (visited.join(requested, ["subject", "teacher"], "full").fillna(0, ["visits", "requests"])
            .withColumn("diff", F.col("visits") - F.col("requests")))
