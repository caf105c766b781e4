"""Access log streams: clean request table, requests per province, hourly counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.access import locate, with_line_fields
from quarry.plans.rules import resolved_rules
from quarry.operators.ranges import range_join
from quarry.session import read_table, table_path
from quarry.streaming.common import (add_to_totals, file_stream, first_arrivals, latest_totals, new_keys,
                                     progress_dir, run_until_caught_up, use_rocksdb_state, write_batch_output)

ACCESS_SCHEMA = "req_id BIGINT, ingest_ts TIMESTAMP, line STRING"

#: Counts of hours that have not closed yet, and one row with the collector's clock.
OPEN_HOURS = "hour TIMESTAMP, province STRING, cnt LONG, clock TIMESTAMP"

#: Rows that each micro-batch dropped as too late.
LATE = "batch LONG, dropped LONG"


def _access_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return file_stream(spark, source, ACCESS_SCHEMA, max_files)


def dedup_access_stream(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each request's first arrival (req_id, first_ingest_ts, line) to a table.

    Returns the clean table.  A rerun with the same ``out_dir`` resumes from its
    checkpoint and never writes a request twice.
    """
    use_rocksdb_state(spark)
    out = out_dir.rstrip("/")
    stream = _access_stream(spark, source, max_files_per_trigger)
    updates = first_arrivals(stream, ["req_id"], ["ingest_ts", F.col("line").isNull(), "line"],
                             ["ingest_ts", "line"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_keys(batch, ["req_id"], ["ingest_ts", "line"])
        write_batch_output(fresh.withColumnRenamed("ingest_ts", "first_ingest_ts"),
                           f"{out}/clean", batch_id)

    run_until_caught_up(updates, handle, f"{out}/checkpoint")
    return (spark.read.schema("req_id BIGINT, first_ingest_ts TIMESTAMP, line STRING")
            .parquet(f"{out}/clean").select("req_id", "first_ingest_ts", "line"))


def province_counts_stream(spark: SparkSession, source: str, rules: DataFrame, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep matched requests per province up to date as access lines stream in.

    The rules are resolved once and stored before the stream starts.  Only the address
    number of each request is kept in state, never the line.
    """
    use_rocksdb_state(spark)
    out = out_dir.rstrip("/")
    intervals = resolved_rules(rules)
    stream = with_line_fields(_access_stream(spark, source, max_files_per_trigger),
                              "req_id", "ingest_ts", "ip_num")
    updates = first_arrivals(stream, ["req_id"], ["ingest_ts", "ip_num"], ["ip_num"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_keys(batch, ["req_id"], ["ip_num"])
        located = locate(fresh, intervals)
        delta = (located.where(F.col("status") == "matched")
                 .groupBy("province").agg(F.count(F.lit(1)).alias("cnt")))
        add_to_totals(delta, f"{out}/totals", batch_id)

    run_until_caught_up(updates, handle, f"{out}/checkpoint")
    return latest_totals(spark, f"{out}/totals", "province STRING, cnt BIGINT")


def late_rows(spark: SparkSession, out_dir: str) -> int:
    """Rows that ``hourly_province_stream`` has dropped as too late, over all its runs."""
    late = spark.read.schema(LATE).parquet(f"{out_dir.rstrip('/')}/late")
    return late.groupBy("batch").agg(F.max("dropped").alias("dropped")).agg(F.sum("dropped")).first()[0] or 0


def hourly_province_stream(spark: SparkSession, source: str, rules: DataFrame, out_dir: str,
                           lateness: str = "36 hours",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Matched requests per province per event hour, each hour closed after ``lateness``.

    Event time comes from the line.  Re-sent copies of a request within the lateness
    window count once; rows arriving after their hour has closed are dropped, as the
    watermark promises, and ``late_rows`` tells how many.  Hours are emitted (appended) once closed; the output table is a
    file sink with exactly-once appends.
    """
    use_rocksdb_state(spark)
    out = out_dir.rstrip("/")
    intervals = resolved_rules(rules)
    stream = (with_line_fields(_access_stream(spark, source, max_files_per_trigger),
                               "req_id", "event_ts", "ip_num")
              .where(F.col("event_ts").isNotNull() & F.col("ip_num").isNotNull())
              .withWatermark("event_ts", lateness)
              .dropDuplicatesWithinWatermark(["req_id"]))
    matched = range_join(stream, "ip_num", intervals.where("status = 'matched'")).select("event_ts", "province")
    hourly = (matched.groupBy(F.window("event_ts", "1 hour").alias("w"), "province")
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select(F.col("w.start").alias("hour"), "province", "cnt"))
    query = (hourly.writeStream.outputMode("append").format("parquet")
             .option("path", f"{out}/hourly").option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    dropped, ended = {}, False
    while not ended:  # a query remembers the progress of its last batches only
        ended = query.awaitTermination(1)
        for progress in query.recentProgress:
            dropped[progress.batchId] = sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)
    spark.createDataFrame(list(dropped.items()), LATE).coalesce(1).write.mode("append").parquet(f"{out}/late")
    return spark.read.schema("hour TIMESTAMP, province STRING, cnt BIGINT").parquet(f"{out}/hourly")


def closed_hours_stream(spark: SparkSession, source: str, rules: DataFrame, out_dir: str, lateness_hours: int = 36,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Matched requests per province and event hour (hour, province, cnt), each hour reported once.

    The clock is the collector's: the latest ingest_ts seen.  An hour closes when the clock reaches its end
    plus ``lateness_hours``.  Whether a request counts follows from its own first ingest_ts, so it does not
    matter how the log is cut into batches.  Requests that arrive later go to the table ``late`` in
    ``out_dir`` (see ``late_requests``); re-sent copies count nowhere.  Hours still open give no rows yet.

    The log is read in the order of ingest_ts.  A request from a file that arrives out of order, after its
    hour was reported, goes to ``late`` as well: no hour is reported twice.
    """
    use_rocksdb_state(spark)
    out = out_dir.rstrip("/")
    intervals = resolved_rules(rules)
    stream = with_line_fields(_access_stream(spark, source, max_files_per_trigger), "req_id", "ingest_ts", "event_ts", "ip_num")
    updates = first_arrivals(stream, ["req_id"], ["ingest_ts", "event_ts", "ip_num"], ["ingest_ts", "event_ts", "ip_num"],
                             latest="ingest_ts")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_ts") / 3600) * 3600)

    def closing(of: str) -> Column:
        return F.timestamp_seconds(F.unix_seconds(of) + 3600 * (1 + lateness_hours))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Evaluated once: what follows reads the changes from a table that the next batch replaces.
        batch.write.mode("overwrite").parquet(f"{out}/changes")
        batch = spark.read.schema(batch.schema).parquet(f"{out}/changes")
        # Two copies of the open hours take turns, so a retried batch starts from the same counts.
        before = spark.createDataFrame([], OPEN_HOURS)
        if batch_id:
            before = spark.read.schema(OPEN_HOURS).parquet(f"{out}/open/copy={(batch_id - 1) % 2}")
        past, seen = before.agg(F.max("clock")).first()[0], batch.agg(F.max("_latest")).first()[0]
        clock = max((time for time in (past, seen) if time), default=None)
        fresh = locate(new_keys(batch, ["req_id"], ["ingest_ts", "event_ts", "ip_num"]), intervals)
        counted = fresh.where("status = 'matched' AND event_ts IS NOT NULL").withColumn("hour", hour)
        on_time = (F.col("ingest_ts") < closing("hour")) & F.coalesce(closing("hour") > F.lit(past), F.lit(True))
        write_batch_output(counted.where(~on_time).select("req_id", F.col("ingest_ts").alias("first_ingest_ts"), "hour", "province"),
                           f"{out}/late", batch_id)
        counts = (before.where("hour IS NOT NULL").select("hour", "province", "cnt")
                  .unionByName(counted.where(on_time).groupBy("hour", "province").agg(F.count("*").alias("cnt")))
                  .groupBy("hour", "province").agg(F.sum("cnt").alias("cnt"))).persist()
        over = F.coalesce(closing("hour") <= F.lit(clock), F.lit(False))
        write_batch_output(counts.where(over), f"{out}/closed", batch_id)
        mark = spark.createDataFrame([(None, None, None, clock)], OPEN_HOURS)
        (counts.where(~over).withColumn("clock", F.lit(None).cast("timestamp")).unionByName(mark)
         .write.mode("overwrite").parquet(f"{out}/open/copy={batch_id % 2}"))
        counts.unpersist()

    run_until_caught_up(updates, handle, f"{out}/checkpoint")
    return spark.read.schema("hour TIMESTAMP, province STRING, cnt BIGINT").parquet(f"{out}/closed").select("hour", "province", "cnt")


def late_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests that ``closed_hours_stream`` did not count because their hour had closed."""
    late = spark.read.schema("req_id LONG, first_ingest_ts TIMESTAMP, hour TIMESTAMP, province STRING").parquet(f"{out_dir.rstrip('/')}/late")
    return late.drop("batch")


# ---- table jobs -------------------------------------------------------------------------

def _stream_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    return progress_dir(spark, name, table_path(tables_dir, "access_log"))


def stream_access_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access log streamed into a clean one-row-per-request table."""
    return dedup_access_stream(spark, table_path(tables_dir, "access_log"),
                               _stream_dir(spark, "access_dedup", tables_dir))


def stream_requests_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per province kept up to date from the streamed access log."""
    return province_counts_stream(spark, table_path(tables_dir, "access_log"),
                                  read_table(spark, tables_dir, "ip_rules"),
                                  _stream_dir(spark, "province_counts", tables_dir))


def stream_hourly_requests_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed event hours of matched requests per province from the streamed log."""
    return hourly_province_stream(spark, table_path(tables_dir, "access_log"),
                                  read_table(spark, tables_dir, "ip_rules"),
                                  _stream_dir(spark, "hourly_province", tables_dir))


def access_hourly_closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per province and event hour, each hour reported once, 36 hours after its end."""
    return closed_hours_stream(spark, table_path(tables_dir, "access_log"), read_table(spark, tables_dir, "ip_rules"),
                               _stream_dir(spark, "closed_hours", tables_dir))
