"""Streams: a stopped stream restarted on more input equals the batch job on all input.

The rows below are made up for the test: request ids re-sent in later files, copies,
malformed addresses and lines of several fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans import access, visits
from quarry.streaming.access import (closed_hours_stream, dedup_access_stream, hourly_province_stream, late_requests,
                                     late_rows, province_counts_stream)
from quarry.streaming.common import add_to_totals, latest_totals, live_runs
from quarry.streaming.visits import pair_counts_stream
from tests.conftest import rows_of

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def access_line(ip: str, minutes: int = 0) -> str:
    stamp = (T0 + dt.timedelta(minutes=minutes)).strftime("%Y%m%d%H%M%S") + "123456789"
    return f"{stamp}|{ip}|java.learnhub.test|/ann|UA|-|200|10"


def write_files(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part={i:03d}")


ACCESS_SCHEMA = "req_id long, ingest_ts timestamp, line string"
RULES = [(1, "a|b|16777216|16777471|x|x|North"), (2, "a|b|16777472|16777727|x|x|South"),
         (3, "a|b|16777300|16777310|x|x|Inner"), (4, "bad line")]


def access_batches():
    ts = lambda m: T0 + dt.timedelta(minutes=m)
    return [
        [(1, ts(1), access_line("1.0.0.7")), (2, ts(2), access_line("1.0.1.9")),
         (3, ts(3), access_line("1.0.0.90")), (4, ts(4), access_line("bad"))],
        [(1, ts(5), access_line("1.0.0.7")), (5, ts(6), access_line("1.0.0.8")),
         (5, ts(6), access_line("1.0.0.8")), (6, ts(7), None)],
        [(2, ts(9), access_line("1.0.1.9")), (7, ts(10), access_line("9.9.9.9", 90)),
         (8, ts(11), access_line("1.0.1.10", 200))],
    ]


def test_province_stream_restart_equals_batch(spark, scratch):
    src = str(scratch / "s_access")
    out = str(scratch / "s_access_out")
    rules = spark.createDataFrame(RULES, "rule_id long, line string")
    batches = access_batches()
    write_files(spark, src, batches[:2], ACCESS_SCHEMA)
    province_counts_stream(spark, src, rules, out, max_files_per_trigger=1)
    write_files(spark, src, batches, ACCESS_SCHEMA)
    got = province_counts_stream(spark, src, rules, out, max_files_per_trigger=1)
    tables = str(scratch / "t_access")
    spark.createDataFrame([r for b in batches for r in b], ACCESS_SCHEMA).write.mode(
        "overwrite").parquet(f"{tables}/access_log.parquet")
    rules.write.mode("overwrite").parquet(f"{tables}/ip_rules.parquet")
    from quarry.plans.access_sql import province_requests_lookup

    assert rows_of(got) == rows_of(province_requests_lookup(spark, tables, str(scratch / "j")))
    assert rows_of(got) == [("North", 2), ("South", 2)]


def test_dedup_stream_writes_each_request_once(spark, scratch):
    src = str(scratch / "d_access")
    out = str(scratch / "d_access_out")
    batches = access_batches()
    write_files(spark, src, batches[:1], ACCESS_SCHEMA)
    dedup_access_stream(spark, src, out, 1)
    write_files(spark, src, batches, ACCESS_SCHEMA)
    got = dedup_access_stream(spark, src, out, 1)
    batch = access.dedup_access(spark.createDataFrame([r for b in batches for r in b], ACCESS_SCHEMA))
    assert rows_of(got) == rows_of(batch.select("req_id", "first_ingest_ts", "line"))


def test_hourly_stream_counts_closed_hours(spark, scratch):
    src = str(scratch / "h_access")
    rules = spark.createDataFrame(RULES, "rule_id long, line string")
    write_files(spark, src, access_batches(), ACCESS_SCHEMA)
    got = rows_of(hourly_province_stream(spark, src, rules, str(scratch / "h_out"),
                                         lateness="10 minutes", max_files_per_trigger=1))
    # Hour 10:00 closes once the watermark passes 11:00 (a request at 13:20 arrives).
    assert ("2026-03-02T10:00:00", "North", 2) in got
    assert ("2026-03-02T10:00:00", "South", 1) in got


def test_hourly_stream_counts_rows_that_come_too_late(spark, scratch):
    src, out = str(scratch / "late_access"), str(scratch / "late_out")
    rules = spark.createDataFrame(RULES, "rule_id long, line string")
    minutes = [0, 200, 210, 5]  # the last file holds a request of an hour long closed
    write_files(spark, src, [[(i, T0, access_line("1.0.0.1", m))] for i, m in enumerate(minutes)], ACCESS_SCHEMA)
    for _ in range(2):
        hourly_province_stream(spark, src, rules, out, lateness="10 minutes", max_files_per_trigger=1)
        assert late_rows(spark, out) == 1


VISIT_SCHEMA = "visit_id long, ts timestamp, url string"


def test_pair_count_stream_restart_equals_batch(spark, scratch, sf0001):
    src = str(scratch / "s_visits")
    out = str(scratch / "s_visits_out")
    log = spark.read.parquet(f"{sf0001}/visit_log.parquet")
    # Re-send some visits in a later file to cross batch boundaries.
    parts = [log.where(F.col("visit_id") % 3 == i) for i in range(3)]
    parts.append(log.where(F.col("visit_id") % 5 == 0))
    for i, p in enumerate(parts[:2]):
        p.coalesce(1).write.mode("overwrite").parquet(f"{src}/part={i}")
    pair_counts_stream(spark, src, out, 1, top_n=3)
    for i, p in enumerate(parts):
        p.coalesce(1).write.mode("overwrite").parquet(f"{src}/part={i}")
    got = pair_counts_stream(spark, src, out, 1, top_n=3)
    assert rows_of(got) == rows_of(visits.count_pairs(log))
    ranking = spark.read.parquet(f"{out}/ranking")
    assert rows_of(ranking.select("subject", "teacher", "cnt", "rank")) == rows_of(
        visits.rank_teachers(visits.count_pairs(log), 3).select("subject", "teacher", "cnt", "rank"))


def closed_hours_by_hand(rows: list[tuple]) -> tuple[list[tuple], set[int]]:
    """Counts of closed hours and ids of late requests, for addresses in 1.0.0.0/24 (North)."""
    first: dict[int, tuple] = {}
    for req, ingest, line in rows:
        first[req] = min(first.get(req, (ingest, line)), (ingest, line))
    clock, counts, late = max(ingest for _, ingest, _ in rows), {}, set()
    for req, (ingest, line) in first.items():
        if "1.0.0.200" in line:
            hour = dt.datetime.strptime(line[:10], "%Y%m%d%H")
            closes = hour + dt.timedelta(hours=37)
            if ingest >= closes:
                late.add(req)
            elif closes <= clock:
                counts[hour] = counts.get(hour, 0) + 1
    return sorted((hour.isoformat(), "North", cnt) for hour, cnt in counts.items()), late


def test_closed_hours_do_not_depend_on_batches_or_restarts(spark, scratch):
    rules = spark.createDataFrame(RULES, "rule_id long, line string")
    hours = dt.timedelta(hours=1)
    rows = []
    for i in range(120):  # in order of arrival; every seventh request comes up to 50 hours after its event
        ingest = T0 + i * hours
        event = -(i * 7 % 50) * 60 if i % 7 == 0 else 0
        rows.append((i, ingest, access_line("bad" if i % 11 == 5 else "1.0.0.200", i * 60 + event)))
        if i % 5 == 0 and i > 40:
            rows.append((i - 40, ingest, next(line for req, _, line in rows if req == i - 40)))
    # Exactly at the closing time of hour 10:00 is too late, a second before is not.
    closes = T0 + 37 * hours
    rows += [(500, closes, access_line("1.0.0.200", 5)), (501, closes - dt.timedelta(seconds=1), access_line("1.0.0.200", 5))]
    rows.sort(key=lambda row: row[1])
    want, late = closed_hours_by_hand(rows)
    assert want and late and want[0] == ("2026-03-02T10:00:00", "North", 2)
    for name, cuts in {"one": [0], "three": [0, 30, 77], "many": [0, 10, 38, 39, 60, 100]}.items():
        src, out = str(scratch / f"closed_{name}"), str(scratch / f"closed_{name}_out")
        batches = [rows[a:b] for a, b in zip(cuts, [*cuts[1:], len(rows)])]
        for i, batch in enumerate(batches):  # the stream stops and starts again after each file
            spark.createDataFrame(batch, ACCESS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{src}/part={i:03d}")
            got = closed_hours_stream(spark, src, rules, out)
        assert rows_of(got) == want, name
        assert {row.req_id for row in late_requests(spark, out).collect()} == late


def test_small_files_share_a_batch(spark, scratch):
    src, out = str(scratch / "small_visits"), str(scratch / "small_visits_out")
    url = "http://java.learnhub.test/ann"
    write_files(spark, src, [[(i, T0, url)] for i in range(12)], VISIT_SCHEMA)
    assert rows_of(pair_counts_stream(spark, src, out)) == [("java", "ann", 12)]
    assert len(list((scratch / "small_visits_out" / "checkpoint" / "commits").glob("[0-9]*"))) == 1


def test_changes_are_merged_now_and_then(spark, scratch):
    folder = str(scratch / "merged_runs")
    for batch in range(20):
        counts = spark.createDataFrame([("all", 1), (f"w{batch}", 1)] if batch != 19 else [], "word string, cnt long")
        for _ in range(2 if batch in (7, 12) else 1):  # a retried batch counts once
            add_to_totals(counts, folder, batch)
    assert live_runs(20) == [(19, 1), (18, 1), (17, 1), (16, 1), (15, 8), (7, 8)]
    assert live_runs(64) == [(63, 64)]
    assert rows_of(latest_totals(spark, folder, "word string, cnt long")) == sorted([("all", 19), *((f"w{i}", 1) for i in range(19))], key=repr)
    assert latest_totals(spark, f"{folder}-none", "word string, cnt long").count() == 0
    # The merge after eight batches is the only one that holds their words.
    assert spark.read.parquet(f"{folder}/run=12").count() == 2 and spark.read.parquet(f"{folder}/run=15").count() == 9
