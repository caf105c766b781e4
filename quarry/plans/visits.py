"""Visit log jobs: URL parsing, (subject, teacher) counts and their rankings.

A visit URL looks like ``http://<subject>.<site>/<teacher>``.  A *visit* is one visit_id;
rows repeating a visit_id are re-sent copies and count once.  Malformed URLs are skipped
by the counting jobs and collected, with a reason, by the quarantine job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import render_nested_pair
from quarry.functions.timeutil import utc_date
from quarry.functions.urls import parse_url_columns
from quarry.operators.dedup import first_per_key
from quarry.operators.ranking import ordered_members, top_k, top_n_per_group
from quarry.operators.sampling import md5_sample
from quarry.session import checkpoint_root, input_tag, read_table, work_dir
from quarry.sinks.files import save_catalog_table, write_parquet

# Subjects of the listed-subjects report.
LISTED_SUBJECTS = ("bigdata", "java", "php")


def parse_visits(visit_log: DataFrame) -> DataFrame:
    """visit_id, url, host, subject, teacher, ok -- one row per input row."""
    p = parse_url_columns(F.col("url"))
    return visit_log.select("visit_id", "url", p["host"].alias("host"),
                            p["subject"].alias("subject"), p["teacher"].alias("teacher"),
                            p["ok"].alias("ok"))


def unique_visits(visit_log: DataFrame, *extra: str) -> DataFrame:
    """One row per visit_id with its parsed subject and teacher (malformed kept, ok=false).

    Copies of a visit_id are identical rows, so the earliest by (ts, parsed values) is the
    earliest by (ts, url); only the parsed values travel through the shuffle, not the URL.
    """
    p = parse_url_columns(F.col("url"))
    parsed = visit_log.select("visit_id", "ts", p["subject"].alias("subject"),
                              p["teacher"].alias("teacher"), p["ok"].alias("ok"))
    return first_per_key(parsed, ["visit_id"], ["ts", "ok", "subject", "teacher"],
                         ["ts", "subject", "teacher", "ok"])


def count_pairs(visit_log: DataFrame, subjects: Sequence[str] | None = None) -> DataFrame:
    """Visits per (subject, teacher) over unique, well-formed visits."""
    if subjects is not None:  # copies of a visit are alike, so the others need no shuffle
        visit_log = visit_log.where(parse_url_columns(F.col("url"))["subject"].isin(list(subjects)))
    visits = unique_visits(visit_log).where("ok")
    return visits.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("cnt"))


def rank_teachers(counts: DataFrame, n: int) -> DataFrame:
    """Top n teachers per subject: cnt descending, then teacher ascending."""
    ranked = top_n_per_group(counts, ["subject"], [F.desc("cnt"), F.asc("teacher")], n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def with_subject_totals(counts: DataFrame) -> DataFrame:
    """Add subject_total to each pair.

    Totals are aggregated per subject and joined back.  Adaptive execution broadcasts them,
    as they are few, so that a hot subject is not gathered in a single task.
    """
    totals = counts.groupBy("subject").agg(F.sum("cnt").alias("subject_total"))
    return counts.join(totals, "subject")


# ---- table jobs -------------------------------------------------------------------------

def _visit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_log")


def parse_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit row with host, subject, teacher and an ok flag."""
    return parse_visits(_visit_log(spark, tables_dir))


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per (subject, teacher)."""
    return count_pairs(_visit_log(spark, tables_dir))


def subject_teacher_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, all its teachers with counts in one list (cnt desc, teacher asc)."""
    counts = count_pairs(_visit_log(spark, tables_dir))
    key = F.struct((-F.col("cnt")).alias("c"), F.col("teacher").alias("t"))
    groups = ordered_members(counts, ["subject"], ["teacher", "cnt"], key, "members")
    return groups.select("subject", "members", F.size("members").cast("int").alias("n_teachers"),
                         F.aggregate("members", F.lit(0).cast("long"),
                                     lambda acc, m: acc + m["cnt"]).alias("total"))


def top2_teachers_listed_subjects(spark: SparkSession, tables_dir: str,
                                  subjects: Sequence[str] = LISTED_SUBJECTS,
                                  n: int = 2) -> DataFrame:
    """The n most-visited teachers of each listed subject, in one job."""
    counts = count_pairs(_visit_log(spark, tables_dir), subjects)
    return rank_teachers(counts, n).select("subject", "teacher", "cnt", "rank")


def distinct_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct subjects of well-formed visit URLs."""
    return parse_visits(_visit_log(spark, tables_dir)).where("ok").select("subject").distinct()


def top3_teachers_nested(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per subject, its top teachers as one ordered list of (teacher, cnt)."""
    ranked = rank_teachers(count_pairs(_visit_log(spark, tables_dir)), n)
    return ordered_members(ranked, ["subject"], ["teacher", "cnt"], F.col("rank"), "top")


def top20_pairs(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k pairs with most visits: cnt desc, then subject, then teacher."""
    counts = count_pairs(_visit_log(spark, tables_dir))
    best = top_k(counts, [F.desc("cnt"), F.asc("subject"), F.asc("teacher")], k)
    return best.select(F.col("pos").cast("int").alias("pos"), "subject", "teacher", "cnt")


def preview_visits(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """A bounded preview of the visit log (the limit is the feature)."""
    return _visit_log(spark, tables_dir).limit(rows)


def visit_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit rows whose URL cannot be parsed, with a reason; written as a table."""
    p = parse_url_columns(F.col("url"))
    bad = (_visit_log(spark, tables_dir)
           .select("visit_id", "ts", "url", p["reason"].alias("reason"))
           .where(F.col("reason").isNotNull()))
    return write_parquet(bad, work_dir(spark, "quarantine", "visit_log", input_tag(tables_dir)))


def pair_counts_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject totals and each subject's top teacher from one computation of the counts.

    The counts are kept in memory while they are written to the shared checkpoint folder, and released
    then: both outputs, and a lost executor, start from the stored counts and not from the log.
    """
    checkpoint_root(spark)  # fails clearly when no shared checkpoint folder is configured
    kept = count_pairs(_visit_log(spark, tables_dir)).persist()
    counts = kept.checkpoint()
    kept.unpersist()
    totals = counts.groupBy("subject").agg(F.sum("cnt").alias("total"))
    best = rank_teachers(counts, 1).select("subject", "teacher", "cnt")
    return totals.join(best, "subject").select("subject", "total", "teacher", "cnt")


def pair_counts_table_roundtrip(spark: SparkSession, tables_dir: str,
                                table: str = "quarry_pair_counts") -> DataFrame:
    """Pair counts saved as a managed catalog table and read back by name."""
    return save_catalog_table(count_pairs(_visit_log(spark, tables_dir)), table)


def skew_sample_pair_counts(spark: SparkSession, tables_dir: str, modulus: int = 10) -> DataFrame:
    """Pair counts over a reproducible 1/modulus sample of visits, scaled up."""
    visits = unique_visits(_visit_log(spark, tables_dir)).where("ok")
    sampled = visits.where(md5_sample(F.col("visit_id"), modulus))
    return (sampled.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("sampled"))
            .withColumn("est", F.col("sampled") * modulus))


def teacher_share_of_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's count and its share of all visits to the subject."""
    counts = with_subject_totals(count_pairs(_visit_log(spark, tables_dir)))
    return counts.select("subject", "teacher", "cnt", "subject_total",
                         (F.col("cnt") / F.col("subject_total")).alias("share"))


def subjects_per_teacher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each teacher handle, its subjects (sorted), their number and total visits."""
    counts = count_pairs(_visit_log(spark, tables_dir))
    return (counts.groupBy("teacher")
            .agg(F.array_sort(F.collect_list("subject")).alias("subjects"),
                 F.sum("cnt").alias("visits"))
            .select("teacher", "subjects", F.size("subjects").cast("int").alias("n_subjects"),
                    "visits"))


def daily_visits_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique well-formed visits per subject per UTC day of the visit time."""
    visits = unique_visits(_visit_log(spark, tables_dir)).where("ok")
    return (visits.groupBy(utc_date(F.col("ts")).alias("day"), "subject")
            .agg(F.count(F.lit(1)).alias("cnt")))


def teacher_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every teacher per day and subject, and how far it moved since the day before."""
    visits = unique_visits(_visit_log(spark, tables_dir)).where("ok")
    counts = visits.groupBy(utc_date(F.col("ts")).alias("day"), "subject", "teacher").agg(F.count("*").alias("cnt"))
    rank = F.row_number().over(Window.partitionBy("day", "subject").orderBy(F.desc("cnt"), "teacher"))
    by_day = Window.partitionBy("subject", "teacher").orderBy("day")
    day_before = F.lag("day").over(by_day) == F.date_sub("day", 1)
    return (counts.withColumn("rank", rank)
            .withColumn("prev_rank", F.when(day_before, F.lag("rank").over(by_day)))
            .withColumn("move", F.col("prev_rank") - F.col("rank")))


def parquet_folder_view(spark: SparkSession, tables_dir: str,
                        view: str = "visit_log") -> DataFrame:
    """The visit log Parquet folder registered as a view and selected whole."""
    from quarry.sources.files import read_parquet_view

    return read_parquet_view(spark, f"{tables_dir.rstrip('/')}/visit_log.parquet", view)


def top_teachers(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top n teachers per subject with their text lines, without writing anything."""
    ranked = rank_teachers(count_pairs(_visit_log(spark, tables_dir)), n)
    return top_teachers_lines(ranked).select("subject", "teacher", "cnt", "rank", "value")


def top3_teachers_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packaged ranking job run over a folder of tables (see quarry.jobs.top_teachers)."""
    from quarry.jobs.top_teachers import run

    out = work_dir(spark, "outputs", "top_teachers", input_tag(tables_dir))
    return run(spark, f"{tables_dir.rstrip('/')}/visit_log.parquet", out)


def top_teachers_lines(ranked: DataFrame) -> DataFrame:
    """Ranked rows with their text form ``(subject,(teacher,cnt))``."""
    return ranked.withColumn("value", render_nested_pair(F.col("subject"), F.col("teacher"),
                                                         F.col("cnt")))
