"""Visit log streams: pair counts and the top three teachers per subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.urls import parse_url_columns
from quarry.plans.visits import rank_teachers
from quarry.session import table_path
from quarry.streaming.common import (add_to_totals, file_stream, latest_totals, progress_dir,
                                     run_until_caught_up, use_rocksdb_state)

VISIT_SCHEMA = "visit_id BIGINT, ts TIMESTAMP, url STRING"
PAIR_SCHEMA = "subject STRING, teacher STRING, cnt BIGINT"


def pair_counts_stream(spark: SparkSession, source: str, out_dir: str,
                       max_files_per_trigger: int | None = None, top_n: int | None = None) -> DataFrame:
    """Keep (subject, teacher) visit counts up to date; optionally the top n ranking.

    State keeps the visit ids seen, as copies of a visit are alike.  With ``top_n`` the ranking table
    ``<out>/ranking`` is replaced after every micro-batch.  Returns the counts.
    """
    use_rocksdb_state(spark)
    out = out_dir.rstrip("/")
    p = parse_url_columns(F.col("url"))
    fresh = (file_stream(spark, source, VISIT_SCHEMA, max_files_per_trigger)
             .select("visit_id", p["subject"].alias("subject"), p["teacher"].alias("teacher"), p["ok"].alias("ok"))
             .dropDuplicates(["visit_id"]).where("ok"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_to_totals(batch.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("cnt")), f"{out}/totals", batch_id)
        if top_n:
            (rank_teachers(latest_totals(spark, f"{out}/totals", PAIR_SCHEMA), top_n).select("subject", "teacher", "cnt", "rank")
             .write.mode("overwrite").parquet(f"{out}/ranking"))

    run_until_caught_up(fresh, handle, f"{out}/checkpoint")
    return latest_totals(spark, f"{out}/totals", PAIR_SCHEMA)


def stream_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts kept up to date from the streamed visit log."""
    out = progress_dir(spark, "pair_counts", table_path(tables_dir, "visit_log"))
    return pair_counts_stream(spark, table_path(tables_dir, "visit_log"), out)


def stream_top3_teachers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top three teachers per subject, replaced after every micro-batch."""
    out = progress_dir(spark, "top3_teachers", table_path(tables_dir, "visit_log"))
    pair_counts_stream(spark, table_path(tables_dir, "visit_log"), out, top_n=3)
    return spark.read.schema("subject STRING, teacher STRING, cnt BIGINT, rank INT").parquet(
        f"{out}/ranking")
