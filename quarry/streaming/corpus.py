"""Text stream: word counts kept up to date as corpus lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.session import table_path
from quarry.streaming.common import (add_to_totals, file_stream, latest_totals, progress_dir,
                                     run_until_caught_up, use_rocksdb_state)

CORPUS_SCHEMA = "doc_id BIGINT, line_no INT, line STRING, source STRING"


def word_count_stream(spark: SparkSession, source: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts over lines first seen per (doc_id, line_no); returns the counts.

    State keeps the keys seen and not the text, as lines with the same key are copies.
    """
    use_rocksdb_state(spark)
    out = out_dir.rstrip("/")
    fresh = (file_stream(spark, source, CORPUS_SCHEMA, max_files_per_trigger)
             .where(F.col("line").isNotNull()).dropDuplicates(["doc_id", "line_no"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode(tokens(F.col("line"))).alias("word"))
        add_to_totals(words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")), f"{out}/totals", batch_id)

    run_until_caught_up(fresh, handle, f"{out}/checkpoint")
    return latest_totals(spark, f"{out}/totals", "word STRING, cnt BIGINT")


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts kept up to date from the streamed corpus lines."""
    out = progress_dir(spark, "word_counts", table_path(tables_dir, "corpus_lines"))
    return word_count_stream(spark, table_path(tables_dir, "corpus_lines"), out)
