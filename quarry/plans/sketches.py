"""Approximate heavy hitters: the most frequent words in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.corpus import corpus_tokens

#: Words that each sketch tracks; errors shrink as it grows, and memory does not depend on the data.
TRACKED_WORDS = 10_000


def approximate_top_words(words: DataFrame, k: int = 20, tracked: int = TRACKED_WORDS) -> DataFrame:
    """word and est, its estimated count, for the k most frequent values of ``word``.

    Spark's frequent-items sketch is built per task and merged, so no word is shuffled.
    """
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est")))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Estimated k most frequent words of the corpus with estimated counts."""
    return approximate_top_words(corpus_tokens(spark, tables_dir).select("word"), k)
