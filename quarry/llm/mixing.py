"""Mixing sources to target weights, with shares that change over the course of training.

Each source gets a number of words to deliver and a weight schedule over training time.  The
integral of the schedule is the share of its words due by a time; inverting it gives each
document, by the words of its source before it, the time at which training reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import SPACE, stored
from quarry.session import read_table

WEIGHTS = (1, 2, 3)
#: No source is repeated more often than this.
MOST_EPOCHS = 3
#: A source's weight rises or falls by this part of itself from the middle of training to its end.
DRIFT = 0.5
ROWS_PER_BLOCK = 10_000


def word_count(text: str = "text") -> Column:
    """Number of whitespace-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: list[float], most: float = MOST_EPOCHS) -> list[float]:
    """Words that each source has to deliver: shares of the total by weight.

    A target stops at ``most`` times its source's size; the excess goes to the others by
    weight, until none is above.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def source_key(source: str | None) -> str:
    """A text for each source, also for null."""
    return "" if source is None else f"={source}"


def time_of(due: Column, drift: Column) -> Column:
    """When a source has delivered the share ``due`` of its words.

    At time t in 0..1 its weight is 1 + drift * (2t - 1), so (1 - drift) * t + drift * t^2 is
    due by then; this is the inverse.
    """
    slow = 1 - drift
    return 2 * due / (slow + F.sqrt(slow * slow + 4 * drift * due))


def mix_sources(docs: DataFrame, size: str = "_size", weights: tuple[float, ...] = WEIGHTS,
                drift: float = DRIFT) -> DataFrame:
    """``docs`` with _source_size, _target and _times, the times at which training reads each row.

    Sources in order of code points, null last, take ``weights`` in turn.  The lightest
    sources fade out over time and the heaviest fade in.  A source passes over its rows, in
    hash order of doc_id, until its target is met: rows read once more than others, or never,
    are whole documents, so a source ends within one document of its target.

    Only one total per source visits the driver.  Running totals are taken within blocks of
    about ``ROWS_PER_BLOCK`` rows, so a source of any size is spread over many tasks.  Rows
    without words are read as often as their neighbours; repeated rows count each.
    """
    spark = docs.sparkSession
    totals = sorted(docs.groupBy("source").agg(F.sum(size), F.count("*")).collect(),
                    key=lambda row: (row[0] is None, row[0] or ""))
    cycle = [weights[i % len(weights)] for i in range(len(totals))]
    middle, spread = (max(weights) + min(weights)) / 2, (max(weights) - min(weights)) / 2 or 1
    plan = [(source_key(name), total, target, drift * (weight - middle) / spread) for (name, total, _), weight, target
            in zip(totals, cycle, source_targets([row[1] for row in totals], cycle))]
    sources = spark.createDataFrame(plan, "_name string, _source_size long, _target double, _drift double")

    blocks = sum(row[2] for row in totals) // ROWS_PER_BLOCK + 1
    # With a key that is never null, the window and the join share one shuffle of the rows.
    rows = (docs.withColumn("_order", F.xxhash64("doc_id"))
            .withColumn("_block", F.pmod("_order", F.lit(blocks)))
            .withColumn("_name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    earlier = Window.partitionBy("_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_name", "_block").agg(F.sum(size).alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
              .join(sources, "_name"))
    within = (Window.partitionBy("_name", "_block").orderBy("_order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_upto", F.sum(size).over(within)).join(starts, ["_name", "_block"])
    middle_word = F.col("_start") + F.col("_upto") - F.col(size) / 2
    passes = F.coalesce(F.try_divide("_target", "_source_size"), F.lit(0.0))
    extra = middle_word < (passes - F.floor(passes)) * F.col("_source_size")
    epochs = F.least(F.floor(passes) + extra.cast("int"), F.lit(MOST_EPOCHS)).cast("int")

    def read_at(epoch: Column) -> Column:
        due = F.coalesce(F.try_divide(epoch * F.col("_source_size") + middle_word, F.col("_target")), F.lit(0.0))
        return time_of(F.least(due, F.lit(1.0)), F.col("_drift"))

    times = F.when(epochs > 0, F.transform(F.sequence(F.lit(0), F.greatest(epochs, F.lit(1)) - 1), read_at))
    return (rows.withColumn("_times", F.coalesce(times, F.array().cast("array<double>")))
            .drop("_order", "_block", "_upto", "_start", "_sum", "_name", "_drift"))


def training_order(mixed: DataFrame) -> DataFrame:
    """Rows of ``mix_sources`` as training reads them: one per reading, sorted by time."""
    return (mixed.withColumn("_time", F.explode("_times")).orderBy("_time", "doc_id")
            .drop("_time", "_times", "_size", "_source_size", "_target"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix reads every document, in the order of first reading.

    Columns: doc_id, size (words), source_size, target (words its source has to deliver),
    taken (words the mix takes from the document, repeats counted) and positions (times of
    reading, from 0 to 1).  Documents that are not read come last.
    """
    docs = stored(read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("_size")))
    return (mix_sources(docs)
            .select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                    F.col("_target").alias("target"), (F.col("_size") * F.size("_times")).alias("taken"),
                    F.col("_times").alias("positions"))
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))
