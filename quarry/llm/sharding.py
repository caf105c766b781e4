"""Spreading documents over shards of near equal size, equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, each go to the
shard with the least bytes so far.  A heap on the driver does this for a bounded number of
units: each group that is large against a shard is a unit of its own, and all smaller groups
are hashed into a fixed number of units per shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.session import read_table

#: Units per shard for small groups; a group over 1/LARGE of a shard is a unit of its own.
UNITS = 8192
LARGE = 256
ROWS_PER_BLOCK = 200_000


def schedule(sizes: dict[tuple, int], shards: int) -> dict[tuple, int]:
    """Shard of each unit: the largest first, each to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit in sorted(sizes, key=lambda unit: (-sizes[unit], unit)):
        load, placed[unit] = heap[0]
        heapq.heapreplace(heap, (load + sizes[unit], placed[unit]))
    return placed


def shard_by_size(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """``docs`` with the column ``shard`` (0 to ``shards`` - 1; it replaces one of that name).

    A row weighs the UTF-8 bytes of its text plus 1; null counts as the empty text.  Equal
    texts share a shard, so a group that outweighs a shard makes that shard larger.  Texts
    stay where they are: only sizes are shuffled, and only placements (at most
    ``shards * (UNITS + LARGE)`` rows) are broadcast.  Repeated rows are kept.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    groups = stored(docs.select(F.xxhash64(content).alias("key"), (F.octet_length(content) + 1).alias("size"))
                    .groupBy("key").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > total / (shards * LARGE)
    units = shards * UNITS
    loads = (groups.select(large.alias("single"), "size",
                           F.when(large, F.col("key")).otherwise(F.pmod("key", F.lit(units))).alias("unit"))
             .groupBy("single", "unit").agg(F.sum("size")).collect())
    sizes = {(single, unit): size for single, unit, size in loads}
    placed = [(single, unit, shard) for (single, unit), shard in schedule(sizes, shards).items()]
    table = spark.createDataFrame(placed, "single boolean, unit long, shard int")

    def part(single: bool, key: str, shard: str) -> DataFrame:
        return F.broadcast(table.where(F.col("single") == single)
                           .select(F.col("unit").alias(key), F.col("shard").alias(shard)))

    return (docs.drop("shard").withColumn("_key", F.xxhash64(content))
            .withColumn("_unit", F.pmod("_key", F.lit(units)))
            .join(part(True, "_key", "_alone"), "_key", "left").join(part(False, "_unit", "_shared"), "_unit", "left")
            .withColumn("shard", F.coalesce("_alone", "_shared")).drop("_key", "_unit", "_alone", "_shared"))


def number_within(rows: DataFrame, group: str, key: list[str], name: str) -> DataFrame:
    """``rows`` with gapless numbers from 0 in each ``group``, in hash order of ``key``.

    Groups are numbered in blocks, so that no task has to hold a whole group.
    """
    blocks = rows.count() // ROWS_PER_BLOCK + 1
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*key), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_block").count()
              .select(group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*key)) - 1
    return (rows.withColumn("_place", place).join(starts, [group, "_block"])
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_block", "_place", "_start"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document.

    Columns: doc_id, size (UTF-8 bytes plus 1), text_crc32 (of no bytes for a null text),
    law ("bytes": shards have near equal bytes), shard, slot (gapless from 0 in each shard)
    and grown_shard (null: this law has no rule for one more shard).
    """
    text = F.coalesce("text", F.lit(""))
    docs = shard_by_size(read_table(spark, tables_dir, "documents").select("doc_id", "text"), shards)
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard"))
    return (number_within(rows, "shard", ["doc_id", "text_crc32"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
