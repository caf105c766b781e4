"""From raw documents to sharded training data, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns the documents that go on, with the
columns of ``documents``; the last adds the shard and the position in training.  Every stage
starts from the written result of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.llm.decontamination import find_items
from quarry.llm.mixing import mix_sources, training_order, word_count
from quarry.llm.sharding import shard_by_size
from quarry.llm.simhash import one_of_each_group
from quarry.llm.toxicity import drop_toxic, learned_toxicity
from quarry.session import read_table

SHARDS = 8


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier trained on ``labels`` finds toxic."""
    return drop_toxic(docs, learned_toxicity(spark, tables_dir))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return one_of_each_group(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``.

    Rows are told apart by doc_id and text, so of rows that share a doc_id only those go that hold one.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    found = find_items(docs.select(row.alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    found = stored(found.select(F.col("doc_id").alias("row")).distinct())
    return docs.join(found, row == found["row"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its weight, in training order."""
    sized = docs.select("doc_id", "source", word_count().alias("_size"), F.struct("*").alias("row"))
    return training_order(mix_sources(sized)).select("row.*")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to be none of the columns of ``docs``."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``shard`` (shards of near equal size, equal texts together) and ``position``.

    ``docs`` are read from files written in training order.  Spark may read them in another
    order, so positions, gapless from 0, come from where each row stands in the files.  If ``docs``
    has columns of these names, they stay, and the new ones get an underscore.
    """
    placed = docs.select("text", F.struct("*").alias("row"), F.col("_metadata.file_name").alias("file"),
                         F.col("_metadata.row_index").alias("place"))
    starts, total = [], 0
    for name, rows in sorted(placed.groupBy("file").count().collect(), key=lambda counted: file_number(counted[0])):
        starts.append((name, total))
        total += rows
    files = F.broadcast(spark.createDataFrame(starts, "file string, start long"))
    numbered = placed.join(files, "file").withColumn("position", F.col("start") + F.col("place"))
    return shard_by_size(numbered, SHARDS).select(
        "row.*", F.col("position").alias(free_name(docs, "position")), F.col("shard").alias(free_name(docs, "shard")))


def file_number(name: str) -> int:
    """The number of a file that Spark wrote: ``part-100000-...`` comes after ``part-99999-...``."""
    return int(name.split("-")[1])


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
