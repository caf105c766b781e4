"""Exact duplicates by progressive refinement: length, then a hash of the start, then a hash
of the whole text, which is taken only of texts that still have a possible partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import SPACE, stored, with_groups
from quarry.session import read_table

PREFIX_CHARS = 256
#: Slots of the table that marks surviving groups; it bounds what is broadcast.
SLOTS = 1 << 20


def normalised(text: str = "text") -> Column:
    """The text with each run of whitespace as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), f"[{SPACE}]+", " ")


def exact_duplicates(docs: DataFrame, text: Column, *carry: str) -> DataFrame:
    """doc_id, the ``carry`` columns, keep_id, group_size and kept, one row per row of ``docs``.

    Rows with equal ``text`` (never null) form a group, and its smallest doc_id is kept; rows
    that repeat a doc_id count each and share its verdict.

    Groups of one length and start that have a single row are settled there.  The others mark
    a slot in a table of fixed size that every task gets; a text is read in full if its slot
    is marked.  Texts that share a slot by chance are hashed in vain, which costs time only.
    No text is shuffled, and groups are aggregated before rows look up their verdict.
    """
    level = [F.length(text).alias("_length"), F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("_start")]
    slot = F.pmod(F.xxhash64("_length", "_start"), F.lit(SLOTS))
    slots = (docs.select(*level).groupBy("_length", "_start").agg(F.count("*").alias("n")).where("n > 1")
             .select(slot.alias("_slot")).distinct().withColumn("_open", F.lit(True)))
    rows = stored(docs.select("doc_id", *carry, *level, text.alias("_text")).withColumn("_slot", slot)
                  .join(F.broadcast(slots), "_slot", "left")
                  .withColumn("_full", F.when(F.col("_open"), F.sha2("_text", 256)))
                  .drop("_text", "_slot", "_open", "_length", "_start"))
    groups = stored(rows.where("_full IS NOT NULL").groupBy("_full")
                    .agg(F.min("doc_id").alias("_first"), F.count("*").alias("_size")).where("_size > 1"))
    return (with_groups(rows, groups, "_full", "_size")
            .withColumn("keep_id", F.coalesce("_first", "doc_id"))
            .withColumn("group_size", F.coalesce("_size", F.lit(1)).cast("long"))
            .select("doc_id", *carry, "keep_id", "group_size", (F.col("keep_id") == F.col("doc_id")).alias("kept")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every document, texts compared after joining whitespace runs.

    Columns: doc_id, keep_id, group_size, kept and text_sha256, the digest of the normalised
    text.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", normalised().alias("text"))
    digests = docs.withColumn("text_sha256", F.sha2("text", 256))
    return (exact_duplicates(digests, F.col("text"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
