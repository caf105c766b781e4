"""Near duplicates by SimHash fingerprints of word shingles.

Fingerprints that differ in few bits meet in the middle: each emits every variant of itself
within half the distance, and variants are grouped.  If two fingerprints share a variant,
their distance is at most the sum of their distances to it, so a group links all its members
to one of them without comparing pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import map_texts, stored
from quarry.llm.components import connected_components
from quarry.session import read_table

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
#: Hashes whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits as a signed number; bit k is set if it is set in over half the shingle hashes.

    Shingles are runs of words, joined by a space, with A-Z in lower case and repeats
    included; a shorter text is one shingle, and a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.frombuffer(b"".join([digest(b" ".join(run), SEED) for run in runs]), np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(hashes[i:i + CHUNK], axis=1).sum(axis=0, dtype=np.int64)
                 for i in range(0, len(hashes), CHUNK))
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (long) of every row of ``docs``."""
    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        return {"doc_id": rows.column("doc_id"), "fingerprint": [fingerprint(t, shingle_words) for t in texts]}

    return map_texts(docs.select("doc_id", "text"), "doc_id long, fingerprint long", work)


def masks(bits: int, flips: int) -> list[int]:
    """Patterns of ``bits`` bits with ``flips`` set, as signed numbers; two only in the same half.

    Of three bits, two are in the same half, so other pairs are not needed.
    """
    ones = [1 << i for i in range(bits)]
    pairs = [a | b for half in (ones[:bits // 2], ones[bits // 2:]) for i, a in enumerate(half) for b in half[:i]]
    found = {0: [0], 1: ones, 2: pairs}[flips]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def constant(numbers: list[int]) -> Column:
    """An array of numbers that Spark plans as one constant, however many there are."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<long>")


def odd(number: Column) -> Column:
    return F.bit_count(number) % 2 == 1


def with_partners(prints: DataFrame, most_bits: int) -> DataFrame:
    """Fingerprints that may have another within ``most_bits`` (3 at most).

    Of such a pair, one 32-bit half differs in one bit at most.  Halves with an odd number of
    set bits look up themselves, the others also their neighbours one bit away.  Where just two
    meet, their distance settles the matter; larger groups pass as they are.
    """
    halves = []
    for number, half in enumerate((F.col("fp").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fp", 32))):
        near = F.transform(constant(masks(32, 1)), lambda mask: half.bitwiseXOR(mask))
        own = F.array(half)
        keys = own if most_bits < 2 else F.when(odd(half), own).otherwise(F.concat(own, near))
        halves.append(F.transform(keys, lambda key: key + F.lit(number << 32)))
    keys = prints.select("fp", F.explode(F.concat(*halves)).alias("key"))
    shared = (keys.groupBy("key").agg(F.min("fp").alias("a"), F.max("fp").alias("b"), F.count("*").alias("n"))
              .where((F.col("n") > 2) | (F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits))
              .select("key"))
    return keys.join(shared, "key", "left_semi").select("fp").distinct()


def near_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``fp`` within ``most_bits`` of each other.

    Variants carry the number of flipped bits.  With an odd distance, the two ends of a pair
    at full distance differ in parity, so only those with an odd number of set bits emit the
    wider ball.  A group has at most as many members as the ball has variants, whatever the
    input.
    """
    near, far = most_bits // 2, most_bits - most_bits // 2

    def ball(radius: int) -> Column:
        return constant([mask for flips in range(radius + 1) for mask in masks(64, flips)])

    wide = ball(far) if near == far else F.when(odd(F.col("fp")), ball(far)).otherwise(ball(near))
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few rows that grow to many
    groups = (prints.repartition(tasks, "fp").select("fp", F.explode(wide).alias("mask"))
              .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"), F.bit_count("mask").alias("flips"))
              .groupBy("variant")
              .agg(F.min(F.when(F.col("flips") <= near, F.col("fp"))).alias("a"), F.collect_list("fp").alias("members"))
              .where(F.col("a").isNotNull() & (F.size("members") > 1)))
    return groups.select("a", F.explode("members").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint (long), component_id and kept_fingerprint, one row per row of ``docs``.

    Documents whose fingerprints differ in ``most_bits`` (0 to 3) or fewer are linked, and
    component_id is the smallest doc_id reachable over links, and kept_fingerprint the least one
    that has this doc_id there.  Texts without words (null too) have fingerprint 0 and are linked
    like any other.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("most_bits must be 0 to 3")
    prints = stored(fingerprints(docs, shingle_words))
    distinct = stored(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first")))
    links = near_links(stored(with_partners(distinct, most_bits)), most_bits)
    found = connected_components(links)
    joined = distinct.join(found, distinct["fp"] == found["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = joined.groupBy("component").agg(F.min(F.struct(F.col("first").isNull(), "first", "fp")).alias("kept"))
    labels = joined.join(smallest, "component").select(
        F.col("fp").alias("fingerprint"), F.col("kept.first").alias("component_id"), F.col("kept.fp").alias("kept_fingerprint"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id", "kept_fingerprint")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies: the least doc_id, then fingerprint.

    Rows that share a doc_id, or have none, are told apart by their fingerprint; if that is equal
    too, the least row stays.
    """
    found = stored(near_duplicates(docs))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("fingerprint") == F.col("kept_fingerprint"))
    shared = stored(found.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id"))
    gone = stored(found.where(~kept).select("doc_id").union(shared).distinct())
    single = docs.where("doc_id IS NOT NULL").join(gone, "doc_id", "left_anti").select(docs.columns)
    if shared.isEmpty():
        return single
    print_of = F.udf(lambda text: fingerprint((text or "").encode()), "long")
    stay = found.where(kept).select(F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_kept")).distinct()
    rows = docs.join(shared.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    rows = rows.withColumn("_print", print_of("text")).join(
        stay, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_print") == F.col("_kept")), "left_semi")
    least = rows.groupBy("doc_id", "_print").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return single.union(least.select("row.*"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of near copies of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
