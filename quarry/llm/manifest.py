"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are the leaves of one tree for each value of a column, and the trees' roots are the leaves
of a last tree.  Eight neighbours at a time are hashed into the node above them, so the digits of a row's rank,
in base eight, say where it stands.  The digits are grouped away one after another, each step
nesting the nodes below in a struct, up to blocks of a bounded number of leaves; the roots
of blocks are leaves of the next tier.  On the way back, structs are exploded level by level,
and each row collects the hashes beside its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored
from quarry.session import read_table

#: Nodes hashed together, and levels of the tree nested in one block.
RUN = 8
LEVELS = 3
BLOCK = RUN ** LEVELS
UPPER = "struct<path: array<struct<before: string, after: string>>, subroot: string, root: string>"


def joined(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def leaf(values: list[Column]) -> Column:
    """Hash of a row: each value as its UTF-8 byte count, a colon and the value, or - for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their rank from 0 in their ``tree`` by ``order``, and the tree's ``size``; stored.

    Rows are dealt out in order, so a tree of any size is ranked by many tasks.
    """
    spread = stored(rows.repartitionByRange("tree", *order).withColumn("_part", F.spark_partition_id()))
    tree = Window.partitionBy("tree")
    starts = (spread.groupBy("tree", "_part").count()
              .select("tree", "_part", F.sum("count").over(tree).alias("size"),
                      (F.sum("count").over(tree.orderBy("_part")) - F.col("count")).alias("_start")))
    place = F.row_number().over(Window.partitionBy("tree", "_part").orderBy(*order)) - 1
    return stored(spread.withColumn("_place", place).join(starts, ["tree", "_part"])
                  .withColumn("rank", F.col("_start") + F.col("_place")).drop("_part", "_start", "_place"))


def blocks(nodes: DataFrame) -> DataFrame:
    """tree, size, block, hash and kids of each block of ``nodes`` (tree, size, rank, hash, item); stored.

    ``kids`` nests the nodes below: each has its hash and its own kids, or its item at the bottom.
    A level that has a single node in its whole tree is not hashed again.
    """
    digits = [f"d{level}" for level in range(LEVELS)]
    rows = nodes.select("tree", "size", "hash", F.col("item").alias("kids"), F.floor(F.col("rank") / BLOCK).alias("block"),
                        *[F.floor(F.col("rank") / RUN ** level % RUN).cast("int").alias(name) for level, name in enumerate(digits)])
    rows = rows.repartition("tree", "block")
    for level, digit in enumerate(digits):
        rows = (rows.groupBy("tree", "size", "block", *digits[level + 1:])
                .agg(F.sort_array(F.collect_list(F.struct(digit, "hash", "kids"))).alias("kids"))
                .withColumn("hash", F.when(F.col("size") > RUN ** level, joined(F.col("kids.hash"))).otherwise(F.col("kids")[0]["hash"])))
    return stored(rows)


def unrolled(nested: DataFrame, above: DataFrame) -> DataFrame:
    """Every item of the blocks, its hash, and ``upper``: the hashes beside its path, subroot and root.

    ``above`` (tree, block, upper) has one row for each block.  It meets the block in a group of
    two rows, and each level is then exploded in place.
    """
    rows = (nested.select("tree", "block", "size", "kids", F.lit(None).cast(UPPER).alias("upper"))
            .unionByName(above, allowMissingColumns=True).groupBy("tree", "block")
            .agg(*[F.first(name, ignorenulls=True).alias(name) for name in ("size", "kids", "upper")]))
    for level in reversed(range(LEVELS)):
        rows = rows.select("tree", "block", "size", "upper", F.col("kids.hash").alias("run"), F.posexplode("kids").alias("at", "kid"))
        beside = F.struct(F.array_join(F.slice("run", 1, F.col("at")), "").alias("before"),
                          F.array_join(F.slice("run", F.col("at") + 2, RUN), "").alias("after"))
        path = F.when(F.col("size") > RUN ** level, F.concat(F.array(beside), F.col("upper.path"))).otherwise(F.col("upper.path"))
        rows = rows.select("tree", "block", "size", F.col("kid.hash").alias("hash"), F.col("kid.kids").alias("kids"),
                           F.struct(path.alias("path"), "upper.subroot", "upper.root").alias("upper"))
    return rows.select("hash", F.col("kids").alias("item"), "upper")


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of ``nodes``, blocks of their roots and so on, until every tree has one root."""
    found = [blocks(nodes)]
    while not found[-1].where(F.col("size") > BLOCK).isEmpty():
        found.append(blocks(found[-1].select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), "hash",
                                             F.struct("tree", "block").alias("item"))))
    return found


def manifest(rows: DataFrame, key: str, tree: str, values: list[Column], seen: list[Column]) -> DataFrame:
    """``key``, leaf, subroot, root, path and folded_root of every row.

    ``values`` are what the manifest vouches for.  ``seen`` are the same values as found at a
    later check: ``folded_root`` is the root that follows from them, and differs from ``root`` if
    they changed.  ``path`` lists, from the leaf up, the hashes before and after it in each run.

    Rows with one value of ``tree`` form a tree in the order of ``key``, nulls first; trees are
    in the order of their value, null first.  Rows that repeat a key are ordered by their hash.
    """
    # Null comes before every text.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    later = F.nullif(leaf(seen), leaf(values))
    leaves = ranked(rows.select(name.alias("tree"), F.col(key).alias("_key"), leaf(values).alias("hash"), later.alias("later")),
                    ["_key", "hash", "later"])
    below = tiers(leaves.select("tree", "size", "rank", "hash", F.struct(F.col("_key").alias("key"), "later").alias("item")))
    roots = ranked(below[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "hash"), ["of"])
    top = tiers(roots.select("tree", "size", "rank", "hash", F.struct(F.col("of").alias("tree"), F.lit(0).cast("long").alias("block")).alias("item")))
    upper = top[-1].select("tree", "block", F.struct(F.array().cast("array<struct<before: string, after: string>>").alias("path"),
                                                     F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root")).alias("upper"))
    for nested in reversed(top):
        opened = unrolled(nested, upper)
        upper = opened.select("item.tree", "item.block", "upper")
    upper = opened.select("item.tree", "item.block", F.struct("upper.path", F.col("hash").alias("subroot"), "upper.root").alias("upper"))
    for nested in reversed(below):
        opened = unrolled(nested, upper)
        if nested is not below[0]:
            upper = opened.select("item.tree", "item.block", "upper")
    folded = F.aggregate("upper.path", F.coalesce("item.later", "hash"),
                         lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))
    return opened.select(F.col("item.key").alias(key), F.col("hash").alias("leaf"), "upper.subroot", "upper.root", "upper.path",
                         folded.alias("folded_root"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashes, digest of the proof and outcome of a check for every document.

    The check finds every third document (crc32 of doc_id, modulo 3, is 0) with its capital
    letters A to Z in lower case, and must notice.  ``verified`` says that a row is unchanged.
    """
    docs = read_table(spark, tables_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    values = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    proof = joined(F.transform("path", lambda run: F.concat(run["before"], run["after"])))
    return (manifest(docs, "doc_id", "lang", [*values, F.col("text")], [*values, changed])
            .select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
