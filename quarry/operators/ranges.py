"""Range (interval) joins on 64-bit integer keys.

Spark has no native interval join: a condition like ``p BETWEEN lo AND hi`` alone plans as a
nested loop.  We add an equi-key.  Each range is cut into aligned blocks whose sizes are powers of two,
as few and as large as fit: a range over all IPv4 addresses is one row, and only the ends of a
range are cut into the smallest blocks.  A point lies in one block of each size, so it is looked up by size and
block number, and ``BETWEEN`` settles the ends.  That is a hash join -- broadcast when the blocks are
proven few, otherwise shuffled with adaptive skew splitting.  Most tables need one or two sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Block sizes, as powers of two.  Keys are below 2**56.
SIZES = (16, 24, 32, 40, 48)
STEP = 8
# Rows of blocks we accept to broadcast (a few tens of bytes each).
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def _numbers(first: Column, last: Column) -> Column:
    """The numbers from ``first`` to ``last``; none if ``last`` is smaller."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def aligned_blocks(ranges: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """``ranges`` with ``_bits`` and ``_block``, one row for each block of a range (0 <= lo <= hi)."""
    low, high = F.col(lo).cast("long"), F.col(hi).cast("long")

    def whole(bits: int) -> tuple[Column, Column]:
        """First and last block of this size that lies in the range as a whole."""
        return F.shiftright(low + ((1 << bits) - 1), bits), F.shiftright(high + 1, bits) - 1

    found = []
    for bits in SIZES:
        first, last = whole(bits) if bits > SIZES[0] else (F.shiftright(low, bits), F.shiftright(high, bits))
        if bits < SIZES[-1]:
            outer, end = whole(bits + STEP)  # what these cover is left to them
            around = F.concat(_numbers(first, F.shiftleft(outer, STEP) - 1), _numbers(F.shiftleft(end + 1, STEP), last))
            blocks = F.when(outer <= end, around).otherwise(_numbers(first, last))
        else:
            blocks = _numbers(first, last)
        found.append(F.struct(F.lit(bits).alias("_bits"), blocks.alias("_blocks")))
    return (ranges.select("*", F.inline(F.array(*found)))
            .select(*ranges.columns, "_bits", F.explode("_blocks").alias("_block")))


def _measured(ranges: DataFrame, lo: str, hi: str, max_broadcast_rows: int | None) -> tuple[DataFrame, list[int]]:
    """Blocks of ``ranges`` and their sizes; with a broadcast hint if they are counted to be few."""
    blocks = aligned_blocks(ranges, lo, hi)
    counts = dict(blocks.groupBy("_bits").count().collect())
    if max_broadcast_rows is not None and sum(counts.values()) <= max_broadcast_rows:
        blocks = F.broadcast(blocks)
    return blocks, sorted(counts) or [SIZES[0]]


def range_join(points: DataFrame, point: Column | str, ranges: DataFrame,
               lo: str = "lo", hi: str = "hi", how: str = "inner",
               max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join each point row with every range row whose [lo, hi] contains it (inclusive).

    ``how`` is ``inner`` (misses dropped) or ``left`` (misses kept with NULL range columns; this
    reads ``points`` twice, which ``range_lookup`` does not).  Column names of ``points`` and
    ``ranges`` must not clash.  With ``max_broadcast_rows=None`` Spark chooses by its own estimates.
    """
    value = F.col(point) if isinstance(point, str) else point
    blocks, sizes = _measured(ranges, lo, hi, max_broadcast_rows)
    bits = F.lit(sizes[0]) if len(sizes) == 1 else F.explode(F.array(*map(F.lit, sizes)))
    placed = points.withColumn("_pbits", bits).withColumn("_pblock", _block_of(value, sizes))
    inside = (placed["_pbits"] == blocks["_bits"]) & (placed["_pblock"] == blocks["_block"]) & value.between(blocks[lo], blocks[hi])
    found = placed.join(blocks, inside).drop("_pbits", "_pblock", "_bits", "_block")
    if how == "inner":
        return found
    missed = points
    for size in sizes:
        part = blocks.where(F.col("_bits") == size)
        missed = missed.join(part, (F.shiftright(value, size) == part["_block"]) & value.between(part[lo], part[hi]), "left_anti")
    return found.unionByName(missed, allowMissingColumns=True)


def _block_of(value: Column, sizes: list[int]) -> Column:
    """The block that holds ``value``, of the size in ``_pbits``."""
    found = F.shiftright(value, sizes[0])
    for size in sizes[1:]:
        found = F.when(F.col("_pbits") == size, F.shiftright(value, size)).otherwise(found)
    return found


def range_lookup(points: DataFrame, point: str, intervals: DataFrame, lo: str = "lo", hi: str = "hi",
                 max_broadcast_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``points`` with the columns of the interval that holds each point, or nulls.

    Intervals must never overlap, so every point keeps exactly one row: it is looked up once for
    each block size that occurs.
    """
    names = [name for name in intervals.columns if name not in (lo, hi)]
    blocks, sizes = _measured(intervals, lo, hi, max_broadcast_rows)
    found = points
    for size in sizes:
        part = blocks.where(F.col("_bits") == size).select(
            F.col("_block").alias(f"_block{size}"), F.col(lo).alias("_lo"), F.col(hi).alias("_hi"),
            F.struct(*names).alias(f"_found{size}"))
        found = (found.join(part, (F.shiftright(F.col(point), size) == part[f"_block{size}"])
                            & F.col(point).between(part["_lo"], part["_hi"]), "left")
                 .drop(f"_block{size}", "_lo", "_hi"))
    held = F.coalesce(*[F.col(f"_found{size}") for size in sizes])
    return found.select(*points.columns, *[held[name].alias(name) for name in names])
