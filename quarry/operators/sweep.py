"""Sweeping over numbered positions: running totals and the next position, without one long sort.

Positions are dealt into blocks.  A window sorts the positions of one block only, and what lies
before or after it comes from one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16


def running_totals(steps: DataFrame, at: str, values: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """``steps`` with ``<value>_total`` for each of ``values``: its sum up to and including ``at``.

    ``steps`` has one row per position (and group, if ``within`` names columns).
    """
    group = [*within, "_block"]
    steps = steps.withColumn("_block", F.shiftright(at, BLOCK_BITS))
    before = Window.partitionBy(*within).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (steps.groupBy(*group).agg(*[F.sum(value).alias(f"_{value}") for value in values])
              .select(*group, *[F.coalesce(F.sum(f"_{value}").over(before), F.lit(0)).alias(f"_{value}") for value in values]))
    upto = Window.partitionBy(*group).orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {f"{value}_total": F.sum(value).over(upto) for value in values}
    return (steps.withColumns(totals).join(starts, group)
            .select(*[c for c in steps.columns if c != "_block"],
                    *[(F.col(f"{value}_total") + F.col(f"_{value}")).alias(f"{value}_total") for value in values]))


def with_next(rows: DataFrame, at: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the next larger ``at``, or null in the last row.  Positions are unique."""
    rows = rows.withColumn("_block", F.shiftright(at, BLOCK_BITS))
    firsts = rows.groupBy("_block").agg(F.min(at).alias("_first"))
    following = firsts.select("_block", F.lead("_first").over(Window.orderBy("_block")).alias("_following"))
    inside = F.lead(at).over(Window.partitionBy("_block").orderBy(at))
    return (rows.withColumn("_inside", inside).join(following, "_block")
            .withColumn(name, F.coalesce("_inside", "_following")).drop("_block", "_inside", "_following"))
