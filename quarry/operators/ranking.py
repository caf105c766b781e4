"""Ranking: top N per group, global top k, and per-group ordered lists.

Ties are always broken by the listed columns, so results are deterministic.  Per-group
limits are written as ``row_number() <= n`` which Spark turns into a partial per-group
limit before the shuffle (``WindowGroupLimit``), so a hot group never ships all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def _orders(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (no gaps, no shared ranks)."""
    w = Window.partitionBy(*group).orderBy(*_orders(order))
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int,
          pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k.

    ``orderBy().limit()`` plans as a take-ordered: every task keeps its own best k and
    only those meet in one place, so the full data is never sorted or gathered.
    """
    ordered = _orders(order)
    best = df.orderBy(*ordered).limit(k)
    # Number the <= k rows; a single-partition window over k rows is trivially small.
    return best.withColumn(pos_col, F.row_number().over(Window.orderBy(*ordered)))


def ordered_members(df: DataFrame, group: Sequence[str], fields: Sequence[str],
                    sort_key: Column, alias: str) -> DataFrame:
    """Gather ``fields`` of each group into one list ordered by ``sort_key`` ascending.

    ``sort_key`` is a struct whose field order gives the list order; it is dropped from the
    listed elements.
    """
    item = F.struct(sort_key.alias("k"), F.struct(*[F.col(f) for f in fields]).alias("v"))
    return (df.groupBy(*group)
              .agg(F.sort_array(F.collect_list(item)).alias("_items"))
              .withColumn(alias, F.transform("_items", lambda e: e["v"]))
              .drop("_items"))


def global_row_number(df: DataFrame, order: Sequence[Column | str], out_col: str = "pos",
                      partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` without funnelling them through one task.

    Rows are range-partitioned on the order, numbered inside each range partition, and
    shifted by the row counts of the preceding partitions (one small row per partition).
    ``order`` must be a total order for the numbering to be deterministic.  The partitioned rows are
    checkpointed, as all steps must see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    ordered = _orders(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *ordered)
                .withColumn("_pid", F.spark_partition_id())
                .checkpoint())
    local = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*ordered)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
                 .withColumn(out_col, (F.col("_off") + F.col("_rn")).cast("long"))
                 .drop("_pid", "_rn", "_off"))
