"""Keeping one row per key: the first by a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  values: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row that is smallest by ``order``.

    Implemented as ``min(struct(order..., values...))`` per key, which Spark aggregates
    partially before the shuffle.  ``order`` entries compare ascending with NULLs first;
    wrap a column as ``col.isNull()`` before it to put NULLs last.  ``count_as`` adds the
    number of input rows per key.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order_cols)]
    fields += [F.col(v).alias(v) for v in values]
    aggs = [F.min(F.struct(*fields)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{v}").alias(v) for v in values]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
