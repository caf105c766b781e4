"""Writing each partition through its own connection to an external store."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame

from quarry.session import ship_library_code

ship_library_code()


def write_each_partition(df: DataFrame, open_writer: Callable[[int], Any],
                         write_batch: Callable[[Any, list[tuple]], None],
                         close_writer: Callable[[Any], None], batch_size: int = 1000,
                         finish_writer: Callable[[Any], None] | None = None) -> None:
    """Send all rows of ``df`` to an external store, one connection per partition.

    ``open_writer(partition_id)`` is called once per partition, ``write_batch`` with up to
    ``batch_size`` rows at a time, ``finish_writer`` after the last row, and ``close_writer`` once
    at the end (also on failure).
    Writers must be idempotent (upserts): a retried task sends its rows again.
    """
    def run(rows: Iterable) -> None:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        writer = open_writer(ctx.partitionId() if ctx else 0)
        try:
            batch: list[tuple] = []
            for row in rows:
                batch.append(tuple(row))
                if len(batch) >= batch_size:
                    write_batch(writer, batch)
                    batch = []
            if batch:
                write_batch(writer, batch)
            if finish_writer:
                finish_writer(writer)
        finally:
            close_writer(writer)

    df.foreachPartition(run)
