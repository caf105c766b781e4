"""A sharded key -> count store written with one connection per partition.

Each shard is an SQLite file in a folder on shared storage.  Rows are hash-partitioned on
the key into ``shards`` partitions, and partition k writes shard k through one
connection, in batches, with upserts -- so a retried task or a rerun replaces values
instead of adding to them, and no two tasks ever write the same file.  Reading back is
parallel too: one task per shard.

``replace_counts`` exchanges the whole content: it fills the copy of the store that is not in use, and a pointer
is switched when all shards are complete.  Readers find the old content until then and the new one
afterwards, and a run that fails changes nothing.
"""

from __future__ import annotations

import json
import os
import sqlite3
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sinks.partitions import write_each_partition

UPSERT = ("INSERT INTO kv(k, v) VALUES (?, ?) "
          "ON CONFLICT(k) DO UPDATE SET v = excluded.v")


def _local_folder(folder: str) -> str:
    """``folder`` as a path that SQLite can open: a mounted one that all executors share."""
    if "://" in folder and not folder.startswith("file://"):
        raise ValueError(f"the store needs a mounted folder shared by all executors, not {folder}")
    return folder.removeprefix("file:")


def _shard_path(folder: str, shard: int) -> str:
    return os.path.join(folder, f"shard-{shard:05d}.sqlite")


def _open(folder: str, shard: int) -> sqlite3.Connection:
    os.makedirs(folder, exist_ok=True)
    conn = sqlite3.connect(_shard_path(folder, shard), timeout=60)
    conn.execute("CREATE TABLE IF NOT EXISTS kv (k TEXT PRIMARY KEY, v INTEGER NOT NULL)")
    return conn


def upsert_counts(df: DataFrame, key: str, value: str, folder: str, shards: int,
                  batch_size: int = 5000) -> None:
    """Upsert (key, value) rows of ``df`` into the store at ``folder``."""
    local_folder = _local_folder(folder)
    routed = df.select(F.col(key), F.col(value)).repartition(shards, F.col(key))

    def open_writer(partition_id: int) -> sqlite3.Connection:
        return _open(local_folder, partition_id)

    def write_batch(conn: sqlite3.Connection, rows: list[tuple]) -> None:
        conn.executemany(UPSERT, rows)
        conn.commit()

    def close_writer(conn: sqlite3.Connection) -> None:
        conn.close()

    write_each_partition(routed, open_writer, write_batch, close_writer, batch_size)


def read_counts(spark: SparkSession, folder: str, shards: int, key: str = "key",
                value: str = "value") -> DataFrame:
    """All entries of the store, read by one task per shard; a missing shard is an error."""
    local_folder = _local_folder(folder)
    schema = f"{key} STRING, {value} BIGINT"

    def read(batches):
        for batch in batches:
            for shard in batch["id"]:
                path = _shard_path(local_folder, int(shard))
                if not os.path.exists(path):
                    raise FileNotFoundError(f"shard {path} of the store is missing")
                conn = sqlite3.connect(path)
                try:
                    cur = conn.execute("SELECT k, v FROM kv")
                    while True:
                        rows = cur.fetchmany(10000)
                        if not rows:
                            break
                        yield pd.DataFrame(rows, columns=[key, value])
                finally:
                    conn.close()

    return spark.range(0, shards, 1, shards).mapInPandas(read, schema)


POINTER = "current.json"


def _current(local_folder: str) -> dict:
    try:
        with open(os.path.join(local_folder, POINTER), encoding="utf-8") as pointer:
            return json.load(pointer)
    except FileNotFoundError:
        return {}


def replace_counts(df: DataFrame, key: str, value: str, folder: str, shards: int, batch_size: int = 5000) -> None:
    """Make the (key, value) rows of ``df`` the whole content of the store at ``folder``.

    One run at a time may replace a store.  Two copies take turns, so old content does not pile up.
    """
    local_folder = _local_folder(folder)
    copy = "b" if _current(local_folder).get("copy") == "a" else "a"
    target = os.path.join(local_folder, copy)

    def open_writer(partition_id: int) -> sqlite3.Connection:
        conn = _open(target, partition_id)
        conn.isolation_level = None
        # The shard is exchanged in one transaction: a second attempt at it waits, then does it all again.
        conn.execute("BEGIN IMMEDIATE")
        conn.execute("DELETE FROM kv")
        return conn

    write_each_partition(df.select(F.col(key), F.col(value)).repartition(shards, F.col(key)), open_writer,
                         lambda conn, rows: conn.executemany(UPSERT, rows), lambda conn: conn.close(), batch_size,
                         finish_writer=lambda conn: conn.execute("COMMIT"))
    os.makedirs(local_folder, exist_ok=True)
    draft = os.path.join(local_folder, f"{POINTER}-{uuid.uuid4().hex}")
    with open(draft, "w", encoding="utf-8") as pointer:
        json.dump({"copy": copy, "shards": shards}, pointer)
    os.replace(draft, os.path.join(local_folder, POINTER))


def current_counts(spark: SparkSession, folder: str, key: str = "key", value: str = "value") -> DataFrame:
    """The content that the last complete ``replace_counts`` gave the store."""
    local_folder = _local_folder(folder)
    current = _current(local_folder)
    if not current:
        raise FileNotFoundError(f"no complete store at {folder}")
    return read_counts(spark, os.path.join(local_folder, current["copy"]), current["shards"], key, value)
