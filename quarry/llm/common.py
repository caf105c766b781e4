"""Helpers shared by the training-data operators."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

#: Whitespace that separates words; every other character belongs to a word.
SPACE = r"\x20\x09-\x0D"
#: Bytes of text that a Python task looks at together.
PIECE_BYTES = 4 << 20
#: Bytes of text whose words are hashed together: few enough to stay in the processor's cache.
RUN_BYTES = 1 << 17
#: Most groups that are broadcast for being large.
LARGE_GROUPS = 10_000
#: Rows of a matrix that tasks add up in one piece.
BLOCK = 1 << 10
#: Words are byte runs between these bytes.
SPACES = bytes([32, 9, 10, 11, 12, 13])
#: For each byte, itself in lower case if it can be in a word of letters, else a space.
LETTERS = bytes(c + 32 if 65 <= c < 91 else c if 97 <= c < 123 or c > 127 else 32 for c in range(256))
#: A random odd number, and a random number for each byte, for hashing.
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
               "boolean": pa.bool_(), "binary": pa.binary()}


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    This cuts the lineage: what follows restarts from files that outlive any executor.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``rows`` with ``groups``, which has one row per ``key`` and its number of rows, ``size``.

    A group that holds over 1/``LARGE_GROUPS`` of all rows is broadcast, which are at most
    ``LARGE_GROUPS`` groups, so its rows stay spread over all tasks.  So do rows without a key.
    ``rows`` is read three times: pass a stored table.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > total / LARGE_GROUPS
    hot = F.broadcast(groups.where(large))
    keyed = rows.where(F.col(key).isNotNull())
    rest = keyed.join(hot.select(key), key, "left_anti").join(groups.where(~large), key, "left")
    unkeyed = rows.where(F.col(key).isNull())
    for name, kind in groups.dtypes:
        if name != key:
            unkeyed = unkeyed.withColumn(name, F.lit(None).cast(kind))
    return rest.unionByName(keyed.join(hot, key)).unionByName(unkeyed)


def pieces(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``most`` bytes of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, once its session sends rows to Python in batches of a piece each, unless it has a limit of its own.

    Batches otherwise hold so many rows whatever their length, and long texts fill the memory of executors.
    """
    conf, limit = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(limit, None) is None:
        conf.set(limit, str(PIECE_BYTES * 15 // 16))  # the last row may exceed it
    return df


def map_texts(df: DataFrame, schema: str, work: Callable[[pa.RecordBatch, list[bytes]], dict],
              column: str = "text") -> DataFrame:
    """Apply ``work(rows, texts)`` to a few megabytes of rows at a time.

    ``texts`` holds the UTF-8 bytes of ``column``, empty for null.  ``work`` returns the
    columns of ``schema`` ("name type, ..."), with any number of rows.
    """
    fields = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in
                        (part.split() for part in schema.split(","))])

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, column):
                texts = piece.column(column).cast(pa.binary()).to_pylist()
                out = work(piece, [text or b"" for text in texts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], f.type) for f in fields], schema=fields)

    return small_batches(df).mapInArrow(run, schema)


def fraction(*columns: str) -> Column:
    """A value in [0, 1) that depends on ``columns`` alone: the same rows on every run."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(float(1 << 30))


def labelled_sample(docs: DataFrame, label: str, per_label: int, longest: int) -> list[tuple]:
    """(text, label) of about ``per_label`` rows of each label, to fit a classifier on the driver.

    The rows are chosen by a hash of ``doc_id``; rows without a label or with more than
    ``longest`` characters of text are left out, which bounds what is collected.
    """
    usable = docs.where(F.col(label).isNotNull() & (F.length("text") <= longest))
    counts = usable.groupBy(label).count().collect()
    if not counts:
        return []
    keep = F.lit(False)
    for value, count in counts:
        keep = keep | ((F.col(label) == F.lit(value)) & (fraction("doc_id") < per_label / count))
    rows = usable.where(keep).select("doc_id", "text", label).collect()
    return [(row[1], row[2]) for row in sorted(rows, key=lambda row: (row[0], row[1]))]


def mixed(numbers: np.ndarray) -> np.ndarray:
    """64-bit numbers with every bit depending on all bits."""
    numbers = (numbers ^ numbers >> np.uint64(32)) * np.uint64(BASE)
    return numbers ^ numbers >> np.uint64(29)


def word_hashes(texts: list[bytes], fold: bytes | None = None, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, texts one after another, and the number of words of each text.

    ``fold`` maps bytes before words are taken, such as ``LETTERS``.  With ``start``, only so
    many bytes at the start of each word count.  All words are hashed by
    a few array operations, in runs of bounded size however long a text is.
    """
    codes = BYTE_CODES.copy()
    codes[list(SPACES)] = 0
    if fold:
        codes = codes[np.frombuffer(fold, np.uint8)]
    found, counts = [], []
    for text in _runs(texts):
        data = np.frombuffer(b"\n".join(text) + b"\n", np.uint8)
        values = codes[data]
        inside = values != 0
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        ends = np.cumsum([len(t) + 1 for t in text])
        counts.append(np.diff(np.searchsorted(starts, ends), prepend=0))
        if len(starts):
            first, spans = starts[0], np.diff(np.append(starts, len(data)))
            offsets = np.arange(first, len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), spans)
            powers = np.cumprod(np.full(spans.max(), BASE, np.uint64))
            if start:
                powers[start:] = 0
            found.append(mixed(np.add.reduceat(values[first:] * powers[offsets], starts - first)))
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    return hashes, _joined(texts, np.concatenate(counts) if counts else np.zeros(0, np.int64))


def _runs(texts: list[bytes]) -> Iterator[list[bytes]]:
    """A few texts at a time, or, if there is more text than in a piece, each in parts that end at a space."""
    sizes = np.cumsum([len(text) for text in texts])
    if not len(sizes):
        return
    if sizes[-1] <= 2 * PIECE_BYTES:
        edges = [0, *(np.flatnonzero(np.diff(sizes // RUN_BYTES)) + 1), len(texts)]
        for start, end in zip(edges, edges[1:]):
            yield texts[start:end]
        return
    for text in texts:
        for start, end in _parts(text):
            yield [text[start:end]]


def _parts(text: bytes) -> Iterator[tuple[int, int]]:
    start = 0
    while len(text) - start > PIECE_BYTES:
        space = re.compile(b"[" + SPACES + b"]").search(text, start + PIECE_BYTES)
        if not space:
            break
        yield start, space.start()
        start = space.start()
    yield start, len(text)


def _joined(texts: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Word counts of whole texts from those of their parts."""
    if len(counts) == len(texts):
        return counts
    parts = np.cumsum([0, *(sum(1 for _ in _parts(text)) for text in texts)])
    return np.add.reduceat(counts, parts[:-1])


def rolling(words: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Hash of each run of ``width`` words."""
    total = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        total = total * np.uint64(base) + words[offset:offset + len(total)]
    return mixed(total)


def merge_blocks(parts: DataFrame, combine: Callable[[bytes, bytes], bytes], few: bool = False) -> DataFrame:
    """One row (block, data) per block, from any number of rows with compressed ``data``.

    Tasks receive the parts of a block one after another and hold one block at a time.
    With ``few``, there are no more tasks than cores, however many shuffle partitions there are.
    """
    def run(batches):
        block, data = None, b""
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if number == block:
                    data = combine(data, zstandard.decompress(packed))
                    continue
                if block is not None:
                    yield block_row(block, data)
                block, data = number, zstandard.decompress(packed)
        if block is not None:
            yield block_row(block, data)

    dealt = parts.repartition("block")
    return (few_tasks(dealt) if few else dealt).sortWithinPartitions("block").mapInArrow(run, "block int, data binary")


def block_row(block: int, data: bytes) -> pa.RecordBatch:
    """A row for ``merge_blocks``."""
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([zstandard.compress(data, 1)], pa.binary())],
                                      names=["block", "data"])


def matrix_blocks(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for ``gathered``: what one task adds to the matrix, without blocks of zeros."""
    for first in range(0, len(matrix), BLOCK):
        part = matrix[first:first + BLOCK]
        if part.any():
            yield block_row(first // BLOCK, np.concatenate([part, np.zeros((BLOCK - len(part), *part.shape[1:]), part.dtype)]).tobytes())


def gathered(parts: DataFrame, kind: type, rows: int, width: int) -> np.ndarray:
    """The sum of blocks of a ``rows`` x ``width`` matrix that tasks have each filled in part.

    Each partition of the sum is fetched by a job of its own, so there are few.
    """
    def add(one: bytes, two: bytes) -> bytes:
        return (np.frombuffer(one, kind) + np.frombuffer(two, kind)).tobytes()

    total = np.zeros((-(-rows // BLOCK), BLOCK * width), kind)
    for number, data in merge_blocks(parts, add, few=True).toLocalIterator():
        total[number] = np.frombuffer(zstandard.decompress(data), kind)
    return total.reshape(-1, width)[:rows]


def few_tasks(df: DataFrame, most: int | None = None) -> DataFrame:
    """``df`` in one partition per core at most, for tasks that each return a whole matrix.

    What they return then doesn't grow with the number of files or shuffle partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return small_batches(df).coalesce(max(min(cores, most or cores), 1))
