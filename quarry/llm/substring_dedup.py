"""Removing passages that an earlier document, or an earlier part of the same one, already has.

A window is a run of words.  Counting every window of a corpus exactly would move more data
than the corpus has, so a count-min sketch goes first.  It counts anchors: of the shorter runs
inside a window, the one with the least hash.  Equal windows have equal anchors, and neighbours
mostly share one, so a sketch of fixed size holds far more text, and its counts are never below
those of the windows.  Only windows whose anchor may repeat are then grouped exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import block_row, map_texts, merge_blocks, mixed, pieces, rolling, word_hashes
from quarry.session import read_table

WINDOW = 20
ANCHOR = 12
#: The sketch has two rows of this many cells, each with a bit for "once" and one for "again".
CELL_BITS = 27
BLOCKS = 64
OTHER_BASE = 0xC2B2AE3D27D4EB4F


def window_anchors(words: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows within one text start, where the anchor of each lies, and all run hashes."""
    width = min(ANCHOR, window)
    runs = rolling(words, width)
    values, places = runs, np.arange(len(runs))
    span, most = 1, window - width + 1
    while span < most:  # the leftmost least value of twice the span, until all runs are covered
        step = min(span, most - span)
        right = values[step:] < values[:-step]
        values, places = np.where(right, values[step:], values[:-step]), np.where(right, places[step:], places[:-step])
        span += step
    ends = np.repeat(np.cumsum(counts), counts)
    starts = np.flatnonzero(np.arange(len(words)) + window <= ends)
    return starts, places[starts], runs


def cells(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each anchor in both rows of the sketch."""
    shift = np.uint64(64 - CELL_BITS)
    return (anchors >> shift).astype(np.int64), (mixed(anchors) >> shift).astype(np.int64) + (1 << CELL_BITS)


def combine_sketches(one: bytes, two: bytes) -> bytes:
    """Sum of two parts of a sketch: first the bits for "once", then those for "again"."""
    a, b = (np.frombuffer(part, np.uint8).reshape(2, -1) for part in (one, two))
    return np.stack([a[0] | b[0], a[1] | b[1] | a[0] & b[0]]).tobytes()


def repeated_cells(docs: DataFrame, window: int) -> np.ndarray:
    """Bits of the cells that count two or more anchors, over all of ``docs`` (32 MB)."""
    def sketch(batches):
        once, again = np.zeros((2, 2 << CELL_BITS >> 3), np.uint8)
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = [text or b"" for text in piece.column("text").cast(pa.binary()).to_pylist()]
                words, counts = word_hashes(texts)
                _, places, runs = window_anchors(words, counts, window)
                for cell in cells(runs[np.unique(places)]):
                    cell, times = np.unique(cell, return_counts=True)
                    byte, bit = cell >> 3, (1 << (cell & 7)).astype(np.uint8)
                    more = (times > 1) | (once[byte] & bit > 0)
                    np.bitwise_or.at(again, byte[more], bit[more])
                    np.bitwise_or.at(once, byte, bit)
        for number, part in enumerate(zip(np.split(once, BLOCKS), np.split(again, BLOCKS))):
            if part[0].any():
                yield block_row(number, np.stack(part).tobytes())

    bits = np.zeros((BLOCKS, (2 << CELL_BITS >> 3) // BLOCKS), np.uint8)
    merged = merge_blocks(docs.select("text").mapInArrow(sketch, "block int, data binary"), combine_sketches)
    for number, data in merged.toLocalIterator():
        bits[number] = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(2, -1)[1]
    return bits.ravel()


def candidate_windows(docs: DataFrame, repeated: np.ndarray, window: int) -> DataFrame:
    """Windows that may repeat: hashes a and b, doc_id and start; or starts already settled.

    Each batch of rows settles its own repeats and sends on the first of every window, so a
    passage found everywhere costs a row per batch.  Rows with ``settled`` (packed 32-bit
    numbers) have their doc_id as ``a``, which spreads them over all tasks, and no ``b``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def find(batches):
        bits = shared.value
        for batch in batches:
            found = []
            for piece in pieces(batch.select(["doc_id", "text"]), "text"):
                texts = [text or b"" for text in piece.column("text").cast(pa.binary()).to_pylist()]
                words, counts = word_hashes(texts)
                starts, places, runs = window_anchors(words, counts, window)
                one, two = cells(runs[places])
                starts = starts[(bits[one >> 3] >> (one & 7) & bits[two >> 3] >> (two & 7) & 1) == 1]
                owner = np.searchsorted(np.cumsum(counts), starts, "right")
                ids = piece.column("doc_id").fill_null(0).to_numpy()
                found.append((rolling(words, window)[starts], rolling(words, window, OTHER_BASE)[starts],
                              ids[owner], starts - (np.cumsum(counts) - counts)[owner]))
            a, b, doc, start = (np.concatenate(part) for part in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
            order = np.lexsort((start, doc, b, a))
            a, b, doc, start = a[order], b[order], doc[order], start[order]
            same = np.zeros(len(a), bool)
            same[1:] = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
            head = np.maximum.accumulate(np.where(same, 0, np.arange(len(a))))
            first = (doc == doc[head]) & (start == start[head])
            yield window_rows(a[~same], b[~same], doc[~same], start[~same].astype("<i4"))
            late = np.lexsort((start[~first], doc[~first]))
            doc, start = doc[~first][late], start[~first][late].astype("<i4")
            edges = np.flatnonzero(np.diff(doc, prepend=doc[:1] - 1))
            packed = [part.tobytes() for part in np.split(start, edges[1:])] if len(doc) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[edges]), pa.nulls(len(edges), pa.int64()), pa.array(doc[edges]),
                 pa.nulls(len(edges), pa.int32()), pa.array(packed, pa.binary())], names=names)

    def window_rows(a, b, doc, start):
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(doc),
                                           pa.array(start), pa.nulls(len(a), pa.binary())], names=names)

    names = ["a", "b", "doc_id", "start", "settled"]
    return docs.select("doc_id", "text").mapInArrow(find, "a long, b long, doc_id long, start int, settled binary")


def later_windows(docs: DataFrame, repeated: np.ndarray, window: int) -> DataFrame:
    """doc_id, starts and settled (packed 32-bit numbers): windows that also start earlier."""
    rows = candidate_windows(docs, repeated, window)
    place = F.rank().over(Window.partitionBy("a", "b").orderBy("doc_id", "start"))
    return (rows.withColumn("place", place).where("settled IS NOT NULL OR place > 1")
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("settled").alias("settled")))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words that stay, joined by a space).

    A word goes if it lies in a window of ``window`` words that also starts earlier: in a
    smaller doc_id, or before in the same text.  Null and short texts lose nothing.  Rows that
    repeat a doc_id count as the same document.
    """
    docs = docs.select("doc_id", "text")
    late = later_windows(docs, repeated_cells(docs, window), window)

    def cut(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        totals, removed, kept = [], [], []
        for text, starts, settled in zip(texts, rows.column("starts").to_pylist(), rows.column("settled").to_pylist()):
            words = text.split()
            totals.append(len(words))
            if starts or settled:
                places = np.concatenate([np.array(starts or [], np.int64), *(np.frombuffer(x, "<i4") for x in settled or [])])
                places = places[places + window <= len(words)].astype(np.int64)
                edge = np.bincount(places, minlength=len(words) + 1) - np.bincount(places + window, minlength=len(words) + 1)
                stays = np.cumsum(edge)[:-1] == 0
                words = [word for word, stay in zip(words, stays.tolist()) if stay]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return {"doc_id": rows.column("doc_id"), "n_words": totals, "n_removed": removed, "kept": kept}

    return map_texts(docs.join(late, "doc_id", "left"), "doc_id long, n_words long, n_removed long, kept string", cut)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
