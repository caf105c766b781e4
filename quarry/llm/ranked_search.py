"""Ranked lexical search: the best documents for each query by the weights of shared terms.

Documents are indexed in blocks: for each term, the documents of the block that have it and what it
adds to their scores at most.  Terms of a query are paired, and for each pair the block
stores the most that both together add to one document: less than the sum of their maxima, as
those are mostly reached in different documents.  A search sums the bounds of a query's frequent terms,
and while that stays below the tenth best score so far, it need not look for documents that have only
those (MaxScore); many blocks are skipped as a whole.  Results are those of a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import pieces, stored, word_hashes
from quarry.llm.decontamination import WORDS
from quarry.operators.ranking import top_n_per_group
from quarry.session import read_table

#: Terms are in ascending order; those of term i are in places and times from starts[i] to starts[i + 1].
POSTINGS = "docs array<long>, lengths array<int>, terms array<int>, starts array<int>, places array<int>, times array<int>"
#: What each posting adds, the most that each term adds, and the most that each pair adds together.
BOUNDS = ("docs array<long>, terms array<int>, starts array<int>, places array<int>, impacts array<long>, tops array<long>, "
          "pairs array<int>, joint array<long>")
LISTS = {"int": pa.list_(pa.int32()), "long": pa.list_(pa.int64())}


def row(values: dict, schema: str) -> pa.RecordBatch:
    """One row of arrays, in the columns of ``schema``."""
    columns = [part.split() for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([values[name]], LISTS[kind[6:-1]]) for name, kind in columns], [name for name, _ in columns])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each row as arrays by column name."""
    for batch in batches:
        for i in range(len(batch)):
            yield {name: column[i].values.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns)}


def post_terms(docs: DataFrame, terms: np.ndarray, key: str, text: str) -> DataFrame:
    """An index of ``docs`` for ``terms`` (ascending hashes), with a row for each block of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, lengths = word_hashes([text or b"" for text in piece.column("text").cast(pa.binary()).to_pylist()], WORDS)
                slots = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[slots] == hashes
                holders = np.repeat(np.arange(len(lengths)), lengths)
                found, times = np.unique(slots[known] * len(lengths) + holders[known], return_counts=True)
                listed, starts = np.unique(found // len(lengths), return_index=True)
                yield row({"docs": piece.column("doc_id"), "lengths": lengths, "terms": listed, "starts": np.append(starts, len(found)),
                           "places": found % len(lengths), "times": times}, POSTINGS)

    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(post, POSTINGS)


def paired(queries: list[np.ndarray], weights: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Terms of each query from the lightest on, the numbers of its pairs of neighbours, and all pairs."""
    ordered = [terms[np.lexsort((terms, weights[terms]))] for terms in queries]
    couples = [np.stack([terms[0:len(terms) // 2 * 2:2], terms[1::2]], axis=1) for terms in ordered]
    pairs, numbers = np.unique(np.concatenate([*couples, np.zeros((0, 2), np.int64)]), axis=0, return_inverse=True)
    return ordered, np.split(numbers.ravel(), np.cumsum([len(couple) for couple in couples])[:-1]), pairs


def add_bounds(index: DataFrame, weights: np.ndarray, pairs: np.ndarray, filled: int, words: int) -> DataFrame:
    """``index`` with what each posting adds to a score, and the bounds for terms and for ``pairs``."""
    shared = index.sparkSession.sparkContext.broadcast((weights, pairs))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, pairs = shared.value
        for block in rows_of(batches):
            terms, starts, places, times = (block[name].astype(np.int64) for name in ("terms", "starts", "places", "times"))
            norms = 10 + 90 * block["lengths"].astype(np.int64) * filled // max(words, 1)
            impacts = np.repeat(weights[terms], np.diff(starts)) * (1_000_000_000 * times // (1000 * times + 8 * norms[places]))
            where = np.full(len(weights), -1)
            where[terms] = np.arange(len(terms))
            both = np.flatnonzero((where[pairs] >= 0).all(axis=1))
            joint, sums = np.zeros(len(both), np.int64), np.zeros(len(norms), np.int64)
            for i, (one, two) in enumerate(where[pairs[both]]):
                first, second = slice(starts[one], starts[one + 1]), slice(starts[two], starts[two + 1])
                sums[places[first]] = impacts[first]
                joint[i] = max(impacts[first].max(), (sums[places[second]] + impacts[second]).max())
                sums[places[first]] = 0
            yield row(block | {"impacts": impacts, "tops": np.maximum.reduceat(impacts, starts[:-1]) if len(terms) else impacts,
                               "pairs": both, "joint": joint}, BOUNDS)

    return index.mapInArrow(bound, BOUNDS)


class Best:
    """The highest scores of one query so far; of equal scores, those of smaller ids."""

    def __init__(self, count: int):
        self.count, self.scores, self.docs = count, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.count else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        order = np.lexsort((docs, -scores))[:self.count]
        self.scores, self.docs = scores[order], docs[order]


def search_block(block: dict, slots: np.ndarray, numbers: np.ndarray, joint: np.ndarray, best: Best) -> None:
    """Add the documents of ``block`` that belong to the best of a query.

    ``slots`` are the places of the query's terms in the block, from the lightest on, or -1; ``numbers``
    are its pairs, and ``joint`` has the bound of each pair, or -1 where the block lacks one of its terms.
    """
    tops = np.where(slots >= 0, block["tops"][slots], 0) if len(block["tops"]) else np.zeros(len(slots), np.int64)
    # The most that the first k terms add together: whole pairs by their joint bound.
    ahead = np.concatenate([[0], np.cumsum(tops)])
    even = tops[:len(numbers) * 2].reshape(-1, 2).sum(axis=1)
    whole = np.concatenate([[0], np.cumsum(np.where(joint[numbers] >= 0, joint[numbers], even))])
    ahead[::2] = whole[:len(ahead[::2])]
    ahead[1::2] = whole[:len(ahead[1::2])] + tops[::2]
    if ahead[-1] < best.least:
        return
    light = int(np.searchsorted(ahead, best.least)) - 1  # so many terms alone cannot reach the best
    scores = np.zeros(len(block["docs"]), np.int64)
    for slot in slots[light:]:
        if slot >= 0:
            part = slice(block["starts"][slot], block["starts"][slot + 1])
            scores[block["places"][part]] += block["impacts"][part]
    found = np.flatnonzero(scores)
    for left in range(light, -1, -1):
        found = found[scores[found] + ahead[left] >= best.least]
        if not left or not len(found):
            break
        if (slot := slots[left - 1]) >= 0:
            places = block["places"][block["starts"][slot]:block["starts"][slot + 1]]
            at = np.minimum(np.searchsorted(places, found), len(places) - 1)
            scores[found] += np.where(places[at] == found, block["impacts"][block["starts"][slot] + at], 0)
    best.add(scores[found], block["docs"][found])


def best_documents(docs: DataFrame, queries: DataFrame, count: int = 10, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """query_key, rank (from 1), doc_id and score of the ``count`` best rows of ``docs`` for each query.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower case.  A term
    weighs more the fewer documents have it; repeats in a document add less and less, and count less in
    long documents.  Only scores above 0 count, and equal scores are ranked by doc_id.  Queries without terms, and
    documents without text, have no rows.  A repeated query is answered once, a repeated document
    counts each time.  Terms are told apart by 64-bit hashes.

    The queries are a stated set that fits into a task's memory; all documents are searched for all of them in
    one pass over the index, which covers the queries' terms.
    """
    spark = docs.sparkSession
    asked = sorted(queries.select(query_key, query_text).distinct().collect(), key=lambda query: (query[0] is None, query[0], query[1] or ""))
    hashed = [np.unique(word_hashes([(query[1] or "").encode()], WORDS)[0]) for query in asked]
    asked, hashed = ([x for x, terms in zip(part, hashed) if len(terms)] for part in (asked, hashed))
    schema = "query int, doc_id long, score long"
    keys = spark.createDataFrame([(i, query[0]) for i, query in enumerate(asked)], f"query int, {query_key} {dict(queries.dtypes)[query_key]}")
    terms = np.unique(np.concatenate([*hashed, np.zeros(1, np.uint64)]))
    index = stored(post_terms(docs, terms, key, text))
    filled, words = index.agg(F.sum(F.size(F.filter("lengths", lambda n: n > 0))),
                              F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n))).first()
    holders = np.zeros(len(terms), np.int64)
    sizes = F.transform("terms", lambda term, i: F.struct(term.alias("term"), (F.get("starts", i + 1) - F.get("starts", i)).alias("n")))
    for term, number in index.select(F.explode(sizes).alias("x")).groupBy("x.term").agg(F.sum("x.n")).collect():
        holders[term] = number
    filled, words = filled or 0, words or 0
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holders.tolist()])
    ordered, numbers, pairs = paired([np.searchsorted(terms, query) for query in hashed], weights)
    bounded = stored(add_bounds(index, weights, pairs, filled, words))
    shared = spark.sparkContext.broadcast((ordered, numbers, len(terms), len(pairs)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered, numbers, terms, pairs = shared.value
        best = [Best(count) for _ in ordered]
        for block in rows_of(batches):
            where, joint = np.full(terms, -1), np.full(pairs, -1)
            where[block["terms"]], joint[block["pairs"]] = np.arange(len(block["terms"])), block["joint"]
            for query, couples, found in zip(ordered, numbers, best):
                search_block(block, where[query], couples, joint, found)
        for query, found in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.docs), query), pa.int32()), pa.array(found.docs, pa.int64()),
                                              pa.array(found.scores, pa.int64())], ["query", "doc_id", "score"])

    ranked = top_n_per_group(bounded.mapInArrow(search, schema), ["query"], [F.desc("score"), "doc_id"], count)
    return ranked.join(F.broadcast(keys), "query").select(query_key, F.col("rank").cast("int").alias("rank"), F.col("doc_id").alias(key), "score")


def best_documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
