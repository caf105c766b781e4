"""Ranked search, Merkle manifest and vector duplicates against brute force on small odd rows.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest, ranked_search, vector_dedup

NAN = float("nan")


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def best_by_full_scan(docs: list[tuple], queries: set[tuple], count: int) -> list[tuple]:
    bags = [(doc, Counter(words(text))) for doc, text in docs]
    filled, total = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    holders = Counter(term for _, bag in bags for term in bag)
    found = []
    for key, text in queries:
        scores = []
        for doc, bag in bags:
            norm = 10 + 90 * bag.total() * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[term] + 1)))
                        * (10 ** 9 * bag[term] // (1000 * bag[term] + 8 * norm)) for term in set(words(text)))
            if score:
                scores.append((-score, doc))
        found += [(key, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:count])]
    return sorted(found)


def test_ranked_search_equals_a_full_scan(spark):
    rng = random.Random(1)
    vocabulary = ["The", "the", "of", "ÜBER", "über", "x1", "42", "naïve"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, [40, 40, 30, 3, 3, 2, 2, 2] + [1] * 60, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", " ?! ", texts[0], texts[0], "w1 " * 50_000]
    docs = list(enumerate(texts))
    queries = [(i, " ".join(rng.sample(vocabulary, rng.randint(1, 12)))) for i in range(30)] + [(30, None), (31, "?"), (32, "unknown"), (1, "w5")]
    queries.append(queries[0])
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, lengths int").repartition(7)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for count in (1, 4, 400):
        got = ranked_search.best_documents(table, asked, count)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == best_by_full_scan(docs, set(queries), count)
    assert ranked_search.best_documents(table.limit(0), asked).count() == 0
    assert ranked_search.best_documents(table, asked.limit(0)).count() == 0


def test_blocks_without_a_chance_are_skipped():
    """Two terms never meet in a document: their joint bound rules the block out, the sum of their maxima would not."""
    block = {"docs": np.array([1, 2]), "starts": np.array([0, 1, 2]), "places": np.array([0, 1]),
             "impacts": np.array([5, 6]), "tops": np.array([5, 6])}
    best = ranked_search.Best(1)
    best.add(np.array([8]), np.array([9]))
    ranked_search.search_block(block, np.array([0, 1]), np.array([0]), np.array([6]), best)
    assert best.docs.tolist() == [9]
    best = ranked_search.Best(1)
    ranked_search.search_block(block, np.array([0, 1]), np.array([0]), np.array([6]), best)
    assert (best.docs.tolist(), best.scores.tolist()) == ([2], [6])


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def beside(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    path = []
    for level in levels[:-1]:
        first = at // 8 * 8
        path.append(("".join(level[first:at]), "".join(level[at + 1:first + 8])))
        at //= 8
    return path


def test_manifest_equals_a_plain_tree(spark):
    """Trees of one row, of a full run and one more, and of more rows than a block holds."""
    sizes = {None: 9, "": 1, "a": 8, "é": 64, "Z": 65, "big": 1100}
    rows = [(None if i == 3 else i, name, f"Text {i} ü", 5) for name, size in sizes.items() for i in range(size)]
    rows += [(2, "a", "Text 2 ü", 5), (2, "a", None, 5)]  # a repeated row, and another with its key
    table = spark.createDataFrame(rows, "key long, group string, text string, size int").repartition(5)
    seen = F.when(F.col("key") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    got = manifest.manifest(table, "key", "group", [F.col("key"), F.col("text")], [F.col("key"), seen]).collect()

    def leaf(key, text):
        return digest(["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (key, text)])

    order = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: [] for name in order}
    for key, name, text, _ in rows:
        trees[name].append((key is not None, key or 0, leaf(key, text), leaf(key, text.upper() if text and key is not None and key % 2 == 0 else text)))
    levels = {name: tree([row[2] for row in sorted(members)]) for name, members in trees.items()}
    top = tree([levels[name][-1][0] for name in order])
    want = []
    for place, name in enumerate(order):
        for at, (_, _, own, later) in enumerate(sorted(trees[name])):
            path = beside(levels[name], at) + beside(top, place)
            for before, after in path:
                later = digest([before, later, after])
            want.append((own, levels[name][-1][0], top[-1][0], path, later))
    assert sorted((r.leaf, r.subroot, r.root, [tuple(run) for run in r.path], r.folded_root) for r in got) == sorted(want)
    assert manifest.manifest(table.limit(0), "key", "group", [F.col("key")], [F.col("key")]).count() == 0
    alone = manifest.manifest(table.limit(1), "key", "group", [F.col("key")], [F.col("key")]).first()
    assert alone.leaf == alone.subroot == alone.root == alone.folded_root and alone.path == []


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vector_links_equal_all_pairs(spark, kind):
    """Copies, a dense group that has a pivot, looser groups, chains, and vectors that cannot be compared."""
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(30, 12))
    vectors = [middles[0] + 0.1 * rng.normal(size=12) for _ in range(150)]
    vectors += [middles[i % 30] + 0.25 * rng.normal(size=12) for i in range(450)]
    vectors += [vectors[0]] * 20 + [vectors[0] * 3, -vectors[0], np.eye(12)[0], np.eye(12)[0] + 0.3 * np.eye(12)[1],
                                    np.eye(12)[0] + 0.7 * np.eye(12)[1], vectors[0][:5], vectors[0][:5]]
    labels = [int(i) for i in rng.integers(0, 2, len(vectors))]
    rows = [(i, [float(x) for x in vector], label) for i, (vector, label) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 12, [NAN] * 12, [1.0, None] * 6, [float("inf")] * 12]
    rows += [(len(rows) + i, vector, 0) for i, vector in enumerate(odd * 2)]
    rows += [(len(rows) + i, rows[0][1], None) for i in range(3)] + [rows[1]]  # no label, and a repeated row
    table = spark.createDataFrame([(*row, 7) for row in rows], f"vec_id long, embedding array<{kind}>, label int, node int").repartition(6)
    got = sorted(map(tuple, vector_dedup.near_vectors(table).collect()))

    def usable(vector):
        return bool(vector) and None not in vector and np.isfinite(vector).all() and np.any(vector)

    exact = [np.array(v, np.float32 if kind == "float" else float).astype(float) if usable(v) else None for _, v, _ in rows]
    near = np.zeros((len(rows), len(rows)), bool)
    for i, one in enumerate(exact):
        for j, two in enumerate(exact):
            near[i, j] = (i != j and one is not None and two is not None and rows[i][2] is not None and rows[i][2] == rows[j][2]
                          and len(one) == len(two) and one @ two >= 0.93 * np.linalg.norm(one) * np.linalg.norm(two))
    component = np.array([row[0] for row in rows])
    for _ in rows:
        component = np.minimum(component, np.where(near, component, 1 << 40).min(axis=1))
    links = near.sum(axis=1)
    assert [row[0] for row in got] == sorted(row[0] for row in rows)
    assert sum(row[1] for row in got) <= links.sum()
    assert sum(row[1] for row in got) >= 0.99 * links.sum()
    want = sorted(zip((row[0] for row in rows), links.tolist(), component.tolist()))
    assert np.mean([one[2] == two[2] for one, two in zip(got, want)]) > 0.99
    assert vector_dedup.near_vectors(table.limit(0)).count() == 0
    assert vector_dedup.near_vectors(table.where("vec_id = 3")).first()[1:] == (0, 3)


def test_estimates_come_from_tables_of_products():
    rng = np.random.default_rng(3)
    sample = vector_dedup.unit(rng.normal(size=(500, 20)))
    index = vector_dedup.VectorIndex(sample, 10, 0.93)
    _, _, codes = index.place(sample)
    lists, parts = codes[:, :2].copy().view("<u2").ravel(), codes[:, 2:]
    decoded = index.lists[lists] + np.concatenate([words[parts[:, i]] for i, words in enumerate(index.words)], axis=1)
    assert np.allclose(index.estimates(sample[:7], codes), sample[:7] @ decoded.T)
