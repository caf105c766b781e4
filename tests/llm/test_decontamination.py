"""The latent space of passages, and what is found through it alone; all texts are made up."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm import decontamination


def test_singular_values_equal_those_of_a_full_decomposition(spark):
    rng = np.random.default_rng(1)
    rows = [rng.choice(300, 64, p=(weights := 1 / np.arange(1, 301)) / weights.sum()).astype(np.uint16) for _ in range(200)]
    idf = rng.uniform(0.5, 3, decontamination.TERMS)
    passages = spark.createDataFrame([(bytearray(row.tobytes()),) for row in rows], "terms binary").repartition(3)
    matrix = np.zeros((200, decontamination.TERMS))
    for line, row in zip(matrix, rows):
        np.add.at(line, row, idf[row])
        line /= np.sqrt((idf[row] ** 2).sum())
    _, exact, axes = np.linalg.svd(matrix[:, :300], full_matrices=False)
    values, found = decontamination.latent_space(passages, idf, np.arange(300), 20)
    assert np.allclose(values[:10], exact[:10], rtol=0.01)
    assert np.all(np.abs((axes[:3] * found[:, :3].T).sum(axis=1)) > 0.98)


def test_all_passages_shape_the_space_and_not_only_the_first_ones(spark):
    """A few passages give the first guess; what the others have in common must then be found as well."""
    rng = np.random.default_rng(3)
    topics = np.stack([rng.permutation(1 / np.arange(1, 301) ** 1.5) for _ in range(4)])
    rows = [rng.choice(300, 64, p=topics[i % 4 if i >= 40 else 0] / topics[0].sum()).astype(np.uint16) for i in range(800)]
    matrix = np.stack([np.bincount(row, minlength=300) / 8 for row in rows])
    passages = spark.createDataFrame([(bytearray(row.tobytes()),) for row in rows], "terms binary").repartition(3)
    some = spark.createDataFrame([(bytearray(row.tobytes()),) for row in rows[:40]], "terms binary")
    idf, used = np.ones(decontamination.TERMS), np.arange(300)
    _, first = decontamination.latent_space(some, idf, used, 20)
    exact = np.linalg.svd(matrix, full_matrices=False)[2][:4]
    kept = [np.linalg.norm(exact @ axes) ** 2 / 4 for axes in (first, decontamination.refined(passages, idf, used, first))]
    print(kept)
    assert kept[0] < 0.7 and kept[1] > 0.9


def test_one_pass_over_all_passages_finds_the_space_without_a_first_guess(spark):
    rng = np.random.default_rng(4)
    topics = np.stack([rng.permutation(1 / np.arange(1, 301) ** 1.5) for _ in range(4)])
    rows = [rng.choice(300, 64, p=topics[i % 4] / topics[0].sum()).astype(np.uint16) for i in range(800)]
    passages = spark.createDataFrame([(bytearray(row.tobytes()),) for row in rows], "terms binary").repartition(3)
    exact = np.linalg.svd(np.stack([np.bincount(row, minlength=300) for row in rows]), full_matrices=False)[2][:4]
    _, axes = decontamination.latent_space(passages, np.ones(decontamination.TERMS), np.arange(300), 20, passes=1)
    assert np.linalg.norm(exact @ axes) ** 2 / 4 > 0.9


def test_stretches_with_enough_words_of_an_item_equal_those_counted_one_by_one():
    rng = np.random.default_rng(6)
    item, terms = rng.integers(0, 20, 12), rng.integers(0, 30, 5000)
    firsts = np.sort(rng.integers(0, 4900, 3000))
    lasts = firsts + rng.integers(1, 60, 3000)
    counted = [np.isin(item, terms[first:last]).mean() >= decontamination.SHARED for first, last in zip(firsts, lasts)]
    assert decontamination.sharing(item, terms, firsts, lasts).tolist() == counted and 0 < sum(counted) < 3000


def test_only_passages_that_can_hold_an_item_are_projected():
    """Items repeat words, and some texts hold parts of them that are just large enough."""
    rng = np.random.default_rng(7)
    idf = rng.uniform(0.5, 8, decontamination.TERMS)
    items = [rng.choice(rng.integers(0, 3000, 20), size) for size in (15, 30, 45, 60)]
    texts = [rng.integers(0, 3000, size) for size in rng.integers(1, 900, 60)]
    for i, text in enumerate(texts[::3]):
        part = rng.permutation(items[i % 4])[:int(np.ceil(0.7 * len(items[i % 4])))]
        text[rng.permutation(len(text))[:len(part)] if len(text) < 150 else slice(50, 50 + len(part))] = part[:len(text)]
    terms, counts = np.concatenate(texts), np.array([len(text) for text in texts])
    rows, ends, sizes = np.repeat(np.arange(60), counts), np.cumsum(counts), np.array([len(item) for item in items])
    index = decontamination.rare_words(items, idf)
    wanted = decontamination.promising(terms, rows, index, decontamination.fewest_rare(items, idf, index), sizes)
    place, scaled = np.arange(decontamination.TERMS), rng.normal(size=(decontamination.TERMS, 8)).astype(np.float32)
    every, starts, owner = decontamination.projected(terms, counts, place, scaled, np.ones(len(terms), bool))
    some, kept, _ = decontamination.projected(terms, counts, place, scaled, wanted)
    assert np.array_equal(kept, starts[wanted[starts]]) and np.allclose(some, every[wanted[starts]], atol=1e-5)
    holding = np.zeros(len(starts), bool)
    for item in items:
        firsts = np.maximum(starts - len(item), (ends - counts)[owner])
        lasts = np.minimum(np.minimum(starts + decontamination.PASSAGE, ends[owner]) + len(item), ends[owner])
        holding |= decontamination.sharing(item, terms, firsts, lasts)
    assert holding.sum() > 20 and wanted[starts[holding]].all() and wanted[starts].mean() < 0.5


def test_texts_are_cut_before_their_passages_are_multiplied(spark, monkeypatch):
    """Both in one task would take two Python workers for each core."""
    plans, multiplied = [], decontamination.multiplied
    monkeypatch.setattr(decontamination, "multiplied", lambda passages, *rest: (
        plans.append(passages._jdf.queryExecution().executedPlan().toString()), multiplied(passages, *rest))[1])
    docs = spark.createDataFrame([(i, f"one two three {i} five six") for i in range(40)], "doc_id long, text string")
    decontamination.find_items(docs, spark.createDataFrame([(1, "two three 7 five six")], "item_id long, text string"))
    assert plans and not any("MapInArrow" in plan for plan in plans)


def test_recall_through_the_latent_space_with_thousands_of_items(spark):
    """Whole items, and items with every tenth word changed, between other words of the same vocabulary."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(8000)]
    frequency = [1 / (i + 10) for i in range(8000)]

    def prose(words: int) -> list[str]:
        return rng.choices(vocabulary, frequency, k=words)

    items = [prose(rng.randint(25, 60)) for _ in range(3000)]
    texts, held = [], set()
    for i in range(0, 3000, 10):
        copy = [word if i % 20 or n % 10 != 4 else "changed" for n, word in enumerate(items[i])]
        held.add((i, i))
        texts.append((i, " ".join([*prose(rng.randint(0, 150)), *copy, *prose(rng.randint(0, 150))])))
    texts += [(i, " ".join(prose(200))) for i in range(5000, 5500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    alone = {(row.doc_id, row.item_id) for row in decontamination.find_items(docs, bench, rare=False).collect()}
    assert len(alone & held) >= 0.9 * len(held) and not alone - held
    assert {(row.doc_id, row.item_id) for row in decontamination.find_items(docs, bench).collect()} == held
