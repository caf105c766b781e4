"""Toxicity of a text, by a small convolutional network over hashed words.

Words are hashed to embeddings, filters of several widths slide over them, the strongest
response of each filter to a text is kept, and a logistic unit joins them.  The network learns
from all labelled texts: in each epoch every task trains a copy on its own rows, and the copies
are averaged.  Its threshold is set for each language, as told from the text, and scores are
shifted so that 0.5 is the threshold everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import (LETTERS, few_tasks, fraction, gathered, map_texts, matrix_blocks, mixed, pieces, stored,
                               word_hashes)
from quarry.llm.languages import LanguageModel, fit_languages
from quarry.session import read_table

BUCKETS = 1 << 16
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Rows between texts, so that no filter sees two texts: these hash to no word.
PAD = BUCKETS
#: A word also counts by its first bytes, which inflected and compound forms share.
START_BYTES = 5
#: Texts of either label that every word is taken to be in, beside those counted.
DOUBT = 3.0
EPOCHS = 6
RATE = 0.02
#: Fewest texts, on average, that a copy of the network trains on.
TEXTS_PER_COPY = 4000
#: One in so many texts, chosen by hash, sets thresholds and is not trained on.
HOLD_BACK = 5
#: Scores are counted in steps of this size to set thresholds.
STEP = 1 / 256


def word_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its start, texts one after another with padding, and where texts start."""
    gap = max(WIDTHS)
    columns = []
    for length in (0, START_BYTES):
        hashes, counts = word_hashes(texts, LETTERS, length)
        ids = np.full(len(hashes) + gap * len(texts), PAD, np.int64)
        ids[np.arange(len(hashes)) + np.repeat(gap * np.arange(len(texts)), counts)] = (
            mixed(hashes + np.uint64(length)) % np.uint64(BUCKETS))
        columns.append(ids)
    return np.stack(columns, axis=1), np.cumsum(counts + gap) - counts - gap


class ToxicityModel:
    """Embeddings, filters and output weights, with a threshold for each language."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.words = random.normal(0, 0.01, (BUCKETS + 1, SIZE)).astype(np.float32)
        self.words[PAD] = 0
        self.filters = [random.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
        for bank in self.filters:
            bank[:, 0, 0] = 1
        self.output = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)
        self.bias = -2.0
        self.languages = LanguageModel.fit([])
        self.thresholds: dict[str, float] = {}
        self.threshold = 0.0

    def raw(self, texts: list[bytes]) -> np.ndarray:
        """Score of each text before its threshold; a text without words has all responses 0."""
        if not texts:
            return np.zeros(0)
        ids, starts = word_ids(texts)
        pooled = []
        for bank in self.filters:
            response = np.zeros((len(ids), FILTERS), np.float32)
            for offset, weights in enumerate(bank):
                table = self.words @ weights
                response[:len(ids) - offset] += table[ids[offset:, 0]] + table[ids[offset:, 1]]
            # The last places of a text reach into the next one.
            after = np.append(starts[1:], len(ids))[:, None] - np.arange(1, len(bank))
            response[after.ravel()] = -np.inf
            pooled.append(np.maximum.reduceat(response, starts))
        return (np.maximum(np.concatenate(pooled, axis=1), 0) @ self.output + self.bias).astype(float)

    def parameters(self) -> np.ndarray:
        """All that ``train`` changes, in rows of ``SIZE`` numbers."""
        rest = np.concatenate([*(bank.ravel() for bank in self.filters), self.output, [self.bias]]).astype(np.float32)
        return np.concatenate([self.words, np.append(rest, np.zeros(-len(rest) % SIZE, np.float32)).reshape(-1, SIZE)])

    def set_parameters(self, rows: np.ndarray) -> None:
        self.words, rest = rows[:BUCKETS + 1].copy(), rows[BUCKETS + 1:].ravel()
        for i, bank in enumerate(self.filters):
            self.filters[i], rest = rest[:bank.size].reshape(bank.shape).copy(), rest[bank.size:]
        self.output, self.bias = rest[:len(self.output)].copy(), float(rest[len(self.output)])

    def train(self, prepared: list[np.ndarray], toxic: np.ndarray, epoch: int) -> None:
        """Gradient steps on one text at a time; only each filter's strongest position learns."""
        rate = RATE / (1 + epoch)
        for i in np.random.default_rng(epoch).permutation(len(prepared)):
            ids = prepared[i]
            embedded = self.words[ids[:, 0]] + self.words[ids[:, 1]]
            best, pooled = [], []
            for bank in self.filters:
                span = len(ids) - len(bank) + 1
                response = sum(embedded[k:k + span] @ bank[k] for k in range(len(bank)))
                best.append(response.argmax(axis=0))
                pooled.append(response.max(axis=0))
            active = np.maximum(np.concatenate(pooled), 0)
            error = 1 / (1 + np.exp(-np.clip(active @ self.output + self.bias, -30, 30))) - toxic[i]
            back = (error * self.output * (active > 0)).reshape(len(WIDTHS), FILTERS)
            self.output -= np.float32(rate * 0.1 * error) * active
            self.bias -= rate * error
            for bank, top, step in zip(self.filters, best, back):
                for k in range(len(bank)):
                    change = np.float32(rate) * step[:, None] * bank[k].T
                    bank[k] -= np.float32(rate * 0.1) * (embedded[top + k] * step[:, None]).T
                    for column in (0, 1):
                        np.subtract.at(self.words, ids[top + k, column], change)
            self.words[PAD] = 0

    def calibrate(self, counted: list[tuple[str, float, int, int]]) -> None:
        """Set the threshold of each language at the best split of its texts.

        ``counted`` has language, score, and how many texts of either label have these.
        """
        names = np.array([row[0] for row in counted])
        scores, clean, toxic = np.array([row[1:] for row in counted], float).reshape(-1, 3).T
        self.threshold = best_split(scores, clean, toxic, 0.0)
        self.thresholds = {str(name): best_split(scores[names == name], clean[names == name], toxic[names == name], self.threshold)
                           for name in set(names)}

    def language(self, texts: list[bytes]) -> list[str]:
        if not self.languages.languages or not texts:
            return [""] * len(texts)
        return [self.languages.languages[i] for i in self.languages.scores(texts).argmax(axis=1)]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the threshold of the text's language."""
        limits = np.array([self.thresholds.get(name, self.threshold) for name in self.language(texts)])
        return 1 / (1 + np.exp(-np.clip(self.raw(texts) - limits, -30, 30)))


def word_rates(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How much more of the toxic texts than of the others have each bucket, as a log ratio; 0 for unseen ones.

    ``seen`` has the number of texts with each bucket, and ``texts`` that of all, for either label.
    """
    rates = np.diff(np.log((seen + DOUBT) / texts[:, None]), axis=0)[0]
    unseen = seen.sum(axis=0) == 0
    return rates - (rates[unseen].mean() if unseen.any() else 0)


def best_split(scores: np.ndarray, clean: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The threshold with the best F1 for toxic texts, in the middle of its gap; ``default`` if one label is rare.

    Toxic texts are few, so the fewest errors could mean to miss most of them.
    ``clean`` and ``toxic`` are how many texts of either label have each score; scores may repeat.
    """
    if min(toxic.sum(), clean.sum()) < 5:
        return default
    values, place = np.unique(scores, return_inverse=True)
    hits = toxic.sum() - np.append(0, np.cumsum(np.bincount(place, toxic)))
    wrong = clean.sum() - np.append(0, np.cumsum(np.bincount(place, clean)))
    quality = 2 * hits / (toxic.sum() + hits + wrong)
    cut = int(np.flatnonzero(quality == quality.max())[-1])
    return float(values[max(cut - 1, 0)] + values[min(cut, len(values) - 1)]) / 2


def fit_toxicity(labelled: DataFrame, languages: LanguageModel) -> ToxicityModel:
    """A model from all rows of the columns doc_id, text and toxic (0 or 1).

    Rows without a label are left out.  Without rows of both labels the model finds nothing toxic.
    Each part of ``labelled`` trains a copy, so rows should lie in any order, as a shuffle by id leaves them.
    """
    order = fraction("doc_id", "text")
    rows = stored(labelled.where(F.col("toxic").isNotNull())
                  .select("text", (F.col("toxic") == 1).cast("int").alias("toxic"), order.alias("place"))
                  .sortWithinPartitions("place", "toxic"))
    held = F.col("place") * HOLD_BACK % 1 < 1 / HOLD_BACK
    model = ToxicityModel()
    model.languages = languages
    texts = np.zeros((2, 2), np.int64)
    for out, toxic, count in rows.groupBy(held.cast("int"), "toxic").count().collect():
        texts[out, toxic] = count
    if not texts[0].all():
        model.threshold = 1e9
        return model
    taught, rest = (few_tasks(rows.where(part).select("text", "toxic"), int(count) // TEXTS_PER_COPY)
                    for part, count in zip((~held, held), texts.sum(axis=1)))
    seen = count_words(taught)
    start = word_rates(seen, texts[0])
    model.words[:BUCKETS, 0] = start
    for epoch in range(EPOCHS):
        model.set_parameters(trained_copies(taught, model, epoch))
    model.calibrate(count_scores(rest, model))
    # Once the thresholds are set, the texts held back for them count for the words as well.
    model.words[:BUCKETS, 0] += word_rates(seen + count_words(rest), texts.sum(axis=0)) - start
    return model


def labelled_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Texts and labels of a few megabytes of rows at a time."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            texts = piece.column("text").cast(pa.binary()).to_pylist()
            yield [text or b"" for text in texts], piece.column("toxic").to_numpy()


def count_words(taught: DataFrame) -> np.ndarray:
    """In how many texts of either label each bucket occurs."""
    def count(batches):
        seen = np.zeros((BUCKETS, 2), np.int64)
        for texts, toxic in labelled_pieces(batches):
            ids, starts = word_ids(texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(starts, append=len(ids)))
            pairs = np.sort((owner[:, None] * (PAD + 1) + ids).ravel())
            owner, ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], PAD + 1)
            seen += np.bincount(2 * ids + toxic[owner], minlength=2 * (PAD + 1)).reshape(-1, 2)[:BUCKETS]
        yield from matrix_blocks(seen)

    return gathered(taught.mapInArrow(count, "block int, data binary"), np.int64, BUCKETS, 2).T


def trained_copies(taught: DataFrame, model: ToxicityModel, epoch: int) -> np.ndarray:
    """Parameters after each task has trained ``model`` on its rows: their mean, weighted by rows."""
    start = model.parameters()

    def learn(batches):
        copy, learnt = ToxicityModel(), 0
        copy.set_parameters(start)
        for texts, toxic in labelled_pieces(batches):
            ids, starts = word_ids(texts)
            copy.train(np.split(ids, starts[1:]), toxic, epoch)
            learnt += len(texts)
        yield from matrix_blocks(np.concatenate([copy.parameters(), np.ones((1, SIZE), np.float32)]) * np.float32(learnt))

    total = gathered(taught.mapInArrow(learn, "block int, data binary"), np.float32, len(start) + 1, SIZE)
    return total[:-1] / total[-1]


def count_scores(rows: DataFrame, model: ToxicityModel) -> list[tuple[str, float, int, int]]:
    """language, score in steps of ``STEP``, and the number of texts of either label that have these."""
    def score(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
        return {"language": model.language(texts), "step": np.rint(np.clip(model.raw(texts), -30, 30) / STEP).astype(np.int64),
                "toxic": batch.column("toxic")}

    found = map_texts(rows.select("text", "toxic"), "language string, step long, toxic int", score)
    counts = found.groupBy("language", "step").agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1))
    return [(language, step * STEP, clean, toxic) for language, step, clean, toxic in counts.collect()]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from 0.5 on), from the whole text alone.

    Null and empty texts are scored like a text without any known word.
    """
    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        scores = model.scores(texts)
        return {"doc_id": rows.column("doc_id"), "score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return map_texts(docs.select("doc_id", "text"), "doc_id long, score double, predicted int", work)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``model`` does not find toxic."""
    def keep(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = [text or b"" for text in piece.column("text").cast(pa.binary()).to_pylist()]
                yield piece.filter(pa.array(model.scores(texts) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def learned_toxicity(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """A model from the labelled documents outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    # This join alone shuffles texts, which would fill the disk if they moved again; it also mixes them for training.
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(F.col("toxic").isNotNull()).hint("shuffle_hash")
    return fit_toxicity(docs.join(labels, "doc_id").select("doc_id", "text", "toxic"), fit_languages(docs))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document.

    ``held_out`` marks the fifth of documents (crc32 of doc_id, modulo 5, is 0) that the
    model never learns from, so that accuracy can be measured.
    """
    found = score_toxicity(read_table(spark, tables_dir, "documents"), learned_toxicity(spark, tables_dir))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
