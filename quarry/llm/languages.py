"""Language of a text, by kernel ridge regression on the character runs it contains.

The blended-spectrum presence kernel of two texts is the mean, over run lengths, of the cosine
between their sets of character runs.  A Nyström approximation on a few landmark texts keeps
one-versus-rest ridge regression small.  The kernel is linear in a text's presence vector, so
landmarks and coefficients fold into one matrix, and a batch of texts is scored by a product.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import LETTERS, labelled_sample, map_texts
from quarry.session import read_table

#: Lengths of the byte runs; those of each length are hashed into BUCKETS columns.
RUNS = (1, 2, 3)
BUCKETS = 1 << 13
LANDMARKS = 256
RIDGE = 1e-3
SAMPLE_PER_LANGUAGE = 500
SAMPLE_CHARS = 20_000
UNKNOWN = "und"
#: Characters among which letters are looked for; \w also has digits, fractions and the like.
WORD = re.compile(r"[^\W\d_]+")
#: Texts multiplied at once.
ROWS = 128


def has_letter(text: str) -> bool:
    """Whether any character of ``text`` is a letter."""
    return any(any(map(str.isalpha, found[0])) for found in WORD.finditer(text))


def presence(texts: list[bytes]) -> np.ndarray:
    """For each text, which runs it contains, each length scaled to unit norm."""
    found = np.zeros((len(texts), len(RUNS), BUCKETS), np.float32)
    for row, text in enumerate(texts):
        codes = np.frombuffer(text.translate(LETTERS), np.uint8).astype(np.uint32)
        run = codes
        for place, length in enumerate(RUNS):
            if length > 1:
                run = run[:-1] << np.uint32(8) | codes[length - 1:]
            found[row, place, run * np.uint32(2654435761) >> np.uint32(19)] = 1
    norms = np.sqrt(found.sum(axis=2, keepdims=True) * len(RUNS))
    return (found / np.maximum(norms, 1)).reshape(len(texts), -1)


class LanguageModel:
    """Languages with the matrix that scores presence vectors."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    @classmethod
    def fit(cls, sample: list[tuple[str, str]]) -> LanguageModel:
        """Fit to (text, language) pairs; landmarks are taken evenly from the sample."""
        languages = sorted({language for _, language in sample})
        if not languages:
            return cls([], np.zeros((len(RUNS) * BUCKETS, 0), np.float32))
        ordered = sorted(sample, key=lambda pair: pair[1])
        chosen = np.linspace(0, len(ordered) - 1, min(LANDMARKS, len(ordered))).astype(int)
        marks = presence([ordered[i][0].encode() for i in chosen])
        across = np.concatenate([presence([text.encode() for text, _ in ordered[i:i + ROWS]]) @ marks.T
                                 for i in range(0, len(ordered), ROWS)]).astype(float)
        among = (marks @ marks.T).astype(float)
        goal = np.array([[1.0 if known == language else -1.0 for language in languages] for _, known in ordered])
        solved = np.linalg.lstsq(across.T @ across + RIDGE * len(ordered) * among + 1e-9 * np.eye(len(marks)),
                                 across.T @ goal, rcond=None)[0]
        return cls(languages, (marks.T @ solved).astype(np.float32))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """One row per text and one column per language, about 1 for a sure match and -1 for none."""
        return np.concatenate([presence(texts[i:i + ROWS]) @ self.weights for i in range(0, len(texts), ROWS)])


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """A model from the columns doc_id, text and lang; see the sample bounds above."""
    return LanguageModel.fit(labelled_sample(labelled, "lang", SAMPLE_PER_LANGUAGE, SAMPLE_CHARS))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1), one row per row of ``docs``.

    Only the whole text counts.  A text that is null or has no letter, or any text if the
    model knows no language, gets "und" with score 0.
    """
    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        lettered = [bool(model.languages and has_letter(text.decode())) for text in texts]
        scores = model.scores(texts) if model.languages else np.zeros((len(texts), 1))
        best, top = scores.argmax(axis=1), np.clip((scores.max(axis=1) + 1) / 2, 0, 1)
        return {"doc_id": rows.column("doc_id"),
                "lang_pred": [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered)],
                "score": np.where(lettered, top, 0.0)}

    return map_texts(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double", work)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document.

    Learns from a sample of the documents outside the held-out quarter (crc32 of doc_id,
    modulo 4, is 2), which ``held_out`` marks so that accuracy can be measured.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
