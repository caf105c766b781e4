"""Finding secrets in documents through an index of trigrams.

Each rule is a regular expression.  From its syntax follow the character triples that any
match must contain, as a Boolean query.  Texts are indexed a few megabytes at a time: each
triple that a query mentions has the list of texts that contain it.  A rule runs only on the
texts that are left after its lists are intersected; a rule without required triples runs on
all texts.
"""

from __future__ import annotations

import hashlib
import re
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.common import map_texts
from quarry.session import read_table


class Rule(NamedTuple):
    """A kind of secret: the span of a match counts if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: These three kinds make the digest; the order is the order of spans that start together.
BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("hosting_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)
#: More spellings than this of one stretch of a pattern end the stretch.
MOST_SPELLINGS = 32
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


def required(pattern: str) -> list[list[set[bytes]]]:
    """Trigrams (ASCII, lower case) that every match of ``pattern`` contains.

    All entries of the outer list hold; each holds if one of its sets is there completely.
    """
    query: list[list[set[bytes]]] = []

    def close(spellings: set[str]) -> set[str]:
        options = [{s[i:i + 3].encode() for i in range(len(s) - 2)} for s in sorted(spellings)]
        if all(options):
            query.append(options)
        return {""}

    def spell(items) -> set[str] | None:
        """All texts that ``items`` stand for, or None if they are too many."""
        texts = {""}
        for item in items:
            more = one(item)
            if more is None or len(texts) * len(more) > MOST_SPELLINGS:
                return None
            texts = {a + b for a in texts for b in more}
        return texts

    def one(item) -> set[str] | None:
        kind, value = item
        if kind is syntax.LITERAL:
            return {chr(value).lower()} if value < 128 else None
        if kind is syntax.IN and all(part[0] is syntax.LITERAL for part in value):
            return set().union(*map(one, value)) if all(map(one, value)) else None
        if kind is syntax.SUBPATTERN:
            return spell(value[3])
        if kind is syntax.BRANCH:
            options = [spell(branch) for branch in value[1]]
            return None if None in options else set().union(*options)
        if kind is syntax.MAX_REPEAT and value[1] == 1:
            once = spell(value[2])
            return once and once | ({""} if value[0] == 0 else set())
        return None

    def walk(items, spellings: set[str]) -> set[str]:
        for item in items:
            texts = one(item)
            if texts is not None and len(texts) * len(spellings) <= MOST_SPELLINGS:
                spellings = {a + b for a in spellings for b in texts}
            elif item[0] is syntax.SUBPATTERN:
                spellings = walk(item[1][3], spellings)
            else:
                spellings = close(spellings)
        return spellings

    close(walk(syntax.parse(pattern), {""}))
    return query


def prepared(rules: tuple[Rule, ...]) -> tuple[list, list[bytes], np.ndarray]:
    """Compiled rules with their queries, the indexed trigrams, and their numbers by code."""
    compiled = [(rule, re.compile(rule.pattern), required(rule.pattern)) for rule in rules]
    trigrams = sorted({t for _, _, query in compiled for options in query for option in options for t in option})
    numbers = np.zeros(1 << 24, np.uint8)
    for number, (a, b, c) in enumerate(trigrams, 1):
        numbers[a << 16 | b << 8 | c] = number
    return compiled, trigrams, numbers


def postings(texts: list[bytes], trigrams: list[bytes], numbers: np.ndarray) -> dict[bytes, np.ndarray]:
    """For each trigram, which texts contain it (a Boolean for each text)."""
    joined = LOWER[np.frombuffer(b"\0\0".join(texts) + b"\0\0", np.uint8)]
    found = numbers[joined[:-2] << 16 | joined[1:-1] << 8 | joined[2:]]
    places = np.flatnonzero(found)
    ends = np.cumsum([len(text) + 2 for text in texts])
    table = np.zeros((len(trigrams) + 1, len(texts)), bool)
    table[found[places], np.searchsorted(ends, places, "right")] = True
    return dict(zip(trigrams, table[1:]))


def candidates(query: list[list[set[bytes]]], index: dict[bytes, np.ndarray], texts: int) -> np.ndarray:
    """Numbers of the texts that satisfy ``query``."""
    left = np.ones(texts, bool)
    for options in query:
        left &= np.any([np.all([index[t] for t in option], axis=0) for option in options], axis=0)
    return np.flatnonzero(left)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """doc_id, counts n_<kind> of the base kinds, base_sha256 and spans, one row per row of ``docs``.

    ``spans`` lists kind:start:end (code points, end exclusive) by start, then by the order of
    ``rules``, joined by commas; base_sha256 is the digest of the base kinds' part of it.
    Spans of different rules may overlap.  Null and empty texts have no spans.
    """
    base = [rule.kind for rule in BASE_RULES]

    once: list[tuple] = []  # each task prepares the rules at its first texts

    def scan(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        if not once:
            once.append(prepared(rules))
        compiled, trigrams, numbers = once[0]
        index = postings(texts, trigrams, numbers)
        decoded: dict[int, str] = {}
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for order, (rule, regex, query) in enumerate(compiled):
            for i in candidates(query, index, len(texts)).tolist():
                text = decoded.setdefault(i, texts[i].decode())
                found[i] += [(m.start(), order, m.end()) for m in regex.finditer(text)
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        names = [rule.kind for rule in rules]
        spans = [[(names[order], f"{names[order]}:{start}:{end}") for start, order, end in sorted(row)]
                 for row in found]
        return {"doc_id": rows.column("doc_id"),
                **{f"n_{kind}": [sum(k == kind for k, _ in row) for row in spans] for kind in base},
                "base_sha256": [hashlib.sha256(",".join(s for k, s in row if k in base).encode()).hexdigest()
                                for row in spans],
                "spans": [",".join(s for _, s in row) for row in spans]}

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs.select("doc_id", "text"), schema, scan)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, tables_dir, "documents"))
