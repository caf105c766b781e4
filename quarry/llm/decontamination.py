"""Finding benchmark items in documents, also where words were changed, added or left out.

Latent semantic retrieval: passages of documents are weighted by TF-IDF, a randomised singular
value decomposition finds the directions in which they differ, and items and passages are
compared there.  A short item can be a small part of a passage, so stretches that have enough
of an item's rarest words are candidates as well, whatever stands around them.  Candidates are
then checked word by word: the longest common subsequence must cover most of the item, and the item's last words, which hold its answer, must be there too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import LETTERS, few_tasks, gathered, map_texts, matrix_blocks, stored, word_hashes
from quarry.session import read_table

#: For each byte, itself in lower case if it can be in a word or number, else a space.
WORDS = bytes(c if 48 <= c < 58 else LETTERS[c] for c in range(256))
#: Words are hashed into this many terms.
TERMS = 1 << 16
PASSAGE = 64
STRIDE = 32
#: Directions of the latent space, more that the randomised search keeps, and leading ones that
#: are left out, as they only tell languages and styles apart.
RANK = 128
EXTRA = 16
COMMON = 8
#: A term counts in the space if an item has it or this many passages, and one in so many, do.
SHARING = 4
RARE = 5000
#: Passages that are multiplied together, terms of which that are a dense matrix, and rows that are added up at once.
PASSAGES_AT_ONCE = 1 << 12
FREQUENT = 512
ROWS_AT_ONCE = 1024
#: Cosine from which a passage is a candidate, the part of an item's length that its words must then
#: make up in the passage, and the part of the item that it must share in order.
NEAR = 0.35
MET = 0.5
SHARED = 0.7
ANSWER_WORDS = 5
ANSWER_SHARED = 0.6
#: Items whose cosines with a few megabytes of text are computed together.
ITEMS_AT_ONCE = 1024
#: Words whose rare words are looked up together, and words of candidates that are compared at once, which bounds the memory this takes.
SECTION = 1 << 14
COMPARED = 1 << 18
FOUND = "doc_id long, item_id long, cosine double, overlap double"


def term_ids(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The term of each word, texts one after another, and the number of words of each text."""
    hashes, counts = word_hashes(texts, WORDS)
    return (hashes % np.uint64(TERMS)).astype(np.int64), counts


def count_terms(passages: DataFrame) -> np.ndarray:
    """In how many of ``passages`` (terms binary) each term occurs."""
    def count(batches):
        totals = np.zeros(TERMS, np.int64)
        for rows in passage_runs(batches):
            owner = np.repeat(np.arange(len(rows)), [len(row) // 2 for row in rows])
            pairs = np.sort(owner * TERMS + np.frombuffer(b"".join(rows), np.uint16))
            totals += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % TERMS, minlength=TERMS)
        yield from matrix_blocks(totals)

    return gathered(few_tasks(passages.select("terms")).mapInArrow(count, "block int, data binary"), np.int64, TERMS, 1).ravel()


def passage_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """The terms of up to ``PASSAGES_AT_ONCE`` passages at a time, without empty ones."""
    for batch in batches:
        for start in range(0, batch.num_rows, PASSAGES_AT_ONCE):
            rows = [row for row in batch.column(0).slice(start, PASSAGES_AT_ONCE).to_pylist() if row]
            if rows:
                yield rows


def weighted(terms: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of one passage and their TF-IDF weights, of unit length together."""
    distinct, times = np.unique(terms, return_counts=True)
    weights = (1 + np.log(times)) * idf[distinct]
    return distinct, weights / max(np.linalg.norm(weights), 1e-9)


def similarity(item: np.ndarray, stretch: np.ndarray, idf: np.ndarray) -> float:
    """Cosine of the TF-IDF weights of two runs of terms."""
    (one, a), (two, b) = weighted(item, idf), weighted(stretch, idf)
    _, left, right = np.intersect1d(one, two, assume_unique=True, return_indices=True)
    return min(float(a[left] @ b[right]), 1.0)


def summed(terms: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the ``rows`` that ``terms`` name, for each run of terms that begins at one of ``starts``."""
    edges = np.append(starts, len(terms))
    sums = np.zeros((len(starts), rows.shape[1]), np.float32)
    first = 0
    while first < len(starts):  # few enough to stay in the processor's cache
        last = max(int(np.searchsorted(edges, edges[first] + ROWS_AT_ONCE, "right")) - 1, first + 1)
        sums[first:last] = np.add.reduceat(rows[terms[edges[first]:edges[last]]], edges[first:last] - edges[first])
        first = last
    return sums


def multiplied(passages: DataFrame, idf: np.ndarray, used: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'A times ``basis``, for the TF-IDF matrix A of ``passages`` (terms binary) with a column for each of the terms ``used``.

    Each task adds up the products for its passages, so the matrix itself is never gathered.
    """
    weight = idf[used].astype(np.float32)
    place = np.full(TERMS, len(used))
    place[used] = np.arange(len(used))
    shared = passages.sparkSession.sparkContext.broadcast((basis * weight[:, None], weight, place))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, weight, place = shared.value
        frequent = np.zeros(0, int)
        total = np.zeros_like(columns)
        for rows in passage_runs(batches):
            terms, owner = place[np.frombuffer(b"".join(rows), np.uint16)], np.repeat(np.arange(len(rows)), [len(row) // 2 for row in rows])
            terms, owner = terms[terms < len(columns)], owner[terms < len(columns)]
            if not len(frequent):
                frequent = np.argsort(-np.bincount(terms, minlength=len(columns)), kind="stable")[:FREQUENT]
                rank = np.full(len(columns), -1)
                rank[frequent] = np.arange(len(frequent))
            norms = np.maximum(np.sqrt(np.bincount(owner, weight[terms] ** 2, len(rows))), 1e-9).astype(np.float32)[:, None]
            # Frequent terms are multiplied as a dense matrix, the others one by one.
            ranks = rank[terms]
            often = ranks >= 0
            dense = np.bincount(owner[often] * len(frequent) + ranks[often], minlength=len(rows) * len(frequent))
            dense = dense.reshape(len(rows), -1).astype(np.float32)
            products = dense @ columns[frequent]
            terms, owner = terms[~often], owner[~often]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            products[owner[starts]] += summed(terms, starts, columns)
            products /= norms ** 2
            total[frequent] += dense.T @ products
            order = np.argsort(terms.astype(np.uint16), kind="stable")
            terms, owner = terms[order], owner[order]
            starts = np.flatnonzero(np.diff(terms, prepend=-1))
            total[terms[starts]] += summed(owner, starts, products)
        total *= weight[:, None]
        yield from matrix_blocks(total)

    product = gathered(few_tasks(passages.select("terms")).mapInArrow(multiply, "block int, data binary"), np.float32, *basis.shape)
    shared.destroy()
    return product


def latent_space(passages: DataFrame, idf: np.ndarray, used: np.ndarray, rank: int = RANK, passes: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Leading singular values of the TF-IDF matrix A of ``passages`` (terms binary), and its right singular vectors.

    A has a column for each of the terms ``used``.  Randomised: A'A is applied to random columns, once in
    each of ``passes`` over all passages, and what they then span is decomposed.
    """
    start = np.random.default_rng(0).standard_normal((len(used), min(rank + EXTRA, len(used))), np.float32)
    axes = np.linalg.qr(start)[0]
    for _ in range(passes - 1):
        axes = refined(passages, idf, used, axes)
    values, axes = decomposed(multiplied(passages, idf, used, axes), axes)
    leading = np.flatnonzero(values > 1e-3 * values[0])[:rank]
    return values[leading], axes[:, leading]


def decomposed(product: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors of A from A'A times ``axes`` (Nyström)."""
    product = product.astype(float)
    inner = axes.T @ product
    root = np.linalg.cholesky((inner + inner.T) / 2 + 1e-5 * np.trace(inner) / len(inner) * np.eye(len(inner)))
    vectors, values, _ = np.linalg.svd(np.linalg.solve(root, product.T).T, full_matrices=False)
    return values, vectors.astype(np.float32)


def refined(passages: DataFrame, idf: np.ndarray, used: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Right singular vectors of the matrix of all ``passages``, in one pass, from ``axes`` that are a first guess."""
    return decomposed(multiplied(passages, idf, used, axes), axes)[1]


def cut_passages(docs: DataFrame) -> DataFrame:
    """terms of every passage of ``docs``."""
    def cut(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        terms, counts = term_ids(texts)
        ends = np.cumsum(counts)
        data = terms.astype(np.uint16).tobytes()
        return {"terms": [data[2 * start:2 * min(start + PASSAGE, end)]
                          for end, count in zip(ends.tolist(), counts.tolist()) for start in range(end - count, end, PASSAGE)]}

    return map_texts(docs.select("text"), "terms binary", cut)


def projected(terms: np.ndarray, counts: np.ndarray, place: np.ndarray, scaled: np.ndarray,
              wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit latent vectors of the passages that start at ``wanted`` places, these places, and the text each is of.

    Passages are ``PASSAGE`` words long and start every ``STRIDE`` words, half of that.
    """
    within = np.arange(len(terms)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.flatnonzero(within % STRIDE == 0)
    owner = np.repeat(np.arange(len(counts)), counts)[begins]
    follows = np.append(owner[1:] == owner[:-1], False)[:len(owner)]
    full = follows | (within[begins] == 0)  # the last half alone is part of the passage before
    full &= wanted[begins]
    needed = full | np.append(False, full & follows)[:len(full)]
    lengths = np.diff(begins, append=len(terms))
    words, lengths = place[terms[np.repeat(needed, lengths)]], lengths[needed]
    halves = np.zeros((len(begins) + 1, scaled.shape[1]), np.float32)
    halves[:-1][needed] = summed(words, np.cumsum(lengths) - lengths, scaled)
    first = np.flatnonzero(full)
    vectors = halves[first] + np.where(follows[first, None], halves[first + 1], 0)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), begins[full], owner[full]


def rare_words(items: list[np.ndarray], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An index from terms to the items that have them among their rarest words.

    Returns where each term's items start, the items, and how many rare words of each item a
    text must have.  A text with ``SHARED`` of an item's words lacks only the others, so it has
    that many of the rarest ones, whichever words were changed.
    """
    terms, owners, least = [], [], []
    for i, words in enumerate(items):
        needed = int(np.ceil(SHARED * len(words) - 1e-9))
        least.append(needed // 4 + 1)
        rarest = np.unique(words[np.argsort(-idf[words], kind="stable")][:len(words) - needed + least[-1]])
        terms.append(rarest)
        owners.append(np.full(len(rarest), i, np.int32))
    terms, owners = np.concatenate(terms), np.concatenate(owners)
    order = np.argsort(terms, kind="stable")
    return np.searchsorted(terms[order], np.arange(TERMS + 1)), owners[order], np.array(least)


def rare_stretches(terms: np.ndarray, rows: np.ndarray, index: tuple, reach: np.ndarray) -> list[tuple[int, int]]:
    """(item, place) where a stretch of ``reach`` words in one row starts that may hold the item."""
    edges, owners, least = index
    found = set()
    longest = int(reach.max())
    for start in range(0, len(terms), max(SECTION, longest)):
        part = terms[start:start + max(SECTION, longest) + longest]
        sizes = edges[part + 1] - edges[part]
        places = np.repeat(np.arange(len(part)), sizes)
        items = owners[np.arange(len(places)) + np.repeat(edges[part] - np.cumsum(sizes) + sizes, sizes)]
        order = np.argsort(items, kind="stable")
        items, places = items[order], places[order] + start
        last = np.arange(len(items)) + least[items] - 1
        first = np.flatnonzero(last < len(items))
        last = last[first]
        fits = ((items[last] == items[first]) & (places[last] - places[first] < reach[items[first]])
                & (rows[places[last]] == rows[places[first]]))
        found.update(zip(items[first[fits]].tolist(), places[first[fits]].tolist()))
    return sorted(found)


def fewest_rare(items: list[np.ndarray], idf: np.ndarray, index: tuple) -> np.ndarray:
    """How many places of a text have rare words of each item, at least, if the text has ``SHARED`` of its words.

    Fewer than the words counted in ``rare_words`` if an item repeats a rare word, which the text may have once.
    """
    fewest = []
    for words, least in zip(items, index[2].tolist()):
        needed = int(np.ceil(SHARED * len(words) - 1e-9))
        times = np.unique(words[np.argsort(-idf[words], kind="stable")][:len(words) - needed + least], return_counts=True)[1]
        fewest.append(int(np.searchsorted(np.cumsum(np.sort(times)[::-1]), least)) + 1)
    return np.array(fewest)


def promising(terms: np.ndarray, rows: np.ndarray, index: tuple, fewest: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each place, whether a passage that starts there can hold an item, with as many words around it as the item has.

    All others lack too many rare words of every item to pass ``sharing``.
    """
    found = np.array(rare_stretches(terms, rows, (*index[:2], fewest), PASSAGE + 2 * sizes), np.int64).reshape(-1, 2)
    items, places = found.T
    first = np.bincount(np.maximum(places - PASSAGE - sizes[items] + 1, 0), minlength=len(terms) + 1)
    after = np.bincount(np.minimum(places + sizes[items] + 1, len(terms)), minlength=len(terms) + 1)
    return np.cumsum(first - after)[:-1] > 0


def sharing(item: np.ndarray, terms: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Which of the stretches of ``terms`` from ``firsts`` to before ``lasts`` have enough of an item's terms, in any order."""
    distinct, times = np.unique(item, return_counts=True)
    place = np.full(TERMS, len(distinct))
    place[distinct] = np.arange(len(distinct))
    width = int((lasts - firsts).max(initial=1))
    enough = np.zeros(len(firsts), bool)
    rows = max(COMPARED // width, 1)
    for start in range(0, len(firsts), rows):
        first, last = firsts[start:start + rows, None], lasts[start:start + rows, None]
        found = place[terms[np.minimum(first + np.arange(width), last - 1)]]
        met = np.zeros((len(first), len(distinct) + 1), bool)
        met[np.arange(len(first))[:, None], found] = True
        enough[start:start + rows] = met[:, :-1] @ times / len(item) >= SHARED
    return enough


def common_subsequence(item: list[bytes], passage: list[bytes]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``item``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for word in passage:
        if word in places:
            hit = free & places[word]
            free = (free + hit | free - hit) & full
    return len(item) - free.bit_count()


def find_items(docs: DataFrame, items: DataFrame, rare: bool = True) -> DataFrame:
    """doc_id, item_id, cosine and overlap of every document that holds an item of ``items``.

    Whole texts are searched for all items in one pass.  ``overlap`` is the part of the item
    that the document has in order; each pair appears once, with its best passage.  Letters
    count without regard to A-Z case, and punctuation not at all.  Numbers are words, and those
    among an item's last words must all be there: another number is another answer.  Documents
    and items without words match nothing.  Repeated items and rows match each, under their own ids.
    Without ``rare``, candidates come from the latent space alone.
    """
    items = items.where(F.length(F.trim("text")) > 0).select("item_id", "text")
    asked = [row for row in items.collect() if row.text.encode().translate(WORDS).split()]
    if not asked:
        return docs.sparkSession.createDataFrame([], FOUND)
    # Stored, as cutting and multiplying in the same tasks would take two Python workers for each core.
    passages = stored(cut_passages(docs))
    stretches = count_terms(passages)
    idf = np.log((1 + stretches.max()) / (1 + stretches)) + 0.1
    known = stretches >= max(SHARING, stretches.max() / RARE)
    known[term_ids([row.text.encode() for row in asked])[0]] = True
    used = np.flatnonzero(known)
    _, axes = latent_space(passages.unionByName(stored(cut_passages(items))), idf, used, passes=1)
    scaled = axes[:, COMMON if axes.shape[1] > 2 * COMMON else 0:] * idf[used, None].astype(np.float32)
    pairs = search(docs, asked, idf, used, scaled, rare)
    return pairs.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"))


def search(docs: DataFrame, items: list, idf: np.ndarray, used: np.ndarray, scaled: np.ndarray, rare: bool) -> DataFrame:
    """Matches of the given items in all of ``docs``; ``scaled`` has what each of the terms ``used`` adds to a latent vector."""
    scaled = np.append(scaled, np.zeros((1, scaled.shape[1]), np.float32), axis=0)
    place = np.full(TERMS, len(used), np.int32)
    place[used] = np.arange(len(used))
    words = [row.text.encode().translate(WORDS).split() for row in items]
    listed = [term_ids([row.text.encode()])[0] for row in items]
    latent = np.stack([scaled[place[terms]].sum(axis=0) for terms in listed])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    index = rare_words(listed, idf)
    shared = docs.sparkSession.sparkContext.broadcast(
        ([row.item_id for row in items], words, idf, listed, latent, place, scaled, index, fewest_rare(listed, idf, index)))

    def look(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        ids, words, idf, listed, latent, place, scaled, index, fewest = shared.value
        terms, counts = term_ids(texts)
        ends = np.cumsum(counts)
        out = {"doc_id": [], "item_id": [], "cosine": [], "overlap": []}
        documents = rows.column("doc_id").to_pylist()
        split: dict[int, list[bytes]] = {}
        complete = set()

        def check(row: int, item: int, start: int, stop: int) -> None:
            """Add the pair if the words from ``start`` to ``stop`` of the text hold the item."""
            if row not in split:
                split[row] = texts[row].translate(WORDS).split()
            wanted, region = words[item], split[row][start:stop]
            present, answer = set(region), set(wanted[-ANSWER_WORDS:])
            missing = answer - present
            if (len(answer) - len(missing) < ANSWER_SHARED * len(answer) or any(word.isdigit() for word in missing)
                    or sum(word in present for word in wanted) / len(wanted) < SHARED):
                return  # whatever the order of the words
            overlap = common_subsequence(wanted, region) / len(wanted)
            if overlap >= SHARED:
                begin = ends[row] - counts[row]
                cosine = similarity(listed[item], terms[begin + start:begin + stop], idf)
                if overlap == 1:
                    complete.add((row, item))
                for name, value in zip(out, (documents[row], ids[item], cosine, overlap)):
                    out[name].append(value)

        def check_all(item: int, owners: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> None:
            """Check the stretches of ``terms`` from ``firsts`` to before ``lasts``, as far as they lie in their texts."""
            begins = ends[owners] - counts[owners]
            firsts, lasts = np.maximum(firsts, begins), np.minimum(lasts, ends[owners])
            enough = sharing(listed[item], terms, firsts, lasts)
            for row, start, stop in zip(owners[enough].tolist(), (firsts - begins)[enough].tolist(), (lasts - begins)[enough].tolist()):
                if (row, item) not in complete:
                    check(row, item, start, stop)

        sizes = np.array([len(item) for item in words])
        holders = np.repeat(np.arange(len(counts)), counts)
        if len(terms):
            wanted = promising(terms, holders, index, fewest, sizes)
            vectors, starts, owner = projected(terms, counts, place, scaled, wanted)
            stops = np.minimum(starts + PASSAGE, ends[owner])
            known = np.zeros(TERMS + 1, bool)
            padded = np.append(terms, np.full(PASSAGE, TERMS))
            for first in range(0, len(latent), ITEMS_AT_ONCE):
                close = latent[first:first + ITEMS_AT_ONCE] @ vectors.T >= NEAR
                for item in np.flatnonzero(close.any(axis=1)) + first:
                    near = np.flatnonzero(close[item - first])
                    known[listed[item]] = True
                    met = known[padded[starts[near][:, None] + np.arange(PASSAGE)]].sum(axis=1)
                    known[listed[item]] = False
                    near = near[met >= MET * min(sizes[item], PASSAGE)]
                    check_all(item, owner[near], starts[near] - sizes[item], stops[near] + sizes[item])
        if rare:
            reach = sizes + sizes // 2
            found = np.array(rare_stretches(terms, holders, index, reach), np.int64).reshape(-1, 2)
            for part in np.split(found, np.flatnonzero(np.diff(found[:, 0])) + 1):
                if len(part):
                    item, at = part[0, 0], part[:, 1]
                    check_all(item, holders[at], at - sizes[item], at + reach[item])
        return out

    return map_texts(docs.select("doc_id", "text"), FOUND, look)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and how well it is covered."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
