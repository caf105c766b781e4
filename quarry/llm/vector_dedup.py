"""Near duplicates among embeddings, by product quantisation.

Vectors are dealt into coarse inverted lists and stored as codes of what is left after the
list's centre, one byte for each subspace.  A vector visits the lists it could have near copies
in as a code only; there, table lookups estimate its cosine with the exact vectors of the list.
Where an estimate comes near the threshold, the vector itself follows, and exact cosines decide.

Copies of one vector are compared once.  A dense group of near copies, which may hold much of
the table, gets a pivot: vectors within half the angle of the threshold around it are all linked
with one another, so they are counted and not compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import ARROW_TYPES, fraction, stored, with_groups
from quarry.llm.components import connected_components
from quarry.session import read_table

#: Most coarse lists, vectors of the sample for each, and rounds of training.
MOST_LISTS = 4096
SAMPLE_PER_LIST = 16
LEAST_SAMPLE = 16_384
ROUNDS = 8
#: Subspaces and code words in each.
PARTS = 16
WORDS = 256
#: Part of near copies that the visited lists and the estimates may each miss, as measured on
#: vectors turned by exactly the threshold's angle; nearer copies are missed less.
MISSED = 0.005
#: Vectors of a list that are compared together.
ROWS_PER_BLOCK = 4096
#: Cosines that a task computes at once.
PAIRS_AT_ONCE = 1 << 21
FAR = np.iinfo(np.int64).max
#: Sampled vectors compared to find pivots, part of them that makes a group dense, most pivots.
PIVOT_SAMPLE = 2048
DENSE = 0.01
MOST_PIVOTS = 64


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision; zero rows stay."""
    vectors = vectors.astype(np.float64)
    vectors /= np.maximum(np.abs(vectors).max(axis=1, keepdims=True, initial=0), 1e-320)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def unpacked(packed: list[bytes], kind: str, width: int) -> np.ndarray:
    """Unit vectors from their bytes; shorter ones end in zeros."""
    rows = np.zeros((len(packed), width))
    for row, data in zip(rows, packed):
        values = np.frombuffer(data, kind)
        row[:len(values)] = values
    return unit(rows)


def centres(points: np.ndarray, count: int, random: np.random.Generator, spherical: bool = False) -> np.ndarray:
    """``count`` centres of ``points`` by k-means, for cosines if ``spherical``, else for distances."""
    found = points[random.choice(len(points), count, replace=False)].copy()
    for _ in range(ROUNDS):
        nearest = np.concatenate([closest(part, found, spherical) for part in np.array_split(points, len(points) // 4096 + 1)])
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, points)
        filled = np.bincount(nearest, minlength=count)[:, None]
        found = np.where(filled > 0, sums / np.maximum(filled, 1), found)
        if spherical:
            found = unit(found)
    return found


def closest(points: np.ndarray, found: np.ndarray, spherical: bool = False) -> np.ndarray:
    products = points @ found.T
    return (products if spherical else products - (found ** 2).sum(axis=1) / 2).argmax(axis=1)


class VectorIndex:
    """Coarse lists, code words for residuals, pivots of dense groups, and how far to search."""

    def __init__(self, sample: np.ndarray, lists: int, threshold: float, seed: int = 0):
        random = np.random.default_rng(seed)
        self.threshold = threshold
        angle = np.arccos(threshold)
        self.inside, self.beside = np.cos(angle / 2), np.cos(min(1.5 * angle, np.pi))
        self.lists = centres(sample, min(lists, len(sample)), random, spherical=True)
        self.pivots = self.dense_groups(sample[:PIVOT_SAMPLE])
        residuals = sample - self.lists[closest(sample, self.lists, True)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(PARTS, sample.shape[1]))
        self.words = [centres(residuals[:, part], min(WORDS, len(sample)), random) for part in self.parts]
        self.visits, self.near = len(self.lists), threshold
        self.near, self.visits = self.measure(sample[:PIVOT_SAMPLE], random)

    def dense_groups(self, sample: np.ndarray) -> np.ndarray:
        """Middles of groups of near copies that hold ``DENSE`` of the sample, largest first."""
        near = sample @ sample.T >= self.threshold
        free, found = np.ones(len(sample), bool), []
        while len(found) < MOST_PIVOTS:
            sizes = (near[:, free]).sum(axis=1) * free
            if not len(sizes) or sizes.max() < max(DENSE * len(sample), 4):
                break
            members = near[sizes.argmax()] & free
            found.append(unit(sample[members].mean(axis=0, keepdims=True))[0])
            free &= ~members
        return np.array(found).reshape(-1, sample.shape[1])

    def measure(self, sample: np.ndarray, random: np.random.Generator) -> tuple[float, int]:
        """The least estimate, and the number of lists, that miss few vectors at the threshold's angle."""
        noise = random.normal(size=sample.shape)
        noise = unit(noise - (noise * sample).sum(axis=1, keepdims=True) * sample)
        turned = self.threshold * sample + np.sqrt(1 - self.threshold ** 2) * noise
        home, codes = self.encode(turned)
        decoded = self.lists[home] + np.concatenate([words[codes[:, i]] for i, words in enumerate(self.words)], axis=1)
        products = sample @ self.lists.T
        ranks = (products > products[np.arange(len(sample)), home][:, None]).sum(axis=1)
        return (float(np.quantile((sample * decoded).sum(axis=1), MISSED)), int(np.quantile(ranks, 1 - MISSED)) + 1)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest list of each vector, and the code of what its centre leaves."""
        home = closest(vectors, self.lists, True)
        left = vectors - self.lists[home]
        return home, np.stack([closest(left[:, part], words) for part, words in zip(self.parts, self.words)], axis=1).astype(np.uint8)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, list[list[int]], np.ndarray]:
        """Where each vector is kept, the places it visits, and its code with its list before it.

        Pivots are places -1, -2 and so on.  A vector visits its nearest lists, and pivots that
        have members near enough, but never the pivot that keeps it.
        """
        lists, codes = self.encode(vectors)
        home = lists.copy()
        products = vectors @ self.lists.T
        count = min(self.visits, len(self.lists))
        visits = np.argpartition(-products, count - 1, axis=1)[:, :count].tolist()
        if len(self.pivots):
            cosines = vectors @ self.pivots.T
            best = cosines.argmax(axis=1)
            home = np.where(cosines.max(axis=1) >= self.inside + 1e-9, -1 - best, home)
            for row, pivot in zip(*np.nonzero(cosines >= self.beside)):
                if home[row] != -1 - pivot:
                    visits[row].append(-1 - int(pivot))
        return home, visits, np.concatenate([lists.astype("<u2")[:, None].view(np.uint8), codes], axis=1)

    def estimates(self, exact: np.ndarray, coded: np.ndarray) -> np.ndarray:
        """Cosines of exact vectors with coded ones, summed up from tables of products."""
        total = (exact @ self.lists.T)[:, coded[:, :2].copy().view("<u2").ravel()]
        for i, (part, words) in enumerate(zip(self.parts, self.words)):
            total += (exact[:, part] @ words.T)[:, coded[:, 2 + i]]
        return total


def packed_vectors(vectors: DataFrame, vector: str, kind: str) -> DataFrame:
    """``vectors`` with ``_packed``, the bytes of its vectors.

    It is null for vectors that are null, empty or zero, or hold null, NaN or infinity.
    """
    def run(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(vector))
            packed = []
            for item in column:
                values = item.values
                fits = values is not None and len(values) and not values.null_count
                data = values.to_numpy(zero_copy_only=False).astype(kind) if fits else np.zeros(0)
                packed.append(data.tobytes() if data.any() and np.isfinite(data).all() else None)
            kept = batch.drop_columns([vector])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(packed, pa.binary())], [*kept.schema.names, "_packed"])

    return vectors.mapInArrow(run, vectors.drop(vector).withColumn("_packed", F.lit(None).cast("binary")).schema)


def by_block(rows: DataFrame, schema: str, work: Callable[[pa.RecordBatch, pa.RecordBatch], dict]) -> DataFrame:
    """Apply ``work(kept, visitors)`` to the rows of each (place, part).

    ``rows`` has place, part, visits (boolean), node, copies and data.  Tasks get the kept rows of
    a block first and then its visitors, some at a time, so they never hold all visitors.
    """
    fields = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (column.split() for column in schema.split(","))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, kept = None, []
        for batch in batches:
            place, part, visits = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            changes = np.flatnonzero((np.diff(place) != 0) | (np.diff(part) != 0) | (visits[1:] != visits[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, len(place)]):
                if (place[start], part[start]) != block:
                    block, kept = (place[start], part[start]), []
                if not visits[start]:
                    kept.append(batch.slice(start, end - start))
                    continue
                if not kept:
                    continue
                if len(kept) > 1:
                    kept = pa.Table.from_batches(kept).combine_chunks().to_batches()
                step = PAIRS_AT_ONCE // len(kept[0]) + 1
                for first in range(start, end, step):
                    out = work(kept[0], batch.slice(first, min(step, end - first)))
                    yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in fields], schema=fields)

    return (rows.select("place", "part", "visits", "node", "copies", "data").repartition("place", "part")
            .sortWithinPartitions("place", "part", "visits").mapInArrow(run, schema))


def column(rows: pa.RecordBatch, name: str) -> np.ndarray:
    return rows.column(rows.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


def linked_rows(kept: pa.RecordBatch, visitors: pa.RecordBatch, linked: np.ndarray) -> dict:
    """For visitors, the copies they are linked with; for all linked rows, the least node that links reach."""
    nodes, others = column(visitors, "node"), column(kept, "node")
    low, other_low = nodes, others
    while True:
        reached = np.minimum(low, np.where(linked, other_low, FAR).min(axis=1))
        other_reached = np.minimum(other_low, np.where(linked, reached[:, None], FAR).min(axis=0))
        if (reached == low).all() and (other_reached == other_low).all():
            break
        low, other_low = reached, other_reached
    met = linked.any(axis=0)
    return {"node": np.concatenate([nodes, others[met]]), "root": np.concatenate([low, other_low[met]]),
            "links": np.concatenate([linked @ column(kept, "copies"), np.zeros(met.sum(), np.int64)])}


def near_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """``key``, n_links and component_id of every row of ``vectors``.

    Rows are linked if their labels are equal and not null, their vectors have one length, and the
    cosine is ``threshold`` or more.  ``n_links`` counts the rows linked with a row, and
    ``component_id`` is the smallest key that links reach from it.  Vectors that are null, empty or
    zero, or hold null, NaN or infinity, have no links.  Rows that repeat a key count each.

    No pair below the threshold is linked; of pairs above it, few are missed (see ``MISSED``).
    The index is fitted on a sample of about ``LEAST_SAMPLE`` vectors or ``SAMPLE_PER_LIST`` for each
    list; all rows are indexed and searched.
    """
    kind = "<f4" if dict(vectors.dtypes)[vector] == "array<float>" else "<f8"
    rows = packed_vectors(vectors.select(F.col(key).alias("_id"), F.col(label).alias("_label"), F.col(vector).alias("_vector")),
                          "_vector", kind)
    usable = F.col("_label").isNotNull() & F.col("_packed").isNotNull()
    # 128 bits stand for a label and a vector.
    same = F.concat_ws(" ", F.xxhash64("_label", "_packed"), F.xxhash64(F.lit(1), "_packed", "_label"))
    listed = stored(rows.select("_id", F.when(usable, same).alias("_same"), F.length("_packed").alias("_size")))
    count, longest = listed.where("_same IS NOT NULL").agg(F.count("*"), F.max("_size")).first()
    listed = listed.drop("_size")
    if not count:
        return listed.select(F.col("_id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("_id").alias("component_id"))
    width = longest // np.dtype(kind).itemsize
    lists = min(int(count ** 0.5), MOST_LISTS)
    share = max(lists * SAMPLE_PER_LIST, LEAST_SAMPLE) / count
    sample = rows.where(usable).where((fraction("_id") < share) | (F.lit(share) >= 1)).select("_id", "_packed").collect()
    index = vectors.sparkSession.sparkContext.broadcast(
        VectorIndex(unpacked([row[1] for row in sorted(sample)], kind, width), lists, threshold))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column(batch.schema.get_field_index("_packed")).to_pylist()
            home, visits, codes = index.value.place(unpacked(packed, kind, width))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(home, pa.int32()), pa.array(visits, pa.list_(pa.int32())),
                 pa.array([code.tobytes() for code in codes], pa.binary())], [*batch.schema.names, "home", "lists", "code"])

    distinct = rows.where(usable).groupBy("_label", "_packed").agg(F.min("_id").alias("_first"), F.count("*").alias("copies"))
    schema = (distinct.withColumn("home", F.lit(0)).withColumn("lists", F.array(F.lit(0))).withColumn("code", F.lit(b""))).schema
    placed = stored(distinct.mapInArrow(place, schema).withColumn("node", F.monotonically_increasing_id())
                    .withColumn("_same", same).withColumn("_size", F.length("_packed")))
    where = ["_label", "_size", "home"]
    places = stored(placed.groupBy(where).agg(F.count("*").alias("kept"), F.sum("copies").alias("all_copies"), F.min("node").alias("low"))
                    .withColumn("place", F.monotonically_increasing_id())
                    .withColumn("parts", (F.col("kept") / ROWS_PER_BLOCK).cast("int") + 1))
    kept = placed.join(places, where).select("place", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"),
                                             F.lit(False).alias("visits"), "node", "copies", F.col("_packed").alias("data"))
    visitors = (placed.select("_label", "_size", F.explode("lists").alias("home"), "node", "copies", F.col("code").alias("data"))
                .join(places, where).select("place", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                                            F.lit(True).alias("visits"), "node", "copies", "data"))

    def sift(kept: pa.RecordBatch, visitors: pa.RecordBatch) -> dict:
        codes = np.frombuffer(b"".join(column(visitors, "data")), np.uint8).reshape(len(visitors), -1)
        near = index.value.estimates(unpacked(column(kept, "data"), kind, width), codes) >= index.value.near
        near &= column(kept, "node")[:, None] != column(visitors, "node")
        found = visitors.filter(pa.array(near.any(axis=0)))
        return {name: column(found, name) for name in ("place", "part", "node")}

    def confirm(kept: pa.RecordBatch, visitors: pa.RecordBatch) -> dict:
        exact = unpacked(column(visitors, "data"), kind, width) @ unpacked(column(kept, "data"), kind, width).T
        return linked_rows(kept, visitors, (exact >= threshold) & (column(visitors, "node")[:, None] != column(kept, "node")))

    near = stored(by_block(kept.unionByName(visitors), "place long, part int, node long", sift))
    again = near.join(placed, "node").select("place", "part", F.lit(True).alias("visits"), "node", "copies", F.col("_packed").alias("data"))
    met = stored(by_block(kept.join(near, ["place", "part"], "left_semi").unionByName(again), "node long, root long, links long", confirm))

    # Around a pivot all are linked.
    dense = placed.where("home < 0").join(places, where).select("node", F.col("low").alias("root"), (F.col("all_copies") - F.col("copies")).alias("links"))
    met = met.unionByName(dense)
    groups = connected_components(met.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = stored(placed.select("node", "_same", "_first", "copies").join(links, "node", "left").join(groups, "node", "left")
                   .select("_same", "_first", "copies", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    least = stored(nodes.where("component IS NOT NULL").groupBy("component").agg(F.min("_first").alias("_least"), F.count("*").alias("_nodes")))
    found = stored(with_groups(nodes, least, "component", "_nodes")
                   .select("_same", "copies", "n_links", F.coalesce("_least", "_first").alias("component_id")))
    return with_groups(listed, found, "_same", "copies").select(
        F.col("_id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "_id").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and verdict of every embedding; the smallest vec_id of a component is kept."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
