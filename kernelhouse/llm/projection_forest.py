"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors recursively by random projections; those close to a split go to both sides.  Splits run
where they leave the fewest pairs, and nodes no wider than the overlap stay whole, so that groups of close vectors are
not copied to both sides over and over.  On its way down a vector goes to both sides a few times at most, so trees of any
depth hold a bounded number of its copies.  Vectors are compared within leaves only, over many trees; a leaf that holds
such a group is dealt into blocks, and each two blocks are compared in a task of their own.  A pair is counted in the
first leaf that its two vectors share, which each task can tell from the leaves that travel with the vectors, so no
list of pairs is ever built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelhouse.llm.common import local_components, materialize
from kernelhouse.llm.components import connected_components
from kernelhouse.llm.vectors import distinct_vectors, matrix

TREES = 8
LEAF = 1000        # vectors in a leaf, about
OVERLAP = 0.035    # distance from a split within which a unit vector goes to both sides
SPILLS = 3         # splits at which a path goes to both sides, at most: a tree holds up to 2 ** 3 copies of a vector
SAMPLE = 20_000    # vectors on which the splits are fitted, about
BLOCK = 16_000      # vectors of a leaf that one task compares with each other or with another block, about
WORTH = 0.95       # a split must leave at most this share of a node's pairs


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares neither overflow nor vanish
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def best_cut(values: np.ndarray) -> float:
    """The threshold that leaves the fewest pairs within the two sides, overlap included; infinity for no split."""
    values = np.sort(values)
    cuts = values[np.linspace(0, len(values) - 1, min(len(values), 65)).astype(int)]
    left = np.searchsorted(values, cuts + OVERLAP, side="right")
    right = len(values) - np.searchsorted(values, cuts - OVERLAP, side="right")
    pairs = (left / len(values)) ** 2 + (right / len(values)) ** 2
    return float(cuts[pairs.argmin()]) if pairs.min() <= WORTH else np.inf


def fit_splits(sample: np.ndarray, rows: int, trees: int = TREES, seed: int = 5) -> list[tuple[np.ndarray, list[np.ndarray]]]:
    """Per tree, a direction for each level and a threshold for each node.

    Nodes that hold too little of the sample use the level's overall median, the single threshold of all levels that
    are too deep for the sample to tell nodes apart.  All vectors of a node with an infinite threshold stay together.
    """
    rng = np.random.default_rng(seed)
    depth = max(0, int(np.ceil(np.log2(max(1, rows) / LEAF))))
    forest = []
    for _ in range(trees):
        directions = rng.normal(size=(sample.shape[1], depth))
        directions /= np.linalg.norm(directions, axis=0)
        at, levels = np.zeros(len(sample), np.int64), []
        for level in range(depth):
            value = sample @ directions[:, level]
            middle = float(np.median(value))
            cuts = np.full(1 << level if level <= 12 else 1, middle)
            if level <= 12:
                order = np.argsort(at, kind="stable")
                nodes, first, count = np.unique(at[order], return_index=True, return_counts=True)
                for node, start, n in zip(nodes, first, count):
                    if n >= 8:
                        cuts[node] = best_cut(value[order[start:start + n]])
                at = 2 * at + (value > cuts[at])
            levels.append(cuts)
        forest.append((directions, levels))
    return forest


def leaves(forest, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (row, leaf) of unit vectors; a leaf's number includes its tree."""
    rows, found = [], []
    for tree, (directions, levels) in enumerate(forest):
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        spills = np.full(len(vectors), SPILLS)
        value = vectors @ directions
        for level, cuts in enumerate(levels):
            gap = value[row, level] - (cuts[node] if len(cuts) > 1 else cuts[0])
            both = (np.abs(gap) <= OVERLAP) & (spills > 0)
            left, right = both | (gap <= 0), both | (gap > 0)
            spills = spills - both
            row, node, spills = (np.concatenate((row[left], row[right])), np.concatenate((2 * node[left], 2 * node[right] + 1)),
                                 np.concatenate((spills[left], spills[right])))
        rows.append(row)
        found.append((tree << 48) + node)
    return np.concatenate(rows), np.concatenate(found)


def _sizes(forest):
    """How many vectors of each batch a leaf gets."""
    def run(batches):
        for batch in batches:
            vectors = matrix(batch.column("vector"))
            if len(vectors):
                leaf, n = np.unique(leaves(forest.value, unit(vectors))[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(n)], ["leaf", "n"])
    return run


def _deal(forest, crowded):
    """Every vector once for each of its leaves, with the leaf's number of blocks."""
    def run(batches):
        large, blocks = crowded.value
        for batch in batches:
            vectors = unit(matrix(batch.column("vector")))
            if not len(vectors):
                continue
            row, leaf = leaves(forest.value, vectors)
            order = np.lexsort((leaf, row))
            row, leaf = row[order], leaf[order]
            ends = np.cumsum(np.bincount(row, minlength=len(vectors)))
            own = [part.tobytes() for part in np.split(leaf, ends[:-1])]
            raw = [v.tobytes() for v in vectors]
            split = np.ones(len(leaf), np.int64)
            if len(large):
                place = np.searchsorted(large, leaf).clip(max=len(large) - 1)
                split = np.where(large[place] == leaf, blocks[place], 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), batch.column("node").take(row), batch.column("copies").take(row),
                 pa.array([raw[r] for r in row], pa.binary()), pa.array([own[r] for r in row], pa.binary()), pa.array(split)],
                ["leaf", "node", "copies", "vector", "leaves", "blocks"])
    return run


def _compare(threshold: float):
    """Within a leaf's block or between two, count the links first seen in this leaf and connect linked vectors."""
    def run(keys, table):
        leaf, low, high = (key.as_py() for key in keys)
        node = table.column("node").to_numpy()
        copies = table.column("copies").to_numpy()
        vectors = np.frombuffer(b"".join(table.column("vector").to_pylist()), float).reshape(len(node), -1)
        before = [np.frombuffer(x, np.int64) for x in table.column("leaves").to_pylist()]
        before = [x[x < leaf] for x in before]
        width = max(map(len, before))
        # Leaves before this one, padded with numbers that match nothing.
        before = np.stack([np.concatenate((x, np.full(width - len(x), -1 - i))) for i, x in enumerate(before)])
        links, label = np.zeros(len(node), np.int64), np.arange(len(node))
        block = table.column("block").to_numpy()
        one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
        step = max(1, 4_000_000 // len(node))
        for at in range(0, len(one), step):
            rest = other[at:] if low == high else other
            a, b = np.nonzero(vectors[one[at:at + step]] @ vectors[rest].T >= threshold)
            a, b = one[a + at], rest[b]
            if low == high:
                a, b = a[a < b], b[a < b]
            for part in range(0, len(a), 200_000):
                x, y = a[part:part + 200_000], b[part:part + 200_000]
                for column in range(width):
                    new = ~(before[x, column, None] == before[y]).any(axis=1)
                    x, y = x[new], y[new]
                links += np.bincount(x, copies[y], len(node)).astype(np.int64) + np.bincount(y, copies[x], len(node)).astype(np.int64)
                label = local_components(len(node), np.concatenate((np.arange(len(node)), x)), np.concatenate((label, y)))
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "other": node[label[some]]})
    return run


def near_duplicates(table: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row of ``table``: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when the cosine of their angle, in double precision, is at least ``threshold``; no pair below it
    links, and the forest finds nearly all others.  ``n_links`` counts the other rows linked directly, equal vectors
    included; ``component_id`` is the smallest id reachable; ``kept`` marks the rows that have their own.  Vectors
    that are null, zero or hold null or non-finite components link with nothing.  All vectors need one length.
    """
    spark = table.sparkSession
    nodes = distinct_vectors(table, id_col, vector_col)
    rows = nodes.count()
    share = min(1.0, SAMPLE / max(1, rows))
    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < max(1, int(share * 1_000_000))).select("vector", "node")
    sample = np.array([r.vector for r in sorted(drawn.collect(), key=lambda r: r.node)]) if rows else np.empty((0, 1))
    forest = spark.sparkContext.broadcast(fit_splits(unit(sample), rows) if len(sample) else [])
    large = (nodes.select("vector").mapInArrow(_sizes(forest), "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n"))
             .where(F.col("n") > BLOCK).orderBy("leaf").collect())
    crowded = spark.sparkContext.broadcast((np.array([r.leaf for r in large], np.int64),
                                            np.array([-(-r.n // BLOCK) for r in large], np.int64)))
    # A vector meets every block of its leaf, its own included.
    dealt = (nodes.mapInArrow(_deal(forest, crowded), "leaf long, node long, copies long, vector binary, leaves binary, blocks long")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "met")).withColumn("high", F.greatest("block", "met")).drop("blocks", "met"))
    found = materialize(dealt.groupBy("leaf", "low", "high")
                        .applyInArrow(_compare(threshold), "node long, links long, other long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "other"))
    one = F.lit(1)
    known = (nodes.join(links, "node", "left").join(groups, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - one).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))
    ids = table.select(F.col(id_col).cast("long").alias(id_col), vector.alias("vector"))
    return ids.join(known, "vector", "left").select(
        id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", id_col).alias("component_id")).withColumn("kept", F.col(id_col) == F.col("component_id"))
