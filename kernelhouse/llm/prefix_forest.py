"""Nearest neighbours by largest inner product from a forest of hash prefixes.

In each tree every vector has a long string of hash bits, and the tree is the sorted array of these strings, cut into
ranges that share a prefix.  A query descends to the prefix of its own string and then climbs in all trees at once, always
to the prefix that it misses by the least, until the prefixes reached hold enough candidates.  What is "enough" is measured
beforehand by comparing some queries with all vectors.  Where neighbours are hard to tell from other vectors, queries need
a large share of the table; prefixes are then shorter, so that a query reaches about as many of them in a table of any size.
A range crowded by many vectors is dealt into blocks, and its queries visit each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kernelhouse.llm.common import materialize, uniform
from kernelhouse.llm.vectors import distinct_vectors, matrix
from kernelhouse.operators.joins import bounded_broadcast

TREES = 3
BITS = 48
RANGE = 500          # vectors in one range of a sorted array, at least about
VISITS = 24          # ranges that a query reaches in all trees, at most about
BLOCK = 200_000      # vectors of a range that one task searches, about; fewer if they have over 64 components
SAMPLE = 20_000      # vectors on which hash thresholds are fitted, about; ranges take more in large tables
TRIALS = 100         # queries, about, compared with all vectors to settle the number of candidates
RECALL = 0.95        # share of true neighbours that the candidates of these queries must hold


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component makes all vectors equally long, so that the largest product is the smallest angle."""
    vectors = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (vectors * vectors).sum(axis=1)))
    return np.concatenate((vectors, rest[:, None]), axis=1)


def margins(model: dict, vectors: np.ndarray, query: bool = False) -> np.ndarray:
    """How far each vector lies above the threshold of each hash bit; queries are not lifted."""
    if query:
        size = np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True) / size
        full = np.concatenate((vectors, np.zeros((len(vectors), 1))), axis=1)
    else:
        full = lifted(vectors, model["longest"])
    return full @ model["planes"] - model["cuts"]


def strings(model: dict, vectors: np.ndarray) -> np.ndarray:
    """A hash string per vector and tree, as a number whose highest bit comes first."""
    bits = (margins(model, vectors) > 0).reshape(len(vectors), TREES, BITS)
    return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def fit(sample: np.ndarray, longest: float, seed: int = 9) -> dict:
    """Hash planes and the thresholds that halve the sample."""
    rng = np.random.default_rng(seed)
    model = {"longest": longest, "planes": rng.normal(size=(sample.shape[1] + 1, TREES * BITS))}
    model["cuts"] = np.median(lifted(sample, longest) @ model["planes"], axis=0)
    return model


def prefixes(drawn: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest prefixes that hold at most ``share`` of the sorted strings: lowest string, length and share of each."""
    found, left = [], [(0, len(drawn), 0)]
    while left:
        start, end, length = left.pop()
        low = int(drawn[start]) >> (BITS - length) << (BITS - length)
        if end - start <= max(1, share * len(drawn)) or length == BITS:
            found.append((low, length, (end - start) / len(drawn)))
            continue
        middle = start + int(np.searchsorted(drawn[start:end], low + (1 << (BITS - length - 1))))
        left += [(s, e, length + 1) for s, e in ((middle, end), (start, middle)) if s < e]
    low, length, held = zip(*found)
    return np.array(low, np.int64), np.array(length), np.array(held)


def lay_out(model: dict, share: float) -> None:
    """Cut every tree into ranges that hold about ``share`` of all vectors, judged by the strings drawn."""
    model["share"] = share
    model["ranges"] = [prefixes(model["sorted"][:, tree], share) for tree in range(TREES)]
    model["first"] = np.cumsum([0] + [len(low) for low, _, _ in model["ranges"]])


def cells(model: dict, hashes: np.ndarray) -> np.ndarray:
    """The range of every string, per tree; ranges are numbered through all trees."""
    return np.stack([model["first"][tree] + np.searchsorted(low[1:], hashes[:, tree], side="right")
                     for tree, (low, _, _) in enumerate(model["ranges"])], axis=1)


def climb(model: dict, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per query, all ranges in the order in which it reaches them, and the share of vectors offered up to each.

    A query misses a prefix by the squares of its margins at the bits that differ.
    """
    missed, at = [], np.arange(BITS)
    for tree, (low, length, _) in enumerate(model["ranges"]):
        margin = asked[:, tree * BITS:(tree + 1) * BITS]
        bits, inside = (low[:, None] >> (BITS - 1 - at) & 1).astype(bool), at < length[:, None]
        missed.append(np.minimum(margin, 0) ** 2 @ (inside & bits).T.astype(float)
                      + np.maximum(margin, 0) ** 2 @ (inside & ~bits).T.astype(float))
    order = np.argsort(np.concatenate(missed, axis=1), axis=1, kind="stable")
    return order, np.cumsum(np.concatenate([held for _, _, held in model["ranges"]])[order], axis=1)


def visited(offered: np.ndarray, enough: float) -> np.ndarray:
    """How many ranges each query reaches until it is offered enough."""
    return np.minimum((offered < enough * (1 - 1e-9)).sum(axis=1) + 1, offered.shape[1])


def _strings_of(nodes: DataFrame, model: dict, size: int, rows: int) -> np.ndarray:
    """The hash strings of about ``size`` of the vectors."""
    shared = nodes.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                hashes = strings(shared.value, matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([pa.array([h.tobytes() for h in hashes], pa.binary())], ["hashes"])

    some = nodes.where(uniform("node") < size / rows).select("vector").mapInArrow(run, "hashes binary").toArrow()
    return np.frombuffer(b"".join(some.column("hashes").to_pylist()), np.int64).reshape(-1, TREES)


def offered(model: dict, queries: np.ndarray) -> np.ndarray:
    """Per query and prefix length 0 to ``BITS``, the share of all vectors under its prefixes, summed over trees."""
    out = np.zeros((len(queries), BITS + 1))
    for length in range(BITS + 1):
        low = queries >> (BITS - length) << (BITS - length)
        for tree in range(TREES):
            column = model["sorted"][:, tree]
            out[:, length] += (np.searchsorted(column, low[:, tree] + (1 << (BITS - length)))
                               - np.searchsorted(column, low[:, tree])) / len(column)
    return out


def depth(model: dict, queries: np.ndarray) -> np.ndarray:
    """The longest prefix length at which all trees together offer enough candidates."""
    enough = offered(model, queries) >= model["enough"]
    return BITS - enough[:, ::-1].argmax(axis=1)


def _top(queries: np.ndarray, vectors: np.ndarray, k: int):
    """Per query, the rows with the ``k`` largest products, and ties with the last of them."""
    products = queries @ vectors.T
    if products.shape[1] <= k:
        return np.repeat(np.arange(len(queries)), products.shape[1]), np.tile(np.arange(products.shape[1]), len(queries)), products.ravel()
    # The k-th largest of every few products is no larger than the k-th largest of all, and quicker to find.
    every = max(1, min(16, products.shape[1] // (64 * k)))
    part = products[:, ::every]
    last = np.partition(part, part.shape[1] - k, axis=1)[:, -k]
    # A little room, as the final products are summed in another order.
    q, v = np.nonzero(products >= (last - 1e-12 * np.abs(last))[:, None])
    score = products[q, v]
    if every > 1:
        last = score[np.lexsort((-score, q))][np.searchsorted(q, np.arange(len(queries))) + k - 1]
        near = score >= (last - 1e-12 * np.abs(last))[q]
        q, v, score = q[near], v[near], score[near]
    return q, v, score


def _settle(nodes: DataFrame, model: dict, trials: np.ndarray, own: np.ndarray, k: int) -> float:
    """The share of vectors, summed over trees, that must be offered to hold ``RECALL`` of the true neighbours.

    Ranges are laid out anew, with shorter prefixes, while queries would have to visit too many.
    """
    shared = nodes.sparkSession.sparkContext.broadcast((model, trials))

    def run(batches):
        model, trials = shared.value
        for batch in batches:
            vectors = matrix(batch.column("vector"))
            if not len(vectors):
                continue
            q, v, score = _top(trials, vectors, k + 1)
            hashes = strings(model, vectors)
            yield pa.RecordBatch.from_arrays([pa.array(q), batch.column("node").take(v), pa.array(score),
                                              pa.array([h.tobytes() for h in hashes[v]], pa.binary())], ["q", "node", "score", "hashes"])

    best = Window.partitionBy("q").orderBy(F.desc("score"), "node")
    rows = (nodes.select("node", "vector").mapInArrow(run, "q long, node long, score double, hashes binary")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).collect())
    rows = [r for r in rows if r.node != own[r.q]]
    if not rows:
        return 0.0
    asked = margins(model, trials, query=True)
    q = np.array([r.q for r in rows])
    hashes = np.stack([np.frombuffer(r.hashes, np.int64) for r in rows])
    while True:
        order, offered = climb(model, asked)
        place = np.argsort(order, axis=1)[q[:, None], cells(model, hashes)].min(axis=1)
        enough = float(np.quantile(offered[q, place], RECALL))
        visits = visited(offered, enough).mean()
        if visits <= 1.05 * VISITS:
            return enough
        lay_out(model, model["share"] * max(1.05, (visits / VISITS) ** 0.5))


def nearest(table: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``table`` found for each row of ``queries``: ``query_id, rank``, the id and ``score``.

    Nearest is the largest inner product in double precision, ties going to the smaller id; a query is no neighbour
    of its own id.  Vectors that are null, zero or hold null or non-finite components neither ask nor answer.  Equal
    vectors are indexed once and all answer.  All rows are indexed; samples only shape the index.
    """
    spark = table.sparkSession
    nodes = distinct_vectors(table, id_col, vector_col, members=k + 1)
    asking = distinct_vectors(queries, id_col, vector_col, members=1).select("node", "vector")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows, longest = nodes.agg(F.count("*"), F.max(norm)).first()
    schema = f"query_id long, rank int, {id_col} long, score double"
    if not rows:
        return spark.createDataFrame([], schema)

    def drawn(df, size, total):
        share = max(1, int(min(1.0, size / max(1, total)) * 1_000_000))
        found = df.where(F.pmod(F.xxhash64("node", F.lit(size)), F.lit(1_000_000)) < share).select("node", "vector").collect()
        found = sorted(found, key=lambda r: r.node) or df.select("node", "vector").limit(1).collect()
        return np.array([r.node for r in found]), np.array([r.vector for r in found], float)

    sample = drawn(nodes, SAMPLE, rows)[1]
    model = fit(sample, longest)
    # Ranges grow with the root of the table, as every query is compared with all their prefixes.
    least = max(RANGE, rows ** 0.5)
    hashes = _strings_of(nodes, model, max(SAMPLE, 10 * rows / least), rows)
    model["sorted"] = np.sort(hashes if len(hashes) else strings(model, sample), axis=0)
    lay_out(model, least / rows)
    own, trials = drawn(asking, TRIALS, asking.count())
    # One tree at least offers more than k vectors.
    model["enough"] = max(_settle(nodes, model, trials, own, k) if len(trials) else 0.0, min(1.0, 2 * (k + 1) / rows) * TREES)
    shared = spark.sparkContext.broadcast(model)

    def sizes(batches):
        for batch in batches:
            if batch.num_rows:
                cell, n = np.unique(cells(shared.value, strings(shared.value, matrix(batch.column("vector")))), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n)], ["cell", "n"])

    def index(batches):
        for batch in batches:
            if batch.num_rows:
                for cell in cells(shared.value, strings(shared.value, matrix(batch.column("vector")))).T:
                    yield pa.RecordBatch.from_arrays([pa.array(cell), batch.column("node"), batch.column("vector")], ["cell", "node", "vector"])

    def ask(batches):
        model = shared.value
        step = max(1, 4_000_000 // int(model["first"][-1]))
        for batch in batches:
            for some in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                order, offered = climb(model, margins(model, matrix(some.column("vector")), query=True))
                row, place = np.nonzero(np.arange(order.shape[1]) < visited(offered, model["enough"])[:, None])
                yield pa.RecordBatch.from_arrays([pa.array(order[row, place]), some.column("node").take(pa.array(row)),
                                                  some.column("vector").take(pa.array(row))], ["cell", "query", "vector"])

    def search(keys, stored, asked):
        found = [[], [], []]
        if stored.num_rows and asked.num_rows:
            node, query = stored.column("node").to_numpy(), asked.column("query").to_numpy()
            vectors, wanted = (matrix(side.column("vector").combine_chunks()) for side in (stored, asked))
            step = max(1, 8_000_000 // len(vectors))
            for at in range(0, len(wanted), step):
                q, v, score = _top(wanted[at:at + step], vectors, k + 1)
                for column, value in zip(found, (query[at:at + step][q], node[v], score)):
                    column.append(value)
        kinds = (np.int64, np.int64, float)
        return pa.table(dict(zip(("query", "node", "score"), (np.concatenate(c) if c else np.empty(0, t) for c, t in zip(found, kinds)))))

    def dealt(df, source, run, name):
        # Copies of vectors travel in the type in which they are stored.
        kind = "array<float>" if dict(source.dtypes)[vector_col] == "array<float>" else "array<double>"
        return (df.select("node", F.col("vector").cast(kind).alias("vector"))
                .mapInArrow(run, f"cell long, {name} long, vector {kind}"))

    stored, asked = dealt(nodes, table, index, "node"), dealt(asking, queries, ask, "query")
    block = max(1, BLOCK * 64 // max(64, sample.shape[1]))
    crowded = bounded_broadcast(materialize(
        nodes.select("vector").mapInArrow(sizes, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
        .where(F.col("n") > block).select("cell", F.ceil(F.col("n") / block).alias("blocks"))))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    stored = stored.join(crowded, "cell", "left").withColumn("block", F.pmod(F.xxhash64("node"), blocks)).drop("blocks")
    asked = (asked.join(crowded, "cell", "left")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("blocks"))
    pairs = (stored.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block")).applyInArrow(search, "query long, node long, score double")
             .groupBy("query", "node").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    pairs = pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= 2 * k + 2).drop("place")
    # The exact measure, always summed in the same order, on the original vectors.
    product = F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    scored = (materialize(pairs).join(nodes.select("node", "ids", F.col("vector").alias("b")), "node")
              .join(asking.select(F.col("node").alias("query"), F.col("vector").alias("a")), "query")
              .select("query", "ids", product.alias("score")))
    # Every query row with this vector gets the answers, without itself.
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))
    ids = (queries.select(F.col(id_col).cast("long").alias("query_id"), vector.alias("vector")).distinct()
           .join(asking.select("vector", F.col("node").alias("query")), "vector").select("query_id", "query"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (ids.join(scored, "query").select("query_id", F.explode("ids").alias(id_col), "score")
            .where(F.col(id_col) != F.col("query_id")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", id_col, "score"))
