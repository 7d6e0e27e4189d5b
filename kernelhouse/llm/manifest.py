"""A manifest of documents as a hash tree, with a proof for every document.

Each source has a tree over its documents in the order of their ids, and one more tree joins the sources' roots.  The
trees are worked through by time-forward processing: nodes carry a label (tree, block, place) and send what others need
of them as messages to labels.  Spark's sorted shuffle is the external priority queue that hands messages over in label
order.  In the upward sweep children send their digests to parents; in the reversed sweep parents send proofs down, each
node adding its siblings before it passes them on.  One sweep step covers ``LEVELS`` levels, so a task holds one block of
``FANOUT ** LEVELS`` nodes at a time, however many documents a source has.
"""

from __future__ import annotations

import itertools
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kernelhouse.llm.common import materialize
from kernelhouse.operators.joins import bounded_broadcast
from kernelhouse.operators.sequence import assign_sequence

FANOUT = 16
LEVELS = 3
BLOCK = FANOUT ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BATCH = 2048  # rows handed back to Spark at once

# Messages in the queue: a node's digest, or at place -1 the proof that a block's parent sends down, as pairs of text
# before and after the node's own digest for each level.
_NODE = "tree bigint, width bigint, place bigint, digest string"
_PROOF = "tree bigint, place bigint, proof array<string>"
_SETTLED = "tree bigint, leaf string, proof_sha256 string, folded_root string"


def leaf_digest(fields: tuple[str, ...] = FIELDS, **replaced: Column) -> Column:
    """SHA-256 of a row's fields, each as ``<UTF-8 bytes>:<value>``, or ``-`` for a null; ``replaced`` gives other values."""
    texts = [replaced.get(name, F.col(name)).cast("string") for name in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts))
                  .cast("binary"), 256)


def _hash(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _levels(digests: list[str], width: int) -> list[list[str]]:
    """A block's digests, level by level; ``width`` is the number of nodes in the whole tree at the lowest one."""
    levels = [digests]
    while width > 1 and len(levels) <= LEVELS:
        below, width = levels[-1], -(-width // FANOUT)
        levels.append([_hash(*below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def _siblings(level: list[str], i: int) -> tuple[str, str]:
    """The digests of a node's run before it and after it."""
    start = i - i % FANOUT
    return "".join(level[start:i]), "".join(level[i + 1:start + FANOUT])


def _in_blocks(batches):
    """Rows (tree, block, ...) that arrive in label order, one list per block."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (tree, block), members in itertools.groupby(rows, key=lambda row: row[:2]):
        yield tree, block, list(members)


def _batched(schema: StructType):
    """A function that turns rows into Arrow batches of ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def run(rows):
        import pyarrow as pa

        while part := list(itertools.islice(rows, BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*part), arrow)], schema=arrow)
    return run


def _queued(messages: DataFrame) -> DataFrame:
    """Messages handed over in the order of the labels that they are sent to."""
    return messages.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _send_up(nodes: DataFrame) -> DataFrame:
    """The nodes ``LEVELS`` levels further up, or the root where a tree has no more levels."""
    schema = StructType.fromDDL(_NODE)
    batched = _batched(schema)

    def run(batches):
        def parents():
            for tree, block, members in _in_blocks(batches):
                width = members[0][3]
                yield tree, -(-width // BLOCK), block, _levels([m[4] for m in members], width)[-1][0]
        yield from batched(parents())

    return _queued(nodes.selectExpr("tree", f"place div {BLOCK} AS block", "place", "width", "digest")).mapInArrow(run, schema)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tables of nodes above them, the last with one node per tree."""
    tables = [nodes]
    while (tables[-1].agg(F.max("width")).first()[0] or 0) > 1:
        tables.append(materialize(_send_up(tables[-1])))
    return tables


def _steps_below(members: list[tuple], proof: list[str]) -> list[list[str]]:
    """The proof of every member of a block, given the one that the block's parent sent."""
    levels = _levels([m[4] for m in members], members[0][3])
    proofs = [proof]
    for level in reversed(levels[:-1]):
        proofs = [[*_siblings(level, i), *proofs[i // FANOUT]] for i in range(len(level))]
    return proofs


def _with_proofs(nodes: DataFrame, proofs: DataFrame, carried: list[str]) -> DataFrame:
    """Messages for one reversed sweep: each block's proof from above, then its nodes with their ``carried`` columns."""
    own = nodes.selectExpr("tree", f"place div {BLOCK} AS block", "place", "width", "digest", "CAST(null AS array<string>) AS proof", *carried)
    above = proofs.selectExpr("tree", "place AS block", "-1L AS place", "null AS width", "null AS digest", "proof")
    return _queued(own.unionByName(above, allowMissingColumns=True))


def _send_down(nodes: DataFrame, proofs: DataFrame) -> DataFrame:
    """The proofs of ``nodes``, given those of the nodes ``LEVELS`` levels further up."""
    schema = StructType.fromDDL(_PROOF)
    batched = _batched(schema)

    def run(batches):
        def found():
            for tree, _, (sent, *members) in _in_blocks(batches):
                for member, proof in zip(members, _steps_below(members, sent[5])):
                    yield tree, member[2], proof
        yield from batched(found())

    return _with_proofs(nodes, proofs, []).mapInArrow(run, schema)


def _settle(leaves: DataFrame, proofs: DataFrame) -> DataFrame:
    """For every leaf the digest of its proof and the root that its claimed digest leads to."""
    schema = StructType([leaves.schema["doc_id"], *StructType.fromDDL(_SETTLED)])
    batched = _batched(schema)

    def run(batches):
        def settled():
            for tree, _, (sent, *members) in _in_blocks(batches):
                for member, proof in zip(members, _steps_below(members, sent[5])):
                    digest, doc_id, claimed = member[4], member[6], member[7]
                    folded = claimed
                    for before, after in zip(proof[::2], proof[1::2]):
                        folded = _hash(before, folded, after)
                    yield doc_id, tree, digest, _hash(*proof), folded
        yield from batched(settled())

    return _with_proofs(leaves, proofs, ["doc_id", "claimed"]).mapInArrow(run, schema)


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check each one's claimed digest against it.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (the digest that the manifest is built from) and ``claimed`` (the
    digest of the row as it is found now).  Returns one row per leaf: ``doc_id, source, leaf, subroot`` (root of the source's
    tree), ``root`` (of the whole manifest), ``proof_sha256`` (digest of all sibling digests on the way to the root),
    ``folded_root`` (what ``claimed`` leads to with these siblings) and ``verified``: whether that is the root.

    Sources are ordered by their UTF-8 bytes, null first; leaves by ``doc_id``, null first, and repeated ids by their
    digests, so equal tables have equal roots however their rows are stored.  Up to 16 consecutive nodes share a
    parent, the last of a level fewer; a lone leaf is its source's root.  An empty table gives no rows.
    """
    order = ["source", "doc_id", "leaf", "claimed"]
    numbered = assign_sequence(materialize(leaves.select(order)), order, "at", start=0)
    trees = numbered.groupBy("source").agg(F.min("at").alias("first"), F.count("*").alias("width"))
    trees = materialize(assign_sequence(trees, ["first"], "tree", start=0))
    nodes = materialize(
        numbered.join(bounded_broadcast(trees.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
        .selectExpr("tree", "width", "at - first AS place", "leaf AS digest", "doc_id", "claimed"))

    by_source = _climb(nodes)
    sources = trees.count()
    subroots = materialize(by_source[-1].selectExpr("0L AS tree", f"{sources}L AS width", "tree AS place", "digest"))
    joined = _climb(subroots)
    root = joined[-1].first()

    proofs = joined[-1].selectExpr("tree", "place", "CAST(array() AS array<string>) AS proof")
    for below in reversed(joined[:-1]):
        proofs = _send_down(below, proofs)
    proofs = proofs.selectExpr("place AS tree", "0L AS place", "proof")
    for below in reversed(by_source[1:-1]):
        proofs = _send_down(below, proofs)
    labels = trees.select("tree", "source").join(subroots.select(F.col("place").alias("tree"), F.col("digest").alias("subroot")), "tree")
    settled = _settle(nodes, materialize(proofs)).join(bounded_broadcast(materialize(labels)), "tree")
    return settled.select("doc_id", "source", "leaf", "subroot", F.lit(root.digest if root else None).cast("string").alias("root"),
                          "proof_sha256", "folded_root", (F.col("folded_root") == F.lit(root.digest if root else "")).alias("verified"))
