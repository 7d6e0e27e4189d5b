"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint's 64 bits are cut into two halves.  If two fingerprints differ in at most three bits, one half
differs in at most one, so every fingerprint looks up its own half and the halves one bit away in a table of all
halves, and each match is verified on all 64 bits.  Equal fingerprints are one table entry, whatever their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelhouse.llm.common import as_bytes, local_components, materialize
from kernelhouse.llm.components import connected_components

# Entries under one half beyond this number are dealt to several tasks; every lookup then visits each of them.
BLOCK = 2048


def fingerprint(words: list[bytes], shingle: int) -> int:
    """64-bit SimHash of the word shingles; a bit is set if more than half of the shingle hashes have it."""
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in spans), np.uint64, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fp`` (the fingerprint's bits as a signed long) of every whole text.

    Letters A-Z are lower-cased; a null, empty or blank text has fingerprint zero, a text of fewer words than a
    shingle is hashed whole.
    """
    def run(batches):
        for batch in batches:
            values = [fingerprint((text or b"").lower().split(), shingle) for text in as_bytes(batch.column("text"))]
            fp = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(fp)], ["doc_id", "text_key", "fp"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
            .mapInArrow(run, "doc_id long, text_key long, fp long"))


def _match(max_bits: int):
    """Task code: over rows sorted by lookup key, link every lookup to the table entries within ``max_bits``."""
    def links(table, probe):
        """Spanning edges between the nodes of one key's table entries and lookups."""
        ids, at = np.unique(np.concatenate((table[:, 1], probe[:, 1])), return_inverse=True)
        t, p = at[:len(table)], at[len(table):]
        label = np.arange(len(ids))
        step = max(1, 2_000_000 // len(table))
        for i in range(0, len(probe), step):
            near = np.bitwise_count((probe[i:i + step, 0, None] ^ table[None, :, 0]).view(np.uint64)) <= max_bits
            x, y = np.nonzero(near)
            label = local_components(len(ids), np.concatenate((np.arange(len(ids)), p[i:i + step][x])),
                                     np.concatenate((label, t[y])))
        linked = label != np.arange(len(ids))
        return ids[linked], ids[label[linked]]

    def run(batches):
        rest = None

        def solve(rows):
            key = np.flatnonzero((rows[1:, 2:4] != rows[:-1, 2:4]).any(axis=1)) + 1
            starts, ends = np.concatenate(([0], key)), np.concatenate((key, [len(rows)]))
            tables = np.add.reduceat(rows[:, 4] == 0, starts)
            for s, e, n in zip(starts, ends, tables):
                if n and e - s - n > 1:  # an entry's own lookup alone links nothing
                    yield links(rows[s:s + n, :2], rows[s + n:e, :2])

        def out(found):
            found = list(found)
            a = np.concatenate([x for x, _ in found] or [np.empty(0, np.int64)])
            b = np.concatenate([y for _, y in found] or [np.empty(0, np.int64)])
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                             for c in ("fp", "node", "key", "block", "lookup")], axis=1)
            rows = rows if rest is None else np.concatenate((rest, rows))
            if not len(rows):
                continue
            # The last key may go on in the next batch.
            other = np.flatnonzero((rows[:, 2:4] != rows[-1, 2:4]).any(axis=1))
            cut = other[-1] + 1 if len(other) else 0
            rest = rows[cut:]
            if cut:
                yield out(solve(rows[:cut]))
        if rest is not None and len(rest):
            yield out(solve(rest))

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges that connect all of ``node, fp`` (distinct fingerprints) lying within ``max_bits`` (3 at most)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find fingerprints up to 3 bits apart")
    half = F.lit((1 << 32) - 1)
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("fp").bitwiseAND(half).alias("value")),
                    F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("fp", 32).alias("value")))
    halves = (prints.select("node", "fp", F.explode(sides).alias("h"))
              .select("node", "fp", (F.col("h.value") * 2 + F.col("h.side")).alias("key")))
    # Only unset bits are flipped: of two halves one bit apart, one has the bit unset and finds the other.
    flips = F.expr("filter(transform(sequence(1, 32), i -> key | shiftleft(1L, i)), k -> k != key)")
    lookups = halves.select("node", "fp", F.explode(F.concat(F.array("key"), flips)).alias("key"))
    crowded = (halves.groupBy("key").count().where(F.col("count") > BLOCK)
               .select("key", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    table = (halves.join(crowded, "key", "left")
             .select("fp", "node", "key", F.pmod(F.xxhash64("fp"), F.coalesce("blocks", F.lit(1))).alias("block"),
                     F.lit(0).alias("lookup")))
    asked = (lookups.join(crowded, "key", "left")
             .select("fp", "node", "key",
                     F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)).alias("block"),
                     F.lit(1).alias("lookup")))
    return (table.union(asked).repartition("key", "block").sortWithinPartitions("key", "block", "lookup")
            .mapInArrow(_match(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Every document's ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` reachable.

    Documents link when their fingerprints differ in at most ``max_bits`` bits.  Texts without words share
    fingerprint zero and link like any others.  Rows repeated in ``docs`` are repeated in the result; an empty
    table gives an empty result; a row without ``doc_id`` has no component; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle))
    nodes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"))
    found = connected_components(link_fingerprints(nodes, max_bits))
    groups = (nodes.join(found, "node", "left")
              .select("fp", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(groups, "fp", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_key"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document, the smallest ``doc_id``, of each group of near-duplicates.

    All columns stay as they are.  Rows that repeat the kept ``doc_id`` and rows without one stay too.  Of several texts
    under one ``doc_id``, only those go that copy a smaller one's.
    """
    copies = near_duplicates(docs, shingle, max_bits).where("doc_id != component_id").select(
        F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key"))
    return docs.join(copies, (docs["doc_id"] == F.col("copy_id")) & (F.xxhash64(docs["text"]) == F.col("copy_key")), "left_anti")
