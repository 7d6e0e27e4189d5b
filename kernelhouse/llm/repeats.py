"""Removal of long passages that earlier documents already hold, by suffix trees over partitions of the text.

Only suffixes whose first ``length`` words, their *opening*, occur again matter, and trees are needed no deeper than
that.  Suffixes are dealt into trees that fit one task's memory:

* first by an *anchor*, the 10-word sequence with the smallest hash in the opening.  Equal openings share it, and so do
  most neighbouring suffixes, which therefore travel as one run of text;
* where an anchor has too many suffixes for one tree, by their first ``PREFIX`` words as well;
* where these are still too many, by all words of the opening.  Such a group is one deep node, whose smallest document
  is found by a combining aggregate.

Groups found in a single document can have no repeat and are dropped before any text moves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelhouse.llm.common import as_bytes, materialize, with_fields

GRAM = 10            # words of an anchor
PREFIX = 25          # first words that divide the suffixes of a crowded anchor
GROUP_RUNS = 1000    # runs of text in one tree; more are divided by longer prefixes
GROUP_SUFFIXES = 40_000  # suffixes in one tree, likewise: a document that repeats itself has many under one anchor
PIECE = 20_000       # suffixes of a crowded anchor that are gathered at once
BATCH_BYTES = 8_000_000  # text gathered before it is passed on
_SPAN = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _sequences(h: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, from the hashes of the words."""
    sums = np.zeros(len(h) - width + 1, np.uint64)
    for i in range(width):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + h[i:i + len(sums)]
    sums ^= sums >> np.uint64(29)
    sums *= np.uint64(0xBF58476D1CE4E5B9)
    return sums ^ (sums >> np.uint64(32))


def anchors(h: np.ndarray, length: int) -> np.ndarray:
    """The anchor of each suffix of at least ``length`` words, from the hashes of the words."""
    n = len(h) - length + 1
    if n < 1:
        return np.empty(0, np.int64)
    gram = min(GRAM, length)
    # The smallest of each stretch of ``span`` values, by doubling.
    span, low, width = length - gram + 1, _sequences(h, gram), 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[:n], low[span - width:span - width + n]).view(np.int64)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _anchor_rows(length: int):
    """Each document's anchors and how many of its suffixes each one has."""
    def run(batches):
        for batch in batches:
            found = [np.unique(anchors(_hashes(text.split()), length), return_counts=True)
                     for text in as_bytes(batch.column("text"))]
            if found:
                row = pa.array(np.repeat(np.arange(len(found)), [len(keys) for keys, _ in found]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), batch.column("version").take(row),
                     *(pa.array(np.concatenate(part).astype(np.int64)) for part in zip(*found))],
                    ["doc_id", "version", "key", "suffixes"])
    return run


def _deal(length: int):
    """Text for the trees: runs of suffixes by anchor or, where that is crowded, single openings by their first words.

    ``starts`` are the places in the document at which the text begins.  The first words of a single opening, which its
    group has in common, travel as one digest.
    """
    fields = [("key", pa.int64()), ("single", pa.bool_()), ("doc_id", pa.int64()), ("version", pa.int64()),
              ("starts", pa.list_(pa.int64())), ("text", pa.binary())]
    prefix = min(PREFIX, length)

    def openings(words, keys, start, end):
        found = defaultdict(list)
        for at in range(start, end):
            common = xxhash.xxh3_128_hexdigest(b" ".join(words[at:at + prefix])).encode()
            found[int(keys[at]), b" ".join([common, *words[at + prefix:at + length]])].append(at)
        return found.items()

    def dealt(words, wanted, crowded):
        h = _hashes(words)
        key, first_words = anchors(h, length), _sequences(h, prefix).view(np.int64)
        order = np.argsort(wanted)
        wanted, crowded = np.array(wanted)[order], np.array(crowded)[order]
        at = np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)
        kind = np.where(wanted[at] == key, 1 + crowded[at], 0)  # 0: in this document alone, 1: fits, 2: crowded
        edges = np.flatnonzero((kind[1:] != kind[:-1]) | ((kind[1:] == 1) & (key[1:] != key[:-1]))) + 1
        for start, end in pairwise([0, *edges.tolist(), len(key)]):
            if kind[start] == 1:
                yield int(key[start]), False, [start], b" ".join(words[start:end + length - 1])
            elif kind[start] == 2:
                for piece in range(start, end, PIECE):
                    for (name, text), starts in openings(words, first_words, piece, min(piece + PIECE, end)):
                        yield name, True, starts, text

    def run(batches):
        for batch in batches:
            rows, size = [], 0
            columns = (batch.column(name).to_pylist() for name in ("doc_id", "version", "keys", "crowded"))
            for text, doc, version, wanted, crowded in zip(as_bytes(batch.column("text")), *columns):
                for key, single, starts, part in dealt(text.split(), wanted, crowded):
                    rows.append((key, single, doc, version, starts, part))
                    size += len(part)
                    if size > BATCH_BYTES:
                        yield _batch(rows, fields)
                        rows, size = [], 0
            yield _batch(rows, fields)
    return run


def _batch(rows: list[tuple], fields) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def _trees(length: int):
    """Per tree, the suffixes below a node at depth ``length`` that also has a leaf in a smaller document."""
    fields = [("doc_id", pa.int64()), ("version", pa.int64()), ("starts", pa.list_(pa.int64()))]

    def repeated(group):
        found = defaultdict(list)
        leaves = []
        for number, (*_, text) in enumerate(group):
            words = text.split(b" ")
            leaves += [(words[at:at + length], number, at) for at in range(len(words) - length + 1)]
        # Sorted suffixes are the tree's leaves in order; those equal in ``length`` words hang below one deep node.
        leaves.sort(key=lambda leaf: leaf[0])
        start = 0
        for end in range(1, len(leaves) + 1):
            if end < len(leaves) and leaves[end][0] == leaves[start][0]:
                continue
            if end - start > 1:
                least = min(group[number][0] for _, number, _ in leaves[start:end])
                for _, number, at in leaves[start:end]:
                    if group[number][0] > least:
                        found[number] += [place + at for place in group[number][2]]
            start = end
        return [(*group[number][:2], starts) for number, starts in found.items()]

    def run(batches):
        key, group = None, []
        for batch in batches:
            found = []
            columns = (batch.column(name).to_pylist() for name in ("key", "doc_id", "version", "starts"))
            for name, *row in zip(*columns, as_bytes(batch.column("text"))):
                if name != key:
                    found += repeated(group)
                    key, group = name, []
                group.append(row)
            yield _batch(found, fields)
        yield _batch(repeated(group), fields)
    return run


def _cut(length: int, names: list[str], counts: tuple[str, str]):
    """Take the words covered by repeated suffix openings out of each text."""
    def run(batches):
        for batch in batches:
            texts, totals, removed = [], [], []
            for text, starts in zip(as_bytes(batch.column("text")), batch.column("starts of repeats").to_pylist()):
                total = len((text or b"").split())
                if not starts or total < length:
                    texts.append(text)
                    totals.append(total)
                    removed.append(0)
                    continue
                spans = _SPAN.findall(text)
                if starts[0] < 0:  # a copy of an earlier text
                    starts = range(len(spans) - length + 1)
                edge = np.zeros(len(spans) + 1, np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, np.array(starts) + length, -1)
                gone = np.cumsum(edge)[:-1] > 0
                texts.append(b"".join(span for span, out in zip(spans, gone.tolist()) if not out))
                totals.append(len(spans))
                removed.append(int(gone.sum()))
            new = {"text": pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(batch.schema.field("text").type),
                   counts[0]: pa.array(totals, pa.int64()), counts[1]: pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in names], names)
    return run


def repeated_openings(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, version, starts``: word positions whose next ``length`` words also start in a smaller document.

    ``docs`` has ``doc_id``, ``text`` and ``version``, which tells apart texts stored under one ``doc_id``.  A copy of
    a smaller document's whole text has the single position -1 and takes no part in the trees: whatever it shares
    with others, the smaller document shares too.
    """
    docs = docs.where("text IS NOT NULL")
    digests = materialize(docs.select("doc_id", "version", F.md5("text").alias("digest")))
    original = digests.groupBy("digest").agg(F.min("doc_id").alias("least"))
    copies = materialize(digests.join(original, "digest").where("doc_id > least").select("doc_id", "version"))
    found = materialize(docs.mapInArrow(_anchor_rows(length), "doc_id long, version long, key long, suffixes long")
                        .join(copies, ["doc_id", "version"], "left_anti"))
    wanted = (found.join(_shared(found), "key").groupBy("doc_id", "version")
              .agg(F.collect_set(F.struct("key", "crowded")).alias("w"))
              .select("doc_id", "version", F.col("w.key").alias("keys"), F.col("w.crowded").alias("crowded")))
    dealt = materialize(docs.join(wanted, ["doc_id", "version"]).mapInArrow(
        _deal(length), "key long, single boolean, doc_id long, version long, starts array<long>, text binary"))
    single = dealt.where("single")
    single = materialize(single.join(_shared(single.withColumn("suffixes", F.size("starts"))), "key"))
    nodes = single.where("crowded").select(F.md5("text").alias("opening"), "doc_id", "version", "starts")
    least = nodes.groupBy("opening").agg(F.min("doc_id").alias("least"))
    return (_in_trees(dealt.where("NOT single"), length)
            .union(_in_trees(single.where("NOT crowded"), length - min(PREFIX, length) + 1))
            .union(nodes.join(least, "opening").where("doc_id > least").select("doc_id", "version", "starts"))
            .union(copies.withColumn("starts", F.array(F.lit(-1).cast("long")))))


def _shared(found: DataFrame) -> DataFrame:
    """The groups that several documents have, and whether they are too large for one tree."""
    return (found.groupBy("key")
            .agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), F.count("*").alias("n"),
                 F.sum("suffixes").alias("suffixes"))
            .where("lo < hi")
            .select("key", ((F.col("n") > GROUP_RUNS) | (F.col("suffixes") > GROUP_SUFFIXES)).alias("crowded")))


def _in_trees(texts: DataFrame, length: int) -> DataFrame:
    return (texts.select("key", "doc_id", "version", "starts", "text").repartition("key").sortWithinPartitions("key")
            .mapInArrow(_trees(length), "doc_id long, version long, starts array<long>"))


def remove_repeats(docs: DataFrame, length: int = 50, counts: tuple[str, str] = ("n_words", "n_removed")) -> DataFrame:
    """``docs`` without passages of ``length`` or more words that a document with a smaller ``doc_id`` also holds.

    A word goes if any ``length`` consecutive words around it also occur in a smaller document as given; matching
    is exact, and word boundaries are ASCII white space.  Returns all columns, with white space between kept words
    as it was, and two ``counts``, of words before and of words removed, which replace columns of these names.  Null texts stay null
    and count no words; repeats within one document, under one ``doc_id`` or in a row without ``doc_id`` remove
    nothing.
    """
    docs = docs.drop(*counts)
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
    starts = (repeated_openings(texts.where("doc_id IS NOT NULL"), length)
              .groupBy("doc_id", "version").agg(F.flatten(F.collect_list("starts")).alias("starts")))
    schema = with_fields(docs, **dict.fromkeys(counts, "long"))
    found = docs.alias("d").join(starts.alias("s"), (F.col("d.doc_id") == F.col("s.doc_id"))
                                 & (F.xxhash64("d.text") == F.col("s.version")), "left")
    return (found.select(*(F.col(f"d.`{c}`") for c in docs.columns), F.col("s.starts").alias("starts of repeats"))
            .mapInArrow(_cut(length, schema.names, counts), schema))
