"""Drawing documents that resemble a target corpus, by importance weights over hashed word runs.

Every run of one to three words falls into one of ``BUCKETS`` buckets.  A bucket's gain says how much more often the target
uses it than the corpus; a document's weight is the sum of its runs' gains, and a random draw in favour of high weights
picks the sample.

Line breaks never fall inside a word, so a text's runs are those inside its lines and those that cross a line break.
Corpora repeat lines: runs inside a line are counted once for each distinct line and multiplied by the number of times
it occurs, and its weight is likewise computed once and handed to every document that holds it.  Runs that cross a
break are added document by document.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kernelhouse.llm.common import as_bytes, materialize
from kernelhouse.operators.sequence import assign_sequence

BUCKETS = 10_000
LONGEST = 3           # words in the longest run
AT_ONCE = 4_000_000   # bytes of text whose words a task holds at once; a longer text is taken alone
COMMON = 1_000        # lines that make up more than one in so many of all lines are handed out by broadcast

# Bytes of a text, with A-Z in lower case and all bytes that belong to no word replaced by a space; line breaks stay.
_BYTES = bytes(b if b == 10 or b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _shift_tables(longest: int) -> np.ndarray:
    """For each length up to ``longest``, what a CRC-32 becomes when so many bytes follow, as one table per byte of it."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> 1) ^ np.where(one & 1, np.uint32(0xEDB88320), np.uint32(0))
    tables = np.empty((longest + 1, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for length in range(longest):
        tables[length + 1] = (tables[length] >> 8) ^ one[tables[length] & 255]
    return tables


_SHIFTS = _shift_tables(64)


def _followed(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The part of each CRC-32 that is left after ``length`` more bytes."""
    crc, length = crc.copy(), length.copy()
    while (far := np.flatnonzero(length >= len(_SHIFTS))).size:
        crc[far] = _followed(crc[far], np.full(far.size, len(_SHIFTS) - 1))
        length[far] -= len(_SHIFTS) - 1
    return (_SHIFTS[length, 0, crc & 255] ^ _SHIFTS[length, 1, crc >> 8 & 255]
            ^ _SHIFTS[length, 2, crc >> 16 & 255] ^ _SHIFTS[length, 3, crc >> 24])


def _runs(texts: list[bytes], crossing: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of up to ``LONGEST`` words: the text of each and its bucket, and the number of words of each text.

    ``crossing`` keeps only runs that cross a line break.
    """
    lines = [[line.split() for line in text.translate(_BYTES).split(b"\n")] for text in texts]
    words = [word for text in lines for line in text for word in line]
    counts = np.fromiter((sum(map(len, text)) for text in lines), np.int64, len(lines))
    owner = np.repeat(np.arange(len(lines)), counts)
    in_line = np.fromiter((len(line) for text in lines for line in text), np.int64)
    line = np.repeat(np.arange(len(in_line)), in_line)

    crc = np.fromiter(map(crc32, words), np.uint32, len(words))
    length = np.fromiter(map(len, words), np.int64, len(words))
    spaced = _followed(np.full(len(words), crc32(b" "), np.uint32), length) ^ crc
    at, run = np.arange(len(words)), crc
    owners, buckets = ([], []) if crossing else ([owner], [run % BUCKETS])
    for more in range(1, LONGEST):
        keep = at + more < len(words)
        at, run = at[keep], run[keep]
        # Runs of one text; across a break, all of them are followed up, since the break may come later.
        keep = owner[at] == owner[at + more]
        if crossing:
            keep &= line[at] != line[np.minimum(at + LONGEST - 1, len(words) - 1)]
        at, run = at[keep], run[keep]
        run = _followed(run, length[at + more] + 1) ^ spaced[at + more]
        wanted = line[at] != line[at + more] if crossing else slice(None)
        owners.append(owner[at][wanted])
        buckets.append(run[wanted] % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets).astype(np.int64), counts


def _portions(texts: list[bytes]):
    """Ranges of texts that hold about ``AT_ONCE`` bytes."""
    start = held = 0
    for end, text in enumerate(texts):
        if held and held + len(text) > AT_ONCE:
            yield start, end
            start, held = end, 0
        held += len(text)
    if texts:
        yield start, len(texts)


def _text_key() -> list[Column]:
    """128 bits that stand for a text or line."""
    return [F.xxhash64("text").alias("key_a"), F.xxhash64(F.lit(1), "text").alias("key_b")]


def _lines(docs: DataFrame, *carried: str) -> DataFrame:
    """Every line of every text, as ``text``."""
    return docs.where("text IS NOT NULL").select(*carried, F.explode(F.split("text", "\n")).alias("text"))


def _crossing_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its columns but the text, its words and the buckets of runs that cross a line break."""
    kept = docs.drop("text")
    schema = StructType([*kept.schema, *StructType.fromDDL("n_words bigint, crossing array<smallint>")])

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            texts = [text or b"" for text in as_bytes(batch.column("text"))]
            rest = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
            for start, end in _portions(texts):
                owner, bucket, counts = _runs(texts[start:end], crossing=True)
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], np.arange(end - start + 1))
                crossing = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bucket[order], pa.int16()))
                yield pa.RecordBatch.from_arrays([*(c.slice(start, end - start) for c in rest), pa.array(counts), crossing],
                                                 names=schema.names)

    return docs.select(*kept.columns, "text").mapInArrow(run, schema)


def _inner_runs(lines: DataFrame) -> DataFrame:
    """``bucket, runs``: runs inside lines, each line's counted once and multiplied by its ``times``."""
    def run(batches):
        import pyarrow as pa

        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts, times = as_bytes(batch.column("text")), batch.column("times").to_numpy()
            for start, end in _portions(texts):
                owner, bucket, _ = _runs(texts[start:end], crossing=False)
                np.add.at(total, bucket, times[start:end][owner])
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "runs"])

    return lines.select("text", "times").mapInArrow(run, "bucket bigint, runs bigint")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    return materialize(_lines(docs).groupBy("text").agg(F.count("*").alias("times")))


def _bucket_counts(lines: DataFrame, crossing: DataFrame) -> np.ndarray:
    """Runs of a corpus in each of the ``BUCKETS`` buckets."""
    across = crossing.select(F.explode("crossing").alias("bucket")).groupBy(F.col("bucket").cast("bigint").alias("bucket")).agg(F.count("*").alias("runs"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in _inner_runs(lines).union(across).groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        counts[row.bucket] = row.runs
    return counts


def _gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more often the target uses each bucket, with one run added to every bucket."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def _line_weights(lines: DataFrame, gains: np.ndarray) -> DataFrame:
    """``key_a, key_b, times, weight`` of every distinct line."""
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for start, end in _portions(texts):
                owner, bucket, counts = _runs(texts[start:end], crossing=False)
                # Gains are whole numbers far below 2 ** 53 in sum, so adding them as doubles is exact.
                weight = np.bincount(owner, gains[bucket], len(counts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(start, end - start) for i in range(3)), pa.array(weight)],
                                                 names=["key_a", "key_b", "times", "weight"])

    return lines.select(*_text_key(), "times", "text").mapInArrow(run, "key_a bigint, key_b bigint, times bigint, weight bigint")


def _handed_out(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """``rows`` with the weight of the line that their key stands for.

    Lines that make up more than one in ``COMMON`` of all lines are fewer than ``COMMON``, whatever the corpus, and are
    broadcast.  No other line has enough rows to crowd a task of the shuffled join.
    """
    total = weights.agg(F.sum("times")).first()[0] or 0
    often = F.col("times") * COMMON > total
    common = weights.where(often).select(F.col("key_a").alias("a"), F.col("key_b").alias("b"), F.col("weight").alias("known"))
    rare = weights.where(~often).select("key_a", "key_b", "weight")
    keyed = rows.join(F.broadcast(common), (F.col("key_a") == F.col("a")) & (F.col("key_b") == F.col("b")), "left").drop("a", "b")
    # Rows that are settled already spread over all tasks of the second join and match nothing there.
    settled = F.col("known").isNotNull()
    return (keyed.withColumn("key_a", F.when(settled, F.xxhash64("doc_id", "doc_key", "key_a")).otherwise(F.col("key_a")))
            .withColumn("key_b", F.when(settled, None).otherwise(F.col("key_b")))
            .join(rare, ["key_a", "key_b"], "left").withColumn("weight", F.coalesce("known", "weight")))


def weigh(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, doc_key, n_words, weight`` of every row of ``docs``; ``target`` needs a ``text`` column only.

    ``doc_key`` tells texts apart that share an id.  A null text has no words and weighs nothing.  With an empty target, gains
    come from the buckets' counts in ``docs`` alone.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("doc_key"))
    lines, crossing = _distinct_lines(docs), materialize(_crossing_runs(docs))
    target = target.select("text")
    gains = _gains(_bucket_counts(lines, crossing), _bucket_counts(_distinct_lines(target), _crossing_runs(target)))

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            runs = batch.column("crossing")
            owner = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
            weight = np.bincount(owner, gains[runs.flatten().to_numpy()], len(runs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array(weight)],
                                             names=["doc_id", "doc_key", "n_words", "weight"])

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("doc_key bigint, n_words bigint, weight bigint")])
    across = crossing.select("doc_id", "doc_key", "n_words", "crossing").mapInArrow(run, schema)
    inner = _handed_out(_lines(docs, "doc_id", "doc_key").select("doc_id", "doc_key", *_text_key()),
                        materialize(_line_weights(lines, gains)))
    # Equal rows are added up together and told apart again afterwards; each adds one row of runs across lines.
    whole = (across.withColumn("rows", F.lit(1)).unionByName(inner.select("doc_id", "doc_key", "weight"), allowMissingColumns=True)
             .groupBy("doc_id", "doc_key").agg(F.max("n_words").alias("n_words"), F.sum("weight").alias("weight"), F.sum("rows").alias("rows")))
    return whole.select("doc_id", "doc_key", "n_words", F.expr("weight div rows").alias("weight"),
                        F.explode(F.expr("sequence(1L, rows)")).alias("copy")).drop("copy")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Weigh all of ``docs`` and draw ``percent`` of those with ``min_words`` words or more, without replacement.

    Returns one row per row of ``docs``: ``doc_id, doc_key, n_words, n_features`` (runs of one to three words), ``weight``,
    ``score`` (weight plus Gumbel noise that depends on ``seed`` and ``doc_id`` alone) and ``rank``: the place among
    those drawn, from 1 by falling score and rising ``doc_id``, or null.
    """
    words = F.col("n_words")
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256),
                               1, 8), 16, 10).cast("double")
    scored = materialize(weigh(docs, target).select(
        "doc_id", "doc_key", "n_words",
        sum((F.greatest(words - less, F.lit(0)) for less in range(1, LONGEST)), words).cast("long").alias("n_features"), "weight",
        (F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))).cast("long").alias("score")))
    eligible = scored.where(words >= min_words)
    drawn = eligible.count() * percent // 100
    ranked = assign_sequence(eligible, [F.desc("score"), F.asc("doc_id"), F.asc("doc_key")], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(words < min_words), allowMissingColumns=True))


def drawn_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` draws, with their columns unchanged."""
    drawn = resample(docs, target, **options).where("rank IS NOT NULL").select(
        F.col("doc_id").alias("drawn_id"), F.col("doc_key").alias("drawn_key")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(F.col("drawn_id")) & (F.xxhash64(docs["text"]) == F.col("drawn_key")), "left_semi")
