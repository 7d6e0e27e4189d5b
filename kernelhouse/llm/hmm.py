"""A hidden Markov language model over whole corpora.

Latent states emit symbols: each of the most frequent words is a symbol of its own, all other words share classes by
spelling, and within its class a word is as likely as its count in the whole corpus says.  Baum-Welch counts are
summed across partitions to train the states; a scaled forward recursion gives each text's exact likelihood.
The number of words that count grows with the corpus, what tasks and driver hold does not.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelhouse.llm.common import as_bytes, materialize, uniform

STATES = 6
FREQUENT = 60_000      # words that are symbols of their own
CLASSES = 1024         # spelling classes of all other words
START_STRETCHES = 1500  # stretches, about, from all parts of the documents, on which the first states are found
ROUNDS = 2             # Baum-Welch rounds over the whole training corpus
STRETCH = 512          # training reads documents in stretches of this many words; scoring reads them whole
DISCOUNT = 0.75        # taken from every rare word's count and left to unseen words of its class
END = b""              # ends every text and counts as a word; no other word is empty
SYMBOLS = FREQUENT + CLASSES


def spelling_class(word: bytes) -> int:
    return zlib.crc32(word[:1] + word[-3:]) % CLASSES


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z only) words of a text and its end."""
    return [*(text or b"").lower().split(), END]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, class, n`` over all of ``docs``; tasks pre-count in bounded tables."""
    def run(batches):
        def out(counts):
            words = list(counts)
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(map(spelling_class, words), pa.int32()),
                 pa.array(counts.values(), pa.int64())], ["word", "class", "n"])

        counts = Counter()
        for batch in batches:
            for text in as_bytes(batch.column("text")):
                counts.update(tokens(text))
                if len(counts) > 500_000:
                    yield out(counts)
                    counts.clear()
        yield out(counts)

    return (docs.select("text").mapInArrow(run, "word binary, class int, n long")
            .groupBy("word", "class").agg(F.sum("n").alias("n")))


def _most_frequent(words: DataFrame, limit: int) -> list:
    """The ``limit`` words with the highest counts, equal counts in the words' order.

    Counts fall into a few bands, of which only those that hold the wanted words are put in order; the driver gets the
    final list and no list of any task's own.
    """
    band = F.floor(F.log2("n") * 16)
    held, lowest = 0, 0
    for row in sorted(words.groupBy(band.alias("band")).agg(F.count("*").alias("words")).collect(), reverse=True):
        held, lowest = held + row.words, row.band
        if held >= limit:
            break
    top = materialize(words.where(band >= lowest).orderBy(F.desc("n"), "word").limit(limit))
    return sorted(top.collect(), key=lambda r: (-r.n, bytes(r.word)))


def _symbols(frequent):
    """Each document's symbols and, separately, the words that are not symbols of their own."""
    def run(batches):
        place = {word: i for i, word in enumerate(frequent.value)}
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            symbols, rare, rows = [], [], []
            for text in as_bytes(batch.column("text")):
                words = tokens(text)
                ids = [place.get(w, -1) for w in words]
                others = [w for w, i in zip(words, ids) if i < 0]
                ids = np.array(ids, np.int32)
                ids[ids < 0] = [FREQUENT + spelling_class(w) for w in others]
                symbols.append(ids.astype("<u2").tobytes())
                rare.append(b" ".join(others))
                rows.append(number)
                number += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), batch.column("doc_id"), batch.column("held_out"),
                 pa.array(symbols, pa.binary()), pa.array(rare, pa.binary())],
                ["row", "doc_id", "held_out", "symbols", "rare"])
    return run


def _lockstep(counts: np.ndarray):
    """Order in which to step through many sequences at once: the longest first, ever fewer of them."""
    order = np.argsort(-counts, kind="stable")
    ends = np.searchsorted(-counts[order], -np.arange(counts.max()), side="left")
    return (np.cumsum(counts) - counts)[order], ends, order


def log_likelihoods(model: dict, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Scaled forward recursion: log10 probability of each of the sequences laid end to end in ``symbols``."""
    first, active, order = _lockstep(counts)
    total = np.zeros(len(counts))
    state = np.broadcast_to(model["start"], (len(counts), len(model["start"])))
    emit, move = model["emit"], model["move"]
    for t, n in enumerate(active):
        state = (state[:n] @ move if t else state) * emit[symbols[first[:n] + t]]
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(counts))
    out[order] = total
    return out


def expected_counts(model: dict, symbols: np.ndarray, counts: np.ndarray):
    """Baum-Welch over the sequences laid end to end in ``symbols``: expected starts, moves and emissions by state."""
    first, active, _ = _lockstep(counts)
    # All first symbols, then all second ones, and so on: what one step reads and writes lies together.
    symbols = symbols[np.concatenate([first[:n] + t for t, n in enumerate(active)])]
    begins = np.cumsum(active) - active
    move = model["move"]
    emit = np.take(model["emit"].T, symbols, axis=1)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for t, (at, n) in enumerate(zip(begins, active)):
        here = slice(at, at + n)
        ahead = move.T @ forward[:, begins[t - 1]:begins[t - 1] + n] if t else model["start"][:, None]
        emit[:, here] /= (ahead * emit[:, here]).sum(axis=0)
        forward[:, here] = ahead * emit[:, here]
    moves = np.zeros_like(move)
    for t in range(len(active) - 1, 0, -1):
        here, before = (slice(begins[i], begins[i] + active[t]) for i in (t, t - 1))
        value = emit[:, here] * backward[:, here]
        moves += forward[:, before] @ value.T
        backward[:, before] = move @ value
    forward *= backward
    emissions = np.stack([np.bincount(symbols, state, SYMBOLS) for state in forward], axis=1)
    return forward[:, :active[0]].sum(axis=1), moves * move, emissions


def _model(starts, moves, emissions, overall) -> dict:
    """Probabilities from expected counts, smoothed towards the corpus as a whole."""
    emit = emissions + 50 * overall[:, None]
    return {"start": (starts + 1) / (starts + 1).sum(), "move": (moves + 1) / (moves + 1).sum(axis=1, keepdims=True),
            "emit": emit / emit.sum(axis=0)}


def _stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols laid end to end, and the lengths of the stretches they are read in."""
    counts = []
    for text in texts:
        whole, rest = divmod(len(text) // 2, STRETCH)
        counts += [STRETCH] * whole + [rest] * (rest > 0)
    return np.frombuffer(b"".join(texts), "<u2"), np.array(counts, np.int64)


def _blocks(column, tokens_at_once: int = 1_000_000):
    """A column of symbol strings in runs of bounded total length."""
    run, size = [], 0
    for text in column.to_pylist():
        run.append(text)
        size += len(text) // 2
        if size > tokens_at_once:
            yield run
            run, size = [], 0
    if run:
        yield run


def _first_states(texts: list[bytes], overall: np.ndarray) -> dict:
    """States found on a small sample, from a seeded random division of its stretches."""
    symbols, counts = _stretches(texts)
    rng = np.random.default_rng(11)
    model = _model(np.ones(STATES), np.eye(STATES) * 200.0,
                   overall[:, None] * len(symbols) * rng.uniform(0.5, 1.5, (SYMBOLS, STATES)), overall)
    for _ in range(25):
        model = _model(*expected_counts(model, symbols, counts), overall)
    return model


def _train_round(symbols: DataFrame, model: dict, overall: np.ndarray) -> dict:
    """One Baum-Welch round over all training documents."""
    shared = symbols.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        starts, moves, emissions = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((SYMBOLS, STATES))
        for batch in batches:
            for texts in _blocks(batch.column("symbols")):
                numbers, counts = _stretches(texts)
                a, b, c = expected_counts(model, numbers, counts)
                starts, moves, emissions = starts + a, moves + b, emissions + c
        # Rows past the symbols hold the moves and the starts.
        table = np.concatenate((emissions, moves, starts[None]))
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, s]) for s in range(STATES))],
                                         ["place", *(f"s{s}" for s in range(STATES))])

    columns = [f"s{s}" for s in range(STATES)]
    rows = (symbols.where("NOT held_out").select("symbols")
            .mapInArrow(run, "place long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
    table = np.zeros((SYMBOLS + STATES + 1, STATES))
    table[rows["place"]] = rows[columns]
    return _model(table[-1], table[SYMBOLS:-1], table[:SYMBOLS], overall)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` (``doc_id, text, held_out``), learning from rows that are not held out.

    A text is its words, A-Z lower-cased, and one end; a null text is an end alone.  Returns ``doc_id, held_out,
    n_tokens, n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability from
    add-one word counts) and ``score`` (the model's).  Words not seen in training are one event in the base and one
    event per spelling class in the model.  With nothing to learn from, both scores are those of empty counts.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    counts = materialize(word_counts(docs.where("NOT held_out")))
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The end of a text is always a symbol of its own, before the most frequent words.
    ended = counts.where(F.col("word") == F.lit(END)).select("n").first()
    words = counts.where(F.col("word") != F.lit(END))
    top = _most_frequent(words, FREQUENT - 1)
    frequent = [END, *(bytes(r.word) for r in top)]
    known = np.array([ended.n if ended else 0, *(r.n for r in top)], float)
    listed = spark.sparkContext.broadcast(frequent)
    symbols = materialize(docs.mapInArrow(
        _symbols(listed), "row long, doc_id long, held_out boolean, symbols binary, rare binary"))

    # Rare words: all counts stay distributed; only sums per spelling class reach the driver.
    rare = words.where("false")
    if len(top) == FREQUENT - 1:
        last, n = F.lit(bytes(top[-1].word)), top[-1].n
        rare = words.where((F.col("n") < n) | (F.col("n") == n) & (F.col("word") > last))
    mass, sorts = np.zeros((2, CLASSES))
    for r in rare.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        mass[r["class"]], sorts[r["class"]] = r.n, r.v
    overall = np.concatenate((known, np.zeros(FREQUENT - len(known)), mass)) + 0.01
    overall /= overall.sum()

    training, size = symbols.where("NOT held_out"), 2 * STRETCH
    pieces = F.expr(f"(length(symbols) - 1) div {size} + 1")
    share = min(1.0, START_STRETCHES / max(1, training.agg(F.sum(pieces)).first()[0] or 0))
    drawn = F.filter(F.sequence(F.lit(0).cast("long"), pieces - 1),
                     lambda piece: uniform("row", piece) < share)
    stretch = F.transform(drawn, lambda piece: F.struct(
        piece.alias("piece"), F.substring("symbols", (piece * size + 1).cast("int"), F.lit(size)).alias("symbols")))
    sample = [bytes(r.symbols) for r in training.select("row", F.inline(stretch)).orderBy("row", "piece").collect()]
    model = _first_states(sample, overall) if sample else _model(np.ones(STATES), np.eye(STATES), np.ones((SYMBOLS, STATES)), overall)
    for _ in range(ROUNDS if sample else 0):
        model = _train_round(symbols, model, overall)
    shared = spark.sparkContext.broadcast((model, known))

    def score(batches):
        model, known = shared.value
        base, seen = np.log10(np.concatenate((known, np.zeros(SYMBOLS - len(known)))) + 1), known > 0
        for batch in batches:
            columns = [[], [], [], []]
            for texts in _blocks(batch.column("symbols")):
                size = np.array([len(t) // 2 for t in texts])
                numbers = np.frombuffer(b"".join(texts), "<u2")
                first = np.cumsum(size) - size
                frequent = numbers < len(seen)
                columns[0].append(size)
                columns[1].append(np.add.reduceat(frequent & seen[np.where(frequent, numbers, 0)], first, dtype=np.int64))
                columns[2].append(np.add.reduceat(base[numbers], first))
                columns[3].append(log_likelihoods(model, numbers, size))
            values = [pa.array(np.concatenate(c)) for c in columns] if columns[0] else [pa.array([], k) for k in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), batch.column("held_out"), *values],
                                             ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score"])

    scored = symbols.select("row", "doc_id", "held_out", "symbols").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double")

    def spread(batches):
        for batch in batches:
            split = [Counter(words.split(b" ")) if words else {} for words in as_bytes(batch.column("rare"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("row").to_numpy(), [len(s) for s in split])),
                 pa.array([w for s in split for w in s], pa.binary()), pa.array([c for s in split for c in s.values()], pa.int64()),
                 pa.array([spelling_class(w) for s in split for w in s], pa.int32())], ["row", "word", "times", "class"])

    # Within its class, a word has its discounted count; unseen words have what the discounts left.
    left = F.array(*[F.lit(float(np.log10(DISCOUNT * v / m)) if m else 0.0) for m, v in zip(mass, sorts)])
    logs = F.array(*[F.lit(float(np.log10(m)) if m else 0.0) for m in mass])
    found = (symbols.select("row", "rare").where("length(rare) > 0")
             .mapInArrow(spread, "row long, word binary, times long, class int")
             .join(rare.select("word", "n"), "word", "left").groupBy("row")
             .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("more_known"),
                  F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"),
                  F.sum(F.col("times") * F.when(F.col("n").isNotNull(), F.log10(F.col("n") - DISCOUNT) - logs[F.col("class")])
                        .otherwise(left[F.col("class")])).alias("more_score")))
    zero = F.lit(0)
    return scored.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(int(total)).alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero) - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"))
