"""Weights and draws against a plain count of every word run."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kernelhouse.llm import resampling


def runs(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def slow_resample(docs, target):
    """Per document its runs, weight, score and rank, in the order of ``docs``."""
    found = [runs(text) for _, text in docs]
    s = Counter(b for _, f in found for b in f)
    t = Counter(b for text in target for b in runs(text)[1])
    big_s, big_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    scored = []
    for (doc_id, _), (n, f) in zip(docs, found):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * big_s / ((s[b] + 1) * big_t))) for b in f)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append([doc_id, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    eligible = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(eligible[:5 * len(eligible) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, scored), key=str)


WORDS = ["the", "The", "naïve", "x1", "ÄRGER", "日本語", "a-b", "it's", "end.", "q" * 200, "zeta", "ETA", "🙂", "_"]


def made_up_texts(n, seed):
    """Invented texts with shared lines, blank lines and lines of one word."""
    rng = random.Random(seed)
    shared = [" ".join(rng.choices(WORDS, k=k)) for k in (1, 2, 7, 15, 15)]
    for _ in range(n):
        lines = [rng.choice(shared) if rng.random() < 0.5 else " ".join(rng.choices(WORDS, k=rng.randrange(12))) for _ in range(rng.randrange(9))]
        yield rng.choice(["\n", "\r\n", "\n\n"]).join(lines)


def test_weights_and_draws(spark):
    docs = [(i * 3, text) for i, text in enumerate(made_up_texts(300, 1))] + [(1, None), (2, ""), (4, "\n"), (5, "one")]
    docs += [(7, docs[40][1])] * 3 + [(7, docs[41][1])] + [(1000 + i, docs[50][1]) for i in range(60)]
    target = [*made_up_texts(20, 2), None]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS weight", "2 AS key_a").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = [tuple(r) for r in resampling.resample(table, wanted)
           .select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()]
    assert sorted(got, key=str) == slow_resample(docs, target)
    drawn = resampling.drawn_documents(table, wanted)
    assert drawn.columns == table.columns
    assert {r.doc_id for r in drawn.collect()} == {r[0] for r in got if r[5]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert resampling.resample(none, one).count() == 0
    assert [r["rank"] for r in resampling.resample(one, none, percent=100).collect()] == [1]


@pytest.mark.parametrize("length", [0, 1, 64, 65, 500])
def test_checksums_of_joined_words(length):
    tail = bytes(i * 37 % 256 for i in range(length))
    joined = resampling._followed(np.array([zlib.crc32(b"head")], np.uint32), np.array([length])) ^ np.uint32(zlib.crc32(tail))
    assert joined[0] == zlib.crc32(b"head" + tail)
