"""Scores against sums over all state paths and plain word counts; held-out texts must gain from the states."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from kernelhouse.llm import hmm


def test_forward_recursion_sums_all_paths():
    rng = np.random.default_rng(1)
    model = {"start": rng.dirichlet(np.ones(3)), "move": rng.dirichlet(np.ones(3), 3), "emit": rng.dirichlet(np.ones(5), 3).T}
    sequences = [[0, 1, 4, 2], [3], [2, 2]]
    got = hmm.log_likelihoods(model, np.concatenate(sequences), np.array([4, 1, 2]))
    for sequence, value in zip(sequences, got):
        total = 0
        for path in itertools.product(range(3), repeat=len(sequence)):
            p = model["start"][path[0]]
            for a, b in itertools.pairwise(path):
                p *= model["move"][a, b]
            total += p * math.prod(model["emit"][s, q] for s, q in zip(sequence, path))
        assert value == pytest.approx(math.log10(total))


def test_expected_counts_weigh_all_paths():
    rng = np.random.default_rng(2)
    model = {"start": rng.dirichlet(np.ones(2)), "move": rng.dirichlet(np.ones(2), 2), "emit": rng.dirichlet(np.ones(4), 2).T}
    sequences = [[2], [0, 1, 3, 1], [1, 1], [3, 0, 0, 2]]
    starts, moves, emissions = np.zeros(2), np.zeros((2, 2)), np.zeros((hmm.SYMBOLS, 2))
    for sequence in sequences:
        paths = list(itertools.product(range(2), repeat=len(sequence)))
        weights = np.array([model["start"][p[0]] * math.prod(model["move"][a, b] for a, b in itertools.pairwise(p))
                            * math.prod(model["emit"][q, s] for q, s in zip(sequence, p)) for p in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            starts[path[0]] += weight
            for a, b in itertools.pairwise(path):
                moves[a, b] += weight
            for symbol, state in zip(sequence, path):
                emissions[symbol, state] += weight
    got = hmm.expected_counts(model, np.concatenate(sequences), np.array([len(s) for s in sequences]))
    for value, expected in zip(got, (starts, moves, emissions)):
        assert value == pytest.approx(expected)


@pytest.mark.parametrize("frequent", [60_000, 30])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(hmm, "FREQUENT", frequent)
    monkeypatch.setattr(hmm, "SYMBOLS", frequent + hmm.CLASSES)
    rng = random.Random(6)
    topics = [[f"{t}{i}" for i in range(40)] for t in "abé"]
    texts = [None, "", " ", "Never seen", "x " * 3000]
    texts += [" ".join(rng.choices(rng.choice(topics), k=rng.randrange(1, 80))) for _ in range(300)]
    rows = [(i, t, i % 5 == 3, i) for i, t in enumerate(texts)] + [(9, texts[9], False, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, row int").repartition(5)
    got = hmm.score_texts(docs).collect()
    assert len(got) == len(rows)
    split = {i: [*(t or "").lower().split(), ""] for i, t, _, _ in rows}
    counts = Counter(w for i, _, out, _ in rows if not out for w in split[i])
    total = sum(counts.values())
    gain = 0
    for r in got:
        words = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        gain += (r.score - r.base_score) * (r.held_out and r.doc_id > 4)
    assert gain > 100


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", True), (2, None, None)], "doc_id long, text string, held_out boolean")
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in hmm.score_texts(docs).collect()} == {(1, 3, 0, 0), (2, 1, 0, 0)}
    assert hmm.score_texts(docs.where("false")).count() == 0


def test_first_states_see_all_parts_of_long_texts(spark, monkeypatch):
    seen, first_states = [], hmm._first_states

    def watched(texts, overall):
        seen.extend(texts)
        return first_states(texts, overall)

    monkeypatch.setattr(hmm, "_first_states", watched)
    docs = spark.createDataFrame([(i, "a b " * 300 + "c d " * 400, False) for i in range(3)],
                                 "doc_id long, text string, held_out boolean")
    assert hmm.score_texts(docs).count() == 3
    assert sorted(len(text) // 2 for text in seen) == [377] * 3 + [hmm.STRETCH] * 6
    assert len(set(np.frombuffer(b"".join(seen), "<u2"))) == 5
