"""Targets against repeated resharing; taken words against the targets."""

import math
import random
from collections import defaultdict

import pytest

from kernelhouse.llm import mixing


def slow_targets(sizes, weights=(5, 2, 1), limit=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > limit * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = limit * sizes[s]
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("preference", [None, "liking"])
def test_sources_meet_their_targets(spark, preference):
    rng = random.Random(8)
    rows = []
    for source, n in (("a", 700), ("B", 90), ("é", 60), ("z", 5), (None, 80), ("empty", 4), ("😀", 40), ("￮", 40)):
        for _ in range(n):
            words = 0 if source == "empty" else int(rng.paretovariate(0.9) * 3) % 3000
            rows.append((len(rows), " \n".join(["wörd"] * words) or rng.choice([None, "", " "]), source, rng.random(), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liking double, size int").repartition(4)
    got = mixing.mix(docs, preference=preference).collect()
    assert len(got) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == len((rows[r.doc_id][1] or "").split())
        assert 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
    expected = slow_targets(sizes)
    for source, target in targets.items():
        assert target == pytest.approx(expected[source]), source
        assert abs(taken[source] - target) <= max(6, 0.01 * target), source
    assert sorted(got) == sorted(mixing.mix(docs, preference=preference).collect())
    mixed = mixing.mixed_documents(docs.drop("liking"))
    assert mixed.columns == ["doc_id", "text", "source", "size"]
    if preference is None:
        assert mixed.count() == sum(r.copies for r in got)


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert {(r.doc_id, r.target) for r in mixing.mix(docs).collect()} == {(1, 0.0), (2, 0.0)}
    assert mixing.mix(docs.where("false")).count() == 0


def test_repeated_rows_do_not_keep_others_out(spark):
    rows = []
    for source in range(12):
        ids = [1000 * source + i for i in range(100)]
        rows += [(i, "word " * 10, f"s{source:02}") for i in ids + [1000 * source + 500] * 50]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(7, 3)).collect()
    taken = defaultdict(int)
    for r in got:
        taken[r.source] += r.size * r.copies
    assert taken == {f"s{source:02}": (2100, 900)[source % 2] for source in range(12)}


def test_rates_solve_the_constraints_directly(spark):
    """Every source's rates follow one exponential of the size, found here by bisection."""
    rng = random.Random(3)
    rows = [(i, int(rng.paretovariate(1.1) * 4) % 4000 + 1, rng.choice("aabbbbbbbbc"), rng.choice([1.0, 0.5])) for i in range(900)]
    sized = spark.createDataFrame(rows, "doc_id long, size long, source string, liking double").repartition(3)
    for source in mixing._multipliers(sized, (5, 2, 1)).collect():
        members = [(size, liking) for _, size, of, liking in rows if of == source.source]

        def taken(multiplier):
            return sum(size * min(3.0, liking * math.exp(min(700.0, multiplier * size))) for size, liking in members)
        low, high = -50.0, 50.0
        for _ in range(200):
            low, high = ((low + high) / 2, high) if taken((low + high) / 2) < source.target else (low, (low + high) / 2)
        if source.target < 3 * source.source_size:
            assert source.multiplier == pytest.approx(high, rel=1e-6, abs=1e-12)
            assert taken(source.multiplier) == pytest.approx(source.target, rel=1e-8)
        else:
            assert source.multiplier == math.inf
