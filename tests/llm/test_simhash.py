"""Fingerprint groups against a brute-force comparison of all pairs."""

import random

import pytest
import xxhash

from kernelhouse.llm import simhash
from kernelhouse.llm.components import connected_components


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, bits=3):
    root = {d: d for d in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: find(d) for d in ids}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "One", "one two", "one two three", "É x y z", "a " * 30_000]
    for _ in range(25):
        base = rng.choices(vocabulary, k=400)
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(7 * i, t, "x", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fp string, component int").repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {7 * i: slow_fingerprint(t) for i, t in enumerate(texts)}
    groups = slow_groups(prints)
    assert got == {d: (f"{prints[d]:016x}", groups[d]) for d in prints}
    assert len(set(groups.values())) < len(texts) - 20
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


@pytest.mark.parametrize("block", [2048, 5])
def test_crowded_halves_lose_no_link(spark, monkeypatch, block):
    """Fingerprints that share one half all land under one key; splitting the key keeps the groups."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(3)
    values = {(9 << 32) | sum(1 << rng.randrange(12) for _ in range(rng.randrange(6))) for _ in range(150)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << 40) for v in list(values)[:40]} | {rng.getrandbits(63) for _ in range(50)}
    prints = dict(enumerate(sorted(values)))
    nodes = spark.createDataFrame([(n, v if v < 1 << 63 else v - (1 << 64)) for n, v in prints.items()],
                                  "node long, fp long")
    got = {n: n for n in prints}
    got |= {r.node: r.component for r in connected_components(simhash.link_fingerprints(nodes)).collect()}
    assert got == slow_groups(prints)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d")],
                                 "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in simhash.drop_near_duplicates(docs).collect()) == ["1", "1", "None"]
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_long_chain_is_one_component(spark):
    n = 200
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 1000), (None, 3), (7, 6)], "x long, y long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(i, 0) for i in range(n + 1)}


def test_another_text_under_a_copys_id_stays(spark):
    docs = spark.createDataFrame([(1, "some words that two documents share"), (2, "some words that two documents share"), (2, "quite another text, found nowhere else")],
                                 "doc_id long, text string")
    assert {(r.doc_id, r.text[:5]) for r in simhash.drop_near_duplicates(docs).collect()} == {(1, "some "), (2, "quite")}
