"""Shards of equal length, each with the sources' overall proportions."""

from collections import Counter, defaultdict

import pytest

from kernelhouse.llm import interleaving


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string").repartition(5)


def test_every_shard_holds_the_mixture(spark):
    sizes = {"a": 700, "b": 301, "é": 97, None: 50, "rare": 3}
    rows = [(len(sizes) * 10_000 + i * 7, "t", source, "own") for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = table(spark, rows)
    got = interleaving.interleave(docs, shards=8).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert {r.shard for r in got} == {"own"}
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard_].append(r.slot)
        mixture[r.shard_][r.source] += 1
    assert sorted(slots) == list(range(8))
    counts = [len(s) for s in slots.values()]
    assert max(counts) - min(counts) <= 1
    for shard in range(8):
        assert sorted(slots[shard]) == list(range(len(slots[shard])))
        for source, n in sizes.items():
            assert abs(mixture[shard][source] - n / 8) <= 2, (shard, source)
    # The first half of a shard is mixed like the whole.
    half = Counter(r.source for r in got if r.shard_ == 3 and r.slot < counts[3] // 2)
    assert abs(half["a"] - 700 / 16) <= 2 and abs(half["b"] - 301 / 16) <= 2
    assert sorted(got, key=str) == sorted(interleaving.interleave(docs.repartition(3), shards=8).collect(), key=str)
    other = {r.doc_id: (r.shard_, r.slot) for r in interleaving.interleave(docs, shards=8, seed=7).collect()}
    assert sum(other[r.doc_id] != (r.shard_, r.slot) for r in got) > len(got) * 0.9


@pytest.mark.parametrize("n", [0, 1, 5, 9])
def test_few_repeated_and_null_rows(spark, n):
    docs = table(spark, [(None if i % 3 == 0 else 4, None if i % 2 else "x", None, None) for i in range(n)])
    got = interleaving.interleave(docs.drop("shard"), shards=4).collect()
    assert len(got) == n
    counts = Counter(r.shard for r in got)
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(4) for i in range(counts[s])]
    assert not n or max(counts.values()) - min(counts[s] for s in range(4)) <= 1


def test_written_shards_keep_their_order(spark, tmp_path):
    docs = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(40)], "doc_id long, source string")
    interleaving.write_shards(docs, str(tmp_path / "shards"), shards=2)
    one = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert sorted(r.slot for r in one.collect()) == list(range(20))
    assert set(one.columns) == {"doc_id", "source", "slot"}
