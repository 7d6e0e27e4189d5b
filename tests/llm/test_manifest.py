"""The manifest against one that is built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from kernelhouse.llm import jobs, manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text=None):
    values = [row[0], row[2], row[3], row[4], row[1] if text is None else text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of ``nodes`` and for each the siblings on its way up, as (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % 16
            paths[i].append((nodes[start:place], nodes[place + 1:start + 16]))
        nodes, at = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [place // 16 for place in at]
    return nodes[0], paths


def slow_manifest(rows, found):
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[2] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: tree([leaf_of(r) for r in members[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    expected = []
    for source, top in zip(sources, tops):
        for row, path in zip(members[source], trees[source][1]):
            folded = leaf_of(row, found(row))
            for before, after in path + top:
                folded = digest(*before, folded, *after)
            proof = digest(*(d for before, after in path + top for d in before + after))
            expected.append((row[0], leaf_of(row), trees[source][0], root, proof, folded, folded == root))
    return sorted(expected)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 1}, {"b": 17}, {"a": 16, "B": 33, "é": 300, "": 2, None: 1},
                                   {f"s{i}": 1 + i % 2 for i in range(40)}])
def test_proofs(spark, monkeypatch, sizes):
    # Blocks of 256 nodes, so that a few hundred leaves take several sweeps.
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "BLOCK", 256)
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            i = len(rows)
            rows.append((i * 7919 % 100_003, None if i % 11 == 5 else f"Tëxt {i}", source, "en" if i % 3 else None, i if i % 4 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").repartition(4)
    # Some texts are altered on purpose.
    docs = docs.withColumn("found", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    got = jobs.manifest_checks(docs, "found").drop("source").collect()

    def found(row):
        return row[1].lower() if row[0] % 5 == 0 and row[1] else row[1]
    assert sorted(map(tuple, got)) == slow_manifest(rows, found)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a", "s", "en", 1)] * 3 + [(1, "b", "s", "en", 1), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    got = jobs.manifest_checks(docs, "text").collect()
    assert len(got) == 5 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert {r.root for r in jobs.manifest_checks(docs.repartition(3), "text").collect()} == {got[0].root}
    assert jobs.manifest_checks(docs.where("false"), "text").count() == 0
