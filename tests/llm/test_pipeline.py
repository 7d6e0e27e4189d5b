"""The stages from raw documents to packed sequences over small stored tables with odd rows."""

import random

import pytest

import corpus_pipeline
from kernelhouse.llm.common import read

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
EXTRA = ", score string, n_words int, N_removed int, size int, fp long, component_id int, document string, copies int"


def write(spark, folder, rows):
    """Store documents, each with further columns whose names the stages use themselves, and their marks."""
    filled = [(*r, "kept", r[0], 1, 2, 3, 4, "kept", 5) for r in rows]
    spark.createDataFrame(filled, COLUMNS + EXTRA).write.parquet(f"{folder}/documents.parquet")
    marks = [(r[0], int("$$$" not in (r[1] or ""))) for r in rows]
    spark.createDataFrame(marks, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def made_up_documents():
    rng = random.Random(9)
    words = [a + b + c for a in ("ri", "mo", "ta", "se") for b in ("ver", "lin", "dor", "kas") for c in ("", "s", "en", "ot")]

    def lines(n):
        return "\n".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(n))

    rows = [(i, lines(12), "en", ("a", "b", None)[i % 3]) for i in range(60)]
    passage = lines(6)
    rows += [(100 + i, lines(8) + "\n" + passage + "\n" + lines(8), None, "a") for i in range(4)]
    rows += [(200 + i, rows[i][1], "en", "b") for i in range(3)]
    rows += [(300 + i, "\n".join("| >> $$$ ### BUY BUY BUY {} |".format(rng.random()) for _ in range(9)), "en", "b") for i in range(20)]
    rows += [(400, None, None, None), (401, "", "en", "a"), (402, lines(6000), "en", "a")]
    return [(*r, None if r[1] is None else len(r[1])) for r in rows], passage


def test_each_stage_takes_effect_and_keeps_columns(spark, tmp_path):
    rows, passage = made_up_documents()
    write(spark, tmp_path, rows)
    docs, seen = read(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)))
        seen[name] = docs.collect()
        if name != "packing":
            assert docs.schema.simpleString() == before.schema.simpleString()
            assert all((r.score, r.n_words, r.N_removed, r.size, r.document) == ("kept", r.doc_id, 1, 2, "kept") for r in seen[name])
    ids = {name: {r.doc_id for r in found} for name, found in seen.items()}
    clean = {r[0] for r in rows if r[0] < 200 or r[0] == 402}
    assert clean | {200, 201, 202} <= ids["quality"] and not ids["quality"] & set(range(300, 320))
    assert clean <= ids["near_duplicates"] and not ids["near_duplicates"] & {200, 201, 202}
    cut = {r.doc_id: r for r in seen["repeated_passages"]}
    holders = [i for i in range(100, 104) if " ".join(passage.split()) in " ".join(cut[i].text.split())]
    assert clean <= cut.keys() and holders == [100]
    assert all(r.n_chars == len(r.text) for r in cut.values() if r.text)
    assert ids["source_mix"] <= ids["repeated_passages"]
    tokens = {r.doc_id: r.doc_tokens for r in seen["packing"]}
    copies = {doc: sum(r.doc_id == doc for r in seen["source_mix"]) for doc in tokens}
    assert sum(r.length for r in seen["packing"]) == sum(n * copies[doc] for doc, n in tokens.items())
    assert tokens.keys() == ids["source_mix"]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 2])
def test_empty_and_null_tables(spark, tmp_path, rows):
    filled = [(*r, *[None] * 8) for r in rows]
    spark.createDataFrame(filled, COLUMNS + EXTRA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.length == 1 for r in packed) and len(packed) <= 3 * len(rows)
