"""Removed passages against a direct search over all windows."""

import random

import pytest

from kernelhouse.llm import repeats


def slow(docs, length):
    least = {}
    for doc, text in docs:
        words = (text or "").encode().split()
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            least[key] = min(doc, least.get(key, doc))
    out = []
    for doc, text in docs:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - length + 1):
            if least[tuple(words[i:i + length])] < doc:
                gone.update(range(i, i + length))
        out.append((doc, len(words), len(gone), [w.decode() for i, w in enumerate(words) if i not in gone]))
    return sorted(out, key=str)


@pytest.mark.parametrize("length, crowd", [(50, 1000), (50, 3), (12, 3), (4, 1000)])
def test_same_words_go_as_in_a_direct_search(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(repeats, "GROUP_RUNS", crowd)
    rng = random.Random(length)
    vocabulary = [f"wörd{i}" for i in range(2000)]
    passages = [rng.choices(vocabulary, k=k) for k in (length - 1, length, length + 1, 3 * length)]
    texts = [None, "", " \n", "one", "a b " * 90, "a b " * 40 + "c", " a\tb\n" * 60]
    for _ in range(40):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += rng.choices(vocabulary, k=rng.randrange(60)) + rng.choice(passages)
        texts.append(rng.choice([" ", "\n"]).join(words))
    texts += [texts[-1], texts[-1], "\x1f\x85  " * 70]
    order = rng.sample(range(1000), len(texts))
    docs = list(zip(order, texts)) + [(order[20], texts[20]), (order[21], texts[30])]
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, at int, version string")
    got = sorted(((r.doc_id, r.n_words, r.n_removed, [w.decode() for w in (r.text or "").encode().split()])
                  for r in repeats.remove_repeats(df.repartition(4), length).collect()), key=str)
    assert got == slow(docs, length)
    assert sum(r[2] for r in got) > 1000


def test_empty_table_and_missing_ids(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (5, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in repeats.remove_repeats(docs, 5).collect())
    assert got == [("4", 0), ("5", 7), ("None", 0), ("None", 0)]
    assert repeats.remove_repeats(docs.where("false"), 5).count() == 0


def test_documents_that_repeat_a_line_stay_out_of_the_trees(spark, monkeypatch):
    sizes, trees = spark.sparkContext.accumulator(0), repeats._trees

    def watched(length):
        run = trees(length)

        def counted(batches):
            def seen():
                for batch in batches:
                    sizes.add(sum(len(text.split()) for text in batch.column("text").to_pylist()))
                    yield batch
            return run(seen())
        return counted

    monkeypatch.setattr(repeats, "_trees", watched)
    line = "the same short line "
    docs = [(3, line * 12_000), (1, "one " + line * 9000), (2, "a few words before " + line * 20 + "and after")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.text.split()) for r in repeats.remove_repeats(df).collect()), key=str)
    assert got == slow(docs, 50)
    assert got[2][1:3] == (48_000, 48_000)
    assert sizes.value < 1000
