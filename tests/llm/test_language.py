"""Language identification against code lengths worked out byte by byte."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kernelhouse.llm import language

# Made-up languages: words drawn from different letters.
LETTERS = {"aa": "aeioutnrs", "bb": "kwzyxuoij", "cc": "бвгдежаои"}


def text_of(rng, lang, words=40):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randrange(2, 8))) for _ in range(words))


def slow_bits(texts, word):
    """Code length of a word under one language's counts, one context at a time."""
    counts = defaultdict(Counter)
    for text in texts:
        for w in text.encode().split():
            padded = b" " + w + b" "
            for at in range(1, len(padded)):
                for order in range(language.ORDER + 1):
                    counts[order, padded[max(0, at - order):at]][padded[at]] += 1
    padded, bits = b" " + word + b" ", 0.0
    for at in range(1, len(padded)):
        for order in range(language.ORDER, -1, -1):
            seen = counts.get((order, padded[max(0, at - order):at]))
            if not seen:
                continue
            total = sum(seen.values()) + len(seen)
            if padded[at] in seen:
                bits += math.log2(total / seen[padded[at]])
                break
            bits += math.log2(total / len(seen))
        else:
            bits += 8
    return bits


def test_code_lengths_match_a_search_byte_by_byte():
    rng = random.Random(4)
    samples = {lang: [text_of(rng, lang) for _ in range(3)] for lang in LETTERS}
    trees = language.ContextTrees({lang: [t.encode() for t in texts] for lang, texts in samples.items()})
    words = [w for lang in LETTERS for w in text_of(rng, lang, 8).encode().split()] + [b"q", b"123", "日本".encode()]
    expected = [[slow_bits(samples[lang], w) for lang in trees.languages] for w in words]
    np.testing.assert_allclose(trees.code_lengths(words), expected)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(8)
    rows = [(i, text_of(rng, lang), lang, "x") for i, lang in enumerate(list(LETTERS) * 30)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(5)


def test_held_out_texts_and_odd_rows(spark, documents):
    trees = language.learn_languages(documents.where("doc_id % 4 != 2"))
    held = {r.doc_id: r for r in language.identify_languages(documents.where("doc_id % 4 = 2"), trees).collect()}
    assert all(r.lang_pred == list(LETTERS)[doc % 3] and 0.5 < r.score <= 1 for doc, r in held.items())
    long = "aeiou " * 200_000
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " 12 !? "), (None, "zzz kwk"), (5, long), (5, long)],
                                "doc_id long, text string")
    got = [(r.doc_id, r.lang_pred) for r in language.identify_languages(odd, trees).collect()]
    assert sorted(got, key=str) == [(1, "und"), (2, "und"), (3, "und"), (5, "aa"), (5, "aa"), (None, "bb")]
    assert language.identify_languages(odd.where("false"), trees).count() == 0


def test_nothing_to_learn_from(documents):
    trees = language.learn_languages(documents.withColumn("lang", documents.lang.substr(1, 0)).where("false"))
    assert trees is None
    assert {(r.lang_pred, r.score) for r in language.identify_languages(documents, trees).collect()} == {("und", 0.0)}
