"""Line marginals against a sum over all labelings, and marks of held-out documents."""

import itertools
import random

import numpy as np
import pytest

from kernelhouse.llm import line_quality


def test_marginals_sum_over_all_labelings():
    rng = np.random.default_rng(1)
    counts = np.array([1, 4, 3])
    scores, links = rng.normal(size=(counts.sum(), 2)), rng.normal(size=(2, 2))
    got, pairs = line_quality.marginals(scores, links, counts)
    expected, expected_pairs, at = [], np.zeros((2, 2)), 0
    for n in counts:
        part, total, lines, steps = scores[at:at + n], 0.0, np.zeros((n, 2)), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(part[i, y] for i, y in enumerate(labels)) + sum(links[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            for i, y in enumerate(labels):
                lines[i, y] += weight
            for a, b in zip(labels, labels[1:]):
                steps[a, b] += weight
        expected.append(lines / total)
        expected_pairs += steps / total
        at += n
    np.testing.assert_allclose(got, np.concatenate(expected))
    np.testing.assert_allclose(pairs, expected_pairs)


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up documents: good ones are sentences, bad ones also hold lines of menus and symbols."""
    rng = random.Random(6)
    words = "the river runs past old mills and quiet fields where people walk each morning".split()
    rows = []
    for doc in range(300):
        lines = [" ".join(rng.choices(words, k=14)).capitalize() + "." for _ in range(rng.randrange(2, 6))]
        if doc % 3 == 0:
            lines[1:1] = ["| HOME | >> $$$ ### CLICK CLICK CLICK {0} |".format(rng.random()) for _ in range(4)]
        rows.append((doc, "\n".join(lines), int(doc % 3 > 0), 7))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, score int").repartition(5)


def test_held_out_documents_and_odd_rows(spark, marked):
    model = line_quality.learn_quality(marked.drop("quality"), marked.where("doc_id % 5 != 0").select("doc_id", "quality"))
    scored = line_quality.score_quality(marked.where("doc_id % 5 = 0"), model, into="good")
    assert scored.columns == ["doc_id", "text", "quality", "score", "good"]
    rows = scored.collect()
    assert len(rows) == 60 and all(r.score == 7 and (r.good >= 0.5) == (r.quality == 1) for r in rows)
    odd = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "\n\n\n"), (4, "word " * 200_000), (5, "a\n" * 50_000)],
                                "doc_id long, text string")
    scores = line_quality.score_quality(odd, model).collect()
    assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if not r.text}) == 1
    assert line_quality.score_quality(odd.where("false"), model).count() == 0


def test_without_marks_every_score_is_one_half(marked):
    model = line_quality.learn_quality(marked.drop("quality"), marked.select("doc_id", "quality").where("false"))
    assert {r.score for r in line_quality.score_quality(marked, model).collect()} == {0.5}
