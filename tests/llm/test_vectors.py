"""Vector search and vector near-duplicates against brute force."""

import numpy as np
import pytest

from kernelhouse.llm import prefix_forest, projection_forest


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(1500, 16))
    near = base[:60].repeat(8, axis=0) + rng.normal(size=(480, 16)) * 0.12
    return np.concatenate((base, near, base[:40], base[5:6].repeat(60, axis=0))) * rng.choice([1, 3], size=(2080, 1))


def table(spark, vectors):
    rows = [(3 * i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(-20 * i - 20, v, 1) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int").repartition(5)


def test_near_duplicates(spark, vectors, monkeypatch):
    monkeypatch.setattr(projection_forest, "LEAF", 300)
    got = {r.vec_id: r for r in projection_forest.near_duplicates(table(spark, vectors)).collect()}
    assert len(got) == len(vectors) + 5
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = near.sum(axis=1) - 1
    found = np.array([got[3 * i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    label = projection_forest.local_components(len(vectors), *np.nonzero(near))
    same = [got[3 * i].component_id == 3 * label[i] for i in range(len(vectors))]
    assert np.mean(same) > 0.99
    for i in range(5):
        r = got[-20 * i - 20]
        assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)


def test_nearest(spark, vectors, monkeypatch):
    monkeypatch.setattr(prefix_forest, "RANGE", 200)
    rows = table(spark, vectors)
    got = prefix_forest.nearest(rows, rows.where("vec_id % 20 = 0"), 20).collect()
    products = vectors @ vectors.T
    found, total = 0, 0
    by_query = {}
    for r in got:
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == set(range(0, 3 * len(vectors), 60))
    for query, answers in by_query.items():
        answers.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in answers] == list(range(1, 21))
        keys = [(-r.score, r.vec_id) for r in answers]
        assert keys == sorted(keys) and len({r.vec_id for r in answers}) == 20
        for r in answers:
            assert r.vec_id != query and r.score == pytest.approx(products[query // 3, r.vec_id // 3])
        others = np.delete(np.arange(len(vectors)), query // 3)
        last = np.sort(products[query // 3, others])[-20]
        found += sum(r.score >= last - 1e-9 for r in answers)
        total += 20
    assert found / total >= 0.9


def test_few_and_no_rows(spark):
    rows = spark.createDataFrame([(20, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = prefix_forest.nearest(rows, rows.where("vec_id = 20"), 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (2, 0.0)]
    assert {(r.vec_id, r.n_links, r.component_id) for r in projection_forest.near_duplicates(rows).collect()} == {(20, 1, 1), (1, 1, 1), (2, 0, 2)}
    assert prefix_forest.nearest(rows.where("false"), rows, 5).count() == 0
    assert projection_forest.near_duplicates(rows.where("false")).count() == 0


def test_forest_for_many_rows():
    sample = projection_forest.unit(np.random.default_rng(4).normal(size=(5000, 32)))
    forest = projection_forest.fit_splits(sample, 20_000_000, trees=2)
    assert [len(levels) for _, levels in forest] == [15, 15]
    row, leaf = projection_forest.leaves(forest, sample)
    assert set(row[leaf < 1 << 48]) == set(row[leaf >= 1 << 48]) == set(range(5000))
    assert (leaf % (1 << 48)).max() >= 1 << 14


@pytest.mark.parametrize("rows", [50_000, 1_000_000_000])
def test_trees_of_any_depth_hold_few_copies_and_find_pairs(rows):
    rng = np.random.default_rng(8)
    forest = projection_forest.fit_splits(projection_forest.unit(rng.normal(size=(5000, 64))), rows)
    one = projection_forest.unit(rng.normal(size=(1000, 64)))
    aside = rng.normal(size=one.shape)
    aside = projection_forest.unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    other = 0.9 * one + np.sqrt(1 - 0.9 ** 2) * aside
    held = [set(zip(*(part.tolist() for part in projection_forest.leaves(forest, side)))) for side in (one, other)]
    in_tree = np.array([(row, leaf >> 48) for row, leaf in held[0]])
    assert np.unique(in_tree, axis=0, return_counts=True)[1].max() <= 8
    assert len({row for row, _ in held[0] & held[1]}) > 950


def test_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(projection_forest, "LEAF", 100)
    monkeypatch.setattr(projection_forest, "BLOCK", 150)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 64))
    vectors[:1000] = vectors[0] + rng.normal(size=(1000, 64)) * 0.2
    unit = projection_forest.unit(vectors)
    row, leaf = projection_forest.leaves(projection_forest.fit_splits(unit, len(unit)), unit)
    assert (row < 1000).sum() <= 2 * 1000 * projection_forest.TREES

    sizes, compare = spark.sparkContext.accumulator(0), projection_forest._compare

    def watched(threshold):
        run = compare(threshold)

        def counted(keys, table):
            sizes.add(table.num_rows > 450)
            return run(keys, table)
        return counted

    monkeypatch.setattr(projection_forest, "_compare", watched)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in projection_forest.near_duplicates(rows).collect()}
    links = (unit[:1000] @ unit[:1000].T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(1000)])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert {got[i].component_id for i in range(1000)} == {0}
    assert sizes.value == 0


def test_nearest_among_vectors_with_one_string(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "RANGE", 10)
    monkeypatch.setattr(prefix_forest, "BLOCK", 15)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(2000, 16))
    vectors[:60] = vectors[0] + rng.normal(size=(60, 16)) * 1e-5
    largest, top = spark.sparkContext.accumulator(0), prefix_forest._top

    def watched(queries, stored, k):
        largest.add(len(queries) == 3 and 45 < len(stored) < 2000)
        return top(queries, stored, k)

    monkeypatch.setattr(prefix_forest, "_top", watched)
    # Every tree offers all vectors, so that the answers are exact.
    monkeypatch.setattr(prefix_forest, "_settle", lambda *_: float(prefix_forest.TREES))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(4)
    got = prefix_forest.nearest(rows, rows.where("vec_id < 3"), 10).collect()
    products = vectors[:3] @ vectors.T
    for query in range(3):
        products[query, query] = -np.inf
        scores = sorted((r.score for r in got if r.query_id == query), reverse=True)
        assert scores == pytest.approx(np.sort(products[query])[:-11:-1], rel=1e-12)
    assert largest.value == 0


def test_queries_visit_as_many_ranges_in_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "RANGE", 200)
    settle, top = prefix_forest._settle, prefix_forest._top
    found = []

    def unwatched(*args):
        with monkeypatch.context() as plain:
            plain.setattr(prefix_forest, "_top", top)
            return settle(*args)

    monkeypatch.setattr(prefix_forest, "_settle", unwatched)
    # Random directions: the neighbours of a vector are hardly nearer than the rest.
    vectors = np.random.default_rng(5).normal(size=(15_000, 48))
    for size in (3000, 15_000):
        made = spark.sparkContext.accumulator(0)

        def watched(queries, stored, k, made=made):
            out = top(queries, stored, k)
            made.add(len(out[0]))
            return out

        monkeypatch.setattr(prefix_forest, "_top", watched)
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors[:size])], "vec_id long, embedding array<float>").repartition(4)
        got = prefix_forest.nearest(rows, rows.where("vec_id % 20 = 0"), 20).collect()
        assert len(got) == size
        found.append(made.value / (size / 20))
        queries = vectors[:size:20].astype(np.float32).astype(float)
        products = queries @ vectors[:size].astype(np.float32).astype(float).T
        products[np.arange(len(queries)), np.arange(0, size, 20)] = -np.inf
        last = np.partition(products, -20, axis=1)[:, -20]
        assert np.mean([r.score >= last[r.query_id // 20] - 1e-9 for r in got]) >= 0.9
    assert found[1] <= 1.5 * found[0]


def test_vectors_of_unequal_length_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="1 to 2 components"):
        prefix_forest.nearest(table, table, k=1)
