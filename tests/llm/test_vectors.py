"""Exact search and whitening of vectors against plain numpy."""

import numpy as np
import pytest

from engagelens.llm import vector_search
from engagelens.llm.eigenpairs import leading_eigenpairs
from engagelens.llm.vector_search import largest_products
from engagelens.llm.vectors import finite, whole
from engagelens.llm.whitening import whitened

SCHEMA = "vec_id long, vector array<long>, score string"


def padded(rows):
    width = max(len(vector) for _, vector in rows)
    return {key: np.array(vector + [0] * (width - len(vector))) for key, vector in rows}


@pytest.mark.parametrize("block", [512, 40])
def test_search_equals_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "_LEAST_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block // 4)
    draw = np.random.default_rng(1)
    vectors = draw.integers(-9, 9, (400, 10)).tolist()
    vectors[50:250] = [vectors[50]] * 200  # many copies, all tied
    vectors[7], vectors[8] = [], [5, 5, 5]
    rows = list(enumerate(vectors, 1000))
    more = [(1000, None), (None, vectors[3]), rows[5], rows[5]]
    table = spark.createDataFrame([(*row, "x") for row in rows + more], SCHEMA)
    got = largest_products(table, table.where("vec_id % 7 = 0"), 5).collect()
    each = padded(rows)
    want = {
        (key, rank, other, score)
        for key, x in each.items()
        if key % 7 == 0
        for rank, (score, other) in enumerate(
            sorted(((int(x @ y), k) for k, y in each.items() if k != key), key=lambda t: (-t[0], t[1]))[:5], 1
        )
    }
    assert {tuple(row) for row in got} == want
    assert len(got) == len(want)


def test_search_with_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2], "x"), (2, [3, -4], "x")], SCHEMA)
    assert [tuple(row) for row in largest_products(table, table.where("vec_id = 1")).collect()] == [(1, 1, 2, -5)]
    assert largest_products(table, table.limit(0)).count() == 0
    assert largest_products(table.limit(0), table.limit(0)).count() == 0


def test_only_finite_vectors_count(spark):
    vectors = [[0.5, -0.01], [float("nan")], [float("inf"), 1.0], [None], None, []]
    table = spark.createDataFrame([(v,) for v in vectors], "v array<float>").where(finite("v"))
    assert [row[0] for row in table.select(whole("v", 64)).collect()] == [[32, -1], []]


def test_eigenpairs_equal_those_of_the_whole_matrix():
    draw = np.random.default_rng(2)
    for size, values in [(1, [2.0]), (5, [4, 3, 3, 1, 0]), (64, draw.random(64)), (150, 9 / np.arange(1, 151))]:
        turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
        whole_matrix = (turn * values) @ turn.T
        got, pairs = leading_eigenpairs(lambda x, a=whole_matrix: a @ x, size, 16)
        np.testing.assert_allclose(got, np.sort(values)[::-1][:16], atol=1e-12)
        np.testing.assert_allclose(whole_matrix @ pairs, pairs * got, atol=1e-11)


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.integers(-50, 50, (120, 20)) * np.arange(1, 21) + 1_000_000).tolist()
    rows = [*enumerate(vectors), (500, vectors[0]), (501, vectors[0]), (502, None)]
    got = whitened(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)).collect()
    assert len(got) == 122 * 16
    x = np.array(vectors)
    far = len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh((far / len(x)).T @ (far / len(x)) / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    want = far / len(x) @ axes[:, :16] / np.sqrt(values[:16])
    coordinates = np.zeros((503, 16))
    for row in got:
        coordinates[row.vec_id, row.component - 1] = row.whitened
        assert row.n == 120 and row.identity_error < 1e-10
        assert row.deviation == (far[row.vec_id if row.vec_id < 500 else 0] ** 2).sum()
        assert abs(row.explained - values[row.component - 1] / values.sum()) < 1e-12
    signs = np.sign((coordinates[:120] * want).sum(axis=0))
    np.testing.assert_allclose(coordinates[:120], want * signs, atol=1e-9)
    np.testing.assert_array_equal(coordinates[500], coordinates[0])


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [1, 2], "x"), (2, [1, 2], "x"), (3, None, "x")], SCHEMA)
    assert whitened(table).count() == 0
    assert whitened(table.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1, 2], "x"), (2, [2, 4], "x")], SCHEMA)
    assert {(row.vec_id, row.component, round(abs(row.whitened), 9)) for row in whitened(line).collect()} == {(1, 1, 1), (2, 1, 1)}
