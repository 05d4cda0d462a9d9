"""The best items of every user, against the products of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from engagelens.operators import top_items


@pytest.mark.parametrize("n", [1, 2, 5])
def test_top_items_equal_all_products(spark, monkeypatch, n):
    monkeypatch.setattr(top_items, "BLOCK", 16)
    monkeypatch.setattr(top_items, "FIRST_ITEMS", 8)
    monkeypatch.setattr(top_items, "ITEMS_PER_TASK", 100)
    rng = np.random.default_rng(3)
    users = rng.normal(0.3, 1, (120, 4)).astype("float32")
    items = (rng.normal(0.3, 1, (300, 4)) * rng.uniform(0.1, 2, (300, 1))).astype("float32")
    users[0] = 0
    schema = "id int, features array<float>"
    left, right = (
        spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], schema) for x in (users, items)
    )
    got = {}
    for row in top_items.top_items(left, right, n).orderBy("user", "rank").collect():
        got.setdefault(row["user"], []).append((row["rank"], row["item"], row["score"]))
    assert set(got) == set(range(120))
    products = users.astype("float64") @ items.astype("float64").T
    for user, rows in got.items():
        assert [rank for rank, _, _ in rows] == list(range(1, n + 1))
        assert len({item for _, item, _ in rows}) == n
        assert [score for *_, score in rows] == pytest.approx(sorted(products[user])[::-1][:n], abs=1e-5)


def test_fewer_items_than_asked_for(spark):
    one = spark.createDataFrame([(7, [1.0, -2.0])], "id int, features array<float>")
    assert [tuple(r) for r in top_items.top_items(one, one, 3).select("user", "rank", "item", "score").collect()] == [
        (7, 1, 7, 5.0)
    ]
