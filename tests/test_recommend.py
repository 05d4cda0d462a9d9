"""Factor model: id indexing, shape, cold start, and accuracy on a planted structure."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from engagelens.operators import recommend


def planted_ratings(spark, users=60, items=40, seed=7):
    """Ratings from a hidden rank-2 taste structure plus small noise, bigint ids."""
    rng = random.Random(seed)
    u_f = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(users)]
    i_f = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(items)]
    rows = []
    for u in range(users):
        for i in range(items):
            if rng.random() < 0.5:
                score = 3.0 + u_f[u][0] * i_f[i][0] + u_f[u][1] * i_f[i][1] + rng.gauss(0, 0.1)
                rows.append((3_000_000_000 + u, 5_000_000_000 + i, float(score)))
    return spark.createDataFrame(rows, "user_id long, item_id long, rating float")


def test_id_index_is_dense_and_unique(spark):
    ids = spark.range(500).select((F.col("id") * 7_000_000_019).alias("user_id"))
    idx = recommend.id_index(ids.union(ids), "user_id", "u", buckets=16).collect()
    assert sorted(r.u for r in idx) == list(range(500))
    assert len({r.user_id for r in idx}) == 500
    again = {r.user_id: r.u for r in recommend.id_index(ids, "user_id", "u", buckets=16).collect()}
    assert again == {r.user_id: r.u for r in idx}


def test_factors_shape(spark):
    ratings = planted_ratings(spark)
    model = recommend.fit_als(ratings)
    factors = model.factors().collect()
    kinds = {(r.kind, r.id) for r in factors}
    assert len(kinds) == len(factors)
    assert {k for k, _ in kinds} == {"user", "item"}
    assert all(len(r.features) == 10 for r in factors)
    assert min(r.id for r in factors if r.kind == "user") >= 3_000_000_000


def test_als_beats_item_mean_on_planted_structure(spark):
    ratings = planted_ratings(spark)
    train, test = recommend.train_test(ratings)
    model = recommend.fit_als(train)
    als = recommend.rmse(model.predict(test)).first()
    base = recommend.rmse(recommend.item_mean_predictions(train, test)).first()
    assert als.n == base.n > 0
    assert als.rmse < base.rmse


def test_cold_start_rows_drop_and_rmse_is_null(spark):
    schema = "user_id long, item_id long, rating float"
    train = spark.createDataFrame([(1, 10, 4.0), (2, 11, 3.0), (1, 11, 2.0)], schema)
    unseen = spark.createDataFrame([(99, 10, 5.0)], "user_id long, item_id long, rating float")
    model = recommend.fit_als(train)
    scored = model.predict(unseen)
    assert scored.count() == 0
    assert tuple(recommend.rmse(scored).first()) == (None, 0)


def test_recommend_two_distinct_items(spark):
    model = recommend.fit_als(planted_ratings(spark))
    recs = model.recommend(2).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, {})[r.rank] = (r.item_id, r.score)
    assert len(by_user) == 60
    for ranks in by_user.values():
        assert set(ranks) == {1, 2}
        assert ranks[1][0] != ranks[2][0]
        assert ranks[1][1] >= ranks[2][1]


def test_keyed_split_drops_null_ratings(spark):
    ratings = spark.createDataFrame(
        [(1, 1, None), (1, 2, 3.0), (2, 2, 4.0)], "user_id long, item_id long, rating float"
    )
    train, test = recommend.train_test(ratings)
    assert train.count() + test.count() == 2


@pytest.mark.parametrize("n", [1, 3])
def test_recommend_n(spark, n):
    model = recommend.fit_als(planted_ratings(spark, users=10, items=8))
    assert model.recommend(n).count() == 10 * n


def test_blocks_follow_the_ratings_not_the_shuffle_partitions(spark, monkeypatch):
    ratings = planted_ratings(spark, users=10, items=8)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1000")
        assert recommend.block_count(ratings) == 2 * spark.sparkContext.defaultParallelism
        monkeypatch.setattr(recommend, "RATINGS_PER_BLOCK", 1)
        assert recommend.block_count(ratings) == ratings.count() + 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_recommend_equals_scoring_every_pair(spark):
    model = recommend.fit_als(planted_ratings(spark))
    every = model.model.recommendForAllUsers(2).join(model.users, "u").collect()
    want = {(r.user_id, k): s.rating for r in every for k, s in enumerate(r.recommendations, 1)}
    got = {(r.user_id, r["rank"]): r.score for r in model.recommend(2).collect()}
    assert got == pytest.approx(want, rel=1e-5)
