"""Queries without a fixed answer, checked against exact computations on the tables."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from engagelens.operators import recommend
from engagelens.plans import layout, ratings, reports, snapshots


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_rate_quantiles_within_rank_error(spark, folder):
    got = {r.category_name: r for r in reports.engagement_rate_quantiles(spark, folder).collect()}
    rates = defaultdict(list)
    for r in snapshots.enriched(spark, folder).select("category_name", "engagement_rate").collect():
        rates[r.category_name].append(r.engagement_rate)
    assert set(got) == set(rates)
    for name, values in rates.items():
        values.sort()
        n = len(values)
        row = got[name]
        assert row.num_records == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = bisect_left(values, value), bisect_right(values, value)
            assert lo < hi, "the estimate must be one of the group's rates"
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_distinct_videos_within_five_percent(spark, folder):
    got = {r.channel_title: r for r in reports.approx_distinct_videos_per_channel(spark, folder).collect()}
    exact = (
        snapshots.clean(spark, folder)
        .groupBy("channel_title")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("video_id").alias("v"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        row = got[r.channel_title]
        assert row.num_rows == r.n
        assert abs(row.approx_videos - r.v) <= math.ceil(0.05 * r.v)


def test_seeded_sample_size_and_rows(spark, folder):
    clean = snapshots.clean(spark, folder)
    n = clean.count()
    sample = layout.sample_seeded(spark, folder)
    rows = Counter(map(repr, sample.collect()))
    assert abs(sum(rows.values()) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)
    population = Counter(map(repr, clean.collect()))
    assert all(population[r] >= c for r, c in rows.items())


def test_als_queries_have_their_shapes(spark, folder):
    rated = recommend.rated(ratings.ratings(spark, folder))
    users = {r.user_id for r in rated.select("user_id").distinct().collect()}
    items = {r.item_id for r in rated.select("item_id").distinct().collect()}
    factors = ratings.als_fit(spark, folder).collect()
    assert {r.id for r in factors if r.kind == "user"} == users
    assert {r.id for r in factors if r.kind == "item"} == items
    assert all(len(r.features) == 10 and all(math.isfinite(x) for x in r.features) for r in factors)
    recs = ratings.als_recommend(spark, folder).collect()
    assert {r.user_id for r in recs} == users and len(recs) == 2 * len(users)
    predicted = ratings.als_predict(spark, folder)
    score = ratings.als_rmse(spark, folder).first()
    assert score.n == predicted.count() > 0 and score.rmse > 0
