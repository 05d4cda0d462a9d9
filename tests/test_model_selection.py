"""Cross-validated settings of the rating model, and rank correlation by a plain count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from engagelens.operators import correlations, model_selection, recommend
from engagelens.plans import jobs
from test_recommend import planted_ratings


def test_chosen_model_has_the_smallest_error_and_beats_the_mean(spark, scratch):
    ratings = planted_ratings(spark)
    ratings = ratings.union(ratings.limit(5)).union(ratings.limit(5).withColumn("rating", F.lit(None).cast("float")))
    run = jobs.run_rating_model_selection(ratings, scratch)
    errors = run.report["errors"]
    assert set(errors) == set(model_selection.CANDIDATES)
    assert errors[run.report["chosen"]] == min(errors.values())

    train, test = recommend.train_test(ratings)
    mean = train.agg(F.avg("rating")).first()[0]
    rows = run.output.collect()
    assert len(rows) == recommend.item_mean_predictions(train, test).count()
    square = sum((r.prediction - r.rating) ** 2 for r in rows)
    assert square < 0.98**2 * sum((mean - r.rating) ** 2 for r in rows)
    again = model_selection.load_model(spark, scratch).predict(test).collect()
    assert sorted(again) == sorted(rows)


def test_model_selection_without_ratings(spark, scratch):
    none = spark.createDataFrame([], "user_id long, item_id long, rating float")
    run = jobs.run_rating_model_selection(none, scratch)
    assert run.output.columns == ["user_id", "item_id", "rating", "prediction"]
    assert run.output.count() == 0


def test_mean_ranks_equal_a_plain_count(spark):
    values = [0, 0, 0, 5, 1, 5, 7_000_000, 7_000_001, 7_000_001, 2**63 - 1, 2**63 - 2]
    table = spark.createDataFrame([(v,) for v in values], "views long")
    got = {r["value"]: r["rank"] for r in correlations.mean_ranks(table, ["views"]).collect()}
    assert got == {
        v: sum(x < v for x in values) + (sum(x == v for x in values) + 1) / 2 for v in values
    }


@pytest.mark.parametrize("rows", [[], [(1, 2)], [(1, 5), (2, 5)]])
def test_correlation_needs_two_rows_that_differ(spark, rows):
    table = spark.createDataFrame(rows, "views long, likes long")
    row = correlations.correlations(table, ["views", "likes"]).first()
    assert (row.num_videos, row.pearson, row.spearman) == (len(rows), None, None)
