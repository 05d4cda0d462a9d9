"""Rating queries: quality counts, item statistics, the keyed split and the factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagelens.operators import quality, recommend
from engagelens.operators import ratings as rating_reports
from engagelens.plans.sql import bucket_sql
from engagelens.sources.tables import read_table


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_ratings")


def ratings_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null ratings, repeats, re-rated pairs, users and items of the ratings."""
    return quality.ratings_quality(ratings(spark, data_dir))


RATINGS_QUALITY_SQL = """
SELECT count(*) AS num_rows,
       count(*) FILTER (WHERE rating IS NULL) AS null_ratings,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM video_ratings))
           AS repeated_rows,
       (SELECT count(*) FROM (SELECT user_id, item_id FROM video_ratings
          GROUP BY user_id, item_id HAVING count(DISTINCT rating) >= 2)) AS rerated_pairs,
       count(DISTINCT user_id) AS num_users,
       count(DISTINCT item_id) AS num_items
FROM video_ratings
"""


def split_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its train/test part, keyed on the (user, item) pair."""
    return recommend.keyed_split(ratings(spark, data_dir))


_PAIR_BUCKET = bucket_sql("CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)")

SPLIT_KEYED_SQL = f"""
SELECT user_id, item_id, rating, rated_at,
       CASE WHEN {_PAIR_BUCKET} < 8000 THEN 'train' ELSE 'test' END AS part
FROM video_ratings
"""

_TRAIN_TEST_SQL = f"""
WITH parts AS (
  SELECT user_id, item_id, rating,
         CASE WHEN {_PAIR_BUCKET} < 8000 THEN 'train' ELSE 'test' END AS part
  FROM video_ratings WHERE rating IS NOT NULL
),
train AS (SELECT * FROM parts WHERE part = 'train'),
test AS (SELECT * FROM parts WHERE part = 'test')
"""


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item factor vectors of ALS fitted on all non-null ratings."""
    return recommend.fit_als(recommend.rated(ratings(spark, data_dir))).factors()


def _trained_model(spark: SparkSession, data_dir: str):
    train, test = recommend.train_test(ratings(spark, data_dir))
    return recommend.fit_als(train), test


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for held-out ratings whose user and item were trained."""
    model, test = _trained_model(spark, data_dir)
    return model.predict(test)


def als_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and count of the held-out predictions."""
    model, test = _trained_model(spark, data_dir)
    return recommend.rmse(model.predict(test))


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 2 items for every user, from ALS fitted on all non-null ratings."""
    return recommend.fit_als(recommend.rated(ratings(spark, data_dir))).recommend(2)


def item_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting held-out ratings by the item's mean training rating."""
    train, test = recommend.train_test(ratings(spark, data_dir))
    return recommend.rmse(recommend.item_mean_predictions(train, test))


ITEM_MEAN_BASELINE_RMSE_SQL = (
    _TRAIN_TEST_SQL
    + """
SELECT sqrt(avg((m.prediction - t.rating) * (m.prediction - t.rating))) AS rmse,
       count(*) AS n
FROM test t
JOIN (SELECT item_id, avg(rating) AS prediction FROM train GROUP BY item_id) m
  ON m.item_id = t.item_id
WHERE t.user_id IN (SELECT user_id FROM train)
"""
)

# Number of held-out rows the factor model scores; its RMSE depends on the fit.
ALS_SCORED_PAIRS_SQL = (
    _TRAIN_TEST_SQL
    + """
SELECT count(*) AS n FROM test t
WHERE t.user_id IN (SELECT user_id FROM train) AND t.item_id IN (SELECT item_id FROM train)
"""
)


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters and current-rating statistics per rated item."""
    return rating_reports.item_rating_stats(ratings(spark, data_dir))


ITEM_RATING_STATS_SQL = """
SELECT item_id, count(*) AS num_raters, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       CAST(sum(n) AS BIGINT) AS num_ratings
FROM (
  SELECT item_id, rating, count(*) OVER (PARTITION BY user_id, item_id) AS n,
         row_number() OVER (PARTITION BY user_id, item_id
                            ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM video_ratings WHERE rating IS NOT NULL
) WHERE rn = 1
GROUP BY item_id
"""
