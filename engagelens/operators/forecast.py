"""Forecast of a video's views one day ahead, learned from earlier days."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FEATURES = ("is_new", "recent_growth", "mean_growth", "log_views")


def growth_cases(dated: DataFrame) -> DataFrame:
    """Every video and day with the next calendar day's views, if known, and what led up to it.

    ``dated`` has ``video_id``, ``trending_day`` and ``views``; the largest views of a day count.
    Growth is the logarithm of the factor per day: ``recent_growth`` since the video's previous
    day, ``mean_growth`` since its first one, both 0 for a video that is new. None of them uses
    later rows.
    """
    daily = (
        dated.where(F.col("trending_day").isNotNull() & (F.col("views") > 0))
        .groupBy("video_id", "trending_day")
        .agg(F.max("views").alias("views"))
        .withColumn("log_views", F.log("views"))
    )
    by_day = Window.partitionBy("video_id").orderBy("trending_day")

    def growth(before, day):
        days = F.datediff("trending_day", day)
        return F.when(days > 0, (F.col("log_views") - before) / days).otherwise(F.lit(0.0))

    def lag(c):
        return F.lag(c).over(by_day)

    def first(c):
        return F.first(c).over(by_day)

    next_day = F.lead("trending_day").over(by_day) == F.date_add("trending_day", 1)
    return daily.select(
        "video_id",
        "trending_day",
        "views",
        "log_views",
        F.when(next_day, F.lead("views").over(by_day)).alias("next_views"),
        lag("trending_day").isNull().cast("double").alias("is_new"),
        F.coalesce(growth(lag("log_views"), lag("trending_day")), F.lit(0.0)).alias("recent_growth"),
        growth(first("log_views"), first("trending_day")).alias("mean_growth"),
    )


def train_and_test(cases: DataFrame, test_share: int = 5) -> tuple[DataFrame, DataFrame]:
    """Cases with a known next day, split by time: the last of ``test_share`` parts of the days is for testing.

    Only the number of days and the first test day reach the driver.
    """
    known = cases.where(F.col("next_views").isNotNull())
    days = known.select("trending_day").distinct()
    count = days.count() // test_share
    if not count:
        return known, known.limit(0)
    first = days.orderBy(F.desc("trending_day")).limit(count).select(F.min("trending_day")).first()[0]
    is_test = F.col("trending_day") >= F.lit(first)
    return known.where(~is_test), known.where(is_test)


def forecast_views(train: DataFrame, test: DataFrame) -> DataFrame:
    """``test`` with ``predicted_views``, by a regression of growth fitted on ``train`` alone.

    The Huber loss keeps single misread counters from bending the fit, and no prediction
    goes beyond the growth seen in training.
    """
    vectors = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    growth = F.log("next_views") - F.col("log_views")
    seen = vectors.transform(train.withColumn("growth", growth)).select("features", "growth")
    low, high = seen.select(F.percentile_approx("growth", [0.001, 0.999], 10_000)).first()[0]
    regression = LinearRegression(labelCol="growth", loss="huber", predictionCol="predicted")
    model = regression.fit(seen)
    factor = F.exp(F.least(F.greatest("predicted", F.lit(low)), F.lit(high)))
    predicted = model.transform(vectors.transform(test)).withColumn(
        "predicted_views", F.col("views") * factor
    )
    return predicted.select(*test.columns, "predicted_views")


def forecast_errors(predicted: DataFrame) -> DataFrame:
    """One row: mean size of the logarithmic error, and the same for predicting unchanged views."""

    def error(c):
        return F.avg(F.abs(F.log(F.col(c) / F.col("next_views"))))

    return predicted.agg(
        error("predicted_views").alias("error"), error("views").alias("error_unchanged"), F.count("*").alias("n")
    )
