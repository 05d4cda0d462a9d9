"""Choosing the settings of the rating model by cross-validation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.operators.materialize import checkpoint
from engagelens.operators.recommend import RANK, REG_PARAM, fit_als, id_indexes
from engagelens.sources.parquet import write_table

FOLDS = 3


@dataclass(frozen=True)
class Settings:
    """``centred`` models fit factors to the differences from the mean rating."""

    rank: int = RANK
    reg: float = REG_PARAM
    centred: bool = False


CANDIDATES = (Settings(), Settings(reg=0.2, centred=True), Settings(rank=20, reg=0.2, centred=True))


@dataclass
class RatingModel:
    """A mean, and ``features`` for every user and item (``kind``, ``id``)."""

    mean: float
    factors: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predicted rating of every pair whose user and item were both trained."""
        side = {
            kind: self.factors.where(F.col("kind") == kind).select(
                F.col("id").alias(f"{kind}_id"), F.col("features").alias(kind)
            )
            for kind in ("user", "item")
        }
        products = F.zip_with("user", "item", lambda x, y: x.cast("double") * y)
        match = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
        score = F.lit(self.mean) + match
        scored = pairs.join(side["user"], "user_id").join(side["item"], "item_id")
        return scored.select("user_id", "item_id", "rating", score.cast("float").alias("prediction"))

    def save(self, folder: str) -> None:
        write_table(self.factors.withColumn("mean", F.lit(self.mean)), f"{folder}/model.parquet")


def load_model(spark: SparkSession, folder: str) -> RatingModel:
    """The model that ``RatingModel.save`` wrote to ``folder``."""
    table = spark.read.parquet(f"{folder}/model.parquet")
    return RatingModel(table.first()["mean"], table.drop("mean"))


def fit(train: DataFrame, settings: Settings, indexes: tuple[DataFrame, DataFrame] | None = None) -> RatingModel:
    """The model with these settings, fitted to ``user_id``, ``item_id``, ``rating`` rows.

    ``indexes`` are those of ``train`` from ``id_indexes``, for several fits to the same rows.
    """
    mean = train.agg(F.avg("rating")).first()[0] if settings.centred else 0.0
    differences = train.withColumn("rating", F.col("rating") - F.lit(mean))
    model = fit_als(differences, rank=settings.rank, reg=settings.reg, indexes=indexes)
    return RatingModel(mean, model.factors())


def validation_errors(
    train: DataFrame, candidates: tuple[Settings, ...] = CANDIDATES, folds: int = FOLDS
) -> dict[Settings, float | None]:
    """Root-mean-square error of each candidate over all folds, None where nothing could be predicted.

    All ratings of an item by the same user are in one fold. The candidates of a fold share
    its id indexes and are fitted side by side, as one fit has too few tasks for all cores.
    """
    fold = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(folds))
    train = checkpoint(train.withColumn("fold", fold))
    totals = {settings: [0.0, 0] for settings in candidates}
    for i in range(folds):
        rest, held = (train.where(c).drop("fold") for c in (F.col("fold") != i, F.col("fold") == i))
        if rest.isEmpty():
            continue
        indexes = id_indexes(rest)

        def squares(settings, rest=rest, held=held, indexes=indexes):
            error = F.col("prediction").cast("double") - F.col("rating")
            predicted = fit(rest, settings, indexes).predict(held)
            return predicted.agg(F.sum(error * error), F.count("*")).first()

        with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
            for total, row in zip(totals.values(), pool.map(squares, totals), strict=True):
                total[0] += row[0] or 0.0
                total[1] += row[1]
    return {settings: (square / n) ** 0.5 if n else None for settings, (square, n) in totals.items()}


def best(errors: dict[Settings, float | None]) -> Settings:
    """The candidate with the smallest error, the first of equal ones."""
    return min(errors, key=lambda settings: float("inf") if errors[settings] is None else errors[settings])
