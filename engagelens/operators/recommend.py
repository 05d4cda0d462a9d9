"""Explicit-feedback factor model (ALS) over viewer ratings.

Spark's ALS needs int ids, while viewer and item ids are bigints beyond the int
range. ``id_index`` gives every distinct id a dense int index without sending the
ids through one task: ids are hashed into buckets, numbered within each bucket,
and offset by the sizes of the buckets before them. Only the bucket sizes (one row
per bucket) pass through a single window, and that table is broadcast, as its size
is the bucket count.

Repeated rows and re-ratings stay separate observations. The fit always takes a
seed, since PySpark's default seed varies between processes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagelens.operators.materialize import checkpoint
from engagelens.operators.sampling import split_keyed
from engagelens.operators.top_items import top_items

RANK = 10
MAX_ITER = 5
REG_PARAM = 0.1
SEED = 42
RATINGS_PER_BLOCK = 1_000_000


def rated(ratings: DataFrame) -> DataFrame:
    """Ratings with a non-null value: ``user_id``, ``item_id``, ``rating``."""
    return ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")


def id_index(df: DataFrame, col: str, index: str, buckets: int = 4096) -> DataFrame:
    """Dense int index 0..n-1 for every distinct non-null value of ``col``.

    ``buckets`` bounds how many tasks share the numbering; the offset table that is
    broadcast has exactly that many rows.
    """
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    tagged = distinct.withColumn("_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    local = tagged.withColumn(
        "_i", F.row_number().over(Window.partitionBy("_b").orderBy(col)) - 1
    )
    sizes = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o"))
    return local.join(F.broadcast(offsets), "_b").select(
        col, (F.col("_o") + F.col("_i")).cast("int").alias(index)
    )


@dataclass
class FactorModel:
    """A fitted ALS model with the id indexes it was trained under."""

    model: ALSModel
    users: DataFrame
    items: DataFrame

    def factors(self) -> DataFrame:
        """One row per trained user (``kind`` 'user') and item ('item') with its factors."""
        u = self.model.userFactors.join(
            self.users, self.users.u == self.model.userFactors.id
        ).select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "features")
        i = self.model.itemFactors.join(
            self.items, self.items.i == self.model.itemFactors.id
        ).select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "features")
        return u.unionByName(i)

    def index(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with int indexes; pairs whose user or item was not trained drop out."""
        return pairs.join(self.users, "user_id").join(self.items, "item_id")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predicted rating of every pair whose user and item were both trained."""
        scored = self.model.transform(self.index(pairs))
        return scored.select("user_id", "item_id", "rating", "prediction")

    def recommend(self, n: int = 2) -> DataFrame:
        """The ``n`` items with the highest predicted score for every trained user.

        Items the user already rated may be among them.
        """
        best = top_items(self.model.userFactors, self.model.itemFactors, n)
        return (
            best.join(self.users, F.col("user") == self.users.u)
            .join(self.items, F.col("item") == self.items.i)
            .select("user_id", "rank", "item_id", "score")
        )



def id_indexes(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Saved int indexes of the users (``u``) and items (``i``) of ``ratings``."""
    return (
        checkpoint(id_index(ratings, "user_id", "u")),
        checkpoint(id_index(ratings, "item_id", "i")),
    )


def block_count(ratings: DataFrame) -> int:
    """User and item blocks for a fit: enough for all cores, and for every block to fit a task.

    In every step each block sends factors to each other one, so the cost of more blocks grows
    with their square. There are never more than the session's shuffle partitions.
    """
    spark = ratings.sparkSession
    needed = 1 + ratings.count() // RATINGS_PER_BLOCK
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(most, max(2 * spark.sparkContext.defaultParallelism, needed))


def fit_als(
    ratings: DataFrame,
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg: float = REG_PARAM,
    seed: int = SEED,
    blocks: int | None = None,
    indexes: tuple[DataFrame, DataFrame] | None = None,
) -> FactorModel:
    """Fit explicit-feedback ALS on ``user_id``, ``item_id``, ``rating`` rows.

    ``blocks`` sets the number of user and item blocks the factors are split into
    (``block_count`` unless given). Several fits to the same users and items can share
    their ``indexes``, made by ``id_indexes``.
    """
    # The indexes are used by the fit and again by every prediction and
    # recommendation; saving them once keeps those from rescanning the ratings.
    users, items = indexes or id_indexes(ratings)
    train = ratings.join(users, "user_id").join(items, "item_id")
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        implicitPrefs=False,
        seed=seed,
        userCol="u",
        itemCol="i",
        ratingCol="rating",
        coldStartStrategy="drop",
    )
    blocks = blocks or block_count(ratings)
    als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return FactorModel(als.fit(train), users, items)


def rmse(predictions: DataFrame, label: str = "rating", pred: str = "prediction") -> DataFrame:
    """One row: ``rmse`` of the predictions (null when there are none) and ``n``."""
    err = F.col(pred).cast("double") - F.col(label).cast("double")
    return predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n")
    )


def keyed_split(ratings: DataFrame, seed: int = SEED) -> DataFrame:
    """80/20 train/test ``part`` of every rating, keyed on the (user, item) pair."""
    return split_keyed(ratings, ["user_id", "item_id"], (0.8, 0.2), ("train", "test"), seed)


def train_test(ratings: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The keyed split of the non-null ratings as (train, test)."""
    parts = keyed_split(rated(ratings), seed)
    train = parts.where(F.col("part") == "train").drop("part")
    test = parts.where(F.col("part") == "test").drop("part")
    return train, test


def item_mean_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test pairs scored by their item's mean training rating.

    Only pairs whose user and item both occur in training are scored.
    """
    means = train.groupBy("item_id").agg(F.avg("rating").alias("prediction"))
    users = train.select("user_id").distinct()
    return test.join(users, "user_id", "left_semi").join(means, "item_id")
