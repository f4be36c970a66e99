"""Hidden tastes of users and traits of businesses, learned from the ratings by alternating least squares.

A rating is taken as the mean star, plus how far the user and the business
usually lie from it, plus the product of the user's tastes and the business's
traits.  With one side fixed, each vector of the other is a small ridge
regression whose sums are a grouped aggregate.  Spark adds these sums up before
the shuffle, so a business with a large share of all ratings never gathers them
in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.columns import clamp
from ratecast.operators.cf import scalar
from ratecast.operators.recommend import offsets
from ratecast.session import fresh_dir

KEYS = ["user_id", "business_id"]


def solve(rank: int, ridge: float):
    """Column function: the ridge solution for an array of a product matrix's upper triangle and its right-hand side."""
    rows, columns = np.triu_indices(rank)

    @F.pandas_udf("array<double>")
    def solution(sums: pd.Series) -> pd.Series:
        if not len(sums):
            return pd.Series([], dtype=object)
        values = np.stack(sums.to_numpy())
        matrix = np.zeros((len(values), rank, rank))
        matrix[:, rows, columns] = matrix[:, columns, rows] = values[:, :len(rows)]
        return pd.Series(list(np.linalg.solve(matrix + ridge * np.eye(rank), values[:, len(rows):, None])[..., 0]))

    return solution


def fit_vectors(residuals: DataFrame, fixed: DataFrame, known: str, wanted: str, rank: int, ridge: float) -> DataFrame:
    """(wanted, vector): the best vectors for one side, given those of the other; ``residuals`` has ``rest`` per pair."""
    x = [F.element_at("vector", k + 1) for k in range(rank)]
    products = [x[a] * x[b] for a in range(rank) for b in range(a, rank)] + [v * F.col("rest") for v in x]
    sums = residuals.join(fixed, known).groupBy(wanted).agg(*[F.sum(p).alias(f"s{k}") for k, p in enumerate(products)])
    return sums.select(wanted, solve(rank, ridge)(F.array(*[f"s{k}" for k in range(len(products))])).alias("vector"))


def fit_factors(spark: SparkSession, ratings: DataFrame, rank: int = 4, ridge: float = 10.0, rounds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(user_id, a, vector) and (business_id, b, vector) for every user and business with a rating, as written tables.

    The first traits come from hashes of the ids, so reruns agree but for rounding.
    """
    folder = fresh_dir(spark, "factors")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    mean = scalar(ratings, F.avg("stars")) or 0.0
    b, a = offsets(ratings, mean)
    b, a = kept(b, "business-offsets"), kept(a, "user-offsets")
    rest = kept(ratings.join(b, "business_id").join(a, "user_id").select(
        *KEYS, (F.col("stars") - mean - F.col("a") - F.col("b")).alias("rest")), "residuals")
    start = [F.xxhash64("business_id", F.lit(k)) / F.lit(2.0 ** 63) for k in range(rank)]
    traits = b.select("business_id", F.array(*start).alias("vector"))
    for k in range(rounds):
        tastes = kept(fit_vectors(rest, traits, "business_id", "user_id", rank, ridge), f"tastes-{k}")
        traits = kept(fit_vectors(rest, tastes, "user_id", "business_id", rank, ridge), f"traits-{k}")
    return kept(a.join(tastes, "user_id"), "users"), kept(b.join(traits, "business_id"), "businesses")


def predict_factors(spark: SparkSession, ratings: DataFrame, requests: DataFrame, **settings) -> DataFrame:
    """(user_id, business_id, prediction, route) for distinct requests.

    Route ``cold_user`` gives the mean star, ``cold_item`` the user's mean
    star, and ``factors`` the model's prediction within [1, 5].
    """
    users, businesses = fit_factors(spark, ratings, **settings)
    mean = scalar(ratings, F.avg("stars"))
    means = ratings.groupBy("user_id").agg(F.avg("stars").alias("user_mean"))
    known = (requests.select(*KEYS).join(users.join(means, "user_id").withColumnRenamed("vector", "tastes"), "user_id", "left")
             .join(businesses.withColumnRenamed("vector", "traits"), "business_id", "left"))
    product = F.aggregate(F.zip_with("tastes", "traits", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    route = F.when(F.col("a").isNull(), "cold_user").when(F.col("b").isNull(), "cold_item").otherwise("factors")
    value = (F.when(route == "cold_user", F.lit(mean).cast("double")).when(route == "cold_item", F.col("user_mean"))
             .otherwise(clamp(F.lit(mean).cast("double") + F.col("a") + F.col("b") + product)))
    return known.select(*KEYS, value.alias("prediction"), route.alias("route"))
