"""The stars that a review's words suggest, from linear models that never saw the review or its text."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.columns import clamp
from ratecast.operators.model import write_once
from ratecast.session import fresh_dir


def text_stars(spark: SparkSession, reviews: DataFrame, folds: int = 5, buckets: int = 1 << 16, penalty: float = 0.001) -> DataFrame:
    """(review_id, stars, predicted_stars, gap) for every review with stars in [1, 5], once per review id.

    Case and the amount of white space do not count: texts are folded first,
    and the folded text alone decides a review's words and its fold.  Each
    fold is scored by a ridge regression on the hashed words of the others, so
    copies of a text never help to predict it.  A review without words gets
    the stars that the model gives to no words at all.  If all
    texts fall into one fold there is nothing to learn from, and all get the
    middle of the scale.
    """
    words = F.btrim(F.regexp_replace(F.lower(F.upper(F.coalesce("text", F.lit("")))), r"(?U)\s+", " "))
    rows = (reviews.where(F.col("stars").between(1.0, 5.0)).dropDuplicates(["review_id"])
            .select("review_id", "stars", words.alias("folded"))
            .select("review_id", "stars", F.pmod(F.xxhash64("folded"), F.lit(folds)).alias("fold"),
                    F.filter(F.split("folded", " "), lambda w: w != "").alias("words")))
    hashed = HashingTF(numFeatures=buckets, inputCol="words", outputCol="counts").transform(rows)
    scaled = Normalizer(inputCol="counts", outputCol="features").transform(hashed).select("review_id", "stars", "fold", "features")
    table = spark.read.parquet(write_once(spark, scaled, fresh_dir(spark, "review-words")))
    sizes = {r["fold"]: r["count"] for r in table.groupBy("fold").count().collect()}
    learner = LinearRegression(labelCol="stars", predictionCol="suggested", regParam=penalty, solver="l-bfgs", maxIter=50, standardization=False)
    parts = []
    for fold in sorted(sizes):
        held = table.where(F.col("fold") == fold)
        if len(sizes) > 1:
            held = learner.fit(table.where(F.col("fold") != fold)).transform(held)
        else:
            held = held.withColumn("suggested", F.lit(3.0))
        parts.append(held.select("review_id", "stars", clamp(F.col("suggested")).alias("predicted_stars")))
    scored = reduce(DataFrame.union, parts) if parts else table.select("review_id", "stars", F.col("stars").alias("predicted_stars"))
    return scored.withColumn("gap", F.col("stars") - F.col("predicted_stars"))
