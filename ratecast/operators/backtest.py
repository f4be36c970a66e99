"""Backtest of item-CF over time: each year's reviews are predicted from earlier reviews only.

The reviews are stored once in buckets of users, and what each year changes in
the pair sums behind the similarities once in buckets of pairs.  The ratings
and sums known at a year's start are then the rows of earlier years, folded
where they lie: nothing is shuffled or written anew for each year but the
year's own requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.operators import cf, similarity
from ratecast.operators.model import write_by_key
from ratecast.session import fresh_dir
from ratecast.sources.ratings import refresh_ratings

KEYS = ["user_id", "business_id"]
REPORT = "year bigint, known bigint, reviews bigint, cold bigint, neighbors bigint, rmse double, baseline_rmse double"


def rating_spans(reviews: DataFrame) -> DataFrame:
    """(user_id, business_id, stars, since, until): each pair's latest review of a year, and the year of its next one (null if none)."""
    latest = reviews.groupBy(*KEYS, "year").agg(F.max(F.struct("date", "review_id", "stars")).alias("latest"))
    following = F.lead("year").over(Window.partitionBy(*KEYS).orderBy("year"))
    return latest.select(*KEYS, "latest.stars", F.col("year").alias("since"), following.alias("until"))


def yearly_backtest(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """One row for each year with reviews in it and before it; ``reviews`` are valid reviews."""
    folder = fresh_dir(spark, "backtest")
    dated = reviews.withColumn("year", F.year("date")).repartition("user_id")
    reviews = write_by_key(spark, dated, f"{folder}/reviews", ["user_id"])
    changes = write_by_key(spark, similarity.yearly_moment_changes(rating_spans(reviews)), f"{folder}/pair-changes", ["lo", "hi"])
    years = sorted(r["year"] for r in reviews.select("year").distinct().collect())
    unrated = reviews.where(F.lit(False)).select(*KEYS, "stars")
    report = []
    for year in years[1:]:
        now, before = reviews.where(F.col("year") == year), F.col("year") < year
        ratings = refresh_ratings(unrated, reviews.where(before)).select(*KEYS, "stars")
        moments = similarity.add_moments(changes.where(before))
        predicted = cf.predict_item_cf(ratings, now.select(*KEYS).distinct(), pairs=similarity.pearson_from_moments(moments))
        base = ratings.agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean")).first()
        row = now.select(*KEYS, "stars").join(predicted, KEYS).agg(
            F.count(F.lit(1)), F.count_if(F.col("route").isin("cold_user", "cold_item")), F.count_if(F.col("route") == "neighbors"),
            F.sqrt(F.avg((F.col("prediction") - F.col("stars")) ** 2)), F.sqrt(F.avg((F.col("stars") - F.lit(base["mean"])) ** 2))).first()
        report.append((year, base["n"], *row))
    return spark.createDataFrame(report, REPORT)
