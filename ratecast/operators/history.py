"""Review features that know only the past: what earlier reviews said about the user and the business."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earlier_reviews(reviews: DataFrame, key: str) -> DataFrame:
    """(key, date, n, total): number and sum of stars of the key's reviews before each moment at which it has one.

    Reviews are summed per moment, then per day.  Running sums go over the
    days of a key and over the moments within one day, so that no task has to
    walk through all reviews of a busy business.
    """
    moments = (reviews.where(F.col("date").isNotNull()).groupBy(key, "date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total")).withColumn("day", F.to_date("date")))
    days = moments.groupBy(key, "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def before(column: str, window):
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    past_days, same_day = Window.partitionBy(key).orderBy("day"), Window.partitionBy(key, "day").orderBy("date")
    days = days.select(key, "day", before("n", past_days).alias("day_n"), before("total", past_days).alias("day_total"))
    moments = moments.select(key, "day", "date", before("n", same_day).alias("n"), before("total", same_day).alias("total"))
    return moments.join(days, [key, "day"]).select(
        key, "date", (F.col("n") + F.col("day_n")).alias("n"), (F.col("total") + F.col("day_total")).alias("total"))


def point_in_time_features(reviews: DataFrame) -> DataFrame:
    """The valid reviews with count and mean stars of the user's and the business's earlier ones.

    Earlier means a strictly earlier date.  Where there is no earlier review,
    the mean is that of all earlier reviews by anyone, and null for the first
    ones of all.  An undated review has no earlier ones and counts for none.
    """
    rows = reviews.withColumn("anyone", F.lit("anyone"))
    for key, name in (("user_id", "user"), ("business_id", "business"), ("anyone", "all")):
        past = earlier_reviews(rows.select(key, "date", "stars"), key).select(
            key, "date", F.col("n").alias(f"{name}_reviews"), F.try_divide("total", "n").alias(f"{name}_mean"))
        # The day's moments are few for all reviews together, yet each may stand for many rows: join on the moment alone.
        rows = rows.join(past.drop("anyone"), "date", "left") if key == "anyone" else rows.join(past, [key, "date"], "left")
    return rows.select(
        "review_id", "user_id", "business_id", "date", "stars",
        *[c for name in ("user", "business") for c in (
            F.coalesce(f"{name}_reviews", F.lit(0).cast("bigint")).alias(f"{name}_reviews"),
            F.coalesce(f"{name}_mean", "all_mean").alias(f"{name}_mean_stars"))])
