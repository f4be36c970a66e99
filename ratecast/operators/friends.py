"""How a user's friends rated the business in question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["user_id", "business_id"]


def friendships(users: DataFrame) -> DataFrame:
    """(user_id, friend): the different ids that a user lists as friends, without the user's own."""
    listed = F.when(F.btrim("friends") != "None", F.col("friends"))
    friend = F.btrim("friend", F.lit(" \t\n\r\x0b\x0c")).alias("friend")
    return users.select("user_id", F.explode(F.split(listed, ",")).alias("friend")).select("user_id", friend).where((F.col("friend") != "") & (F.col("friend") != F.col("user_id"))).distinct()


def friend_ratings(ratings: DataFrame, requests: DataFrame, users: DataFrame) -> DataFrame:
    """(part, user_id, business_id, friends_rated, friends_mean_stars) for every rating ('train') and request ('holdout').

    Only friends who rated anything are kept.  Each pair is then looked up
    under every such friend's id and the same business.  That key is nearly
    unique, so neither a popular business nor a popular friend gathers in one
    task.
    """
    pairs = (ratings.select(F.lit("train").alias("part"), *KEYS)
             .unionByName(requests.select(F.lit("holdout").alias("part"), *KEYS)))
    active = friendships(users).join(ratings.select(F.col("user_id").alias("friend")).distinct(), "friend", "left_semi")
    theirs = ratings.select(F.col("user_id").alias("friend"), "business_id", "stars")
    found = (pairs.select(*KEYS).distinct().join(active, "user_id").join(theirs, ["friend", "business_id"])
             .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("friends_rated"), F.avg("stars").alias("friends_mean_stars")))
    return pairs.join(found, KEYS, "left").select(
        "part", *KEYS, F.coalesce("friends_rated", F.lit(0).cast("bigint")).alias("friends_rated"), "friends_mean_stars")
