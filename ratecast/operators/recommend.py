"""The businesses that each user is predicted to like best.

Predicted stars are the mean star, plus how far the business and the user
usually lie from it, plus what the user's ratings of similar businesses say.
A business counts as similar to the ``neighbors`` most similar ones only, so
most candidates of a user have no such third part.

That gives an exact search without scoring every user with every business.
Candidates without a third part are ranked the same for all users: a user's
best ones stand among the first of one common ranking, behind at most as many
businesses as the user has rated or has a third part for.  All lower ones are
bound to lose and are never formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions.columns import clamp
from ratecast.operators.cf import scalar
from ratecast.operators.similarity import mirror
from ratecast.operators.stats import encode_ids

#: Ratings at the mean that are added to a user or business, and co-raters without agreement that are added to a pair.
PRIOR = 5.0


def offsets(ratings: DataFrame, mean: float) -> tuple[DataFrame, DataFrame]:
    """(business_id, b) and (user_id, a): how far a business, and then a user, usually lies from the rest."""
    b = ratings.groupBy("business_id").agg((F.sum(F.col("stars") - mean) / (F.count(F.lit(1)) + PRIOR)).alias("b"))
    a = ratings.join(b, "business_id").groupBy("user_id").agg(
        (F.sum(F.col("stars") - mean - F.col("b")) / (F.count(F.lit(1)) + PRIOR)).alias("a"))
    return b, a


def nearest(pairs: DataFrame, neighbors: int) -> DataFrame:
    """(business_id, candidate, w): the businesses to which a rating of ``business_id`` speaks."""
    w = F.col("weight") * F.col("n_corated") / (F.col("n_corated") + PRIOR)
    both = mirror(pairs.where((F.col("lo") != F.col("hi")) & (F.col("weight") > 0))).select(
        "business_id", F.col("neighbor_id").alias("candidate"), w.alias("w"))
    best = Window.partitionBy("business_id").orderBy(F.desc("w"), "candidate")
    return both.withColumn("place", F.row_number().over(best)).where(F.col("place") <= neighbors).drop("place")


def recommend(ratings: DataFrame, open_ids: DataFrame, pairs: DataFrame, top: int = 10, neighbors: int = 20) -> DataFrame:
    """(user_id, rank, business_id, prediction): the ``top`` open businesses that each user has not rated.

    ``open_ids`` has the business_id of the open businesses, ``pairs`` is a
    canonical similarity table of the ratings.  Predictions are clamped to
    [1, 5] after ranking.
    """
    mean = scalar(ratings.agg(F.avg("stars").alias("mean")), "mean")
    b, a = offsets(ratings, mean)
    offered = b.join(open_ids.select("business_id").distinct(), "business_id", "left_semi")
    # The common ranking.  A business's place in it stands for its id until the end.
    ranked = encode_ids(offered.select(F.lit("business").alias("kind"), F.struct((-F.col("b")).alias("down"), "business_id").alias("id"))).select(
        F.col("idx").alias("place"), "id.business_id", (-F.col("id.down")).alias("b"))
    # What a rating speaks to: the similar businesses, and the rated one itself, which has no w.
    itself = ranked.select("business_id", F.struct("place", "b", F.lit(None).cast("double").alias("w")).alias("to"))
    similar = nearest(pairs, neighbors).join(ranked.withColumnRenamed("business_id", "candidate"), "candidate").select(
        "business_id", F.struct("place", "b", "w").alias("to"))
    reach = similar.unionByName(itself).groupBy("business_id").agg(F.collect_list("to").alias("reach"))
    # Ratings go to their users with this list as it is; it is unfolded only there, so its rows are never shuffled.
    rest = (ratings.join(b.join(reach, "business_id"), "business_id")
            .select("user_id", (F.col("stars") - mean - F.col("b")).alias("rest"), "reach").repartition("user_id")
            .join(a, "user_id").select("user_id", "a", (F.col("rest") - F.col("a")).alias("rest"), F.explode("reach").alias("to")))
    own = rest.groupBy("user_id", "a", "to.place", "to.b").agg(
        (F.coalesce(F.sum(F.col("to.w") * F.col("rest")) / (F.sum("to.w") + 1), F.lit(0.0))).alias("taste"),
        F.bool_or(F.col("to.w").isNull()).alias("rated"))
    # Of these, the best ones, and those that stand before the user's first ``top`` other places of the common ranking.
    user = Window.partitionBy("user_id")
    score = F.when(~F.col("rated"), mean + F.col("a") + F.col("b") + F.col("taste"))
    own = own.select("user_id", "place", score.alias("score")).withColumns({
        "before": F.row_number().over(user.orderBy("place")) - 1, "at": F.rank().over(user.orderBy(F.desc_nulls_last("score")))})
    ahead, best = F.col("place") - F.col("before") < top, (F.col("at") <= top) & F.col("score").isNotNull()
    kept = own.where(ahead | best).groupBy("user_id").agg(
        F.collect_list(F.when(ahead, F.col("place"))).alias("ahead"), F.collect_list(F.when(best, F.struct("place", "score"))).alias("best"))
    places = F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.size("ahead"), F.lit(0)).cast("bigint") + (top - 1))
    others = F.transform(F.array_except(places, F.coalesce("ahead", F.array().cast("array<bigint>"))),
                         lambda p: F.struct(p.alias("place"), F.lit(None).cast("double").alias("score")))
    chosen = a.join(kept, "user_id", "left").select(
        "user_id", "a", F.inline(F.concat(F.coalesce("best", F.array().cast("array<struct<place:bigint,score:double>>")), others)))
    scored = chosen.join(ranked, "place").select(
        "user_id", "business_id", F.coalesce("score", mean + F.col("a") + F.col("b")).alias("score"))
    order = user.orderBy(F.desc("score"), "business_id")
    return (scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
            .select("user_id", "rank", "business_id", clamp(F.col("score")).alias("prediction")))
