"""Feature tables for the tree model, and the side features tried with it.

A feature table has one row per (user_id, business_id) of its input pairs
and a double column per feature.  Features come from left joins of the
pairs to the business, user and check-in records; a key absent from a
record table, or a null field, leaves a null that :func:`impute_means`
fills with the column mean.  The joins are equi-joins on one key each; the
record side is one row per key, so a business holding a large share of the
ratings is a skewed key on the pair side only, which adaptive execution
splits (or broadcasts, when the record side is small at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.columns import account_age, comma_tokens, count_20, map_total

KEYS = ["user_id", "business_id"]

# Feature sets, as (feature name, source column of the wide table).
_BASE = [("business_stars", "business_stars"), ("business_review_count", "business_review_count"),
         ("user_average_stars", "user_average_stars"), ("user_review_count", "user_review_count"),
         ("useful", "useful_only")]
_CHECKIN = _BASE + [("checkin", "checkin")]
_ELITE = _CHECKIN + [("elite", "elite_tokens")]
_FRIENDS = _ELITE + [("friends", "friend_tokens")]
_TENURE = _FRIENDS + [("yelping_since", "yelping_since")]
_COMPLIMENT = _TENURE + [("compliment_funny", "compliment_funny")]
_OPEN = ([(n, {"elite_tokens": "elite_20", "friend_tokens": "friends_20"}.get(s, s)) for n, s in _COMPLIMENT]
         + [("business_is_open", "business_is_open")])
_FANS = _OPEN + [("fans", "fans")]

FINAL_FEATURES = ["business_stars", "business_review_count", "business_is_open", "user_average_stars",
                  "user_review_count", "useful", "elite", "friends", "yelping_since", "compliment_funny",
                  "checkin"]
_FINAL_SOURCES = {"useful": "votes", "elite": "elite_20", "friends": "friends_20"}
_FINAL = [(n, _FINAL_SOURCES.get(n, n)) for n in FINAL_FEATURES]

FEATURE_SETS = {
    "base": _BASE, "checkin": _CHECKIN, "elite": _ELITE, "friends": _FRIENDS, "tenure": _TENURE,
    "compliment": _COMPLIMENT, "open": _OPEN, "fans": _FANS, "final": _FINAL,
}


def business_features(business: DataFrame) -> DataFrame:
    """Published stars, review count and open flag per business."""
    return business.select("business_id", F.col("stars").alias("business_stars"),
                           F.col("review_count").alias("business_review_count"),
                           F.col("is_open").alias("business_is_open"))


def distinct_users(users: DataFrame) -> DataFrame:
    """One record per user_id (repeated deliveries are identical copies)."""
    return users.dropDuplicates(["user_id"])


def user_features(users: DataFrame) -> DataFrame:
    """Votes, elite and friend counts in both modes, account age, compliments."""
    u = distinct_users(users)
    return u.select(
        "user_id",
        F.col("average_stars").alias("user_average_stars"),
        F.col("review_count").alias("user_review_count"),
        "useful",
        (F.col("useful") + F.col("funny") + F.col("cool")).alias("votes"),
        count_20(F.col("elite")).alias("elite_20"),
        (count_20(F.col("friends")) + 1).cast("bigint").alias("friends_20"),
        comma_tokens(F.col("elite")).alias("elite_tokens"),
        comma_tokens(F.col("friends")).alias("friend_tokens"),
        account_age(F.col("yelping_since")).alias("account_age"),
        "compliment_funny", "fans")


def checkin_totals(checkins: DataFrame) -> DataFrame:
    """Total check-ins per business; empty map 0, null map null."""
    return checkins.select("business_id", map_total(F.col("time")).alias("checkin"))


#: Every candidate feature, as named in the wide table.
CANDIDATES = ["business_stars", "business_review_count", "business_is_open", "user_average_stars", "user_review_count",
              "useful_only", "votes", "elite_20", "friends_20", "elite_tokens", "friend_tokens", "yelping_since",
              "compliment_funny", "fans", "checkin"]


def wide_features(pairs: DataFrame, business: DataFrame, users: DataFrame, checkins: DataFrame) -> DataFrame:
    """Every candidate feature, un-imputed, for each pair (label kept if present)."""
    extra = [c for c in pairs.columns if c not in KEYS]
    b = business_features(business)
    u = user_features(users).select(
        "user_id", "user_average_stars", "user_review_count", F.col("useful").alias("useful_only"), "votes",
        "elite_20", "friends_20", "elite_tokens", "friend_tokens",
        F.col("account_age").alias("yelping_since"), "compliment_funny", "fans")
    c = checkin_totals(checkins)
    # One join on the business, so that a business with a large share of the pairs can be split over tasks.
    joined = pairs.join(b.join(c, "business_id", "full"), "business_id", "left").join(u, "user_id", "left")
    return joined.select(*KEYS, *[F.col(n).cast("double").alias(n) for n in CANDIDATES], *extra)


def select_feature_set(wide: DataFrame, feature_set: str = "final") -> DataFrame:
    """Keys, the named set's features (renamed) and any label."""
    spec = FEATURE_SETS[feature_set]
    extra = [c for c in wide.columns if c == "stars"]
    return wide.select(*KEYS, *[F.col(src).alias(name) for name, src in spec], *extra)


def column_means(df: DataFrame, columns: list[str]) -> dict:
    """Mean of each column over its values that are neither null nor NaN (one aggregate, a few scalars)."""
    row = df.agg(*[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_means(df: DataFrame, columns: list[str], means: dict) -> DataFrame:
    """Fill each null (or NaN) with the given column mean."""
    out = []
    for c in df.columns:
        if c in columns:
            value = F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c))
            out.append(F.coalesce(value, F.lit(means[c]).cast("double")).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def feature_table(pairs: DataFrame, business: DataFrame, users: DataFrame, checkins: DataFrame,
                  feature_set: str = "final", means_from: DataFrame | None = None) -> DataFrame:
    """The imputed feature table of a feature set.

    Nulls take the column means of this table, or of ``means_from`` (an
    un-imputed table of the same set, e.g. the training table) when given.
    """
    table = select_feature_set(wide_features(pairs, business, users, checkins), feature_set)
    names = [n for n, _ in FEATURE_SETS[feature_set]]
    means = column_means(means_from if means_from is not None else table, names)
    return impute_means(table, names, means)


def flatten_attributes(business: DataFrame, keys: list[str]) -> DataFrame:
    """One 0/1 column per flag key: 1 when the trimmed value is 'true' in any case."""
    def flag(k):
        v = F.lower(F.trim(F.try_element_at(F.col("attributes"), F.lit(k))))
        return F.when(F.coalesce(v == "true", F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(k)
    return business.select("business_id", *[flag(k) for k in keys])


def leave_one_out_mean(pairs: DataFrame, users: DataFrame, business: DataFrame) -> DataFrame:
    """(n·m - x) / (n - 1): the user's published average without this business.

    n and m are the user's review count and average stars, x the business's
    published stars; null when n <= 1 or an input is missing.
    """
    u = distinct_users(users).select("user_id", F.col("review_count").alias("n"), F.col("average_stars").alias("m"))
    b = business.select("business_id", F.col("stars").alias("x"))
    j = pairs.select(*KEYS).join(u, "user_id", "left").join(b, "business_id", "left")
    value = F.when(F.col("n") > 1, (F.col("n") * F.col("m") - F.col("x")) / (F.col("n") - 1))
    return j.select(*KEYS, value.cast("double").alias("loo_mean"))


def scale_low_labels(train_features: DataFrame, factor: float = 0.8, threshold: float = 2.0,
                     columns=("business_stars", "user_average_stars")) -> DataFrame:
    """Training-only: scale some features on rows whose label is <= threshold."""
    low = F.col("stars") <= F.lit(threshold)
    return train_features.select(
        *KEYS, *[F.when(low, F.col(c) * F.lit(factor)).otherwise(F.col(c)).alias(c) for c in columns], "stars")


def review_length(pairs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Characters of the longest review written for each pair (null if none)."""
    # Lengths are taken at the scan: texts are not shuffled, and a repeated review does not change the maximum.
    lengths = (reviews.select(*KEYS, F.char_length("text").cast("bigint").alias("length"))
               .groupBy(*KEYS).agg(F.max("length").alias("review_length")))
    return pairs.select(*KEYS).join(lengths, KEYS, "left")


def rating_stat_features(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """User mean and population spread, business mean; missing means imputed."""
    us = ratings.groupBy("user_id").agg(F.avg("stars").alias("user_mean"), F.stddev_pop("stars").alias("user_std"))
    bs = ratings.groupBy("business_id").agg(F.avg("stars").alias("business_mean"))
    j = requests.select(*KEYS).join(us, "user_id", "left").join(bs, "business_id", "left")
    means = column_means(j, ["user_mean", "business_mean"])
    return j.select(*KEYS,
                    F.coalesce("user_mean", F.lit(means["user_mean"]).cast("double")).alias("user_mean"),
                    "user_std",
                    F.coalesce("business_mean", F.lit(means["business_mean"]).cast("double")).alias("business_mean"))
