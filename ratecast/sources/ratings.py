"""Cleaning rules for the rating and request exports.

A training row is *valid* when both ids, trimmed of spaces, are non-empty and
not the header words, and the trimmed stars are a plain decimal number in
[1, 5].  Valid rows collapse to one rating per trimmed (user, business) pair;
the largest value wins should a pair carry several.  Invalid rows are not
dropped silently: :func:`quarantine_ratings` lists each with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.columns import is_header, is_id, parse_stars, trimmed

KEYS = ["user_id", "business_id"]


def _trimmed_ids(raw: DataFrame) -> DataFrame:
    return raw.select(trimmed("user_id").alias("user_id"),
                      trimmed("business_id").alias("business_id"),
                      trimmed("stars").alias("stars_text"))


def _usable_ids() -> F.Column:
    u, b = F.col("user_id"), F.col("business_id")
    return is_id(u) & is_id(b) & ~is_header(u, b)


def valid_rating_rows(raw: DataFrame, truncate: bool = False) -> DataFrame:
    """Every valid row, repeats kept: (user_id, business_id, stars double).

    ``truncate=True`` keeps only the whole-star digit of a valid value
    ('4.5' gives 4.0), the way some exports were read; by default stars are
    parsed in full.
    """
    rows = _trimmed_ids(raw).withColumn("stars", parse_stars(F.col("stars_text")))
    if truncate:
        rows = rows.withColumn("stars", F.floor(F.col("stars")).cast("double"))
    return rows.where(_usable_ids() & F.col("stars").isNotNull()).select(*KEYS, "stars")


def clean_ratings(raw: DataFrame, truncate: bool = False) -> DataFrame:
    """Typed ratings, one row per trimmed pair (the largest valid value)."""
    return valid_rating_rows(raw, truncate).groupBy(*KEYS).agg(F.max("stars").alias("stars"))


def quarantine_ratings(raw: DataFrame) -> DataFrame:
    """Every unusable row, unchanged, with the first reason that applies."""
    u, b, s = trimmed("user_id"), trimmed("business_id"), trimmed("stars")
    value = s.try_cast("double")
    number = s.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    reason = (F.when(F.coalesce((u == "user_id") & (b == "business_id"), F.lit(False)), F.lit("header"))
              .when(~(is_id(u) & is_id(b)), F.lit("missing_id"))
              .when(s.isNull() | ~number, F.lit("bad_stars"))
              .when((value < 1.0) | (value > 5.0), F.lit("out_of_range")))
    flagged = raw.select("user_id", "business_id", "stars", reason.alias("reason"))
    # A row whose ids hold only one header word is still not usable.
    header_word = F.when(is_header(u, b), F.lit("header"))
    return (flagged.withColumn("reason", F.coalesce("reason", header_word))
            .where(F.col("reason").isNotNull()))


def duplicate_ratings(raw: DataFrame) -> DataFrame:
    """Pairs carried by two or more valid rows, with copies and distinct values."""
    return (valid_rating_rows(raw).groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("stars").alias("distinct_stars"))
            .where(F.col("copies") >= 2))


def request_rows(raw_pairs: DataFrame) -> DataFrame:
    """Request rows with trimmed, usable ids; repeats kept."""
    rows = raw_pairs.select(trimmed("user_id").alias("user_id"), trimmed("business_id").alias("business_id"))
    return rows.where(_usable_ids())


def requests(raw_pairs: DataFrame) -> DataFrame:
    """Distinct trimmed requests (user_id, business_id)."""
    return request_rows(raw_pairs).distinct()


def truth_rows(raw_holdout: DataFrame) -> DataFrame:
    """Every hold-out row with usable ids and valid stars, repeats kept."""
    return valid_rating_rows(raw_holdout)


def holdout_truth(raw_holdout: DataFrame) -> DataFrame:
    """One row per pair: the parsed stars (largest if several) and the row count."""
    return (truth_rows(raw_holdout).groupBy(*KEYS)
            .agg(F.max("stars").alias("stars"), F.count(F.lit(1)).alias("n")))


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """(review_id, user_id, business_id, stars, date), one row per review with usable ids and stars in [1, 5]."""
    rows = reviews.select("review_id", trimmed("user_id").alias("user_id"), trimmed("business_id").alias("business_id"), "stars", "date")
    return rows.where(is_id(F.col("user_id")) & is_id(F.col("business_id")) & F.col("stars").between(1.0, 5.0)).dropDuplicates(["review_id"])


def refresh_ratings(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """(user_id, business_id, stars, rated_at, source): each pair's latest stars.

    ``reviews`` are valid reviews.  ``ratings`` may be the result of an
    earlier refresh; its undated rows are older than any review.  Of reviews
    with the same date the greater id counts.  Refreshing again with reviews
    that were already taken in, in whatever order, changes nothing.
    """
    dated = ratings if "rated_at" in ratings.columns else ratings.select(
        "*", F.lit(None).cast("timestamp").alias("rated_at"), F.lit("rating").alias("source"))
    known = dated.select(*KEYS, "stars", "rated_at", "source", F.lit(None).cast("string").alias("review_id"))
    new = reviews.select(*KEYS, "stars", F.col("date").alias("rated_at"), F.lit("review").alias("source"), "review_id")
    # Nulls sort first, so a stored rating gives way to a review of the same date, which then is the one that it came from.
    latest = F.max(F.struct("rated_at", "review_id", "stars", "source")).alias("latest")
    return known.unionByName(new).groupBy(*KEYS).agg(latest).select(*KEYS, "latest.stars", "latest.rated_at", "latest.source")
