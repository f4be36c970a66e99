"""Declared schemas of the inputs.

Every reader passes one of these, so no job infers a schema, column pruning
reaches the scan, and a renamed or retyped field fails loudly at read time.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Rating and pair exports are read as text; stars are parsed by the job.
RATING_EXPORT = StructType([
    StructField("user_id", StringType()),
    StructField("business_id", StringType()),
    StructField("stars", StringType()),
])

PAIR_EXPORT = StructType([
    StructField("user_id", StringType()),
    StructField("business_id", StringType()),
])

BUSINESS = StructType([
    StructField("business_id", StringType()),
    StructField("name", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("postal_code", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("stars", DoubleType()),
    StructField("review_count", LongType()),
    StructField("is_open", LongType()),
    StructField("attributes", MapType(StringType(), StringType())),
    StructField("categories", StringType()),
])

USERS = StructType([
    StructField("user_id", StringType()),
    StructField("name", StringType()),
    StructField("review_count", LongType()),
    StructField("yelping_since", StringType()),
    StructField("useful", LongType()),
    StructField("funny", LongType()),
    StructField("cool", LongType()),
    StructField("elite", StringType()),
    StructField("friends", StringType()),
    StructField("fans", LongType()),
    StructField("average_stars", DoubleType()),
    StructField("compliment_funny", LongType()),
    StructField("compliment_cool", LongType()),
    StructField("compliment_writer", LongType()),
    StructField("compliment_photos", LongType()),
])

CHECKINS = StructType([
    StructField("business_id", StringType()),
    StructField("time", MapType(StringType(), LongType())),
])

REVIEWS = StructType([
    StructField("review_id", StringType()),
    StructField("user_id", StringType()),
    StructField("business_id", StringType()),
    StructField("stars", DoubleType()),
    StructField("useful", LongType()),
    StructField("funny", LongType()),
    StructField("cool", LongType()),
    StructField("text", StringType()),
    StructField("date", TimestampType()),
])

PREDICTIONS = StructType([
    StructField("user_id", StringType()),
    StructField("business_id", StringType()),
    StructField("prediction", DoubleType()),
])
