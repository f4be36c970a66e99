"""Readers for the rating exports and the business, user, check-in and review records.

Each reader takes a path and a format.  Parquet is the default; ``csv``
reads a text export with a header line and ``json`` reads JSON Lines, the
formats the exports are published in.  Every read passes a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.sources import schemas


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # The header line is read as a data row and removed by the validity
        # rules, which also remove any header line repeated mid-file.
        return (reader.option("header", "false")
                .option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false")
                .option("mode", "PERMISSIVE")
                .csv(path))
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unknown format {fmt!r}")


def read_rating_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw rating rows (user_id, business_id, stars), all text, as delivered."""
    return _read(spark, path, schemas.RATING_EXPORT, fmt)


def read_pair_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw request rows (user_id, business_id); a stars column is never read.

    For CSV only the first two fields are declared, so a file with or without
    a third column reads the same.  For Parquet the projection prunes it.
    """
    if fmt == "csv":
        return _read(spark, path, schemas.PAIR_EXPORT, fmt)
    return _read(spark, path, schemas.RATING_EXPORT, fmt).select("user_id", "business_id")


def read_business(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.BUSINESS, fmt)


def read_users(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.USERS, fmt)


def read_checkins(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.CHECKINS, fmt)


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, schemas.REVIEWS, fmt)
