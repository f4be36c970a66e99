"""Import of business, user and check-in records from JSON Lines exports.

Each export is parsed once with its declared schema.  Readable lines become a
typed table with all fields; lines that are no such record, cut off for
example, are kept aside in a quarantine table instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ratecast.operators import features
from ratecast.sources import schemas

RECORDS = {"business": schemas.BUSINESS, "users": schemas.USERS, "checkins": schemas.CHECKINS}


def import_records(spark: SparkSession, exports: dict[str, str], folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The typed tables by name, and the quarantine table (export, line), all written under ``folder``.

    ``exports`` has the path of each export by name: business, users and checkins.
    """
    for name, path in exports.items():
        schema = StructType([*RECORDS[name].fields, StructField("line", StringType())])
        rows = spark.read.schema(schema).option("columnNameOfCorruptRecord", "line").json(path)
        rows.withColumn("readable", F.col("line").isNull()).write.partitionBy("readable").parquet(f"{folder}/{name}")

    def part(name: str, readable: bool) -> DataFrame:
        schema = StructType([*RECORDS[name].fields, StructField("line", StringType()), StructField("readable", BooleanType())])
        return spark.read.schema(schema).parquet(f"{folder}/{name}").where(F.col("readable") == readable)

    unreadable = None
    for name in exports:
        lines = part(name, False).select(F.lit(name).alias("export"), "line")
        unreadable = lines if unreadable is None else unreadable.unionByName(lines)
    unreadable.write.parquet(f"{folder}/quarantine")
    return ({name: part(name, True).drop("line", "readable") for name in exports}, spark.read.parquet(f"{folder}/quarantine"))


def feature_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(kind, id, feature, value): the model's features of each distinct record, null where a field is missing."""
    def long(kind: str, table: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(c).cast("double").alias("value")) for f, c in columns.items()])
        return table.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), F.explode(pairs).alias("x")).select("kind", "id", "x.*")

    business = features.business_features(tables["business"].dropDuplicates(["business_id"]))
    users = features.user_features(tables["users"])
    checkins = features.checkin_totals(tables["checkins"].dropDuplicates(["business_id"]))
    same = ["business_stars", "business_review_count", "business_is_open"]
    user = {"user_average_stars": "user_average_stars", "user_review_count": "user_review_count", "useful": "votes", "elite": "elite_20",
            "friends": "friends_20", "yelping_since": "account_age", "compliment_funny": "compliment_funny"}
    return (long("business", business, "business_id", {c: c for c in same}).unionByName(long("user", users, "user_id", user))
            .unionByName(long("checkin", checkins, "business_id", {"checkin": "checkin"})))
