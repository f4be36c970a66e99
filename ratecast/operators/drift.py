"""Features that are distributed differently in the requests than in the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.operators.model import write_once
from ratecast.session import fresh_dir

#: Ranges of values, of about as many different values each, within which running counts are taken.
RANGES = 64


def feature_drift(spark: SparkSession, train: DataFrame, requests: DataFrame, features: list[str]) -> DataFrame:
    """(feature, train_missing, request_missing, drift), one row per feature.

    ``drift`` is the Kolmogorov-Smirnov distance: the largest gap between both
    sides' shares of rows up to some value.  It is exact.  Rows are first
    counted per value; the running counts then go over ranges of values and
    within each range, so that no task walks through all values of a feature.
    NaN counts as missing.  A side without values leaves ``drift`` null.
    """
    def long(table: DataFrame, side: str) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        return table.select(pairs.alias("p")).select("p.feature", F.expr("nanvl(p.value, null)").alias("value"),
                                                     *[F.lit(int(side == s)).alias(s) for s in ("train", "request")])

    sides = ["train", "request"]
    counts = long(train, "train").unionByName(long(requests, "request")).groupBy("feature", "value").agg(*[F.sum(s).alias(s) for s in sides])
    counts = spark.read.parquet(write_once(spark, counts, fresh_dir(spark, "value-counts")))
    known = counts.where(F.col("value").isNotNull())

    bounds = known.groupBy("feature").agg(F.percentile_approx("value", [k / RANGES for k in range(1, RANGES)], 10_000).alias("bounds"))
    placed = known.join(F.broadcast(bounds), "feature").withColumn(
        "range", F.aggregate("bounds", F.lit(0), lambda n, b: n + (b < F.col("value")).cast("int"))).drop("bounds")
    ranges = placed.groupBy("feature", "range").agg(*[F.sum(s).alias(s) for s in sides])
    whole, lower = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("feature", "range", *[F.coalesce(F.sum(s).over(lower), F.lit(0)).alias(f"{s}_below") for s in sides],
                           *[F.sum(s).over(whole).alias(f"{s}_all") for s in sides])
    run = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {s: F.try_divide(F.col(f"{s}_below") + F.col(f"{s}_upto"), F.col(f"{s}_all")) for s in sides}
    gaps = (placed.select("feature", "range", *[F.sum(s).over(run).alias(f"{s}_upto") for s in sides])
            .join(F.broadcast(ranges), ["feature", "range"])
            .groupBy("feature").agg(F.max(F.abs(share["train"] - share["request"])).alias("drift")))

    missing = counts.groupBy("feature").agg(*[
        F.try_divide(F.sum(F.when(F.col("value").isNull(), F.col(s)).otherwise(0)), F.sum(s)).alias(f"{s}_missing") for s in sides])
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    return names.join(missing, "feature", "left").join(gaps, "feature", "left").select("feature", "train_missing", "request_missing", "drift")
