"""Rating statistics, id sets and id dictionaries.

Means are grouped aggregates, so Spark combines partial sums on the map side
before the shuffle: a business holding a large share of the ratings costs one
partial row per map task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = (("user", "user_id"), ("business", "business_id"))


def global_mean(ratings: DataFrame) -> DataFrame:
    """One row: number of ratings and their mean star (over rows)."""
    return ratings.agg(F.count(F.lit(1)).alias("ratings"), F.avg("stars").alias("mean"))


def user_means(ratings: DataFrame) -> DataFrame:
    """Per user: number of ratings and mean star."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean"))


def business_means(ratings: DataFrame) -> DataFrame:
    """Per business: number of ratings and mean star."""
    return ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean"))


def user_spread(ratings: DataFrame) -> DataFrame:
    """Per user: mean and population standard deviation of the stars."""
    return ratings.groupBy("user_id").agg(F.avg("stars").alias("user_mean"),
                                          F.stddev_pop("stars").alias("user_std"))


def _tagged_ids(train: DataFrame, requests: DataFrame) -> DataFrame:
    """(kind, id, in_train, in_holdout) before de-duplication."""
    parts = []
    for kind, col in KINDS:
        parts.append(train.select(F.lit(kind).alias("kind"), F.col(col).alias("id"),
                                  F.lit(True).alias("t"), F.lit(False).alias("h")))
        parts.append(requests.select(F.lit(kind).alias("kind"), F.col(col).alias("id"),
                                     F.lit(False).alias("t"), F.lit(True).alias("h")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def id_universe(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Every user and business id of either source, with where it occurs."""
    return (_tagged_ids(train, requests).groupBy("kind", "id")
            .agg(F.bool_or("t").alias("in_train"), F.bool_or("h").alias("in_holdout")))


def distinct_id_counts(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Per kind: distinct ids in training, in the hold-out, in both, in either."""
    u = id_universe(train, requests)
    return (u.groupBy("kind").agg(
        F.count_if("in_train").alias("train"),
        F.count_if("in_holdout").alias("holdout"),
        F.count_if(F.col("in_train") & F.col("in_holdout")).alias("both"),
        F.count(F.lit(1)).alias("all")))


def encode_ids(ids: DataFrame) -> DataFrame:
    """Dense codes 0..n-1 per kind for a (kind, id) table of distinct ids.

    The code of an id is its rank among the ids of its kind in byte order, so
    the same ids always get the same codes.  The ids are range-partitioned
    and sorted; each row's position inside its partition comes from
    ``monotonically_increasing_id``, and a table of per-partition counts (one
    row per partition and kind, so its size is bounded by the partition
    count) gives each partition's offset.  No step puts all ids in one task.
    """
    low_bits = (1 << 33) - 1
    local = (ids.select("kind", "id").repartitionByRange("kind", "id").sortWithinPartitions("kind", "id")
             .withColumn("_mid", F.monotonically_increasing_id())
             .select("kind", "id", F.shiftright("_mid", 33).alias("part"),
                     F.col("_mid").bitwiseAND(F.lit(low_bits)).alias("pos")))
    counts = local.groupBy("part", "kind").agg(F.count(F.lit(1)).alias("cnt"), F.min("pos").alias("first_pos"))
    offsets = counts.withColumn(
        "offset",
        F.coalesce(F.sum("cnt").over(Window.partitionBy("kind").orderBy("part")
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("part", "kind", "offset", "first_pos")), ["part", "kind"])
            .select("kind", "id", (F.col("offset") + F.col("pos") - F.col("first_pos")).cast("bigint").alias("idx")))


def decode_ids(coded: DataFrame, dictionary: DataFrame, kind: str, idx_col: str, id_col: str) -> DataFrame:
    """Replace a code column by its id, through a dictionary of :func:`encode_ids`."""
    d = dictionary.where(F.col("kind") == kind).select(F.col("idx").alias(idx_col), F.col("id").alias(id_col))
    return coded.join(d, idx_col).drop(idx_col)


def approx_distinct_ids(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and businesses."""
    row = ratings.agg(*[F.approx_count_distinct(col, rsd).alias(kind) for kind, col in KINDS])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(kind).cast("bigint").alias("estimate"))
        for kind, _ in KINDS])).alias("r")).select("r.*")


def approx_history_quantiles(ratings: DataFrame, qs=(0.5, 0.9, 0.99, 1.0), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ratings per user and raters per business.

    Uses ``percentile_approx`` (a mergeable sketch, partial on the map side);
    the maximum is computed exactly with ``max``.
    """
    parts = []
    for kind, col in KINDS:
        counts = ratings.groupBy(col).agg(F.count(F.lit(1)).alias("c"))
        inner = [q for q in qs if q < 1.0]
        agg = counts.agg(F.percentile_approx("c", inner, accuracy).alias("p"), F.max("c").alias("mx"))
        structs = [F.struct(F.lit(q).alias("q"), F.col("p")[k].alias("value")) for k, q in enumerate(inner)]
        structs += [F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("value")) for q in qs if q >= 1.0]
        parts.append(agg.select(F.lit(kind).alias("kind"), F.explode(F.array(*structs)).alias("r"))
                     .select("kind", F.col("r.q").cast("double").alias("q"), F.col("r.value").cast("bigint").alias("value")))
    return parts[0].unionByName(parts[1])
