"""Score a stream of requests with item-CF against batch training ratings.

The training ratings are read once as a batch and written as a table, and
the canonical similarity table is computed once from them and written too,
in buckets of users and of pairs: micro-batches look up both without
shuffling them.
Each micro-batch of requests is trimmed, de-duplicated, stripped of the
requests already answered (an anti-join with the stored answers), scored
with the same CF rules as the batch predictor, and committed once.  A
request repeated later is therefore never answered twice, also across
restarts, and a batch replayed after a failure is skipped by its commit
record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import cf, similarity
from ratecast.operators.model import fingerprint, write_by_key
from ratecast.session import stable_dir
from ratecast.sources import ratings as rr
from ratecast.sources import schemas
from ratecast.streaming.reviews import _run, commit_batch, committed

KEYS = ["user_id", "business_id"]


def request_stream(spark: SparkSession, source: str, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Raw request rows as a stream (a stars column, if present, is not read)."""
    reader = spark.readStream.schema(schemas.RATING_EXPORT).option("maxFilesPerTrigger", files_per_batch)
    return reader.format(fmt).load(source).select("user_id", "business_id")


def score_requests(spark: SparkSession, ratings: DataFrame, source: str, table: str, checkpoint: str,
                   files_per_batch: int = 1) -> DataFrame:
    """Answer each distinct request once; returns every stored answer."""
    version = fingerprint(ratings)
    stored_ratings = write_by_key(spark, ratings.repartition("user_id"), stable_dir(spark, "tables", f"stream-ratings-{version}"), ["user_id"])
    pairs = write_by_key(spark, similarity.corated_pearson(stored_ratings), stable_dir(spark, "tables", f"stream-pairs-{version}"), ["lo", "hi"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        fresh = rr.requests(batch)
        answered = committed(spark, table)
        if answered is not None:
            fresh = fresh.join(answered.select(*KEYS), KEYS, "left_anti")
        scored = cf.predict_item_cf(stored_ratings, fresh, pairs=pairs)
        commit_batch(spark, scored.select(*KEYS, "prediction", "route"), table, batch_id)

    _run(request_stream(spark, source, files_per_batch).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(answer))
    out = committed(spark, table)
    return out.drop("batch_id")
