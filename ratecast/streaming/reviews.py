"""Structured Streaming jobs over the review feed.

The feed is a folder of review files in arrival order (file source,
``maxFilesPerTrigger`` files per micro-batch).  Every job keeps its progress
in a checkpoint folder, so a stopped job started again with the same
folders resumes where it stopped: files already processed are not read
again and stored results are neither lost nor duplicated.

* :func:`ingest` appends each review once to a review table.  Redelivered
  review ids are dropped by streaming de-duplication, whose state (all ids
  seen) lives in the checkpoint, so repeats are dropped across restarts too.
  The file sink commits each batch exactly once.
* :func:`business_stats` keeps per-business counts, mean stars and latest
  date.  Each batch appends the businesses it changed; the latest version of
  each business is the result.
* :func:`daily_counts` counts reviews per UTC day with a 90-day watermark:
  a review up to 90 days older than the latest date seen still updates its
  day; window state older than that is released.  Changed days are appended
  in the same way.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.session import path_exists, write_text
from ratecast.sources import schemas

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to disk; large key sets fit)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def review_stream(spark: SparkSession, source: str, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """The review feed as a stream, read with the declared schema."""
    reader = spark.readStream.schema(schemas.REVIEWS).option("maxFilesPerTrigger", files_per_batch)
    return reader.format(fmt).load(source)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Append each review id once to the review table; returns the table."""
    use_rocksdb_state(spark)
    stream = review_stream(spark, source, files_per_batch).dropDuplicates(["review_id"])
    _run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", table).outputMode("append"))
    return spark.read.schema(schemas.REVIEWS).parquet(table)


def business_stats(spark: SparkSession, source: str, table: str, checkpoint: str,
                   files_per_batch: int = 1) -> DataFrame:
    """Per business: distinct reviews, mean stars and latest date; returns the latest version of each."""
    use_rocksdb_state(spark)
    stats = (review_stream(spark, source, files_per_batch).dropDuplicates(["review_id"])
             .groupBy("business_id")
             .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"),
                  F.max("date").alias("last_review")))

    def store(batch: DataFrame, batch_id: int) -> None:
        commit_batch(spark, batch, table, batch_id)

    _run(stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store))
    return latest_per_key(committed(spark, table), ["business_id"])


def commit_batch(spark: SparkSession, batch: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows exactly once.

    The rows go to a fresh folder and carry the name of this attempt; a
    commit record with that name is written last.  A batch replayed after a
    failure finds its commit record and is skipped; the rows of an
    interrupted attempt have no record and are left out by readers.
    """
    marker = f"{table}/_commits/batch-{batch_id:012d}.json"
    if path_exists(spark, marker):
        return
    attempt = f"batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("attempt", F.lit(attempt))
     .write.parquet(f"{table}/data/{attempt}"))
    write_text(spark, marker, json.dumps({"attempt": attempt}))


def committed(spark: SparkSession, table: str) -> DataFrame | None:
    """All committed rows of a table written by :func:`commit_batch`, with their batch_id."""
    if not path_exists(spark, f"{table}/_commits"):
        return None
    commits = spark.read.schema("attempt string").json(f"{table}/_commits")
    return spark.read.parquet(f"{table}/data/*").join(commits, "attempt", "left_semi").drop("attempt")


def daily_counts(spark: SparkSession, source: str, table: str, checkpoint: str, lateness: str = "90 days",
                 files_per_batch: int = 1) -> DataFrame:
    """Reviews and mean stars per UTC day, accepting rows up to and including ``lateness`` late."""
    use_rocksdb_state(spark)
    # A row exactly at the watermark counts as late, hence one second more.
    stream = (review_stream(spark, source, files_per_batch).withWatermark("date", f"{lateness} 1 second")
              .dropDuplicatesWithinWatermark(["review_id"]))
    days = (stream.groupBy(F.window("date", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
            .select(F.col("w.start").alias("day"), "reviews", "mean_stars"))

    def store(batch: DataFrame, batch_id: int) -> None:
        commit_batch(spark, batch, table, batch_id)

    _run(days.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store))
    return latest_per_key(committed(spark, table), ["day"])


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The last version of each key in a change table with a batch_id column."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")
