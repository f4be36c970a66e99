"""Streaming jobs equal their batch aggregates and survive a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratecast.operators import cf
from ratecast.plans.tables import Tables
from ratecast.streaming import requests as sreq
from ratecast.streaming import reviews as srev


def _feed(spark, path, parts=4):
    """Cut a table into files in row order, with increasing modification times."""
    out = tempfile.mkdtemp(prefix="ratecast-feed-") + "/feed"
    df = spark.read.parquet(path).withColumn("_a", F.monotonically_increasing_id())
    df.repartitionByRange(parts, "_a").sortWithinPartitions("_a").drop("_a").write.parquet(out)
    for k, f in enumerate(sorted(x for x in os.listdir(out) if x.startswith("part-"))):
        os.utime(os.path.join(out, f), (1_600_000_000 + k, 1_600_000_000 + k))
    return out


@pytest.fixture(scope="module")
def review_feed(spark, sf0001):
    return _feed(spark, f"{sf0001}/reviews.parquet")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_ingest_keeps_each_review_once_across_restarts(spark, sf0001, review_feed):
    work = tempfile.mkdtemp(prefix="ratecast-ingest-")
    first = srev.ingest(spark, review_feed, f"{work}/table", f"{work}/ckpt")
    again = srev.ingest(spark, review_feed, f"{work}/table", f"{work}/ckpt")
    batch = Tables(spark, sf0001).reviews().distinct()
    cols = ["review_id", "user_id", "business_id", "stars", "text", "date"]
    assert _rows(first, cols) == _rows(batch, cols)
    assert _rows(again, cols) == _rows(batch, cols)


def test_business_stats_equal_batch(spark, sf0001, review_feed):
    work = tempfile.mkdtemp(prefix="ratecast-stats-")
    got = srev.business_stats(spark, review_feed, f"{work}/table", f"{work}/ckpt")
    rv = Tables(spark, sf0001).reviews().dropDuplicates(["review_id"])
    want = rv.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"),
                                         F.max("date").alias("last_review"))
    g = {r["business_id"]: r for r in got.collect()}
    w = {r["business_id"]: r for r in want.collect()}
    assert set(g) == set(w)
    for k in w:
        assert g[k]["reviews"] == w[k]["reviews"] and g[k]["last_review"] == w[k]["last_review"]
        assert g[k]["mean_stars"] == pytest.approx(w[k]["mean_stars"])


def test_daily_counts_equal_batch(spark, sf0001, review_feed):
    work = tempfile.mkdtemp(prefix="ratecast-daily-")
    got = srev.daily_counts(spark, review_feed, f"{work}/table", f"{work}/ckpt")
    rv = Tables(spark, sf0001).reviews().dropDuplicates(["review_id"])
    want = rv.groupBy(F.window("date", "1 day").start.alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
    assert _rows(got, ["day", "reviews"]) == _rows(want, ["day", "reviews"])


def test_day_counts_take_reviews_exactly_90_days_late(spark):
    # Made-up reviews, one file each; the third is dated 90 days before the latest date by then.
    dates = ["2020-06-01 12:00:00", "2020-06-02 00:00:00", "2020-03-04 00:00:00", "2020-06-02 08:00:00"]
    work = tempfile.mkdtemp(prefix="ratecast-late-")
    for k, date in enumerate(dates):
        row = spark.createDataFrame([(f"r{k}", "u", "b", 4.0, "text", date)],
                                    "review_id string, user_id string, business_id string, stars double, text string, date string")
        row.withColumn("date", F.to_timestamp("date")).coalesce(1).write.mode("append").parquet(f"{work}/feed")
        for f in os.listdir(f"{work}/feed"):
            path = os.path.join(work, "feed", f)
            if f.startswith("part-") and os.path.getmtime(path) > 1_700_000_000:
                os.utime(path, (1_600_000_000 + k, 1_600_000_000 + k))
    got = srev.daily_counts(spark, f"{work}/feed", f"{work}/table", f"{work}/ckpt")
    assert sorted((str(r["day"])[:10], r["reviews"]) for r in got.select(F.col("day").cast("string"), "reviews").collect()) == [
        ("2020-03-04", 1), ("2020-06-01", 1), ("2020-06-02", 2)]


def test_rows_of_an_interrupted_attempt_are_left_out(spark):
    table = tempfile.mkdtemp(prefix="ratecast-commit-")
    rows = spark.createDataFrame([("b1", 1)], "business_id string, reviews int")
    srev.commit_batch(spark, rows, table, 0)
    srev.commit_batch(spark, rows, table, 0)
    rows.selectExpr("*", "1L AS batch_id", "'batch-1-stopped' AS attempt").write.parquet(f"{table}/data/batch-1-stopped")
    assert [tuple(r) for r in srev.committed(spark, table).collect()] == [("b1", 1, 0)]


def test_stream_scoring_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="ratecast-score-")
    t = Tables(spark, sf0001)
    feed = _feed(spark, f"{sf0001}/ratings_holdout.parquet", parts=3)
    got = sreq.score_requests(spark, t.ratings(), feed, f"{work}/table", f"{work}/ckpt")
    want = cf.predict_item_cf(t.ratings(), t.requests())
    g = {(r["user_id"], r["business_id"]): (r["prediction"], r["route"]) for r in got.collect()}
    w = {(r["user_id"], r["business_id"]): (r["prediction"], r["route"]) for r in want.collect()}
    assert got.count() == len(g) == len(w)
    for k, (p, route) in w.items():
        assert g[k][1] == route and g[k][0] == pytest.approx(p)
