"""Item-item similarities that are kept up to date as ratings arrive.

The store is a folder.  It holds the ratings and the pair sums behind the
similarities, both as tables, and a small record for each version that names
them and the deliveries taken in so far.  A delivery writes the next version;
the record comes last, so a stopped update leaves the version before it in
place.

A delivery writes only what it changes in the pair sums.  The changes are
added when the similarities are read, and merged into one table of sums after
``MERGE_AFTER`` deliveries.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.operators import similarity
from ratecast.operators.model import fingerprint
from ratecast.session import path_exists, read_text, write_text

KEYS = ["user_id", "business_id"]
MERGE_AFTER = 16


def _latest(spark: SparkSession, store: str) -> dict | None:
    version = 0
    while path_exists(spark, f"{store}/version-{version}.json"):
        version += 1
    return json.loads(read_text(spark, f"{store}/version-{version - 1}.json")) if version else None


def _moments(spark: SparkSession, state: dict) -> list[DataFrame]:
    """The table of pair sums and the changes to it."""
    return [spark.read.parquet(path) for path in _moment_paths(state)]


def _moment_paths(state: dict) -> list[str]:
    return state.get("moments") or [state["tables"] + "/moments"]


def _write(spark: SparkSession, store: str, ratings: DataFrame, moments: DataFrame, version: int, deliveries: list[str],
           earlier: list[str]) -> None:
    folder = f"{store}/tables-{version}-{uuid.uuid4().hex[:12]}"
    ratings.write.parquet(folder + "/ratings")
    moments.write.parquet(folder + "/moments")
    write_text(spark, f"{store}/version-{version}.json", json.dumps(
        {"version": version, "tables": folder, "moments": [*earlier, folder + "/moments"], "deliveries": deliveries}))


def create(spark: SparkSession, store: str, ratings: DataFrame) -> None:
    """Store the ratings and their pair sums, unless the store is there already."""
    if _latest(spark, store) is None:
        _write(spark, store, ratings.select(*KEYS, "stars"), similarity.pair_moments(ratings), 0, [], [])


def deliver(spark: SparkSession, store: str, delivery: DataFrame) -> bool:
    """Take in new ratings, one per pair, which replace stored ones; False if this delivery was taken in before.

    A delivery is recognised by its rows, in whatever order they come.
    """
    state, name = _latest(spark, store), fingerprint(delivery.select(*KEYS, "stars"))
    if name in state["deliveries"]:
        return False
    before = spark.read.parquet(state["tables"] + "/ratings")
    new = delivery.select(*KEYS, "stars")
    after = before.join(new.select(*KEYS), KEYS, "left_anti").unionByName(new)
    moments, earlier = similarity.moment_changes(before, after, new), _moment_paths(state)
    if len(earlier) > MERGE_AFTER:
        moments, earlier = similarity.add_moments(*_moments(spark, state), moments), []
    _write(spark, store, after, moments, state["version"] + 1, [*state["deliveries"], name], earlier)
    return True


def similarities(spark: SparkSession, store: str) -> DataFrame:
    """The similarity of every pair of businesses with a common rater, as of the last delivery."""
    return similarity.pearson_from_moments(similarity.add_moments(*_moments(spark, _latest(spark, store))))
