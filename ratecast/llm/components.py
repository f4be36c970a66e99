"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm.storage import stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component): each node that has an edge, with the smallest node it can reach.

    ``edges`` has integer columns ``a`` and ``b``.  Each round links every
    larger neighbour of a node to the smallest one, then does the same among
    the smaller neighbours, until all edges form stars around the smallest
    node of their component.  The edge count never grows by more than the
    node count, and each round is written to the shared folder, so a lost
    executor repeats one round at most.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        # Larger neighbours of each node go to the smallest of its neighbours and itself.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        # Then a node and its smaller neighbours go to the smallest of these.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.withColumnRenamed("low", "b"))
        links = stored(spark, small.filter("a <> b").distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            heads = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(heads)
        before = state
