"""Shards of near equal bytes by a k-d tree over document metadata.

Starting from one node with all documents, each node is split along the
metadata dimension in which its documents spread widest, at the weighted
quantile that gives both sides their share of the shards; for an even number
of shards that is the median.  Splitting stops when a node is down to the
bytes of one shard.  Shards thus hold documents that are alike in the chosen
dimensions.

The quantiles are found from histograms: one aggregation places the split in
one of ``SLICES`` slices of the dimension, and a second one cuts this slice
between long and short documents and by a hash of them.  A value that many
documents share can so be split too, and since the short ones come last, the
bytes on both sides match to within a short document.  Only these tree nodes,
never documents, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.llm.storage import stored

SLICES = 16
#: Parts of a slice: 32 classes of size times so many hash values.
HASHES = 2048
PARTS = 32 * HASHES


@dataclass(frozen=True)
class Split:
    """Documents of ``node`` go to the lower side if their slice is below ``slice``, or in it with an order below ``mark``."""

    node: int
    lower: int           # shards on the lower side
    dimension: str
    low: float
    width: float
    slice: int = 0
    mark: int = 0

    def slice_of(self) -> Column:
        return F.least(F.floor((F.col(self.dimension) - self.low) / self.width), F.lit(SLICES - 1)).cast("int")

    def is_lower(self) -> Column:
        at = self.slice_of()
        return (at < self.slice) | ((at == self.slice) & (F.col("order") < self.mark))


def crossing(rows: DataFrame, at: Column, aims: dict[int, float]) -> dict[int, tuple[int, float, float]]:
    """Per node, the bin in which the running bytes reach the aim, the bytes before it and those up to its end."""
    run = Window.partitionBy("node").orderBy("at")
    aim = F.create_map(*[F.lit(x) for pair in aims.items() for x in pair])
    bins = rows.filter(F.col("node").isin(list(aims))).groupBy("node", at.alias("at")).agg(F.sum("size").alias("bytes"))
    found = (bins.withColumn("upto", F.sum("bytes").over(run)).filter(F.col("upto") >= aim[F.col("node")])
             .groupBy("node").agg(F.min(F.struct("at", F.col("upto") - F.col("bytes"), "upto")).alias("first")))
    return {r["node"]: (r["first"][0], float(r["first"][1]), float(r["first"][2])) for r in found.collect()}


def by_node(nodes: dict[int, Column], otherwise: Column) -> Column:
    """A column that depends on the node a row is in; there are never more nodes than shards."""
    out = otherwise
    for node, value in nodes.items():
        out = F.when(F.col("node") == node, value).otherwise(out)
    return out


def shard_by_tree(spark: SparkSession, rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """The rows with their ``shard``, an int from 0 to ``shards`` - 1.

    ``rows`` has ``size`` in bytes, ``order`` (an int below ``PARTS``, long
    documents first) and the numeric dimensions without nulls.  A node is named by its first
    shard.
    """
    whole = rows.agg(*[F.min(d).alias(f"a{k}") for k, d in enumerate(dimensions)],
                     *[F.max(d).alias(f"b{k}") for k, d in enumerate(dimensions)]).first()
    spread = {d: max(float((whole[f"b{k}"] or 0) - (whole[f"a{k}"] or 0)), 1e-12) for k, d in enumerate(dimensions)}
    placed, held = rows.withColumn("node", F.lit(0)), {0: shards}
    while any(n > 1 for n in held.values()):
        ranges = placed.groupBy("node").agg(F.sum("size").alias("bytes"), *[F.min(d).alias(f"a{k}") for k, d in enumerate(dimensions)],
                                            *[F.max(d).alias(f"b{k}") for k, d in enumerate(dimensions)])
        splits, aims = {}, {}
        for r in ranges.collect():
            if (n := held[r["node"]]) > 1:
                k = max(range(len(dimensions)), key=lambda k: (r[f"b{k}"] - r[f"a{k}"]) / spread[dimensions[k]])
                low, high = float(r[f"a{k}"]), float(r[f"b{k}"])
                splits[r["node"]] = Split(r["node"], n // 2, dimensions[k], low, max((high - low) / SLICES, 1e-12))
                aims[r["node"]] = r["bytes"] * (n // 2) / n
        if not splits:
            break
        slices = crossing(placed, by_node({k: s.slice_of() for k, s in splits.items()}, F.lit(0)), aims)
        splits = {k: Split(k, s.lower, s.dimension, s.low, s.width, slices[k][0]) for k, s in splits.items()}
        inside = placed.filter(by_node({k: s.slice_of() == s.slice for k, s in splits.items()}, F.lit(False)))
        rest = {k: aims[k] - slices[k][1] for k in splits}
        marks = crossing(inside, F.col("order"), rest)
        # The documents in which the aim falls go to the side that this brings closer to it.
        splits = {k: Split(k, s.lower, s.dimension, s.low, s.width, s.slice, at + (upto - rest[k] < rest[k] - before))
                  for k, s in splits.items() for at, before, upto in [marks[k]]}
        placed = placed.withColumn("node", by_node(
            {k: F.when(s.is_lower(), F.lit(k)).otherwise(F.lit(k + s.lower)) for k, s in splits.items()}, F.col("node")))
        held = {node: n for k, m in held.items() for node, n in
                ([(k, splits[k].lower), (k + splits[k].lower, m - splits[k].lower)] if k in splits else [(k, m)])}
        placed = stored(spark, placed, "shard-nodes")
    return placed.withColumnRenamed("node", "shard")


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", lang_col: str = "lang", row_bytes: int = 8) -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every document.

    ``size`` is the UTF-8 length of the text plus ``row_bytes``; a null text
    counts as empty.  Dimensions are the id, the logarithm of the size, and
    the source and language by hash.  ``slot`` numbers the documents of a
    shard from 0 without gaps.  Repeated rows are kept, each with a slot.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    code = lambda c: F.pmod(F.xxhash64(F.col(c)), F.lit(1024)).cast("double")
    rows = stored(spark, docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), code(source_col).alias("source"), code(lang_col).alias("lang"),
    ).select("*", F.coalesce(F.col("id").cast("double"), F.lit(0.0)).alias("place"), F.log2("size").alias("length"),
             F.pmod(F.xxhash64("id", "text_crc32"), F.lit(PARTS)).cast("int").alias("hash"))
        .withColumn("order", (F.greatest(F.lit(0), 31 - F.floor("length")) * HASHES + F.col("hash") % HASHES).cast("int")), "document-metadata")
    placed = shard_by_tree(spark, rows, ["length", "source", "lang", "place"], shards)
    # Slots are counted within slices of a shard first, so that no task numbers a whole shard.
    slices = max(8, min(PARTS, placed.count() // 1_000_000))
    placed = placed.withColumn("slice", (F.col("hash") * slices / PARTS).cast("int"))
    start = (placed.groupBy("shard", "slice").agg(F.count("*").alias("n")).withColumn(
        "start", F.sum("n").over(Window.partitionBy("shard").orderBy("slice")) - F.col("n")).drop("n"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("hash", "id", "text_crc32"))
    return (placed.withColumn("within", within).join(start, ["shard", "slice"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot")))
