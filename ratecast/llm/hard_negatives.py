"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

For each positive of an anchor, a window of scores below the positive's own
score says which negatives are hard but not suspiciously close.  The windows
of an anchor overlap, so they are answered together: the windows' upper limits
cut the scores into slots that do not overlap.  Only the best few negatives of
each slot are kept, wherever rows are compared, and again before results
meet.  The best of a window are then the first of its own slot and all lower
ones, as far as they lie above the window's lower limit.

Vectors are whole numbers and scores are exact, so ties are real ties; they
go to the smaller id.  Rows are packed into blocks, and every block of anchors
meets every block of rows: anchors are queries against the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.llm.storage import limit_batches, stored

BLOCK = "ids binary, labels binary, vectors binary, limits binary"
FOUND = "anchor_id bigint, slot int, id bigint, score bigint"
#: Anchors compared with a block of rows at a time, which bounds the table of scores.
AT_ONCE = 256
#: Blocks of anchors that are sent to all executors together, of up to ``AT_ONCE`` anchors each.
BLOCKS_SENT = 64
ABSENT = np.iinfo(np.int64).min


def pack(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``most`` rows in the order of their ids; shorter vectors are filled up with zeros."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        labels = batch.column("label").to_numpy()
        rows, limits = batch.column("vector"), batch.column("limits")
        for at in range(0, len(ids), most):
            part = order[at:at + most]
            columns = [ids[part], labels[part], matrix(rows.take(pa.array(part)), 0), matrix(limits.take(pa.array(part)), ABSENT)]
            yield pa.RecordBatch.from_arrays([pa.array([c.astype(np.int64).tobytes()], pa.binary()) for c in columns],
                                             ["ids", "labels", "vectors", "limits"])


def matrix(lists: pa.ListArray, fill: int) -> np.ndarray:
    """Rows of whole numbers, as wide as the longest list."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.full((len(sizes), sizes.max(initial=0)), fill, np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; floating-point arithmetic is used where it is exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2.0 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each row, the earlier of equal ones first."""
    n = scores.shape[1]
    if n > 4 * k:
        # Everything below the k-th score cannot be among the first; the few rest are sorted.
        least = np.partition(scores, n - k, axis=1)[:, n - k]
        most = int((scores >= np.maximum(least, ABSENT + 1)[:, None]).sum(1).max(initial=0))
        if most <= n // 4:
            near = np.argsort(scores < np.maximum(least, ABSENT + 1)[:, None], axis=1, kind="stable")[:, :max(most, k)]
            return np.take_along_axis(near, np.argsort(-np.take_along_axis(scores, near, 1).clip(ABSENT + 1), axis=1, kind="stable")[:, :k], 1)
    return np.argsort(-scores.clip(ABSENT + 1), axis=1, kind="stable")[:, :k]


def compare(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each pair of blocks.

    Anchors without limits look for rows of their own label (slot 0); with
    limits, for the ``k`` best rows of other labels in each slot.
    """
    for batch in batches:
        for row in batch.to_pylist():
            ids, labels, anchor_ids, anchor_labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "a_ids", "a_labels"))
            vectors, anchors, limits = (np.frombuffer(row[c], np.int64).reshape(n, -1) for c, n in (
                ("vectors", len(ids)), ("a_vectors", len(anchor_ids)), ("a_limits", len(anchor_ids))))
            scores = products(anchors, vectors)
            same = anchor_labels[:, None] == labels
            if limits.shape[1]:
                below = np.concatenate([limits[:, 1:], np.full((len(limits), 1), ABSENT)], 1)
                slots = [np.where(~same & (scores <= top[:, None]) & (scores > low[:, None]), scores, ABSENT)
                         for top, low in zip(limits.T, below.T)]
            else:
                slots = [np.where(same & (anchor_ids[:, None] != ids), scores, ABSENT)]
            for slot, allowed in enumerate(slots):
                best = first(allowed, k)
                found = np.take_along_axis(allowed, best, 1)
                at, place = np.nonzero(found != ABSENT)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor_ids[at]), pa.array(np.full(len(at), slot, np.int32)), pa.array(ids[best[at, place]]),
                    pa.array(found[at, place])], ["anchor_id", "slot", "id", "score"])


def best_rows(spark: SparkSession, rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """(anchor_id, slot, id, score, rank) of the ``k`` best rows for each anchor and slot.

    ``rows`` are packed blocks.  Anchors are packed too and go to the
    executors in groups of bounded size, so rows are never shuffled.
    """
    packed = stored(spark, anchors.repartition("id").mapInArrow(partial(pack, most=AT_ONCE), BLOCK), "anchor-blocks")
    packed = packed.select([F.col(c).alias(f"a_{c}") for c in packed.columns])
    groups = max(1, -(-packed.count() // BLOCKS_SENT))
    packed = packed.withColumn("group", F.pmod(F.xxhash64("a_ids"), F.lit(groups)))
    found = None
    for group in range(groups):
        part = rows.crossJoin(F.broadcast(packed.filter(F.col("group") == group).drop("group"))).mapInArrow(partial(compare, k=k), FOUND)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hundredths(score: Column, percent: int) -> Column:
    """The largest whole number that is not above so many hundredths of a score."""
    return F.call_function("div", score * percent - F.pmod(score * percent, F.lit(100)), F.lit(100))


def hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its best ``positives`` other rows of its label.
    For each, up to ``negatives`` rows of other labels follow whose score is
    between ``low`` and ``high`` hundredths of the positive's.  Vectors are
    multiplied by ``scale`` and rounded down first.

    Rows without an id, a label or a vector, or with a component that is
    null or not finite, take no part.  Of rows with the same id, the one with
    the smallest label and vector counts.  Vectors of different lengths are
    compared over the length that both have.
    """
    limit_batches(spark)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    used = (vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).filter(finite)
            .select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), whole.alias("vector"),
                    is_anchor.alias("anchor")))
    used = stored(spark, used.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"), "vectors")
    none = F.array().cast("array<bigint>")
    rows = stored(spark, used.select("id", "label", "vector", none.alias("limits")).mapInArrow(partial(pack, most=1 << 12), BLOCK), "row-blocks")
    rows = rows.select("ids", "labels", "vectors")
    anchors = used.filter("anchor").select("id", "label", "vector")

    near = stored(spark, best_rows(spark, rows, anchors.withColumn("limits", none), positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("place")), "positives")
    upper = near.groupBy(F.col("anchor_id").alias("id")).agg(F.reverse(F.array_sort(F.collect_list(hundredths(F.col("positive_score"), high)))).alias("limits"))
    slots = best_rows(spark, rows, anchors.join(upper, "id"), negatives)
    # A window's best rows are the first of its own slot and the lower ones.
    listed = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("down"), "id"))).alias("found"))
    best = F.slice(F.filter("found", lambda x: x["slot"] >= F.col("place")), 1, negatives)
    return (near.join(listed, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(best).alias("at", "negative"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("negative.id").alias("negative_id"),
                    "positive_score", (-F.col("negative.down")).alias("negative_score"))
            .filter(F.col("positive_score") * low <= F.col("negative_score") * 100))
