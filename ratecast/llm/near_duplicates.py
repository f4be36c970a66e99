"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set, so similar texts differ in few bits.  Documents
whose fingerprints differ in at most ``max_bits`` bits are linked, and the
operator returns the connected components of these links.

Search.  A Burkhard-Keller tree keeps the children of a node by their integer
Hamming distance to it; a search with radius r then follows only the edges
within r of the query's own distance.  One tree over all fingerprints would
prune little, since most 64-bit fingerprints are about 32 bits apart, and it
would have to be sent to every task.  The fingerprints are therefore dealt to
shards that agree on all but ``max_bits`` of their eight bytes: two
fingerprints within the radius share at least one such shard, and no shard
can hold more than ``256 ** max_bits`` different ones.  Each shard has its own
tree, built and searched where the shuffle put it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm.components import connected_components
from ratecast.llm.storage import limit_batches, stored

SEED = 42
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every word shingle of an A-Z lower-cased text; a shorter text is one shingle."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    first = max(0, min(words, len(parts)) - 1)
    stops = (ends[first:] - 1).tolist()
    starts = [0, *ends.tolist()][:len(stops)]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype=np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """Majority bits of the hashes, as an unsigned integer; 0 without any."""
    if not len(hashes):
        return 0
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8).astype(np.int64) + np.arange(8) * 256
    counts = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTE
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """64-bit fingerprint of the whole text, as a signed long."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = [simhash(shingle_hashes(t.as_py(), shingle_words)) for t in texts]
            yield pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return fingerprints(text)


class BKTree:
    """Burkhard-Keller tree over different 64-bit values, searched for all queries level by level."""

    def __init__(self, values: np.ndarray):
        self.values = values
        #: Per level: node positions in the tree's order, and for each node where its children start by distance.
        self.root = 0
        self.children: dict[int, dict[int, int]] = {0: {}}
        groups = [(0, np.arange(1, len(values)))]
        while groups:
            deeper = []
            for node, rest in groups:
                away = np.bitwise_count(values[rest] ^ values[node])
                for distance in np.unique(away).tolist():
                    members = rest[away == distance]
                    child = int(members[0])
                    self.children[node][distance] = child
                    self.children[child] = {}
                    if len(members) > 1:
                        deeper.append((child, members[1:]))
            groups = deeper

    def pairs(self, radius: int) -> np.ndarray:
        """All pairs (query position, found position) of the tree's own values within the radius."""
        found, front = [], [(self.root, np.arange(len(self.values)))]
        while front:
            node, queries = front.pop()
            away = np.bitwise_count(self.values[queries] ^ self.values[node]).astype(int)
            near = queries[(away <= radius) & (queries != node)]
            found.append(np.stack([near, np.full(len(near), node)], axis=1))
            for distance, child in self.children[node].items():
                follow = queries[np.abs(away - distance) <= radius]
                if len(follow):
                    front.append((child, follow))
        return np.concatenate(found)


def linked(values: np.ndarray, radius: int) -> np.ndarray:
    """Pairs of positions that connect the values as all pairs within the radius do."""
    if len(values) == 2:
        return np.array([[0, 1]]) if int(values[0] ^ values[1]).bit_count() <= radius else np.empty((0, 2), dtype=int)
    pairs = BKTree(values).pairs(radius)
    parent = list(range(len(values)))

    def top(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    for a, b in pairs.tolist():
        a, b = top(a), top(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    tops = np.array([top(k) for k in range(len(values))])
    return np.stack([np.arange(len(values)), tops], axis=1)[tops != np.arange(len(values))]


def link_fingerprints(nodes: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links between nodes whose fingerprints are within ``max_bits``.

    ``nodes`` has one row per different fingerprint: ``node`` and ``fp``.
    Within a shard only the links that connect it are returned, one fewer
    than its members at most.
    """
    drop = [sum(0xFF << 8 * k for k in dropped) for dropped in combinations(range(8), max_bits)]
    keep = [(~mask & (1 << 64) - 1) for mask in drop]
    signed = [m - (1 << 64) if m >> 63 else m for m in keep]
    keys = F.array(*[F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("rest"))
                     for k, m in enumerate(signed)])
    shards = (nodes.select("node", "fp", F.explode(keys).alias("shard"))
              .groupBy("shard").agg(F.collect_list("fp").alias("fps"), F.collect_list("node").alias("nodes"))
              .filter(F.size("fps") > 1).select("fps", "nodes"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.empty((0, 2), dtype=np.int64)]
            for fps, ids in zip(batch.column(0), batch.column(1)):
                ids = ids.values.to_numpy()
                out.append(ids[linked(fps.values.to_numpy().view(np.uint64), max_bits)])
            pairs = np.concatenate(out)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return shards.mapInArrow(search, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(id, text_hash, fingerprint, component_id) for every document.

    ``fingerprint`` is a signed long.  ``component_id`` is the smallest id
    reachable over links of at most ``max_bits`` differing bits; a document
    without links has its own.  Equal texts have equal fingerprints and are
    compared once.  Texts without words have fingerprint 0 and are linked
    like any others.  Rows whose id is null get their fingerprint and a null
    component.  Where ids repeat, ``text_hash`` (XXH64 of the text as it is)
    tells the rows apart.
    """
    limit_batches(spark)
    prints = stored(spark, docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                                       fingerprint(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    lowest = prints.groupBy("fp").agg(F.min("id").alias("low"))
    # The fingerprint itself is the node: a repeated id would tie its different texts together.
    links = link_fingerprints(lowest.filter("low is not null").select(F.col("fp").alias("node"), "fp"), max_bits)
    found = connected_components(spark, links).withColumnRenamed("node", "fp")
    heads = found.join(lowest, "fp").groupBy("component").agg(F.min("low").alias("head"))
    groups = (lowest.join(found.join(heads, "component").select("fp", "head"), "fp", "left")
              .select("fp", F.coalesce("head", "low").alias("component_id")))
    return (prints.join(groups, "fp", "left")
            .select(F.col("id").alias(id_col), "text_hash", F.col("fp").alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))
