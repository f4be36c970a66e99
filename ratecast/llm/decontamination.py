"""Benchmark passages in documents, found by a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words; a document is
contaminated where it holds a whole window.  A document that contains a
window contains each of its words, so it is enough to look for the one that
is rarest in the corpus (the prefix of a containment of 100 %).  Wherever a
document has such a word, its place in the window fixes where the window must
start; the document must be long enough for it there, and then all words are
compared.

The windows of one block are a table of bounded size that every task holds;
a larger benchmark is taken block by block over all documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm.storage import limit_batches, stored

#: Bytes of lower-cased words: digits, a-z and everything beyond ASCII; the rest separates words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
HITS = "n_words long, spans array<struct<start:int, stop:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def windows_of(text: str | None, size: int) -> set[bytes]:
    """Runs of ``size`` words, space-joined; all words of a shorter text."""
    words = words_of(text)
    return {b" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def benchmark_windows(spark: SparkSession, items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """(item, window): the different windows of every item, ids as text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1)):
                found = sorted(windows_of(text.as_py(), size))
                for at in range(0, len(found), 10_000):
                    part = found[at:at + 10_000]
                    yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(part), pa.string()), pa.array(part, pa.binary())],
                                                     ["item", "window"])

    chosen = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string"))
    return stored(spark, chosen.mapInArrow(cut, "item string, window binary").distinct(), "benchmark-windows")


def count_words(docs: DataFrame, text_col: str, most: int = 500_000) -> DataFrame:
    """(word, n): how often all documents use each word.

    Each task sums before the shuffle, over up to ``most`` different words at a time.
    """

    def counted(total: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(words_of(text.as_py()))
                if len(total) > most:
                    yield counted(total)
                    total = Counter()
        yield counted(total)

    return docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def window_words(windows: DataFrame) -> DataFrame:
    """(word): the different words of all windows."""
    return (windows.select(F.explode(F.split(F.col("window").cast("string"), " ")).alias("word"))
            .select(F.col("word").cast("binary").alias("word")).distinct())


def prefix_index(windows: list[tuple[str, bytes]], often: dict[bytes, int]) -> dict[bytes, list]:
    """For each prefix word: (words before it, words of the window, the window, its items)."""
    items = defaultdict(list)
    for item, window in windows:
        items[window].append(item)
    index = defaultdict(list)
    for window, owners in items.items():
        words = window.split()
        rarest = min(range(len(words)), key=lambda k: (often.get(words[k], 0), words[k], k))
        index[words[rarest]].append((rarest, len(words), words, sorted(o for o in owners if o is not None)))
    return dict(index)


def find_windows(words: list[bytes], index: dict[bytes, list]) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges of a document covered by windows, merged and in order, and the items they come from."""
    spans, items = [], set()
    for at in [k for k, word in enumerate(words) if word in index]:
        for before, length, window, owners in index[words[at]]:
            start = at - before
            if start >= 0 and start + length <= len(words) and words[start:start + length] == window:
                spans.append((start, start + length))
                items.update(owners)
    return merge_spans(spans), items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def add_hits(text: Column, before: Column, index: Broadcast) -> Column:
    """Hits of one block of windows in a text, added to those of the blocks before."""
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                      ("items", pa.list_(pa.string()))])

    @F.arrow_udf(f"struct<{HITS}>")
    def hits(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            out = []
            for text, old in zip(texts, earlier):
                words, old = words_of(text.as_py()), old.as_py()
                spans, items = find_windows(words, index.value)
                if old:
                    spans = merge_spans(spans + [(s["start"], s["stop"]) for s in old["spans"]])
                    items.update(old["items"])
                out.append({"n_words": len(words), "spans": [{"start": a, "stop": b} for a, b in spans], "items": sorted(items)})
            yield pa.array(out, kind)

    return hits(text, before)


def find_benchmark(spark: SparkSession, docs: DataFrame, items: DataFrame, text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = 10, out: str = "hits",
                   block_windows: int = 200_000) -> DataFrame:
    """The documents with a struct column ``out``: n_words, spans (covered word ranges) and items.

    Passages of items without an id are found too, but name no item.
    Rows and other columns stay as they are, repeated and null ones included;
    a null or empty text has no words and no hits, as has every text when the
    benchmark has no words.  A task holds about ``block_windows`` windows:
    where the benchmark has more, the documents with their hits so far are
    written before the next block is searched.
    """
    limit_batches(spark)
    cut = benchmark_windows(spark, items, item_id, item_text, window)
    blocks = max(1, -(-cut.count() // block_windows))
    result = docs.withColumn(out, F.lit(None).cast(f"struct<{HITS}>"))
    words = window_words(cut)
    often = stored(spark, count_words(docs, text_col).join(words, "word", "left_semi"), "word-counts")
    for block in range(blocks):
        part = cut.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        windows = [(r["item"], bytes(r["window"])) for r in part.collect()]
        used = window_words(part)
        counts = {bytes(r["word"]): r["n"] for r in often.join(used, "word", "left_semi").collect()}
        index = spark.sparkContext.broadcast(prefix_index(windows, counts))
        if block:
            result = stored(spark, result, "benchmark-hits")
        result = result.withColumn(out, add_hits(F.col(text_col), F.col(out), index))
    return result


def n_hit(hits: Column) -> Column:
    """Words of a document inside any window."""
    return F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
