"""Runs of repeated word sequences, such as a sentence said ten times in a row.

A run is a stretch of words that repeats with some smallest period, at least
four times over.  Periods are searched by octave, from ``size`` up to twice
``size``.  For each octave a text is laid out in overlapping tiles, one for
every ``size`` words, and each tile is solved by itself:

* the first shift at which the two periods of words after the tile's boundary
  repeat is the smallest period there, if there is one;
* comparing the words before and after the boundary with those one period
  later shows how far it reaches inside the tile.

Any run is long enough to be met by a tile of its octave, and neighbouring
tiles of a run overlap by a period or more.  So their fragments, brought
together by document and period, join up into the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.llm.storage import limit_batches

#: Repetitions and words that make a run.
REPEATS, LEAST = 4, 6
FRAGMENT = "id {id}, text_hash bigint, period bigint, start bigint, end bigint"


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of all texts, equal for equal words of one text only, and the text that it stands in."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    text = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    flat = words.flatten()
    there = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    coded = flat.dictionary_encode()
    number = coded.indices.to_numpy().astype(np.int64) + text * max(1, len(coded.dictionary))
    return number[there], text[there]


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes in their order."""
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + (b ^ (b >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def solve_tiles(number: np.ndarray, windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(period, start, end) of the fragments in the tiles of one octave.

    ``windows`` holds a hash of the ``2 * size`` words from each place on.
    """
    n = len(number)
    shifts = np.arange(1, 2 * size)
    periods, starts, ends = [], [], []
    step = max(1, (1 << 20) // (2 * size))
    padded = np.concatenate([number, -1 - np.arange(7 * size)])
    hashes = np.concatenate([windows, np.zeros(2 * size, np.uint64)])
    for at in range(0, n, step * size):
        boundary = np.arange(at, min(n, at + step * size), size)
        again = hashes[boundary[:, None] + shifts] == hashes[boundary][:, None]
        shift = again.argmax(1) + 1
        met = again.any(1) & (shift >= size)
        boundary, shift = boundary[met], shift[met]
        if not len(boundary):
            continue
        # Words after the boundary that repeat one period later, and words before it, within the tile.
        after = boundary[:, None] + np.arange(3 * size)
        reach = (padded[after] != padded[after + shift[:, None]])
        forth = np.where(reach.any(1), reach.argmax(1), 3 * size)
        before = boundary[:, None] - 1 - np.arange(size)
        reach = (before < 0) | (padded[before] != padded[before + shift[:, None]])
        back = np.where(reach.any(1), reach.argmax(1), size)
        sure = forth >= shift
        periods.append(shift[sure])
        starts.append((boundary - back)[sure])
        ends.append((boundary + shift + forth)[sure])
    if not periods:
        return (np.zeros(0, np.int64),) * 3
    return np.concatenate(periods), np.concatenate(starts), np.concatenate(ends)


def joined(period: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring fragments of one period that overlap by it or more, as one."""
    if not len(period):
        return period, start, end
    new = np.flatnonzero(np.concatenate([[True], (period[1:] != period[:-1]) | (end[:-1] - start[1:] < period[1:])]))
    return period[new], start[new], np.maximum.reduceat(end, new)


def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of runs in whole texts, from the tiles of all octaves."""
    for batch in batches:
        number, text = word_numbers(batch.column("text"))
        place = np.arange(len(number)) - np.searchsorted(text, text)
        count = np.bincount(text, minlength=batch.num_rows)
        hashes = mixed(number.astype(np.uint64), np.zeros(len(number), np.uint64))
        size = 1
        while True:
            # Only texts that can hold a run of this octave stay.
            long = count[text] >= max(LEAST, REPEATS * size)
            if not long.any():
                break
            number, text, place, hashes = number[long], text[long], place[long], hashes[long]
            # Now a hash covers twice as many words: two periods of the octave's smallest.
            hashes = mixed(hashes, np.concatenate([hashes[size:], np.zeros(min(size, len(hashes)), np.uint64)]))
            period, start, end = joined(*solve_tiles(number, hashes, size))
            if len(period):
                doc = text[start]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(doc)), batch.column("text_hash").take(pa.array(doc)), pa.array(period),
                    pa.array(place[start]), pa.array(place[start] + end - start)], ["id", "text_hash", "period", "start", "end"])
            size *= 2


def periodic_runs(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, runs) of the documents with runs; ``runs`` has start, length and period, in order of start and period.

    Starts count words from 0.  Null and empty texts have no runs.  A
    repeated row has one result, and texts under a repeated id are told apart
    by ``text_hash`` (XXH64 of the text).
    """
    limit_batches(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(fragments, FRAGMENT.format(id=rows.schema["id"].dataType.simpleString()))
    one = Window.partitionBy("id", "text_hash", "period").orderBy("start", "end")
    reached = F.max("end").over(one.rowsBetween(Window.unboundedPreceding, -1))
    runs = (found.withColumn("new", F.coalesce(reached - F.col("start") < F.col("period"), F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(one.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "text_hash", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
            .filter((F.col("length") >= LEAST) & (F.col("length") >= REPEATS * F.col("period"))))
    return runs.groupBy(F.col("id").alias(id_col), "text_hash").agg(
        F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def words(text: Column) -> Column:
    """The words between ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def collapsed(words: Column, runs: Column) -> Column:
    """The words without repetitions: of each run only the first period stays."""
    return F.filter(words, lambda w, k: ~F.exists(runs, lambda r: (k >= r["start"] + r["period"]) & (k < r["start"] + r["length"])))
