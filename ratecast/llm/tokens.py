"""Token ids of documents in ORC files.

Documents are range-partitioned and sorted by id, encoded, and written as ORC:
stripes that can be read in parallel, integer run-length encoding for the
ids, and row indexes and Bloom filters on the document id, so that a reader
who wants a few documents skips most of the data.

The tokenizer splits at white space before anything else, so equal words have
equal ids wherever they stand.  Tasks keep the ids of the words they have met
and join them per document, which is far faster than encoding whole texts.
"""

from __future__ import annotations

import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.llm.storage import limit_batches, stored
from ratecast.session import fresh_dir

ORC_OPTIONS = {"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "10000", "orc.stripe.size": str(64 << 20)}

#: Characters that end words and are tokens of their own.
PUNCTUATION = ".,!?;:%*#$&|"


class Letters(dict):
    """What a tokenizer's normalising and byte-level splitting make of a single letter."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: str) -> str:
        plain = self.tokenizer.normalizer.normalize_str(letter)
        self[letter] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return self[letter]


class WordIds(dict):
    """Token ids of words as little-endian bytes, filled as words are met.

    Most words are letters with or without punctuation after them.  If the
    tokenizer treats letters one by one, keeps runs of them whole and cuts
    punctuation off, as probed once, its model alone encodes such a run,
    without the much slower normalising and splitting of the text around it.
    """

    def __init__(self, tokenizer_json: str, most: int = 300_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        self.model, self.shape = self.tokenizer.model, Letters(self.tokenizer)
        probe = ["the", "Words", "zebra", "qxvkj", "Straße", "élève", "señor", "слово"]
        self.plain = bool(self.tokenizer.normalizer and self.tokenizer.pre_tokenizer) and all(
            self.whole(w + end) == self.letters(w) + (self.whole(end) if end else b"")
            for w in probe for end in ("", ".", ",", "!!", "%%%"))

    def whole(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}i", *ids)

    def letters(self, word: str) -> bytes:
        ids = [t.id for t in self.model.tokenize("".join(map(self.shape.__getitem__, word)))]
        return struct.pack(f"<{len(ids)}i", *ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            # Short words come back most often.
            short = {w: ids for w, ids in self.items() if len(w) < 8}
            self.clear()
            self.update(short if len(short) < self.most // 2 else {})
        text = word.decode("utf-8")
        core = text.rstrip(PUNCTUATION)
        if not self.plain or not core.isalpha() or not unicodedata.is_normalized("NFC", core):
            ids = self.whole(text)
        elif core == text:
            ids = self.letters(text)
        else:
            ids = self[core.encode()] + self[text[len(core):].encode()]
        self[word] = ids
        return ids


@lru_cache(1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The ids that a Python worker knows; it keeps them from task to task."""
    return WordIds(tokenizer_json)


def token_ids(spark: SparkSession, text: Column, tokenizer_json: str, end_id: int) -> Column:
    """Ids of the whole text and ``end_id``; null and empty texts have the latter only.

    ``tokenizer_json`` is the definition itself, not its path: executors need no copy of the file.
    """
    shared = spark.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of, end = word_ids(shared.value), np.array([end_id], dtype="<i4").tobytes()
        for texts in batches:
            out = [b"".join([*map(ids_of.__getitem__, (t.as_py() or b"").split()), end])
                   for t in texts]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in out)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(out), dtype="<i4")))

    return encode(text.cast("binary"))


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 2) -> str:
    """Write (doc_id, place, ids) in ascending order of the id to a new folder of ORC files, and return its path.

    Null ids come first; repeated ids stay next to each other.  ``place``
    rises from row to row over all files: its upper bits number the sorted
    partitions, its lower 33 bits the rows in one.
    """
    limit_batches(spark)
    path = fresh_dir(spark, "tokens")
    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    placed = ordered.withColumn("place", F.monotonically_increasing_id())
    placed.select("doc_id", "place", token_ids(spark, F.col("_text"), tokenizer_json, end_id).alias("ids")).write.options(
        **ORC_OPTIONS).orc(path)
    return path


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of a document's ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            data, ends = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            yield pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return checksum(ids)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) from written files; ``start`` counts the ids of all documents before.

    Running sums are taken within each sorted partition, in the order in which
    its rows were written, and shifted by the totals of the partitions before.
    """
    rows = stored(spark, spark.read.orc(path).select(
        "doc_id", "place", F.shiftright("place", 33).alias("part"), F.size("ids").cast("long").alias("n_tokens"),
        ids_crc32(F.col("ids")).alias("ids_crc32")), "token-index")
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    starts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("shift"))
    run = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("upto", F.sum("n_tokens").over(run)).join(starts, "part")
            .select("doc_id", (F.col("shift") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"))
