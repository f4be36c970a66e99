"""Shards, source mixes and token files."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecast.llm import mixing, sharding, tokens


def test_shards_are_even_and_complete(spark, odd_docs):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('word ', 5 + int(pmod(xxhash64(id), 200)))").alias("text"),
        F.when(F.col("id") % 3 > 0, "hot").alias("source"), F.lit("en").alias("lang"))
    rows = sharding.shard_documents(spark, docs, shards=7).collect()
    total, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        total[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in rows) == list(range(3000))
    assert sorted(total) == list(range(7)) and max(total.values()) - min(total.values()) < 1500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = sharding.shard_documents(spark, odd_docs, shards=4)
    assert odd.count() == odd_docs.count()
    assert odd.filter("doc_id = 5").first()["size"] == 8
    assert sharding.shard_documents(spark, odd_docs.limit(0), shards=4).count() == 0


def test_mix_takes_the_same_words_whatever_is_ranked_together(spark):
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', 3 + int(id % 3))").alias("text"),
                                    F.expr("if(id % 4 > 0, 'a', 'b')").alias("source"))
    taken = [{(r["source"], r["size"]): r["n"] for r in mixing.mix_sources(spark, docs, ranked_together=n).groupBy("source", "size")
              .agg(F.sum("copies").alias("n")).collect()} for n in (10, 100_000)]
    assert taken[0] == taken[1] and len(taken[0]) == 6


def test_mix_meets_targets(spark, odd_docs):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', 1 + int(pmod(xxhash64(id), 300)))").alias("text"),
        F.expr("case when id % 3 > 0 then 'a' when id % 5 = 0 then 'b' when id % 5 = 1 then null else 'c' end").alias("source"))
    rows = mixing.mix_sources(spark, docs).collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r["copies"] <= 2
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source in size:
        assert target[source] <= 2 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) < 20
    # Targets below the cap follow the weights 5 (a), 2 (b), 1 (c) and 5 (null, the fourth source).
    free = [target[s] / w for s, w in (("a", 5), ("b", 2), ("c", 1), (None, 5)) if target[s] < 2 * size[s] - 1]
    assert max(free) == pytest.approx(min(free))
    again = mixing.mix_sources(spark, docs.repartition(13)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert mixing.mix_sources(spark, odd_docs).count() == odd_docs.count()
    assert mixing.mix_sources(spark, odd_docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_file(path)
    extra = spark.createDataFrame([(20, "It's 5 o'clock!! <|endoftext|>x e\u0301te\u0301 Straße. 'S ΣΑΣ %%%"), (21, "a\u0085b\x1cc don't.")],
                                  "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(extra)
    folder = tokens.write_tokens(spark, docs, definition)
    written = {r["doc_id"]: r["ids"] for r in spark.read.orc(folder).collect()}
    for r in docs.collect():
        assert written[r["doc_id"]] == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
    start = 0
    for r in sorted(tokens.token_index(spark, folder).collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"], r["start"])):
        ids = written[r["doc_id"]]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)


def test_repeated_ids_start_where_they_lie_in_the_files(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.createDataFrame([(k // 6, "word " * (1 + 7 * k % 5)) for k in range(60)], "doc_id long, text string").repartition(7)
    folder = tokens.write_tokens(spark, docs, definition)
    start, want = 0, []
    for r in spark.read.orc(folder).orderBy("place").collect():
        want.append((r["doc_id"], start, len(r["ids"])))
        start += len(r["ids"])
    assert sorted(r["doc_id"] for r in docs.collect()) == [doc_id for doc_id, _, _ in want]
    assert sorted(tuple(r)[:3] for r in tokens.token_index(spark, folder).collect()) == sorted(want)
