"""The corpus operators applied to the tables of a data folder.

Each function takes a session and a folder with ``documents``, ``labels``,
``benchmark`` or ``pages`` tables in Parquet, and returns one row per document
or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm import decontamination, licenses, main_text, mixing, near_duplicates, repetition, sharding, tokens, toxicity, urls

#: What to do with pages by host and path, whatever their address looks like otherwise.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """The documents with held_out, score (0 to 1) and predicted (1 from 0.5), by a model of the other labelled ones."""
    docs = docs if docs is not None else table(spark, folder, "documents")
    labels = table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity(docs, labels)
    return (docs.withColumn("held_out", F.coalesce(held_out(F.col("doc_id")), F.lit(False)))
            .withColumn("score", toxicity.toxicity_score(spark, model, F.col("text")))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity_scores(spark, folder).select("doc_id", "held_out", "score", "predicted")


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of near equal bytes; shards are not tied to ids, so a grown shard count says nothing."""
    placed = sharding.shard_documents(spark, table(spark, folder, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices per document, with their wording changes."""
    found = table(spark, folder, "documents").select("doc_id", licenses.license_notices(F.col("text")).alias("notices"))
    return found.select("doc_id", F.size("notices").alias("n_notices"),
                        F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    groups = near_duplicates.near_duplicates(spark, table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    hits = decontamination.find_benchmark(spark, table(spark, folder, "documents").select("doc_id", "text"),
                                          table(spark, folder, "benchmark"), window=10).select("doc_id", "hits")
    n_hit = decontamination.n_hit(F.col("hits"))
    return hits.select("doc_id", "hits.n_words", n_hit.alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    pages = table(spark, folder, "pages").select(
        "page_id", urls.host_of(F.col("url")).alias("host"), urls.path_of(F.col("url")).alias("path"))
    rule, verdict = urls.longest_rule(F.col("host"), F.col("path"), URL_RULES)
    judged = pages.withColumn("unwanted", urls.unwanted(F.col("host"), F.col("path")))
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(
        verdict, F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")).alias("verdict"), "unwanted")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    return (table(spark, folder, "pages").select("page_id", "url", main_text.page_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    mixed = mixing.mix_sources(spark, table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def check_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and whether a document is kept: long enough, and within the repetition limits."""
    found = table(spark, folder, "documents").select("doc_id", repetition.repetition(F.col("text")).alias("found"))
    failed = (F.col("found.n_words") < 50) | (100 * F.col("found.n_repeat_words") > 50 * F.col("found.n_words"))
    return found.select("doc_id", "found.n_words", "found.word_chars", "found.n_symbols", "found.n_dup_lines",
                        "found.n_repeat_words", failed.alias("base_failed"),
                        (~failed & ~repetition.repeats_too_much(F.col("found"))).alias("kept"),
                        "found.line_share", "found.gram_excess")


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer's JSON, by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def tokenize_documents(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    docs = docs if docs is not None else table(spark, folder, "documents")
    return tokens.token_index(spark, tokens.write_tokens(spark, docs, tokenizer_definition()))
