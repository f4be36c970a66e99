"""From raw documents to token files: the corpus operators in a row.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages
but the last return the columns of ``documents``; the folder holds the tables
of labels and benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm import decontamination, mixing, near_duplicates, queries
from ratecast.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return queries.toxicity_scores(spark, folder, docs).filter("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Documents without an id stay.  Of a row that is repeated, id and text
    alike, one stays; different texts under one id are judged each by itself.
    """
    row = ["doc_id", "_text_hash"]
    groups = near_duplicates.near_duplicates(spark, docs, shingle_words=3, max_bits=2).withColumnRenamed("text_hash", "_text_hash")
    # Stored, as its size then decides how it is joined to the texts.
    copies = stored(spark, groups.filter("doc_id is not null").groupBy(*row).agg(
        F.min("component_id").alias("_group"), F.count("*").alias("_n")).filter("_group <> doc_id or _n > 1"), "copies")
    docs = docs.withColumn("_text_hash", F.xxhash64("text"))
    alone = docs.join(copies, row, "left_anti")
    repeated = docs.join(copies.filter("_group = doc_id"), row, "left_semi").dropDuplicates(row)
    return alone.unionByName(repeated).drop("_text_hash")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    items = queries.table(spark, folder, "benchmark")
    return decontamination.find_benchmark(spark, docs, items, out="_hits").filter(
        F.size("_hits.spans") == 0).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the source mix takes it: not at all, once or twice."""
    mix = mixing.mix_sources(spark, docs).filter("copies > 0")
    # Repeated rows cannot be told apart: each is taken as often as any of them.
    copies = mix.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.max("copies").cast("int").alias("_copies"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix, and where each document lies in them."""
    return queries.tokenize_documents(spark, folder, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_targets),
    ("token output", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the index of the token files."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
