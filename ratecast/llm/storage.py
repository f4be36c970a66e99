"""Intermediate tables of corpus jobs, written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.session import fresh_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared work folder and read it back.

    The files outlive any executor, so later steps restart from them and not
    from the scans and Python stages that made the table.
    """
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, most_bytes: int = 8 << 20) -> None:
    """Send texts to Python in batches of a few megabytes for the rest of the session.

    A batch is held several times over (by the JVM, by Arrow, as Python
    objects), next to the memory of the executor's other tasks.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key)) > most_bytes:
        spark.conf.set(key, most_bytes)
