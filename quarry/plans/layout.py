"""Table maintenance: rewriting a table with a chosen file layout.

Each job writes a new folder and reads it back, and reports on the written
files through Spark's ``_metadata`` column rather than by listing folders on
the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned_by(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` with one folder per value of ``column``.

    The ``rebalance`` hint shuffles rows by ``column`` so each folder gets
    few files instead of one per input task, and lets adaptive execution
    split a value that holds a large share of the rows over several tasks.
    """
    df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)


def partition_profile(spark: SparkSession, path: str, column: str, schema=None) -> DataFrame:
    """Rows and data files per partition folder, from the written files.

    Pass the table's ``schema`` to keep the partition column's declared type
    (folder names would otherwise be re-typed, e.g. text dates into dates).
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.groupBy(column).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col("_metadata.file_path")).alias("files")
    )


def compact(df: DataFrame, path: str, n: int) -> DataFrame:
    """Rewrite as at most ``n`` files without a shuffle (``coalesce`` never adds partitions)."""
    df.coalesce(n).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def rebalance(df: DataFrame, path: str, n: int) -> DataFrame:
    """Rewrite as ``n`` files of nearly equal row counts, whatever the input layout.

    ``repartition(n)`` deals rows round-robin into n partitions, so sizes
    differ by at most the number of input partitions.
    """
    df.repartition(n).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def cluster_by(df: DataFrame, path: str, n: int, *keys: str) -> DataFrame:
    """Rewrite so all rows sharing ``keys`` are in one file, with at most ``n`` files.

    The number of partitions is passed explicitly so adaptive execution
    keeps it; each hash partition becomes one file.
    """
    df.repartition(n, *keys).write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)
    return df.sparkSession.read.parquet(path)


def files_per_key(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    """Number of data files holding each key, read from ``_metadata``."""
    df = spark.read.parquet(path)
    return df.groupBy(*keys).agg(F.count_distinct(F.col("_metadata.file_path")).alias("files"))


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per data file of a written table."""
    df = spark.read.parquet(path)
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
