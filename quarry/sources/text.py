"""Plain text sources: one row per line, empty lines kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``.

    With ``with_file`` the source file's base name is added as ``file_name``.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if with_file:
        df = df.select(
            F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
            "line",
        )
    return df


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one column as plain text lines, replacing earlier output."""
    df.select(column).write.mode("overwrite").text(path)
