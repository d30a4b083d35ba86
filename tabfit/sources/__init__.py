"""Readers and shared-table helpers.

Parquet tables are the default input. Delimited text is read with Spark's
CSV reader, either inferring types from the text or with an explicit schema
(which skips the extra inference pass over the files).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def csv_inferred(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read delimited text with a header line.

    Types are inferred from the whole text unless ``schema`` is given. A
    blank header name becomes ``_c<i>``, an empty field reads as null, quoted
    fields may hold the separator, doubled quotes inside quotes stand for one
    quote, and CRLF line ends and blank lines are handled.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_headerless(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited text with every line as data, into string columns _c0, _c1, ..."""
    return (
        spark.read.option("header", False)
        .option("inferSchema", False)
        .option("sep", sep)
        .option("escape", '"')
        .csv(path)
    )


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, in a single string column ``value``.

    Header lines are kept. Lines end at a line feed; a carriage return just
    before it belongs to the line end and is removed. Everything else,
    including spaces, empty lines and a carriage return inside a line, is
    kept.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.regexp_replace("value", "\r\\z", "").alias("value"))


def publish_view(df: DataFrame, name: str) -> str:
    """Publish ``df`` under an application-wide name, replacing any earlier one.

    Every session of the application can then query it as
    ``global_temp.<name>``. Returns that qualified name.
    """
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{name}"


@contextmanager
def cache_table(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Keep a table for repeated passes, and release it on leaving the block.

    Rows are unchanged. Spilling to disk keeps large tables safe, and a lost
    cached block is recomputed from the source.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
