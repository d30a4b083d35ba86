"""Feature vectors and frequency-ordered label dictionaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.functions import as_column
from tabfit.session import written


def assemble_features(
    df: DataFrame, cols: Sequence[str], out: str = "features", handle_invalid: str = "error"
) -> DataFrame:
    """Pack numeric or boolean columns into one vector column, in list order.

    A name listed twice takes two slots. With the default ``handle_invalid``
    a null or NaN value raises, so clean the rows first.
    """
    assembler = VectorAssembler(
        inputCols=list(cols), outputCol=out, handleInvalid=handle_invalid
    )
    return assembler.transform(df)


def features_array(df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
    """Replace (or add) a vector column with an ``array<double>`` copy."""
    return df.withColumn(out or col, vector_to_array(F.col(col)))


def ordered_positions(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Number rows 0, 1, 2, ... in a global order, without one-partition windows.

    The rows are range-partitioned and sorted, then checkpointed so partition
    contents and order are fixed even if tasks are retried. Each partition's
    row count gives its starting offset (a table with one row per partition,
    small by construction and broadcast), and a row's position is its offset
    plus its place within the partition. The order must be total (no ties)
    for positions to be repeatable.
    """
    ranked = written(df.orderBy(*order))
    tagged = ranked.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    placed = tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return placed.withColumn(
        out, F.col("_offset") + F.col("_mid") - F.col("_first")
    ).drop("_pid", "_mid", "_offset", "_first")


def frequency_index(
    df: DataFrame,
    col: str,
    text: Column | None = None,
    rows: str = "rows",
    out: str = "label_index",
) -> DataFrame:
    """Label dictionary: each distinct non-null value mapped to 0.0, 1.0, ...

    The most frequent value gets 0.0. Equal counts are ordered by the value's
    text (``text``, by default the value cast to string), ascending by code
    point, so '10.5' precedes '9.5'. Returns ``(col, rows, out)``. Counting
    is a partial-then-final aggregate, so a value holding most of the rows
    costs no more than any other. Entries are numbered by a distributed range
    sort, however many there are.
    """
    key_text = as_column(text) if text is not None else F.col(col).cast("string")
    counts = (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(rows))
        .withColumn("_text", key_text)
    )
    numbered = ordered_positions(counts, [F.desc(rows), F.asc("_text")], "_pos")
    return numbered.select(col, rows, F.col("_pos").cast("double").alias(out))


def index_column(
    df: DataFrame,
    dictionary: DataFrame,
    col: str,
    index: str = "label_index",
    out: str = "label",
) -> tuple[DataFrame, int]:
    """Attach the dictionary index of ``col`` to every row, as column ``out``.

    Spark chooses the join by the dictionary's size. The label column carries class-count metadata, so MLlib
    classifiers know every class even if the training side lacks one.
    Returns ``(indexed rows, number of classes)``. Values missing from the
    dictionary get a null index.
    """
    size = dictionary.count()
    lookup = dictionary.select(F.col(col), F.col(index).alias(out))
    joined = df.drop(out).join(lookup, on=col, how="left")
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(size), "name": out}}
    return joined.withColumn(out, F.col(out).alias(out, metadata=meta)), int(size)


def index_labels(df: DataFrame, col: str, out: str = "label") -> DataFrame:
    """Replace values of ``col`` by their frequency rank, as a new column ``out``.

    The dictionary is built from ``df`` itself (:func:`frequency_index`) and
    attached with :func:`index_column`; null values get a null index.
    """
    indexed, _ = index_column(df, frequency_index(df, col), col, out=out)
    return indexed
