"""Counts and column summaries, each computed in one aggregate pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_count(df: DataFrame, out: str = "rows") -> DataFrame:
    """One row with the number of rows (a partial-then-final aggregate)."""
    return df.agg(F.count(F.lit(1)).alias(out))


def _unpivot(stats: DataFrame, entries: list[list[Column]], names: Sequence[str]) -> DataFrame:
    """Turn one wide aggregate row into one row per entry."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(entry, names)]) for entry in entries]
    return stats.select(F.inline(F.array(*structs)))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-null count, mean, sample standard deviation, min and max.

    One aggregate over the table; results are numbers (doubles), not text.
    ``stddev`` is null below two values and all four are null with none.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    stats = df.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}")
        entries.append([
            F.lit(i + 1),
            F.lit(c),
            n,
            F.col(f"mean{i}"),
            F.when(n >= 2, F.col(f"sd{i}")),
            F.col(f"min{i}"),
            F.col(f"max{i}"),
        ])
    return _unpivot(stats, entries, ["position", "column_name", "n", "mean", "stddev", "min", "max"])


def type_name(data_type: T.DataType) -> str:
    """Short SQL type name; timestamps with or without zone are 'timestamp'."""
    name = data_type.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: type name and counts of nulls, empty strings and NaN.

    ``empties`` counts values equal to '' exactly (string columns only);
    ``nans`` counts NaN (floating-point columns only). One aggregate pass.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(df.columns if cols is None else cols)
    aggs = []
    entries = []
    for i, c in enumerate(names):
        dt = fields[c]
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"nulls{i}"))
        if isinstance(dt, T.StringType):
            aggs.append(F.count_if(col == F.lit("")).alias(f"empties{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"empties{i}"))
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(col)).alias(f"nans{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nans{i}"))
        entries.append([
            F.lit(i + 1),
            F.lit(c),
            F.lit(type_name(dt)),
            F.col(f"nulls{i}"),
            F.col(f"empties{i}"),
            F.col(f"nans{i}"),
        ])
    stats = df.agg(*aggs)
    return _unpivot(
        stats, entries, ["position", "column_name", "data_type", "nulls", "empties", "nans"]
    )


def first_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by``, the ``n`` smallest in that order.

    An ordered limit runs as a distributed top-k (each partition keeps its
    own ``n`` best), never a full sort.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
