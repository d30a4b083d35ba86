"""Projections, conversions and row removal for raw observation tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions import all_present, decimal_text_to_double, to_double


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns by name; names the table does not have are ignored."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, e.g. positional ``_c0``.. names after a headerless read."""
    return df.withColumnsRenamed(dict(mapping))


def cast_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert columns to double in place, all in one projection.

    Numbers keep their value, booleans become 1.0/0.0, and text is read as a
    decimal number after trimming surrounding white space. Anything that does
    not convert becomes null; no row fails or is dropped.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: to_double(F.col(c), types[c]) for c in cols})


def drop_marker_rows(df: DataFrame, column: str | int, marker: str = "?") -> DataFrame:
    """Remove rows whose column equals the missing-value marker exactly.

    The column is given by name or by position (from 0). Null values are
    kept: null is not equal to the marker.
    """
    name = df.columns[column] if isinstance(column, int) else column
    return df.filter(~F.col(name).cast("string").eqNullSafe(F.lit(marker)))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null, or a NaN in a floating-point column.

    With ``subset`` only those columns are checked. Empty strings are values,
    not missing.
    """
    return df.filter(all_present(df, subset))


def outcome_is(
    correct: bool, predicted: float | None = None, label: str = "label", prediction: str = "prediction"
) -> Column:
    """True for rightly (``correct=True``) or wrongly classified rows, of one predicted class if given.

    Comparison is numeric; the test is null where either value is.
    """
    hit = F.col(label).cast("double") == F.col(prediction).cast("double")
    cond = hit if correct else ~hit
    return cond if predicted is None else cond & (F.col(prediction) == F.lit(float(predicted)))


def filter_outcomes(
    scored: DataFrame,
    correct: bool,
    predicted: float | None = None,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Select rightly or wrongly classified rows (see :func:`outcome_is`, which can tell several kinds in one scan)."""
    return scored.filter(outcome_is(correct, predicted, label, prediction))


def binarize_label(df: DataFrame, column: str, positive: float, out: str = "label") -> DataFrame:
    """1.0 where the class code equals ``positive``, otherwise 0.0."""
    return df.withColumn(
        out, F.when(F.col(column) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))
    )


def _parsed_fields(
    value: Column, n_fields: int, sep: str, marker_field: int | None, marker: str
) -> tuple[Column, Column]:
    """Split a line and convert fields 1..n-1; return (values, converts?)."""
    fields = F.split(value, sep, -1)
    numbers = F.transform(F.slice(fields, 2, n_fields - 1), decimal_text_to_double)
    ok = (F.size(fields) == F.lit(n_fields)) & ~F.exists(numbers, lambda x: x.isNull())
    if marker_field is not None:
        ok = ok & (F.get(fields, marker_field) != F.lit(marker))
    return numbers, F.coalesce(ok, F.lit(False))


def converts(
    value: str, n_fields: int, sep: str = ",", marker_field: int | None = 6, marker: str = "?"
) -> Column:
    """True for the lines that :func:`parse_records` converts."""
    return _parsed_fields(F.col(value), n_fields, sep, marker_field, marker)[1]


def parse_records(
    lines: DataFrame,
    names: Sequence[str],
    value: str = "value",
    keep: Sequence[str] = (),
    sep: str = ",",
    marker_field: int | None = 6,
    marker: str = "?",
) -> tuple[DataFrame, DataFrame]:
    """Turn delimited text lines into typed numeric records.

    Each line splits on every ``sep``, trailing empty fields included. A line
    converts when it has exactly ``len(names) + 1`` fields, the marker field
    is not the marker, and every field after the first reads as a decimal
    number once surrounding white space is removed. The first field (an id)
    is dropped unchecked. Returns ``(parsed, rejected)``: the converted rows
    with ``keep`` columns then ``names`` as doubles, and the other lines with
    ``keep`` columns and the raw text.
    """
    n_fields = len(names) + 1
    numbers, ok = _parsed_fields(F.col(value), n_fields, sep, marker_field, marker)
    staged = lines.select(*keep, F.col(value), numbers.alias("_numbers"), ok.alias("_ok"))
    parsed = staged.filter(F.col("_ok")).select(
        *keep, *[F.get(F.col("_numbers"), i).alias(n) for i, n in enumerate(names)]
    )
    rejected = staged.filter(~F.col("_ok")).select(*keep, F.col(value))
    return parsed, rejected
