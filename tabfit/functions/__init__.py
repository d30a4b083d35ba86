"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
it runs inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space removed around numeric text: space, tab, carriage return, line feed.
NUMERIC_PADDING = " \t\r\n"

# Plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent. Comma decimal marks, '?', 'N/A', 'NaN',
# 'Infinity', hexadecimal and type suffixes such as '5d' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_padding(c: str | Column) -> Column:
    """Remove surrounding spaces, tabs, carriage returns and line feeds."""
    return F.btrim(as_column(c), F.lit(NUMERIC_PADDING))


def decimal_text_to_double(c: str | Column) -> Column:
    """Read text as a decimal number; anything else becomes null.

    The text is stripped of surrounding white space first. The conversion
    never fails, whatever the session's ANSI setting.
    """
    text = strip_padding(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")).otherwise(
        F.lit(None).cast("double")
    )


def to_double(c: str | Column, data_type: T.DataType) -> Column:
    """Convert a column of any simple type to double, null on failure."""
    col = as_column(c)
    if isinstance(data_type, T.StringType):
        return decimal_text_to_double(col)
    if isinstance(data_type, T.BooleanType):
        return F.when(col, F.lit(1.0)).when(~col, F.lit(0.0))
    return col.try_cast("double")


def key_fraction(key: str | Column, seed: int) -> Column:
    """Deterministic number in [0, 1) derived from a row key and a seed.

    The first 8 hex digits of ``md5('<seed>:<key>')`` read as an unsigned
    32-bit integer, divided by 2^32. The value depends only on the key, so a
    split built on it keeps every row of a key on one side and does not
    change with partitioning, row order or retries.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def is_missing(c: str | Column, data_type: T.DataType) -> Column:
    """True where a value is null, or NaN for floating-point columns."""
    col = as_column(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def all_present(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """True where none of the columns is null (or NaN, for floating point)."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    names = list(df.columns if cols is None else cols)
    cond = F.lit(True)
    for name in dict.fromkeys(names):
        cond = cond & ~is_missing(F.col(name), types[name])
    return cond


def squared_distance(point: Sequence[str | Column], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from coordinate columns to a fixed point."""
    total = None
    for c, v in zip(point, centre):
        term = F.pow(as_column(c) - F.lit(float(v)), 2)
        total = term if total is None else total + term
    return total


def array_squared_distance(vec: str | Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from an array<double> column to a point."""
    point = F.array(*[F.lit(float(v)) for v in centre])
    diffs = F.zip_with(as_column(vec), point, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest(distances: Sequence[Column]) -> tuple[Column, Column]:
    """Index of the smallest distance (ties to the lower index) and its value."""
    arr = F.array(*distances)
    best = F.array_min(arr)
    index = (F.array_position(arr, best) - 1).cast("int")
    return index, best
