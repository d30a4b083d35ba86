"""Train/test splits.

``keyed_split`` is the default: the side of a row depends only on its key
and the seed, so it is repeatable across runs, partitionings and retries,
and all rows sharing a key (repeats, corrections, samples of one patient)
land on the same side. ``random_split`` draws sides at random from a seed;
its assignment depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions import key_fraction

TRAIN = "train"
TEST = "test"


def training_side(key: str | Column, weight: float = 0.7, seed: int = 5043) -> Column:
    """True for rows whose key falls on the training side.

    Never null: a row without a key goes to the test side, so every row is
    on exactly one side.
    """
    return F.coalesce(key_fraction(key, seed) < F.lit(float(weight)), F.lit(False))


def keyed_split(
    df: DataFrame,
    key: str,
    weight: float = 0.7,
    seed: int = 5043,
    part: str = "part",
) -> DataFrame:
    """Add a ``part`` column, 'train' or 'test', decided by the key."""
    return df.withColumn(
        part, F.when(training_side(key, weight, seed), F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def split_by_key(
    df: DataFrame, key: str, weight: float = 0.7, seed: int = 5043
) -> tuple[DataFrame, DataFrame]:
    """Return ``(train, test)`` frames for a keyed split."""
    side = training_side(key, weight, seed)
    return df.filter(side), df.filter(~side)


def random_split(
    df: DataFrame,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 5043,
    part: str = "part",
    names: Sequence[str] = (TRAIN, TEST),
) -> DataFrame:
    """Seeded random split without a key, in one projection.

    Each input row appears in exactly one part; part sizes are approximate.
    The same seed, data and partitioning give the same assignment.
    """
    drawn, below, side = F.col("_drawn"), 0.0, F.lit(names[len(weights) - 1])
    borders = []
    for weight in weights[:-1]:
        below += weight / sum(weights)
        borders.append(below)
    for name, border in reversed(list(zip(names, borders))):
        side = F.when(drawn < border, F.lit(name)).otherwise(side)
    return df.withColumn("_drawn", F.rand(seed)).withColumn(part, side).drop("_drawn")


def train_test_split(
    df: DataFrame,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 5043,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split into ``(train, test)``.

    With ``key`` the split is keyed (repeatable, keys kept together, the
    training share is ``weights[0]`` over the weights' sum); without, it is
    Spark's seeded ``randomSplit``.
    """
    if key is not None:
        share = float(weights[0]) / float(sum(weights))
        return split_by_key(df, key, share, seed)
    train, test = df.randomSplit(list(weights), seed)
    return train, test
