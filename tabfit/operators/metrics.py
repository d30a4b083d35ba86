"""Classification, regression and clustering metrics.

Counting metrics are lazy one-row DataFrames built from aggregates (a
partial aggregate per partition, then a tiny final one). Curve areas use
MLlib's evaluator, which sorts scores with a distributed range sort; they
reach the driver as one number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions import array_squared_distance, as_column, nearest, squared_distance


def confusion_counts(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Total, correct, wrong and the four cells, class 1 positive, in one pass."""
    lab = F.col(label).cast("double")
    pred = F.col(prediction).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab == pred).alias("correct"),
        F.count_if(lab != pred).alias("wrong"),
        F.count_if((lab == 0.0) & (pred == 0.0)).alias("tn"),
        F.count_if((lab == 0.0) & (pred == 1.0)).alias("fp"),
        F.count_if((lab == 1.0) & (pred == 0.0)).alias("fn"),
        F.count_if((lab == 1.0) & (pred == 1.0)).alias("tp"),
    )


def accuracy_and_error(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Correct over total and wrong over total; null (not NaN) with no rows."""
    counts = confusion_counts(scored, label, prediction)
    return counts.select(
        F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("accuracy"),
        F.try_divide(F.col("wrong").cast("double"), F.col("total")).alias("error_rate"),
    )


def class_quality(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Weighted F1 and accuracy for any number of classes.

    weighted_f1 = sum over true classes c of (true_c / rows) * 2 * tp_c /
    (true_c + predicted_c). Rows are first counted per (label, prediction)
    pair, so the work after the first aggregate is proportional to the
    number of classes squared, not to the rows. Returns one row:
    ``rows``, ``weighted_f1``, ``accuracy`` (null with no rows); with ``by``
    one such row per group of rows equal in those columns.
    """
    lab = F.col(label).cast("double")
    pred = F.col(prediction).cast("double")
    pairs = scored.groupBy(*by, lab.alias("_l"), pred.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    zero = F.lit(0).cast("bigint")
    hits = F.when(F.col("_l") == F.col("_p"), F.col("_n")).otherwise(zero)
    sides = F.array(
        F.struct(F.col("_l").alias("c"), F.col("_n").alias("t"), zero.alias("p"), hits.alias("h")),
        F.struct(F.col("_p").alias("c"), zero.alias("t"), F.col("_n").alias("p"), zero.alias("h")),
    )
    per_class = pairs.select(*by, F.inline(sides)).groupBy(*by, "c").agg(
        F.sum("t").alias("t"), F.sum("p").alias("p"), F.sum("h").alias("h")
    )
    share = F.col("t") * 2.0 * F.col("h") / (F.col("t") + F.col("p"))
    return per_class.groupBy(*by).agg(
        F.coalesce(F.sum("t"), F.lit(0).cast("bigint")).alias("rows"),
        F.try_divide(F.sum(share), F.sum("t").cast("double")).alias("weighted_f1"),
        F.try_divide(F.sum("h").cast("double"), F.sum("t")).alias("accuracy"),
    )


def weighted_f1(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """One row: the weighted F1 of :func:`class_quality`."""
    return class_quality(scored, label, prediction).select("weighted_f1")


@dataclass(frozen=True)
class CurveArea:
    """A curve area with the class counts it was computed from."""

    positives: int
    negatives: int
    area: float | None


def _curve_area(
    scored: DataFrame, score: str | Column, label: str, metric: str, num_bins: int
) -> CurveArea:
    data = scored.select(
        as_column(score).cast("double").alias("_score"),
        F.col(label).cast("double").alias("_label"),
    ).filter(F.col("_score").isNotNull() & ~F.isnan("_score"))
    counts = data.agg(
        F.count_if(F.col("_label") > 0.5).alias("pos"),
        F.count_if(F.col("_label") <= 0.5).alias("neg"),
    ).first()
    pos, neg = int(counts["pos"]), int(counts["neg"])
    if pos == 0 or (metric == "areaUnderROC" and neg == 0):
        return CurveArea(pos, neg, None)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName=metric, numBins=num_bins
    )
    return CurveArea(pos, neg, float(evaluator.evaluate(data)))


def roc_auc(
    scored: DataFrame, score: str | Column, label: str = "label", num_bins: int = 0
) -> CurveArea:
    """Area under the ROC curve of ``score`` (larger means more likely positive).

    Rows are grouped by score, so ties count one half. ``num_bins=0`` is
    exact; a positive value lets the evaluator merge consecutive sorted
    scores into at most that many groups (its default is 1000). The area is
    None when either class is absent. Rows with a null or NaN score are left
    out.
    """
    return _curve_area(scored, score, label, "areaUnderROC", num_bins)


def pr_auc(
    scored: DataFrame, score: str | Column, label: str = "label", num_bins: int = 0
) -> CurveArea:
    """Area under the precision-recall curve of ``score``.

    The curve starts at recall 0 with the first score group's precision, as
    MLlib defines it. None when there are no positives.
    """
    return _curve_area(scored, score, label, "areaUnderPR", num_bins)


def regression_quality(
    scored: DataFrame, target: str, prediction: str = "prediction"
) -> DataFrame:
    """Rows, root mean squared residual and R squared, in one pass.

    rmse divides by the row count; r2 = 1 - mean squared residual /
    population variance of the target. Both null with no rows; r2 also null
    when the target does not vary.
    """
    res = F.col(target) - F.col(prediction)
    mse = F.avg(res * res)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - F.try_divide(mse, F.when(F.var_pop(target) > 0, F.var_pop(target)))).alias(
            "r2"
        ),
    )


def rmse(scored: DataFrame, target: str, prediction: str = "prediction") -> DataFrame:
    """One row: rows and root mean squared residual (dividing by rows)."""
    return regression_quality(scored, target, prediction).select("rows", "rmse")


def r_squared(scored: DataFrame, target: str, prediction: str = "prediction") -> DataFrame:
    """One row: rows and the share of the target's population variance explained."""
    return regression_quality(scored, target, prediction).select("rows", "r2")


def assign_clusters(
    df: DataFrame,
    centres: Sequence[Sequence[float]],
    cols: Sequence[str] | None = None,
    vector: str | None = None,
) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower number) and ``sq_distance``.

    Coordinates come from ``cols`` or from one ``array<double>`` column
    ``vector``. The centres are literals in the expression (k rows, a size
    fixed by the model), so assignment is a projection with no join. Without
    centres both columns are null.
    """
    if not centres:
        return df.withColumn("cluster", F.lit(None).cast("int")).withColumn("sq_distance", F.lit(None).cast("double"))
    if vector is not None:
        dists = [array_squared_distance(vector, c) for c in centres]
    else:
        dists = [squared_distance(cols, c) for c in centres]
    index, best = nearest(dists)
    return df.withColumn("cluster", index).withColumn("sq_distance", best)


def kmeans_cost(
    df: DataFrame,
    centres: Sequence[Sequence[float]],
    cols: Sequence[str] | None = None,
    vector: str | None = None,
) -> DataFrame:
    """Within-set sum of squared errors against fixed centres: ``points``, ``cost``."""
    assigned = assign_clusters(df, centres, cols, vector)
    return assigned.agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("cost"),
    )


def cluster_sizes(
    assigned: DataFrame, centres: Sequence[Sequence[float]], with_coordinates: bool = False
) -> DataFrame:
    """Per centre: its number, optionally its coordinates, size and wssse.

    Every centre gets a row, with size 0 when no point is nearest to it.
    Without centres there are no rows.
    """
    spark = assigned.sparkSession
    dims = len(centres[0]) if centres else 3
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(centres)]
    table = spark.createDataFrame(rows, "cluster int, centre array<double>")
    stats = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("sq_distance").alias("wssse")
    )
    joined = table.join(stats, "cluster", "left").select(
        "cluster",
        "centre",
        F.coalesce("size", F.lit(0).cast("bigint")).alias("size"),
        F.coalesce("wssse", F.lit(0.0)).alias("wssse"),
    )
    if with_coordinates:
        coords = [F.col("centre")[i].alias(n) for i, n in enumerate("xyz"[:dims])]
        return joined.select("cluster", *coords, "size", "wssse").orderBy("cluster")
    return joined.select("cluster", "size", "wssse").orderBy("cluster")
