"""MLlib fits, scoring and model reports as tables.

Fits run on the executors through MLlib (each iteration is a distributed
aggregate); only coefficients, tree ensembles and centres reach the driver.
Defaults are those of the survival, price and tumour jobs: 10 iterations, regularization 0.3
and elastic-net mix 0.8 for the linear models; 20 trees of depth 5 with
Gini impurity, 32 bins and seed 5043 for the forest; k-means with 20
iterations.

Without training rows there is no model: the fits return None, for which rows
are scored null and the reports hold nulls or no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEED = 5043


@contextmanager
def training_frame(train: DataFrame, features: str, label: str | None) -> Iterator[DataFrame]:
    """The training rows reduced to features (and label), kept for the fit's passes.

    Linear and clustering fits read their input many times. Keeping just the
    two columns they use, spilled to disk when memory is short, means each
    pass reads compact cached blocks instead of recomputing the scan, cleaning
    and feature assembly. The rows keep the input's own partitions, so results
    do not depend on the number of cores. Released after the fit.
    """
    cols = [features] if label is None else [features, label]
    kept = train.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def _fit(estimator, train: DataFrame, features: str, label: str | None):
    with training_frame(train, features, label) as kept:
        return None if kept.isEmpty() else estimator.fit(kept)


def with_class_count(df: DataFrame, label: str, classes: int) -> DataFrame:
    """Declare the number of classes of a label column (values 0 .. classes-1).

    Classifiers then size their outputs for every class, even one missing
    from the training rows, and skip a pass that would find the largest
    label.
    """
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(classes), "name": label}}
    return df.withColumn(label, F.col(label).alias(label, metadata=meta))


def fit_logistic(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    max_iter: int = 10,
    reg_param: float = 0.3,
    elastic_net: float = 0.8,
    family: str = "auto",
    **params,
) -> LogisticRegressionModel | None:
    """Elastic-net logistic regression with an intercept on standardized features.

    With the defaults the L1 weight is 0.24 and the L2 weight 0.06;
    threshold 0.5, tolerance 1e-6.
    """
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        family=family,
        **params,
    )
    return _fit(lr, train, features, label)


def fit_forest(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    seed: int = SEED,
    num_trees: int = 20,
    max_depth: int = 5,
    **params,
) -> RandomForestClassificationModel | None:
    """Random-forest classifier: Gini, 32 bins, bootstrap, automatic feature subsets."""
    rf = RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        seed=seed,
        numTrees=num_trees,
        maxDepth=max_depth,
        **params,
    )
    # forests keep their own compact copy of the rows
    rows = train.select(features, label)
    return None if rows.isEmpty() else rf.fit(rows)


def fit_linear(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    max_iter: int = 10,
    reg_param: float = 0.3,
    elastic_net: float = 0.8,
    **params,
) -> LinearRegressionModel | None:
    """Elastic-net least squares with an intercept on standardized features."""
    lin = LinearRegression(
        featuresCol=features,
        labelCol=label,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        **params,
    )
    return _fit(lin, train, features, label)


def fit_kmeans(
    df: DataFrame,
    features: str = "features",
    k: int = 3,
    max_iter: int = 20,
    seed: int = SEED,
    **params,
) -> KMeansModel | None:
    """Euclidean k-means (k-means|| initialisation)."""
    km = KMeans(featuresCol=features, k=k, maxIter=max_iter, seed=seed, **params)
    return _fit(km, df, features, None)


def score_rows(model, df: DataFrame) -> DataFrame:
    """Append the model's outputs: ``prediction``, and for classifiers
    ``rawPrediction`` and ``probability``.

    A classifier's two vector columns are also returned as ``raw`` and
    ``prob`` arrays of doubles, which any SQL engine can read. Without a
    model (None) every row stays, with nulls in ``raw``, ``prob`` and ``prediction``.
    """
    if model is None:
        kinds = {"raw": "array<double>", "prob": "array<double>", "prediction": "double"}
        return df.withColumns({name: F.lit(None).cast(kind) for name, kind in kinds.items()})
    scored = model.transform(df)
    arrays = {
        out: vector_to_array(F.col(src))
        for src, out in (("rawPrediction", "raw"), ("probability", "prob"))
        if src in scored.columns
    }
    return scored.withColumns(arrays) if arrays else scored


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def model_coefficients(
    spark: SparkSession, model, names: Sequence[str]
) -> DataFrame:
    """Intercept and coefficients of a binary logistic or linear model.

    ``(position, term, value)``: position 0 is the intercept, then one row
    per feature slot in order (repeated names stay separate slots). Values
    are on the original feature scale, and null without a model.
    """
    values = [None] * (len(names) + 1) if model is None else [model.intercept, *model.coefficients.toArray()]
    rows = [(i, n, None if v is None else float(v)) for i, (n, v) in enumerate(zip(["intercept", *names], values))]
    return _table(spark, rows, "position int, term string, value double")


def nonzero_coefficients(model: LogisticRegressionModel) -> int:
    """Number of non-zero entries in the classes x features coefficient matrix."""
    return int((model.coefficientMatrix.toArray() != 0.0).sum())


def training_history(spark: SparkSession, model) -> DataFrame:
    """Objective value per solver iteration, from 0 (the starting point); no rows without a model."""
    history = [] if model is None else model.summary.objectiveHistory
    rows = [(i, float(v)) for i, v in enumerate(history)]
    return _table(spark, rows, "iteration int, objective double")


def total_iterations(model) -> int:
    """Solver iterations run (0 when solved in closed form)."""
    return int(model.summary.totalIterations)


def feature_importances(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """Normalized impurity-decrease importance per feature slot (1-based); null without a model."""
    values = [None] * len(names) if model is None else model.featureImportances.toArray().tolist()
    rows = [(i + 1, n, v) for i, (n, v) in enumerate(zip(names, values))]
    return _table(spark, rows, "slot int, feature string, importance double")


def cluster_centres(model: KMeansModel | None) -> list[list[float]]:
    """The fitted centres, in the model's cluster numbering; none without a model."""
    return [] if model is None else [list(map(float, c)) for c in model.clusterCenters()]


def residuals(scored: DataFrame, target: str, prediction: str = "prediction") -> DataFrame:
    """Add ``residual = target - prediction``, keeping every other column."""
    return scored.withColumn("residual", F.col(target) - F.col(prediction))

