import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabfit.operators.features import assemble_features
from tabfit.operators.metrics import class_quality
from tabfit.operators.models import (
    cluster_centres,
    feature_importances,
    fit_forest,
    fit_kmeans,
    fit_linear,
    fit_logistic,
    model_coefficients,
    score_rows,
    training_history,
)


def separable(spark, n=2000):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 1, n)
    noise = rng.normal(0, 0.3, n)
    label = (x + noise > 0.3).astype(float)
    rows = [(i, float(a), float(rng.normal()), float(lab)) for i, (a, lab) in enumerate(zip(x, label))]
    return spark.createDataFrame(rows, "id long, x double, z double, label double")


def test_logistic_beats_majority(spark):
    df = assemble_features(separable(spark), ["x", "z"])
    model = fit_logistic(df)
    scored = score_rows(model, df)
    acc = class_quality(scored).first().accuracy
    majority = max(df.filter("label = 1").count(), df.filter("label = 0").count()) / df.count()
    assert acc > majority
    row = scored.select(F.col("prob")[0] + F.col("prob")[1], F.col("raw")[0] + F.col("raw")[1]).first()
    assert math.isclose(row[0], 1.0) and abs(row[1]) < 1e-12
    coefs = model_coefficients(spark, model, ["x", "z"]).collect()
    assert [r.term for r in coefs] == ["intercept", "x", "z"] and coefs[1].value > 0


def test_forest_votes_sum_to_tree_count(spark):
    df = assemble_features(separable(spark), ["x", "z"])
    model = fit_forest(df, num_trees=20)
    scored = score_rows(model, df)
    sums = [r[0] for r in scored.select(F.col("raw")[0] + F.col("raw")[1]).collect()]
    assert all(abs(s - 20.0) < 1e-9 for s in sums)
    imp = feature_importances(spark, model, ["x", "z"]).collect()
    assert math.isclose(sum(r.importance for r in imp), 1.0) and imp[0].importance > imp[1].importance


def test_linear_objective_never_rises(spark):
    rng = np.random.default_rng(2)
    rows = [(float(a), float(b), float(3 * a - 2 * b + rng.normal())) for a, b in rng.normal(size=(500, 2))]
    df = assemble_features(spark.createDataFrame(rows, "a double, b double, y double"), ["a", "b"])
    model = fit_linear(df, label="y")
    assert "raw" not in score_rows(model, df).columns
    hist = [r.objective for r in training_history(spark, model).collect()]
    assert len(hist) == model.summary.totalIterations + 1
    assert all(b <= a * (1 + 1e-9) for a, b in zip(hist, hist[1:]))


def test_kmeans_recovers_groups(spark):
    pts = [(0.0, 0.0), (0.0, 2.0), (50.0, 0.0), (50.0, 2.0), (100.0, 0.0), (100.0, 2.0)]
    df = spark.createDataFrame([([x, y],) for x, y in pts], "v array<double>")
    model = fit_kmeans(df.select(array_to_vector("v").alias("features")), k=3)
    assert sorted(tuple(c) for c in cluster_centres(model)) == [(0.0, 1.0), (50.0, 1.0), (100.0, 1.0)]
