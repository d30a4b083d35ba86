import math
import random

import numpy as np
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tabfit.operators.metrics import (
    accuracy_and_error,
    assign_clusters,
    class_quality,
    cluster_sizes,
    confusion_counts,
    kmeans_cost,
    pr_auc,
    r_squared,
    regression_quality,
    rmse,
    roc_auc,
    weighted_f1,
)


def cells(tn, fp, fn, tp):
    return [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(1.0, 1.0)] * tp


def test_confusion_and_ratios(spark):
    df = spark.createDataFrame(cells(4, 1, 2, 3), "label double, prediction double")
    c = confusion_counts(df).first()
    assert (c.total, c.correct, c.wrong, c.tn, c.fp, c.fn, c.tp) == (10, 7, 3, 4, 1, 2, 3)
    r = accuracy_and_error(df).first()
    assert (r.accuracy, r.error_rate) == (0.7, 0.3)
    empty = accuracy_and_error(df.limit(0)).first()
    assert empty.accuracy is None and empty.error_rate is None


def test_weighted_f1_binary_and_parity(spark):
    df = spark.createDataFrame(cells(4, 1, 2, 3), "label double, prediction double")
    q = class_quality(df).first()
    assert math.isclose(q.weighted_f1, 0.696969696969697) and q.accuracy == 0.7 and q.rows == 10
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 3)), float(rng.randint(0, 4))) for _ in range(3000)]
    multi = spark.createDataFrame(rows, "label double, prediction double")
    mllib = MulticlassClassificationEvaluator(metricName="f1").evaluate(multi)
    assert math.isclose(class_quality(multi).first().weighted_f1, mllib, rel_tol=1e-12)
    assert class_quality(multi.limit(0)).first().weighted_f1 is None


def test_curve_areas_with_ties(spark):
    rows = [(0.9, 1.0), (0.9, 0.0), (0.7, 1.0), (0.4, 0.0), (0.2, 1.0), (0.1, 0.0)]
    df = spark.createDataFrame(rows, "score double, label double")
    roc = roc_auc(df, "score")
    assert (roc.positives, roc.negatives) == (3, 3)
    assert math.isclose(roc.area, 0.611111111111, rel_tol=1e-9)
    assert math.isclose(pr_auc(df, "score").area, 0.544444444444, rel_tol=1e-9)
    one_class = spark.createDataFrame([(0.5, 1.0), (0.2, 1.0)], "score double, label double")
    assert roc_auc(one_class, "score").area is None


def test_roc_auc_matches_pairwise_count(spark):
    rng = random.Random(11)
    rows = [(float(rng.randint(0, 30)), float(rng.random() < 0.4)) for _ in range(600)]
    df = spark.createDataFrame(rows, "score double, label double")
    pos = [s for s, l in rows if l == 1.0]
    neg = [s for s, l in rows if l == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert math.isclose(roc_auc(df, "score").area, wins / (len(pos) * len(neg)), rel_tol=1e-12)


def test_regression_quality_matches_numpy(spark):
    rng = np.random.default_rng(5)
    y = rng.normal(10, 3, 500)
    p = y + rng.normal(0, 1, 500)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, prediction double")
    q = regression_quality(df, "y").first()
    mse = np.mean((y - p) ** 2)
    assert q.rows == 500
    assert math.isclose(q.rmse, math.sqrt(mse), rel_tol=1e-9)
    assert math.isclose(q.r2, 1 - mse / np.var(y), rel_tol=1e-9)
    flat = spark.createDataFrame([(1.0, 0.5), (1.0, 1.5)], "y double, prediction double")
    assert regression_quality(flat, "y").first().r2 is None


def test_cluster_cost_and_assignment(spark):
    pts = [(0.0, 0.0), (0.0, 2.0), (50.0, 0.0), (50.0, 2.0), (100.0, 0.0), (100.0, 2.0), (25.0, 1.0)]
    df = spark.createDataFrame(pts, "x double, y double")
    centres = [(0.0, 1.0), (50.0, 1.0), (100.0, 1.0)]
    cost = kmeans_cost(df.limit(6), centres, cols=["x", "y"]).first()
    assert (cost.points, cost.cost) == (6, 6.0)
    assigned = assign_clusters(df, centres, cols=["x", "y"]).collect()
    assert assigned[-1].cluster == 0 and assigned[-1].sq_distance == 625.0
    sizes = cluster_sizes(assign_clusters(df, centres + [(500.0, 500.0)], cols=["x", "y"]), centres + [(500.0, 500.0)]).collect()
    assert [(r.cluster, r.size) for r in sizes] == [(0, 3), (1, 2), (2, 2), (3, 0)]


def test_named_metric_tables(spark):
    df = spark.createDataFrame(cells(4, 1, 2, 3), "label double, prediction double")
    assert math.isclose(weighted_f1(df).first()[0], 0.696969696969697)
    reg = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0)], "y double, prediction double")
    assert rmse(reg, "y").first().rmse == math.sqrt(0.5)
    assert r_squared(reg, "y").first().r2 == 0.5
