"""The generic workflows on a small made-up table (not tied to any dataset)."""

import numpy as np
import pytest

from tabfit.plans.workflows import (
    compare_feature_sets,
    forest_workflow,
    keyed_sides,
    linear_workflow,
    logistic_workflow,
)
from tabfit.functions import all_present


@pytest.fixture(scope="module")
def table(spark):
    # Made-up measurements: y depends on a and b; c is noise; some rows lack b.
    rng = np.random.default_rng(9)
    rows = []
    for i in range(3000):
        a, b, c = rng.normal(size=3)
        b_value = None if i % 10 == 0 else float(b)
        y = float(2 * a - b + 0.1 * rng.normal())
        rows.append((i // 2, float(a), b_value, float(c), y, float(y > 0)))
    return spark.createDataFrame(rows, "key long, a double, b double, c double, y double, label double")


def test_logistic_and_forest_workflows(table):
    lr = logistic_workflow(table, ["a", "b"], "label", "key").first()
    assert lr.rows_in == 3000 and lr.rows_kept == 2700
    assert lr.train_rows + lr.test_rows == lr.rows_kept
    assert lr.tn + lr.fp + lr.fn + lr.tp == lr.test_rows and lr.roc_auc > 0.9
    rf = forest_workflow(table, ["a", "b", "c"], "label", "key").first()
    assert rf.rows_kept == 2700 and rf.weighted_f1 > 0.8


def test_linear_workflow_with_and_without_holdout(table):
    sides = {r.split: r for r in linear_workflow(table, ["a", "b"], "y", "key").collect()}
    assert set(sides) == {"train", "test"} and sides["test"].r2 > 0.9
    in_sample = linear_workflow(table, ["a", "b"], "y", "key", holdout=False).collect()
    assert [r.split for r in in_sample] == ["train"] and in_sample[0].rows == 2700


def test_keyed_sides_keep_keys_together(table):
    with keyed_sides(table, all_present(table), "key", columns=["key", "a"]) as sides:
        train_keys = {r.key for r in sides.train.select("key").distinct().collect()}
        test_keys = {r.key for r in sides.test.select("key").distinct().collect()}
        assert not train_keys & test_keys
        assert sides.rows_in == 3000 and sides.train_rows + sides.test_rows == 2700
    assert sides.kept is None


def test_compare_feature_sets(table):
    candidates = [
        {"name": "ab", "features": ["a", "b"], "keep_incomplete": True, "weight": 0.7},
        {"name": "a_twice", "features": ["a", "a"], "keep_incomplete": True, "weight": 0.7},
        {"name": "complete", "features": ["c"], "keep_incomplete": False, "weight": 0.5,
         "drop": ["b"]},
        {"name": "no_training", "features": ["a"], "keep_incomplete": True, "weight": 0.0},
    ]
    rows = {r.candidate: r for r in compare_feature_sets(table, candidates, "label", "key").collect()}
    assert rows["ab"].rows_used == 2700 and rows["a_twice"].rows_used == 3000
    assert rows["complete"].rows_used == 3000
    assert rows["ab"].weighted_f1 > rows["complete"].weighted_f1
    assert rows["no_training"].train_rows == 0 and rows["no_training"].weighted_f1 is None


def test_workflows_without_training_rows(table):
    empty = table.limit(0)
    lr = logistic_workflow(empty, ["a", "b"], "label", "key").first()
    assert (lr.rows_in, lr.train_rows, lr.accuracy, lr.roc_auc) == (0, 0, None, None)
    rf = forest_workflow(empty, ["a"], "label", "key").first()
    assert (rf.rows_in, rf.weighted_f1) == (0, None)
    lin = linear_workflow(empty, ["a"], "y", "key").collect()
    assert [(r.split, r.rows, r.rmse) for r in lin] == [("train", 0, None), ("test", 0, None)]
