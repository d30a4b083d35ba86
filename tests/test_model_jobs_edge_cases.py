"""Model jobs without rows to train on, printed reports, and known outliers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabfit.operators.features import assemble_features
from tabfit.operators.metrics import assign_clusters, cluster_sizes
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
from tabfit.plans import biopsies, flowers, houses, passengers
from tabfit.plans.workflows import linear_workflow

JOBS = {
    passengers.survival_logistic: 7, passengers.survival_linear: 3, passengers.forest_depth_choice: 2,
    passengers.logistic_indexed_label: 5, houses.price_rank_linear: 4, houses.price_linear: 2,
    houses.price_outlier_effect: 9, biopsies.malignancy_logistic: 6, biopsies.malignancy_forest: 2,
    biopsies.malignancy_forest_by_patient: 3, flowers.species_forest: 2, flowers.species_logistic: 3,
}


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("empty"))
    for name in ("passengers", "house_sales", "biopsies", "biopsy_lines", "flowers"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_null_without_rows(spark, empty_tables, job):
    for row in job(spark, empty_tables).collect():
        assert sum(value is None for value in row) >= JOBS[job], row


@pytest.fixture()
def sales(spark, workdir):
    """Made-up sales whose price is 3 * age + 5, with one extreme training price."""
    rows = [(n, 2016.0 + n % 7, float(n % 23), 10.0 * (n % 11), n % 5, 1.0 + n % 3, 2.0 + n % 2, 3.0 * (n % 23) + 5) for n in range(400)]
    rows += [(n, 2016.0, 22.0, 0.0, 0, 1.0, 2.0, 1e5) for n in range(400, 440)]
    names = "sale_id long, date double, age double, dist_station double, num_shops int, latitude double, longitude double, price double"
    spark.createDataFrame(rows, names).write.parquet(workdir + "/house_sales.parquet")
    return workdir


def test_extreme_prices_move_the_model(spark, sales):
    rows = {r.variant: r for r in houses.price_outlier_effect(spark, sales).collect()}
    assert rows["trimmed"].train_rows < rows["all"].train_rows
    assert rows["trimmed"].typical_rmse < 5 < rows["all"].typical_rmse
    assert rows["all"].rmse == pytest.approx(
        houses.price_linear(spark, sales).where("split = 'test'").first().rmse
    )


def test_fit_is_printed(spark, sales, capsys):
    houses.price_rank_linear(spark, sales)
    shown = capsys.readouterr().out
    assert "intercept" in shown and "objective history" in shown and "residuals from" in shown


def test_linear_fit_of_every_row_and_of_ranks(spark):
    # made-up rows; one has no key
    rows = [(n if n else None, float(n), 2.0 * n) for n in range(50)] + [(99, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    whole = linear_workflow(df, ["x"], "y", "id", holdout=False, reg_param=0.0).collect()
    assert [(r.split, r.rows) for r in whole] == [("train", 51)]
    assert whole[0].r2 == pytest.approx(1.0)
    ranks = linear_workflow(df.where(F.col("x") < 3), ["x"], "y", "id", holdout=False, index_target=True).first()
    assert ranks.rows == 4


def test_forest_does_not_depend_on_shuffle_settings(spark, data_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for count in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", count)
            found.append(biopsies.malignancy_forest(spark, f"{data_root}/sf0.001").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_without_training_rows_reports_are_null_and_rows_stay(spark):
    rows = spark.createDataFrame([(1, 2.0, 1.0)], "id long, x double, label double")
    train, test = assemble_features(rows.limit(0), ["x"]), assemble_features(rows, ["x"])
    fits = fit_logistic(train), fit_forest(train), fit_linear(train), fit_kmeans(train)
    assert fits == (None,) * 4
    scored = score_rows(None, test).first()
    assert (scored.id, scored.prediction, scored.raw, scored.prob) == (1, None, None, None)
    assert [tuple(r) for r in model_coefficients(spark, None, ["x"]).collect()] == [(0, "intercept", None), (1, "x", None)]
    assert training_history(spark, None).count() == 0
    assert [tuple(r) for r in feature_importances(spark, None, ["x"]).collect()] == [(1, "x", None)]
    centres = cluster_centres(None)
    assigned = assign_clusters(rows, centres, cols=["x"])
    assert assigned.first().cluster is None
    assert cluster_sizes(assigned.limit(0), centres, with_coordinates=True).collect() == []
