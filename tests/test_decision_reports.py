"""Reports that support a decision: intake files, backtests, late records, penalties, missing ages, cluster counts, part ranks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabfit.operators.models import fit_forest
from tabfit.operators.splitting import training_side
from tabfit.plans import biopsies, clustering, houses, orders, passengers
from tabfit.plans.passengers import with_numeric_fare


def test_intake_files_are_counted_by_reason(spark, workdir):
    good, other = "1,1,1,1,1,1,2,1,1,1,2", "2,5,5,5,5,5,5,5,5,5,4\r"
    # made-up lines; file b repeats a line of file a and one of its own
    lines = {
        "a": ["id,a,b", good, " \t", "1,2", "1,1,1,1,1,1, ? ,1,1,1,2", "1,x5,1,1,1,1,2,1,1,1,2"],
        "b": [good, other, other, "1,1,1,1,1,1,2,1,1,1,"],
    }
    rows = [(name, value) for name, values in lines.items() for value in values]
    table = [(n, name, n, value) for n, (name, value) in enumerate(rows)]
    spark.createDataFrame(table, "line_id long, source_file string, line_no int, value string").write.parquet(
        workdir + "/biopsy_lines.parquet"
    )
    got = {row.source_file: tuple(row)[1:] for row in biopsies.intake_file_report(spark, workdir).collect()}
    assert got == {"a": (6, 1, 1, 1, 1, 1, 1, 0), "b": (4, 3, 0, 0, 0, 0, 1, 2)}
    assert sum(row[1] for row in got.values()) == biopsies.parsed_lines(spark, workdir).count()


def test_intake_lines_are_scored_by_the_saved_model(spark, data_root):
    scored = biopsies.intake_scores(spark, f"{data_root}/sf0.001").collect()
    assert len(scored) == biopsies.parsed_lines(spark, f"{data_root}/sf0.001").count()
    assert all(0 <= row.probability_1 <= 1 and row.prediction == (row.probability_1 > 0.5) for row in scored)
    assert sum(row.prediction == row.label for row in scored) > 0.8 * len(scored)


def test_backtest_trains_on_earlier_years_only(spark, workdir):
    # made-up sales: the price doubles in the last year, which no earlier sale shows
    rows = [(n, 2016.0 + n % 3 + 0.5, float(n % 23), 1.0, n % 5, 1.0, 2.0, (n % 23 + 5.0) * (2 if n % 3 == 2 else 1)) for n in range(600)]
    names = "sale_id long, date double, age double, dist_station double, num_shops int, latitude double, longitude double, price double"
    spark.createDataFrame(rows, names).write.parquet(workdir + "/house_sales.parquet")
    second, third = houses.yearly_backtest(spark, workdir).orderBy("year").collect()
    assert (second.year, second.train_rows, second.test_rows) == (2017, 200, 200)
    assert (third.year, third.train_rows, third.test_rows) == (2018, 400, 200)
    assert abs(second.mean_residual) < 1 < 10 < third.mean_residual


def test_late_records_share_the_forest_s_test_rows(spark, data_root):
    base = f"{data_root}/sf0.001"
    bands = {row.band: row for row in passengers.late_record_drift(spark, base).collect()}
    whole = passengers.survival_forest_complete(spark, base).first()
    assert list(bands) == ["on_time", "late", "very_late", "unknown"]
    assert sum(row.test_rows for row in bands.values()) == whole.test_rows
    right = sum(row.test_rows * row.accuracy for row in bands.values() if row.test_rows)
    assert right / whole.test_rows == pytest.approx(whole.accuracy)


def test_penalty_is_chosen_on_training_passengers(spark, data_root):
    rows = passengers.logistic_penalty_choice(spark, f"{data_root}/sf0.001").collect()
    assert sorted((row.reg_param, row.elastic_net) for row in rows) == [
        (0.01, 0.0), (0.01, 0.8), (0.1, 0.0), (0.1, 0.8), (0.3, 0.0), (0.3, 0.8)
    ]
    (best,) = [row for row in rows if row.chosen]
    assert best.mean_roc_auc == max(row.mean_roc_auc for row in rows) > 0.7
    assert best.test_roc_auc > 0.7
    assert all(row.test_roc_auc is None for row in rows if not row.chosen)


def test_missing_ages_are_filled_from_like_passengers(spark, data_root, workdir):
    table = spark.read.parquet(f"{data_root}/sf0.001/passengers.parquet").where("fare <> '?' AND fare IS NOT NULL")
    # made-up ages: women are 30 or 40, men 50; every fourth passenger's age is missing, as null or NaN
    age = (
        F.when(F.col("passenger_id") % 8 == 0, None).when(F.col("passenger_id") % 8 == 4, float("nan"))
        .when(F.col("who") == 1, F.lit(50.0)).when(F.col("passenger_id") % 2 == 0, 30.0).otherwise(40.0)
    )
    table.withColumn("age", age).write.parquet(workdir + "/passengers.parquet")
    drop, omit, fill = passengers.missing_age_policies(spark, workdir).collect()
    assert (drop.policy, omit.policy, fill.policy) == ("drop", "omit", "fill")
    assert drop.train_rows < omit.train_rows == fill.train_rows
    assert drop.test_rows == omit.test_rows == fill.test_rows > 0
    ages = _filled_ages(table.withColumn("age", age))
    assert len(ages) == fill.train_rows and fill.mean_age == pytest.approx(sum(ages) / len(ages))
    assert omit.mean_age is None and all(row.weighted_f1 > 0.6 for row in (drop, omit, fill))


def _filled_ages(table):
    """Training ages filled by pandas."""
    rows = with_numeric_fare(table).where(training_side("passenger_id", 0.69)).toPandas()
    rows = rows.dropna(subset=["pclass", "sex", "fare", "class", "who", "alone"])
    usual = rows.groupby(["who", "pclass"])["age"].transform("median")
    return rows["age"].fillna(usual).fillna(rows["age"].median()).tolist()


def test_filling_ages_leaves_passengers_in_their_partitions(spark, data_root, workdir, monkeypatch):
    table = spark.read.parquet(f"{data_root}/sf0.001/passengers.parquet")
    table.repartition(4, "passenger_id").write.parquet(workdir + "/passengers.parquet")
    sizes = []

    def fit(train):
        sizes.append(train.select("features").rdd.glom().map(len).collect())
        return fit_forest(train)

    monkeypatch.setattr(passengers, "fit_forest", fit)
    # large tables are beyond the size up to which Spark avoids a shuffle by itself
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        passengers.missing_age_policies(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    _, omit, fill = sizes
    assert fill == omit


def test_two_clear_groups_are_chosen(spark, workdir):
    points = [(n, n % 2 * 100.0 + n % 7, 1.0 * (n % 5), None if n == 0 else 0.5 * (n % 3)) for n in range(90)]
    spark.createDataFrame(points, "point_id long, x double, y double, z double").write.parquet(workdir + "/points.parquet")
    rows = clustering.cluster_count_choice(spark, workdir, counts=(2, 3, 4)).collect()
    assert [(row.k, row.points, row.chosen) for row in rows] == [(2, 89, True), (3, 89, False), (4, 89, False)]
    assert rows[0].silhouette > 0.95 and rows[0].cost > rows[2].cost


def test_part_ranks_cover_all_lines_with_a_part(spark, workdir):
    # part 9 is ordered most, then 10 and 2 alike (by text, '10' comes first); part 77 is unknown
    keys = [9] * 60 + [10] * 30 + [2] * 30 + [77] * 5
    lines = [(n, key, float(n % 4), 0.1) for n, key in enumerate(keys)]
    spark.createDataFrame(lines, "l_orderkey long, l_partkey long, l_quantity double, l_discount double").write.parquet(
        workdir + "/lineitem.parquet"
    )
    spark.createDataFrame([(9, 1, 5.0), (10, 2, 5.0), (2, 3, 5.0)], "p_partkey long, p_size int, p_retailprice double").write.parquet(
        workdir + "/part.parquet"
    )
    rows = orders.part_popularity(spark, workdir).collect()
    assert sum(row.rows for row in rows) == 120
    assert sum(row.rows * row.mean_rank for row in rows) == pytest.approx(30 * 1 + 30 * 2)
    assert all(row.r2 > 0.5 for row in rows)


def test_empty_tables_give_nulls(spark, data_root, workdir):
    for name in ("passengers", "voyages", "house_sales", "points", "biopsies", "biopsy_lines", "lineitem", "part"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{workdir}/{name}.parquet")
    assert [tuple(row)[1:] for row in passengers.late_record_drift(spark, workdir).collect()] == [(0, 0, None, None)] * 4
    assert [tuple(row)[2:] for row in passengers.logistic_penalty_choice(spark, workdir).collect()] == [(None, False, None)] * 6
    assert [tuple(row)[1:] for row in passengers.missing_age_policies(spark, workdir).collect()] == [(0, 0, None, None, None)] * 3
    assert not any(row.chosen for row in clustering.cluster_count_choice(spark, workdir).collect())
    assert [tuple(row)[1:] for row in orders.part_popularity(spark, workdir).collect()] == [(0, None, None, None)] * 2
    for job in (houses.yearly_backtest, biopsies.intake_scores, biopsies.intake_file_report):
        assert job(spark, workdir).count() == 0
