"""Model jobs have no exact answer: check their laws and sanity bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tabfit.plans import biopsies, clustering, flowers, houses, orders, passengers, streams


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_survival_logistic(spark, folder):
    r = passengers.survival_logistic(spark, folder).first()
    assert r.rows_in >= r.rows_kept == r.train_rows + r.test_rows
    assert r.tn + r.fp + r.fn + r.tp == r.test_rows
    assert math.isclose(r.accuracy + r.error_rate, 1.0)
    assert r.roc_auc is None or 0.5 < r.roc_auc <= 1.0


def test_latest_records_logistic(spark, folder):
    latest = passengers.latest_survival_logistic(spark, folder).first()
    everything = passengers.survival_logistic(spark, folder).first()
    distinct = passengers.passengers(spark, folder).select("passenger_id").distinct().count()
    assert latest.rows_in == distinct <= everything.rows_in
    assert latest.tn + latest.fp + latest.fn + latest.tp == latest.test_rows


def test_logistic_reports_agree(spark, folder):
    coefs = passengers.logistic_coefficients(spark, folder).collect()
    assert [c.term for c in coefs] == ["intercept"] + passengers.LOGISTIC_FEATURES
    assert coefs[2].value <= 0.0  # sex: men survive less often
    scores = passengers.logistic_scores(spark, folder)
    bad = scores.filter(
        (F.abs(F.col("raw_0") + F.col("margin")) > 1e-9)
        | (F.abs(F.col("probability_1") - 1 / (1 + F.exp(-F.col("margin")))) > 1e-9)
        | (F.col("prediction") != F.when(F.col("probability_1") > 0.5, 1.0).otherwise(0.0))
    )
    assert bad.count() == 0
    metrics = passengers.survival_logistic(spark, folder).first()
    assert scores.count() == metrics.test_rows
    indexed = passengers.logistic_indexed_label(spark, folder).first()
    if indexed.indexed_agrees:
        assert (indexed.tn, indexed.tp) == (metrics.tn, metrics.tp)
    else:
        assert (indexed.tn, indexed.fp, indexed.fn, indexed.tp) == (metrics.fn, metrics.tp, metrics.tn, metrics.fp)
        assert math.isclose(indexed.roc_auc, 1 - metrics.roc_auc, abs_tol=1e-9)


def test_forests(spark, folder):
    complete = passengers.survival_forest_complete(spark, folder).first()
    assert complete.rows_kept == complete.train_rows + complete.test_rows
    base = passengers.forest_sides(spark, folder, keep=False).test.agg(F.avg("label")).first()[0]
    assert complete.weighted_f1 > 1 - 2 * base * (1 - base) - 0.05
    assert complete.accuracy > max(base, 1 - base)
    all_rows = passengers.survival_forest_all_rows(spark, folder).first()
    assert all_rows.rows_used >= complete.rows_kept
    depth = {r.max_depth: r for r in passengers.forest_depth_choice(spark, folder).collect()}
    assert depth[5].weighted_f1 == complete.weighted_f1
    assert depth[4].test_rows == depth[5].test_rows == complete.test_rows
    imp = passengers.forest_importances(spark, folder).collect()
    assert math.isclose(sum(r.importance for r in imp), 1.0, abs_tol=1e-9)
    by = {r.feature: r.importance for r in imp}
    assert by["sex"] + by["who"] > by["alone"]
    scores = passengers.forest_scores(spark, folder)
    bad = scores.filter(
        (F.abs(F.col("raw_0") + F.col("raw_1") - 20) > 1e-9)
        | (F.abs(F.col("probability_1") - F.col("raw_1") / 20) > 1e-9)
        | (F.col("prediction") != F.when(F.col("raw_1") > F.col("raw_0"), 1.0).otherwise(0.0))
    )
    assert bad.count() == 0 and scores.count() == complete.test_rows


def test_feature_sets_and_linear(spark, folder):
    sets = {r.set_id: r for r in passengers.feature_set_comparison(spark, folder).collect()}
    assert len(sets) == 8
    complete = passengers.survival_forest_complete(spark, folder).first()
    assert sets[2].weighted_f1 == complete.weighted_f1
    lin = passengers.survival_linear(spark, folder).first()
    var = passengers.forest_sides(spark, folder, keep=False).train.agg(F.var_pop("label")).first()[0]
    assert lin.iterations <= 10
    assert math.isclose(lin.rmse ** 2, (1 - lin.r2) * var, rel_tol=1e-6)


def test_house_models(spark, folder):
    rows = {r.split: r for r in houses.price_linear(spark, folder).collect()}
    assert set(rows) == {"train", "test"}
    coefs = houses.linear_coefficients(spark, folder).collect()
    assert [c.term for c in coefs] == ["intercept"] + houses.FEATURES
    assert coefs[3].value <= 0.0  # dist_station
    hist = [r.objective for r in houses.linear_history(spark, folder).collect()]
    assert 1 <= len(hist) <= 11
    assert all(b <= a * (1 + 1e-9) for a, b in zip(hist, hist[1:]))
    res = houses.price_residuals(spark, folder)
    assert res.count() == rows["test"].rows
    assert res.filter(F.abs(F.col("price") - F.col("prediction") - F.col("residual")) > 1e-9).count() == 0
    rank = houses.price_rank_linear(spark, folder).first()
    assert rank.max_rank == rank.distinct_prices - 1 and rank.iterations <= 10


def test_biopsy_and_flower_models(spark, folder):
    lr = biopsies.malignancy_logistic(spark, folder).first()
    assert lr.tn + lr.fp + lr.fn + lr.tp == lr.test_rows
    assert lr.lines_kept == lr.train_rows + lr.test_rows <= lr.lines_in
    rf = biopsies.malignancy_forest(spark, folder).first()
    assert rf.weighted_f1 > 0.8 and rf.roc_auc > 0.9
    by_patient = biopsies.malignancy_forest_by_patient(spark, folder).first()
    patients = biopsies.biopsies(spark, folder).select("sample_id").distinct().count()
    assert 0 < by_patient.patients <= patients and by_patient.weighted_f1 > 0.8
    fr = flowers.species_forest(spark, folder).first()
    assert fr.classes >= 3 and fr.weighted_f1 > 0.8
    norm = flowers.normalised_species_forest(spark, folder).first()
    assert norm.classes <= fr.classes and norm.weighted_f1 > 0.8
    fl = flowers.species_logistic(spark, folder).first()
    assert fl.classes == fr.classes and 0 <= fl.nonzero_coefficients <= fl.classes * 4


def test_clusters(spark, folder):
    clusters = clustering.point_clusters(spark, folder).collect()
    assign = clustering.point_assignments(spark, folder)
    total = assign.agg(F.count(F.lit(1)), F.sum("sq_distance")).first()
    assert sum(c.size for c in clusters) == total[0]
    assert math.isclose(sum(c.wssse for c in clusters), total[1], rel_tol=1e-9)
    emb = clustering.embedding_clusters(spark, folder).collect()
    assert len(emb) == 10
    assert sum(c.size for c in emb) == clustering.usable_embeddings(spark, folder).count()


def test_order_value(spark, folder):
    r = orders.order_value_logistic(spark, folder).first()
    assert r.orders == r.train_rows + r.test_rows
    assert r.tn + r.fp + r.fn + r.tp == r.test_rows
    assert r.roc_auc > 0.8


def test_streams_resume_without_repeats(spark, folder, tmp_path):
    work = str(tmp_path / "scores")
    first = streams.passenger_scoring_stream(spark, folder, work_dir=work).count()
    again = streams.passenger_scoring_stream(spark, folder, work_dir=work).count()
    assert first == again == passengers.survival_logistic(spark, folder).first().rows_kept
    lines = str(tmp_path / "lines")
    parsed, rejected = streams.intake_lines_stream(spark, folder, work_dir=lines)
    counts = (parsed.count(), rejected.count())
    parsed, rejected = streams.intake_lines_stream(spark, folder, work_dir=lines)
    assert (parsed.count(), rejected.count()) == counts
    assert sum(counts) == biopsies.biopsy_lines(spark, folder).count()


def test_streams_equal_batch(spark, folder):
    parsed = streams.parsed_lines_stream(spark, folder)
    batch = biopsies.parsed_lines(spark, folder)
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, batch.collect()))
    scored = streams.passenger_scoring_stream(spark, folder)
    logistic = passengers.survival_logistic(spark, folder).first()
    assert scored.count() == logistic.rows_kept


def test_kmeans_cost_is_near_best_of_other_seeds(spark, folder):
    from pyspark.ml.clustering import KMeans

    from tabfit.operators.features import assemble_features

    ours = sum(c.wssse for c in clustering.point_clusters(spark, folder).collect())
    data = assemble_features(clustering.complete_points(spark, folder), clustering.COORDINATES).cache()
    others = []
    for seed in (1, 2, 3, 4):
        model = KMeans(k=3, maxIter=20, seed=seed).fit(data)
        others.append(model.summary.trainingCost)
    data.unpersist()
    assert ours <= 1.05 * min(others + [ours])


def test_embedding_cost_below_single_centre(spark, folder):
    vectors = clustering.usable_embeddings(spark, folder)
    total = sum(c.wssse for c in clustering.embedding_clusters(spark, folder).collect())
    n = vectors.count()
    mean = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col").alias("m"))
    spread = (
        vectors.select(F.posexplode("vector"))
        .join(mean, "pos")
        .agg(F.sum((F.col("col") - F.col("m")) ** 2))
        .first()[0]
    )
    assert n > 0 and total <= spread
