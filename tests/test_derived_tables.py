"""Operators on tables derived from the order tables, against known results.

The derived tables (per-order features, orders with faults added by key,
and orders scored by a fixed rule) are built here for the test; the faults
and the scoring rule are made up for it. Expected values were computed
independently for the sf0.01 tables.
"""

import math
import os

import pytest
from pyspark.sql import functions as F

from tabfit.operators.cleaning import drop_columns, drop_incomplete, drop_marker_rows
from tabfit.operators.metrics import (
    class_quality,
    confusion_counts,
    kmeans_cost,
    pr_auc,
    regression_quality,
    roc_auc,
)
from tabfit.plans.orders import order_features
from tabfit.sources import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def features(spark, folder):
    return order_features(read_table(spark, folder, "lineitem")).cache()


def test_order_features(features):
    row = features.agg(F.count(F.lit(1)), F.sum("label")).first()
    assert (row[0], row[1]) == (14743, 7394)


def test_dirty_orders_cleaning(spark, folder):
    k = F.col("o_orderkey")
    orders = read_table(spark, folder, "orders")
    # Faults made up for the test, placed by key.
    dirty = orders.select(
        k.alias("order_id"),
        F.when(k % 43 == 0, F.lit("?"))
        .when(k % 47 == 0, F.lit(None))
        .otherwise(F.col("o_totalprice").cast("decimal(18,2)").cast("string"))
        .alias("price_txt"),
        F.when(k % 5 == 0, F.lit(None).cast("double"))
        .when(k % 53 == 0, F.lit(float("nan")))
        .otherwise(F.col("o_totalprice"))
        .alias("price"),
        F.when(k % 4 == 0, F.col("o_orderpriority")).alias("priority"),
        F.when(k % 59 == 0, F.lit("")).otherwise(F.col("o_orderstatus")).alias("status"),
    )
    assert drop_marker_rows(dirty, "price_txt").count() == 14651
    assert drop_incomplete(dirty).count() == 2882
    assert drop_incomplete(drop_columns(dirty, ["priority"])).count() == 11528


def test_rule_scored_orders(features):
    scored = features.withColumn("score", F.col("total_qty")).withColumn(
        "prediction", (F.col("total_qty") > 100).cast("double")
    )
    c = confusion_counts(scored).first()
    assert (c.tn, c.fp, c.fn, c.tp) == (5859, 1490, 1914, 5480)
    assert math.isclose(roc_auc(scored, "score").area, 0.855185, abs_tol=1e-6)
    assert math.isclose(pr_auc(scored, "score").area, 0.858157, abs_tol=1e-6)
    assert math.isclose(class_quality(scored).first().weighted_f1, 0.768940, abs_tol=1e-6)


def test_rule_revenue_and_fixed_centres(features):
    predicted = features.withColumn("prediction", F.lit(53000.0) * F.col("n_lines"))
    q = regression_quality(predicted, "revenue").first()
    assert math.isclose(q.rmse, 60779.871167, rel_tol=1e-9)
    assert math.isclose(q.r2, 0.740124, abs_tol=1e-6)
    centres = [(2.0, 50.0), (4.0, 100.0), (7.0, 180.0)]
    cost = kmeans_cost(features, centres, cols=["n_lines", "total_qty"]).first().cost
    assert round(cost) == 9287027


def test_parse_order_lines(spark, folder):
    from tabfit.operators.cleaning import parse_records

    k = F.col("o_orderkey")
    orders = read_table(spark, folder, "orders")
    # Made-up intake text: id, price text with markers and gaps, class code.
    price_txt = (
        F.when(k % 43 == 0, F.lit("?"))
        .when(k % 47 == 0, F.lit(None))
        .otherwise(F.col("o_totalprice").cast("decimal(18,2)").cast("string"))
    )
    lines = orders.select(
        k.alias("line_id"),
        F.concat_ws(
            ",", k.cast("string"), F.coalesce(price_txt, F.lit("")), (k % 2 * 2 + 2).cast("string")
        ).alias("value"),
    )
    parsed, rejected = parse_records(lines, ["price", "class"], keep=["line_id"], marker_field=None)
    assert (parsed.count(), rejected.count()) == (14339, 661)
    assert parsed.filter(~F.col("class").isin(2.0, 4.0)).count() == 0


def test_workflows_on_document_quality(spark, folder):
    from tabfit.plans.workflows import forest_workflow, logistic_workflow

    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    symbols = F.length(F.regexp_replace("text", r"[\p{L}\s]", ""))
    table = docs.join(labels, "doc_id").select(
        "doc_id", "n_chars",
        (symbols / F.col("n_chars")).alias("symbol_ratio"),
        F.col("quality").cast("double").alias("label"),
    )
    rf = forest_workflow(table, ["n_chars", "symbol_ratio"], "label", "doc_id", weight=0.7).first()
    assert (rf.rows_in, rf.test_rows) == (399, 129) and rf.weighted_f1 > 0.9
    lr = logistic_workflow(table, ["n_chars", "symbol_ratio"], "label", "doc_id").first()
    assert lr.test_rows == 129 and lr.roc_auc > 0.85


def test_csv_round_trips(spark, folder, workdir):
    from tabfit.sources import csv_headerless, csv_inferred

    k = F.col("o_orderkey")
    orders = read_table(spark, folder, "orders")
    # Faults made up for the test, placed by key (as in the cleaning test).
    dirty = orders.select(
        k.alias("order_id"),
        F.when(k % 43 == 0, F.lit("?"))
        .when(k % 47 == 0, F.lit(None))
        .otherwise(F.col("o_totalprice").cast("decimal(18,2)").cast("string"))
        .alias("price_txt"),
        F.when(k % 5 == 0, F.lit(None).cast("double"))
        .when(k % 53 == 0, F.lit(float("nan")))
        .otherwise(F.col("o_totalprice"))
        .alias("price"),
        F.when(k % 4 == 0, F.col("o_orderpriority")).alias("priority"),
    )
    dirty.write.option("header", True).csv(f"{workdir}/with_header")
    dirty.write.csv(f"{workdir}/no_header")

    def same(a, b):
        def norm(rows):
            cells = (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)
            return sorted(cells, key=lambda r: r[0])

        return norm(a.collect()) == norm(b.collect())

    back = csv_inferred(spark, f"{workdir}/with_header").withColumn(
        "order_id", F.col("order_id").cast("bigint")
    )
    assert back.columns == dirty.columns and same(back, dirty)
    raw = csv_headerless(spark, f"{workdir}/no_header")
    assert raw.columns == ["_c0", "_c1", "_c2", "_c3"]
    assert raw.count() == 15000 and dict(raw.dtypes)["_c2"] == "string"
