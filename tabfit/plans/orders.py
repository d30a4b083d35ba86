"""Order jobs: which orders are of high value, and how popular ordered parts are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions import all_present
from tabfit.plans.workflows import fit_linear_sides, keyed_sides, logistic_workflow, rank_target
from tabfit.sources import read_table

SEED = 5043
KEY = "order_id"
FEATURES = ["n_lines", "total_qty", "max_discount"]
# An order is high-value above this revenue.
HIGH_VALUE = 200000


def order_features(lineitem: DataFrame) -> DataFrame:
    """One row per order: line count, total quantity, largest discount, revenue.

    Revenue sums each line's price rounded to cents, in exact decimal
    arithmetic. Aggregation is partial per partition before the shuffle, so
    an order with very many lines costs no more than a small one. The label
    is 1.0 above the high-value revenue; revenue is never a feature.
    """
    per_order = lineitem.groupBy(F.col("l_orderkey").alias(KEY)).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("l_quantity").alias("total_qty"),
        F.max("l_discount").alias("max_discount"),
        F.sum(F.col("l_extendedprice").cast("decimal(18,2)")).cast("double").alias("revenue"),
    )
    return per_order.withColumn(
        "label", F.when(F.col("revenue") > HIGH_VALUE, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def order_value_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Is an order high-value? Logistic model on its line features, split by order."""
    orders = order_features(read_table(spark, base_dir, "lineitem"))
    kept = all_present(orders, ["total_qty", "max_discount", "revenue"])
    report = logistic_workflow(orders, FEATURES, "label", KEY, kept=kept, weight=0.7, seed=SEED)
    return report.select(
        F.col("rows_kept").alias("orders"), "train_rows", "test_rows", "tn", "fp", "fn", "tp",
        "accuracy", "roc_auc",
    )


def part_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well line and part features predict a part's frequency rank among order lines.

    Rank 0 is the part ordered most often. Lines are split by order. One row
    per side: rows, mean rank, and RMSE and R squared of the linear model.
    """
    features = ["l_quantity", "l_discount", "p_size", "p_retailprice"]
    part = read_table(spark, base_dir, "part").select(F.col("p_partkey").alias("l_partkey"), "p_size", "p_retailprice")
    lines = read_table(spark, base_dir, "lineitem").select("l_orderkey", "l_partkey", "l_quantity", "l_discount")
    joined = lines.join(part, "l_partkey")
    ranked, _ = rank_target(joined, "l_partkey", all_present(joined, features))
    with keyed_sides(ranked, F.lit(True), "l_orderkey", 0.7, SEED, columns=["l_partkey", *features]) as sides:
        _, judged = fit_linear_sides(sides, features, "l_partkey")
        means = [side.agg(F.avg("l_partkey")).first()[0] for side in (sides.train, sides.test)]
    return spark.createDataFrame(
        [(split, rows, mean, rmse, r2) for (split, rows, rmse, r2), mean in zip(judged, means, strict=True)],
        "split string, rows bigint, mean_rank double, rmse double, r2 double",
    )
