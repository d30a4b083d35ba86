"""House sale price jobs over the ``house_sales`` table.

Six sale features predict the price per unit area. Prices have one
decimal, many ties, rare nulls and a few extreme outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions import all_present
from tabfit.operators.features import assemble_features, frequency_index
from tabfit.operators.metrics import regression_quality
from tabfit.operators.models import (
    fit_linear,
    model_coefficients,
    residuals,
    score_rows,
    total_iterations,
    training_history,
)
from tabfit.operators.profiling import describe_columns, first_rows
from tabfit.operators.splitting import training_side
from tabfit.plans.workflows import (
    Sides,
    fit_linear_sides,
    keyed_sides,
    linear_workflow,
    one_row,
    rank_target,
)
from tabfit.sources import read_table


SEED = 5043
KEY = "sale_id"
TARGET = "price"
# Features of the price regression, in slot order.
FEATURES = ["date", "age", "dist_station", "num_shops", "latitude", "longitude"]
# Numeric columns summarised for inspection.
DESCRIBED = ["date", "age", "dist_station", "num_shops", "price"]


def house_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "house_sales")


def first_sales(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` sales with the smallest sale_id (a distributed top-k)."""
    return first_rows(house_sales(spark, base_dir), n, order_by=[KEY])


def describe_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the numeric columns."""
    return describe_columns(house_sales(spark, base_dir), DESCRIBED)


def price_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct prices ranked by falling frequency; ties by price text."""
    return frequency_index(house_sales(spark, base_dir), TARGET)


def price_sides(spark: SparkSession, base_dir: str, keep: bool = True) -> Sides:
    """Complete sales (features and price), split 70/30 by sale.

    With ``keep`` a narrow copy of the rows is kept for the job's passes
    (release it with a ``with`` block).
    """
    df = house_sales(spark, base_dir)
    cols = [KEY, TARGET] + FEATURES if keep else None
    return keyed_sides(df, all_present(df, FEATURES + [TARGET]), KEY, 0.7, SEED, columns=cols)


def price_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and hold-out RMSE and R squared of the elastic-net price model."""
    return linear_workflow(house_sales(spark, base_dir), FEATURES, TARGET, KEY, weight=0.7, seed=SEED)


def _model(spark: SparkSession, base_dir: str):
    """The fitted price model (None without training rows)."""
    with price_sides(spark, base_dir) as sides:
        return fit_linear_sides(sides, FEATURES, TARGET)[0]


def linear_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficients of the price model, one term per row."""
    return model_coefficients(spark, _model(spark, base_dir), FEATURES)


def linear_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regularized training objective at each solver iteration."""
    return training_history(spark, _model(spark, base_dir))


def price_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual price, prediction and residual of each hold-out sale, scored as the result is read."""
    model = _model(spark, base_dir)
    df = house_sales(spark, base_dir)
    test = df.filter(all_present(df, FEATURES + [TARGET]) & ~training_side(KEY, 0.7, SEED))
    scored = score_rows(model, assemble_features(test, FEATURES))
    return residuals(scored, TARGET).select(KEY, TARGET, "prediction", "residual")


def price_rank_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear fit of the price's frequency rank on every complete sale, in-sample.

    The price dictionary is built over the kept rows; there is no hold-out.
    A summary of the residuals of all rows is printed.
    """
    raw = house_sales(spark, base_dir)
    ranked, distinct = rank_target(raw, TARGET, all_present(raw, FEATURES + [TARGET]))
    with keyed_sides(ranked, F.lit(True), KEY, None, columns=[KEY, TARGET] + FEATURES) as sides:
        model, ((_, rows, rmse, r2), _) = fit_linear_sides(sides, FEATURES, TARGET)
        if model is not None:
            scored = residuals(model.transform(assemble_features(sides.train, FEATURES)), TARGET)
            low, mean, high = scored.agg(F.min("residual"), F.avg("residual"), F.max("residual")).first()
            print(f"house price rank: residuals from {low:.6g} to {high:.6g}, mean {mean:.6g}")
    values = [rows, distinct, float(distinct - 1) if distinct else None, model and total_iterations(model), rmse, r2]
    return one_row(
        spark, values,
        "rows bigint, distinct_prices bigint, max_rank double, iterations int, rmse double, r2 double",
    )


def price_outlier_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price model with and without extreme training prices, judged on the same hold-out sales.

    Prices more than three quartile ranges outside the quartiles of the
    training prices are extreme. One row per variant ('all', 'trimmed'):
    training rows, intercept, coefficients, and the RMSE over all hold-out
    sales and over those of typical price. Null where there is nothing to fit
    or judge.
    """
    schema = "variant string, train_rows bigint, intercept double, " + "".join(
        f"coef_{name} double, " for name in FEATURES
    ) + "test_rows bigint, rmse double, typical_rows bigint, typical_rmse double"
    out = []
    with price_sides(spark, base_dir) as sides:
        low, high = sides.train.agg(F.percentile(TARGET, F.array(F.lit(0.25), F.lit(0.75)))).first()[0] or (0.0, 0.0)
        typical = F.col(TARGET).between(low - 3 * (high - low), high + 3 * (high - low))
        test = assemble_features(sides.test, FEATURES)
        for variant, train in (("all", sides.train), ("trimmed", sides.train.filter(typical))):
            rows = train.count()
            if rows:
                model = fit_linear(assemble_features(train, FEATURES), label=TARGET)
                terms = [float(model.intercept), *model.coefficients.toArray().tolist()]
                error = (F.col(TARGET) - F.col("prediction")) ** 2
                judged = model.transform(test).agg(
                    F.count(F.lit(1)), F.sqrt(F.avg(error)), F.count_if(typical), F.sqrt(F.avg(F.when(typical, error)))
                ).first()
            else:
                terms = [None] * (1 + len(FEATURES))
                judged = (sides.test_rows, None, test.filter(typical).count(), None)
            out.append((variant, rows, *terms, *judged))
    return spark.createDataFrame(out, schema)


def yearly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price model as it would be used: for each year, trained on all earlier sales.

    One row per year with complete sales, except the earliest: training and
    test rows, RMSE, R squared and the mean residual (positive when
    predictions are too low) over that year's sales.
    """
    df = house_sales(spark, base_dir).withColumn("year", F.floor("date").cast("int"))
    out, earlier = [], 0
    kept = all_present(df, FEATURES + [TARGET])
    with keyed_sides(df, kept, KEY, None, columns=["year", TARGET] + FEATURES) as sides:
        sales = assemble_features(sides.train, FEATURES)
        for year, rows in sides.train.groupBy("year").count().orderBy("year").collect():
            if earlier:
                model = fit_linear(sales.filter(F.col("year") < year), label=TARGET)
                scored = residuals(model.transform(sales.filter(F.col("year") == year)), TARGET)
                _, rmse, r2 = regression_quality(scored, TARGET).first()
                out.append((year, earlier, rows, rmse, r2, scored.agg(F.avg("residual")).first()[0]))
            earlier += rows
    return spark.createDataFrame(
        out, "year int, train_rows bigint, test_rows bigint, rmse double, r2 double, mean_residual double"
    )


# ------------------------------------------------------------------ reference SQL

FIRST_HOUSE_SALES_SQL = "SELECT * FROM house_sales ORDER BY sale_id LIMIT 20"


def _summary_entry(i: int, c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return (f"SELECT {i} AS position, '{c}' AS column_name, count({c}) AS n, avg({v}) AS mean, "
            f"CASE WHEN count({c}) >= 2 THEN stddev_samp({v}) END AS stddev, "
            f"min({v}) AS min, max({v}) AS max FROM house_sales")


HOUSE_SALES_SUMMARY_SQL = "\nUNION ALL ".join(
    _summary_entry(i + 1, c) for i, c in enumerate(DESCRIBED)
)

PRICE_DICTIONARY_SQL = """
WITH c AS (SELECT price, count(*) AS rows FROM house_sales WHERE price IS NOT NULL GROUP BY price)
SELECT price, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, CAST(price AS VARCHAR)) - 1 AS DOUBLE)
         AS label_index
FROM c
"""
