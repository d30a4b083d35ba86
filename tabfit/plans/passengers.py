"""Passenger survival jobs over the ``passengers`` table.

The table holds one row per recorded passenger record, with re-sent copies
and later corrections of a passenger (same ``passenger_id``). Fare arrives
as raw text. Every job here takes ``(spark, base_dir)``, reads
``<base_dir>/passengers.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions import all_present
from tabfit.operators.cleaning import (
    cast_double,
    drop_columns,
    drop_incomplete,
    drop_marker_rows,
    select_columns,
)
from tabfit.operators.features import assemble_features, features_array, frequency_index, index_column
from tabfit.operators.metrics import class_quality, roc_auc
from tabfit.operators.models import (
    feature_importances,
    fit_forest,
    fit_logistic,
    model_coefficients,
    score_rows,
    total_iterations,
    with_class_count,
)
from tabfit.operators.profiling import missing_profile
from tabfit.operators.splitting import keyed_split, random_split, training_side
from tabfit.plans.workflows import (
    fit_linear_sides,
    Sides,
    binary_report,
    compare_feature_sets,
    fit_and_score,
    forest_workflow,
    keyed_sides,
    print_coefficients,
    logistic_workflow,
    one_row,
    quality_report,
)
from tabfit.sources import cache_table, publish_view, read_table
from tabfit.plans._sql import decimal_number, key_fraction, present

log = logging.getLogger("tabfit")

KEY = "passenger_id"
SEED = 5043

# Feature lists of the survival models, in slot order.
LOGISTIC_FEATURES = [
    "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked", "class", "who",
    "adult_male", "deck", "embark_town", "alone",
]
FOREST_FEATURES = ["pclass", "sex", "age", "fare", "class", "who", "alone"]
# The all-rows forest leaves out the nullable age and deck; class fills two slots.
ALL_ROWS_SLOTS = [
    "pclass", "sex", "class", "parch", "class", "sibsp", "fare", "who", "adult_male",
    "alone", "embarked", "embark_town",
]
# Columns dropped before training: alive repeats the label, deck is mostly null.
REDUNDANT_COLUMNS = ["alive", "deck"]
# Slots of the feature-array example (sex fills two slots).
ASSEMBLY_SLOTS = ["pclass", "sex", "age", "fare", "adult_male", "class", "sex"]


def passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passengers")


def with_numeric_fare(df: DataFrame) -> DataFrame:
    """Fare text read as a number; anything that is not a number is null."""
    return cast_double(df, ["fare"])


# ---------------------------------------------------------------- cleaning


def drop_fare_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove rows whose raw fare is exactly the marker '?'."""
    return drop_marker_rows(passengers(spark, base_dir), "fare", "?")


def complete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop alive and deck, then rows with a null (or NaN age) anywhere else."""
    return drop_incomplete(drop_columns(passengers(spark, base_dir), REDUNDANT_COLUMNS))


def complete_rows_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows are complete with and without the sparse deck column."""
    df = passengers(spark, base_dir)
    slim = [c for c in df.columns if c not in REDUNDANT_COLUMNS]
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(all_present(df)).alias("rows_kept"),
        F.count_if(all_present(df, slim)).alias("rows_kept_without_deck"),
    )


def cleaning_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows after each cleaning stage of the logistic job, in one pass.

    1 read; 2 fare marker rows removed; 3 fare converted (same count);
    4 complete: no null in any column and no NaN in age or fare, ignoring
    passenger_id.
    """
    raw = passengers(spark, base_dir)
    converted = with_numeric_fare(raw.withColumn("_marker", marker_flag(raw)))
    complete = all_present(converted, [c for c in raw.columns if c != KEY])
    stats = converted.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(~F.col("_marker")).alias("s2"),
        F.count_if(~F.col("_marker") & complete).alias("s4"),
    )
    stages = [(1, "read", "s1"), (2, "marker_removed", "s2"), (3, "fare_converted", "s2"),
              (4, "complete", "s4")]
    entries = [
        F.struct(F.lit(n).alias("stage_no"), F.lit(name).alias("stage"), F.col(c).alias("rows"))
        for n, name, c in stages
    ]
    return stats.select(F.inline(F.array(*entries)))


def marker_flag(raw: DataFrame) -> Column:
    """True where the raw fare is exactly '?', computed before conversion."""
    return raw["fare"].eqNullSafe(F.lit("?"))


def chosen_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label and the columns a survival model uses first."""
    return select_columns(
        passengers(spark, base_dir), ["passenger_id", "label", "pclass", "sex", "age", "fare"]
    )


def without_redundant_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop alive, deck and (silently) a column the table does not have."""
    return drop_columns(passengers(spark, base_dir), ["alive", "deck", "id"])


def fare_as_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fare converted in place: trimmed decimal text, anything else null."""
    df = passengers(spark, base_dir)
    return with_numeric_fare(df).select(KEY, "recorded_at", "fare")


def missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: type and counts of null, empty-text and NaN values."""
    return missing_profile(passengers(spark, base_dir))


def shared_view(spark: SparkSession, base_dir: str, name: str = "obs") -> DataFrame:
    """Publish the marker-free table without its id under an application-wide name.

    Returns the table as another session of the application sees it.
    """
    cleaned = drop_marker_rows(passengers(spark, base_dir), "fare", "?").drop(KEY)
    qualified = publish_view(cleaned, name)
    return spark.newSession().sql(f"SELECT * FROM {qualified}")


def cached_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two passes over the kept raw table count the same rows; memory is released."""
    with cache_table(passengers(spark, base_dir)) as kept:
        rows = kept.count()
        rows_again = kept.count()
        complete = kept.filter(all_present(kept)).count()
    return one_row(
        spark, [rows, rows_again, complete], "rows bigint, rows_again bigint, complete_rows bigint"
    )


def latest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per passenger: its most recently recorded version.

    Re-sent copies collapse and later corrections replace earlier values, so
    models can train on one current row per passenger. The latest row is
    chosen by a max-by aggregate, computed partially in every partition
    before the shuffle: a passenger with many copies costs no more than one
    with a single row, and no group is ever gathered in one place.
    """
    df = passengers(spark, base_dir)
    rest = [c for c in df.columns if c != KEY]
    latest = df.groupBy(KEY).agg(F.max_by(F.struct(*rest), "recorded_at").alias("_latest"))
    return latest.select(KEY, *[F.col(f"_latest.{c}").alias(c) for c in rest])


def survival_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, survivors and survival share per ticket class and sex."""
    df = passengers(spark, base_dir)
    return df.groupBy("pclass", "sex").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("label").cast("bigint").alias("survivors"),
        F.avg(F.col("label").cast("double")).alias("survival_share"),
    )


# ---------------------------------------------------------------- splits and features


def split_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed 70/30 assignment: all rows of a passenger share a side."""
    df = passengers(spark, base_dir)
    return keyed_split(df, KEY, 0.7, SEED).select(KEY, "recorded_at", "part")


def split_at_random(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded random 70/30 split without a key; sizes are approximate."""
    df = passengers(spark, base_dir).select(KEY, "recorded_at")
    return random_split(df, (0.7, 0.3), SEED)


def feature_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-slot feature array per complete row (sex twice, adult_male as 1/0)."""
    df = with_numeric_fare(passengers(spark, base_dir))
    df = drop_incomplete(df, ASSEMBLY_SLOTS)
    assembled = features_array(assemble_features(df, ASSEMBLY_SLOTS))
    return assembled.select(KEY, "recorded_at", F.col("label").cast("double").alias("label"), "features")


def label_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label values indexed by falling frequency, and whether index equals value."""
    idx = frequency_index(passengers(spark, base_dir), "label")
    return idx.select(
        "label", "rows", "label_index",
        (F.col("label_index") == F.col("label").cast("double")).alias("same_as_value"),
    ).orderBy("label")


# ---------------------------------------------------------------- logistic survival

# Columns the survival jobs carry past cleaning: key, output columns, label.
ROW_COLUMNS = [KEY, "recorded_at", "label"]


def _logistic_flags(raw: DataFrame) -> tuple[DataFrame, Column]:
    """Fare converted, a helper marker column, and the logistic job's keep test.

    Fare-marker rows are removed, fare is converted, and rows with a null or
    NaN in any column but passenger_id are dropped.
    """
    df = with_numeric_fare(raw.withColumn("_marker", marker_flag(raw)))
    kept = ~F.col("_marker") & all_present(df, [c for c in raw.columns if c != KEY])
    return df.withColumn("label", F.col("label").cast("double")), kept


def logistic_rows(raw: DataFrame) -> DataFrame:
    """Rows kept by the logistic job's cleaning; works on streaming frames too."""
    df, kept = _logistic_flags(raw)
    return df.filter(kept).drop("_marker")


def logistic_sides(spark: SparkSession, base_dir: str, keep: bool = True) -> Sides:
    """Rows of the logistic job, cleaned and split 70/30 by passenger.

    With ``keep`` a narrow copy of the rows is kept for the job's passes
    (release it with a ``with`` block); without, every pass reads the table.
    """
    df, kept = _logistic_flags(passengers(spark, base_dir))
    cols = ROW_COLUMNS + LOGISTIC_FEATURES if keep else None
    return keyed_sides(df, kept, KEY, 0.7, SEED, columns=cols)


def _logistic(sides: Sides):
    model, scored = fit_and_score(sides, LOGISTIC_FEATURES, fit_logistic)
    if model is not None:
        print_coefficients("survival logistic", model, LOGISTIC_FEATURES)
    return model, scored


def survival_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net logistic survival model: hold-out confusion counts, ratios, ROC area."""
    df, kept = _logistic_flags(passengers(spark, base_dir))
    return logistic_workflow(df, LOGISTIC_FEATURES, "label", KEY, kept=kept, weight=0.7, seed=SEED)


def latest_survival_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The survival logistic job on each passenger's latest record only.

    Copies and superseded versions are removed first (see
    :func:`latest_records`), so each passenger counts once and with its
    corrected values; comparing with :func:`survival_logistic` shows how
    much repeats and stale rows move the hold-out metrics.
    """
    df, kept = _logistic_flags(latest_records(spark, base_dir))
    return logistic_workflow(df, LOGISTIC_FEATURES, "label", KEY, kept=kept, weight=0.7, seed=SEED)


def logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and the 13 coefficients of the survival logistic model."""
    with logistic_sides(spark, base_dir) as sides:
        train = with_class_count(assemble_features(sides.train, LOGISTIC_FEATURES), "label", 2)
        model = fit_logistic(train)
    return model_coefficients(spark, model, LOGISTIC_FEATURES)


def logistic_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margins, survival probability and predicted class of hold-out rows.

    The model is fitted at once; the hold-out rows are scored as the result is
    read, in one scan.
    """
    margin = F.col("raw")[1]
    with logistic_sides(spark, base_dir) as sides:
        model, _ = _logistic(sides)
    df, kept = _logistic_flags(passengers(spark, base_dir))
    test = df.filter(kept & ~training_side(KEY, 0.7, SEED))
    return score_rows(model, assemble_features(test, LOGISTIC_FEATURES)).select(
        KEY, "recorded_at", "label",
        margin.alias("margin"),
        F.col("raw")[0].alias("raw_0"),
        margin.alias("raw_1"),
        F.col("prob")[1].alias("probability_1"),
        "prediction",
    )


def logistic_indexed_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluate the survival model against the frequency-indexed label.

    Training on the raw label but evaluating against its frequency index
    gives the right cells only while 0 is the commoner value; otherwise the
    true and false cells swap. This job shows which case the data is in.
    """
    with logistic_sides(spark, base_dir) as sides:
        _, scored = _logistic(sides)
        dictionary = frequency_index(sides.train.unionByName(sides.test), "label")
        agrees = dictionary.agg(
            F.coalesce(F.bool_and(F.col("label_index") == F.col("label")), F.lit(True))
        ).first()[0]
        evaluated = scored and index_column(scored, dictionary, "label", out="label_index")[0]
        r = binary_report(evaluated, "label_index")
    return one_row(
        spark,
        [bool(agrees), r.tn, r.fp, r.fn, r.tp, r.roc_auc],
        "indexed_agrees boolean, tn bigint, fp bigint, fn bigint, tp bigint, roc_auc double",
    )


# ---------------------------------------------------------------- forests


def _forest_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    df = with_numeric_fare(drop_columns(passengers(spark, base_dir), REDUNDANT_COLUMNS))
    return df.withColumn("label", F.col("label").cast("double"))


def forest_sides(
    spark: SparkSession, base_dir: str, weight: float = 0.69, keep: bool = True
) -> Sides:
    """Complete rows after dropping alive and deck, split by passenger.

    ``keep`` as in :func:`logistic_sides`.
    """
    df = _forest_frame(spark, base_dir)
    cols = ROW_COLUMNS + FOREST_FEATURES if keep else None
    return keyed_sides(df, all_present(df), KEY, weight, SEED, columns=cols)


def survival_forest_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest on seven features over complete rows; hold-out weighted F1."""
    df = _forest_frame(spark, base_dir)
    return forest_workflow(df, FOREST_FEATURES, "label", KEY, kept=all_present(df), weight=0.69)


def survival_forest_all_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest on twelve slots that keeps rows incomplete outside them."""
    df = _forest_frame(spark, base_dir)
    kept = all_present(df, ALL_ROWS_SLOTS)
    out = forest_workflow(df, ALL_ROWS_SLOTS, "label", KEY, kept=kept, weight=0.69)
    return out.withColumnRenamed("rows_kept", "rows_used")


def forest_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity-decrease importance of each slot of the complete-rows forest."""
    with forest_sides(spark, base_dir) as sides:
        train = with_class_count(assemble_features(sides.train, FOREST_FEATURES), "label", 2)
        model = fit_forest(train)
    return feature_importances(spark, model, FOREST_FEATURES)


def forest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree votes, class-1 probability and prediction of hold-out rows, scored
    as the result is read (see :func:`logistic_scores`)."""
    with forest_sides(spark, base_dir) as sides:
        model, _ = fit_and_score(sides, FOREST_FEATURES, fit_forest)
    df = _forest_frame(spark, base_dir)
    test = df.filter(all_present(df) & ~training_side(KEY, 0.69, SEED))
    return score_rows(model, assemble_features(test, FOREST_FEATURES)).select(
        KEY, "recorded_at", "label",
        F.col("raw")[0].alias("raw_0"),
        F.col("raw")[1].alias("raw_1"),
        F.col("prob")[1].alias("probability_1"),
        "prediction",
    )


def forest_depth_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted F1 of the complete-rows forest at depth 4 and depth 5, same split."""
    rows = []
    with forest_sides(spark, base_dir) as sides:
        train = with_class_count(assemble_features(sides.train, FOREST_FEATURES), "label", 2)
        test = assemble_features(sides.test, FOREST_FEATURES)
        for depth in (4, 5):
            scored = score_rows(fit_forest(train, max_depth=depth), test) if sides.train_rows else None
            f1, acc = quality_report(scored)
            rows.append((depth, sides.test_rows, f1, acc))
    return spark.createDataFrame(
        rows, "max_depth int, test_rows bigint, weighted_f1 double, accuracy double"
    )


def late_record_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out quality of the complete-rows forest by how late after departure a record was written.

    Bands: 'on_time' (under 48 hours, earlier than departure too), 'late'
    (under 365 days), 'very_late', and 'unknown' without a logged departure.
    Each band has a row: test rows, survivors, weighted F1 and accuracy, the
    last two null without test rows or a model.
    """
    df = _forest_frame(spark, base_dir)
    departed, recorded = F.col("departed_at"), F.col("recorded_at")
    band = (
        F.when(departed.isNull(), "unknown")
        .when(recorded < departed + F.expr("INTERVAL 48 HOURS"), "on_time")
        .when(recorded < departed + F.expr("INTERVAL 365 DAYS"), "late")
        .otherwise("very_late")
    )
    voyages = read_table(spark, base_dir, "voyages").select("voyage_id", "departed_at")
    columns = [*ROW_COLUMNS, "voyage_id", *FOREST_FEATURES]
    with keyed_sides(df, all_present(df), KEY, 0.69, SEED, columns=columns) as sides:
        model, scored = fit_and_score(sides, FOREST_FEATURES, fit_forest)
        judged = (sides.test if model is None else scored).join(voyages, "voyage_id", "left").withColumn("band", band)
        counts = judged.groupBy("band").agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).collect()
        quality = [] if model is None else class_quality(judged, by=["band"]).drop("rows").collect()
    rows = {name: row for name, *row in counts}
    shares = {name: row for name, *row in quality}
    return spark.createDataFrame(
        [(b, *rows.get(b, (0, 0)), *shares.get(b, (None, None))) for b in ("on_time", "late", "very_late", "unknown")],
        "band string, test_rows bigint, survivors bigint, weighted_f1 double, accuracy double",
    )


def logistic_penalty_choice(spark: SparkSession, base_dir: str, concurrent_fits: int = 4) -> DataFrame:
    """Choose the survival logistic model's penalty by cross-validation on its training passengers.

    Six penalties are each fitted on two of three folds and judged on the
    third; all records of a passenger share a fold. ``mean_roc_auc`` leaves
    out folds with one class. The best penalty (ties to the stronger one) is
    fitted again on all training rows and judged on the test rows. An area
    that can't be computed is null, and without any no penalty is chosen.
    """
    fold = (
        F.when(training_side(KEY, 1 / 3, SEED + 1), 0).when(training_side(KEY, 2 / 3, SEED + 1), 1).otherwise(2)
    )
    candidates = list(product((0.01, 0.1, 0.3), (0.0, 0.8)))
    with logistic_sides(spark, base_dir) as sides:
        whole = with_class_count(assemble_features(sides.train, LOGISTIC_FEATURES), "label", 2)
        with cache_table(whole.select("features", "label", fold.alias("fold"))) as train:
            sizes = dict(train.groupBy("fold").count().collect())

            def area(penalty: tuple[float, float], fitted: DataFrame, judged: DataFrame) -> float | None:
                model = fit_logistic(fitted, reg_param=penalty[0], elastic_net=penalty[1])
                return roc_auc(score_rows(model, judged), F.col("raw")[1]).area

            def validated(penalty: tuple[float, float]) -> float | None:
                areas = [
                    area(penalty, train.filter(F.col("fold") != n), train.filter(F.col("fold") == n))
                    for n in sizes if len(sizes) > 1
                ]
                known = [a for a in areas if a is not None]
                return sum(known) / len(known) if known else None

            with ThreadPoolExecutor(max_workers=max(1, concurrent_fits)) as pool:
                means = dict(zip(candidates, pool.map(validated, candidates), strict=True))
            judged = {penalty: mean for penalty, mean in means.items() if mean is not None}
            best = max(judged, key=lambda penalty: (judged[penalty], penalty), default=None)
            final = None if best is None else area(best, train, assemble_features(sides.test, LOGISTIC_FEATURES))
    return spark.createDataFrame(
        [(*penalty, mean, penalty == best, final if penalty == best else None) for penalty, mean in means.items()],
        "reg_param double, elastic_net double, mean_roc_auc double, chosen boolean, test_roc_auc double",
    )


def missing_age_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare three ways to treat missing ages in the survival forest on the same test passengers.

    'drop' trains on rows with a known age, 'omit' on all rows without the age
    feature, 'fill' on all rows with missing ages filled. A missing age is
    filled with the median of training rows of equal who and pclass, or of all
    training rows where that group has none. Test rows always have their ages
    filled. Quality is null without training or test rows, and for the two
    policies that need ages if no training row has one.

    The medians, one row per who and pclass, are computed once and sent to the
    passengers: a shuffle would put everyone of equal who and pclass in one task.
    """
    others = [name for name in FOREST_FEATURES if name != "age"]
    df = _forest_frame(spark, base_dir).withColumn("age", F.when(~F.isnan("age"), F.col("age")))
    rows = []
    with (
        keyed_sides(df, all_present(df, others), KEY, 0.69, SEED, columns=ROW_COLUMNS + FOREST_FEATURES) as sides,
        cache_table(sides.train.groupBy("who", "pclass").agg(F.median("age").alias("usual_age"))) as medians,
    ):
        overall = sides.train.agg(F.median("age")).first()[0]

        def filled(side: DataFrame) -> DataFrame:
            age = F.coalesce("age", "usual_age", F.lit(overall).cast("double"))
            return side.join(F.broadcast(medians), ["who", "pclass"], "left").withColumn("age", age).drop("usual_age")

        test = filled(sides.test)
        policies = {
            "drop": (sides.train.filter(F.col("age").isNotNull()), FOREST_FEATURES),
            "omit": (sides.train, others),
            "fill": (filled(sides.train), FOREST_FEATURES),
        }
        for policy, (train, features) in policies.items():
            count, mean_age = train.agg(F.count(F.lit(1)), F.avg("age")).first()
            usable = count if policy == "omit" or overall is not None else 0
            own = replace(sides, train=train, test=test, train_rows=usable)
            _, scored = fit_and_score(own, features, fit_forest)
            f1, acc = quality_report(scored)
            rows.append((policy, count, sides.test_rows, None if policy == "omit" else mean_age, f1, acc))
    return spark.createDataFrame(
        rows,
        "policy string, train_rows bigint, test_rows bigint, mean_age double, weighted_f1 double, accuracy double",
    )


def feature_set_comparison(
    spark: SparkSession, base_dir: str, concurrent_fits: int = 4
) -> DataFrame:
    """One random-forest fit per candidate feature set; hold-out weighted F1 of each.

    Candidates come from the ``feature_sets`` table (a small list of model
    configurations, collected as parameters). alive is always left out and
    deck unless listed. The passenger table is read once and kept for all
    fits; up to ``concurrent_fits`` fits run at the same time.
    """
    candidates = [
        {
            "name": row["set_id"],
            "features": list(row["features"]),
            "keep_incomplete": bool(row["keep_incomplete"]),
            "weight": float(row["train_weight"]),
            "drop": ["alive"] + ([] if "deck" in row["features"] else ["deck"]),
        }
        for row in read_table(spark, base_dir, "feature_sets").orderBy("set_id").collect()
    ]
    base = with_numeric_fare(passengers(spark, base_dir))
    out = compare_feature_sets(base, candidates, "label", KEY, SEED, concurrent_fits)
    return out.select(
        F.col("candidate").cast("bigint").alias("set_id"),
        "rows_used", "train_rows", "test_rows", "weighted_f1", "accuracy",
    )


def survival_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net linear fit of the 0/1 label; training-side summary."""
    with forest_sides(spark, base_dir) as sides:
        model, ((_, _, rmse, r2), _) = fit_linear_sides(sides, FOREST_FEATURES, "label")
    return one_row(
        spark,
        [sides.train_rows, model and total_iterations(model), rmse, r2],
        "train_rows bigint, iterations int, rmse double, r2 double",
    )


def fare_roc_auc_binned(spark: SparkSession, base_dir: str, num_bins: int = 1000) -> DataFrame:
    """ROC area of fare as a survival score, with the evaluator's default binning."""
    df = with_numeric_fare(passengers(spark, base_dir)).filter(F.col("fare").isNotNull())
    area = roc_auc(df, "fare", "label", num_bins=num_bins)
    return one_row(spark, [area.positives + area.negatives, area.area], "rows bigint, roc_auc double")


# ------------------------------------------------------------------ reference SQL

# Passenger columns in table order, with the type names Spark reports.
PASSENGER_COLUMNS = [
    ("passenger_id", "bigint"), ("voyage_id", "bigint"), ("name", "string"), ("label", "int"),
    ("alive", "string"), ("pclass", "int"), ("sex", "int"), ("age", "double"), ("sibsp", "int"),
    ("parch", "int"), ("fare", "string"), ("embarked", "int"), ("class", "int"), ("who", "int"),
    ("adult_male", "boolean"), ("deck", "int"), ("embark_town", "int"), ("alone", "int"),
    ("recorded_at", "timestamp"),
]
_ALL = [c for c, _ in PASSENGER_COLUMNS]
_SLIM = [c for c in _ALL if c not in REDUNDANT_COLUMNS]
_FARE = decimal_number("fare")

PASSENGERS_WITHOUT_FARE_MARKERS_SQL = "SELECT * FROM passengers WHERE fare IS DISTINCT FROM '?'"

PASSENGER_COMPLETE_ROWS_SQL = (
    f"SELECT {', '.join(_SLIM)} FROM passengers WHERE {present(_SLIM, ('age',))}"
)

PASSENGER_COMPLETE_ROW_COUNTS_SQL = f"""
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE {present(_ALL, ('age',))}) AS rows_kept,
       count(*) FILTER (WHERE {present(_SLIM, ('age',))}) AS rows_kept_without_deck
FROM passengers
"""

_CONVERTED = [c for c in _ALL if c not in (KEY, "fare")]
PASSENGER_CLEANING_COUNTS_SQL = f"""
WITH c AS (
  SELECT count(*) AS s1,
         count(*) FILTER (WHERE fare IS DISTINCT FROM '?') AS s2,
         count(*) FILTER (WHERE fare IS DISTINCT FROM '?' AND {present(_CONVERTED, ('age',))}
                          AND {_FARE} IS NOT NULL) AS s4
  FROM passengers
)
SELECT 1 AS stage_no, 'read' AS stage, s1 AS rows FROM c
UNION ALL SELECT 2, 'marker_removed', s2 FROM c
UNION ALL SELECT 3, 'fare_converted', s2 FROM c
UNION ALL SELECT 4, 'complete', s4 FROM c
"""

PASSENGER_CHOSEN_COLUMNS_SQL = "SELECT passenger_id, label, pclass, sex, age, fare FROM passengers"

PASSENGERS_WITHOUT_REDUNDANT_COLUMNS_SQL = f"SELECT {', '.join(_SLIM)} FROM passengers"

PASSENGER_FARE_AS_NUMBER_SQL = f"SELECT passenger_id, recorded_at, {_FARE} AS fare FROM passengers"


def _profile_entry(i: int, name: str, type_name: str) -> str:
    empties = (f"count(*) FILTER (WHERE {name} = '')" if type_name == "string"
               else "CAST(0 AS BIGINT)")
    nans = f"count(*) FILTER (WHERE isnan({name}))" if type_name == "double" else "CAST(0 AS BIGINT)"
    return (f"SELECT {i} AS position, '{name}' AS column_name, '{type_name}' AS data_type, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, {empties} AS empties, "
            f"{nans} AS nans FROM passengers")


PASSENGER_MISSING_PROFILE_SQL = "\nUNION ALL ".join(
    _profile_entry(i + 1, c, t) for i, (c, t) in enumerate(PASSENGER_COLUMNS)
)

PASSENGER_CACHED_SCAN_COUNTS_SQL = f"""
SELECT count(*) AS rows, count(*) AS rows_again,
       count(*) FILTER (WHERE {present(_ALL, ('age',))}) AS complete_rows
FROM passengers
"""

PASSENGERS_SHARED_VIEW_SQL = (
    f"SELECT {', '.join(c for c in _ALL if c != KEY)} FROM passengers "
    "WHERE fare IS DISTINCT FROM '?'"
)

PASSENGER_KEYED_SPLIT_SQL = f"""
SELECT passenger_id, recorded_at,
       CASE WHEN {key_fraction(KEY)} < 0.7 THEN 'train' ELSE 'test' END AS part
FROM passengers
"""

PASSENGER_FEATURE_ARRAYS_SQL = f"""
WITH f AS (SELECT *, {_FARE} AS fare_num FROM passengers)
SELECT passenger_id, recorded_at, CAST(label AS DOUBLE) AS label,
       [CAST(pclass AS DOUBLE), CAST(sex AS DOUBLE), age, fare_num,
        CASE WHEN adult_male THEN 1.0 ELSE 0.0 END, CAST(class AS DOUBLE), CAST(sex AS DOUBLE)]
         AS features
FROM f
WHERE {present(['pclass', 'sex', 'age', 'fare_num', 'adult_male', 'class'], ('age',))}
"""

PASSENGER_LABEL_DICTIONARY_SQL = """
WITH c AS (SELECT label, count(*) AS rows FROM passengers WHERE label IS NOT NULL GROUP BY label),
r AS (
  SELECT label, rows,
         CAST(row_number() OVER (ORDER BY rows DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE)
           AS label_index
  FROM c
)
SELECT label, rows, label_index, label_index = label AS same_as_value FROM r
"""

PASSENGER_LATEST_RECORDS_SQL = """
SELECT * FROM passengers
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC) = 1
"""

PASSENGER_SURVIVAL_BY_GROUP_SQL = """
SELECT pclass, sex, count(*) AS rows, CAST(sum(label) AS BIGINT) AS survivors,
       avg(CAST(label AS DOUBLE)) AS survival_share
FROM passengers GROUP BY pclass, sex
"""
