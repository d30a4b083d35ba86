"""Reusable steps of the end-to-end jobs: clean, split, fit, score, report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions import all_present
from tabfit.operators.features import assemble_features, frequency_index, index_column
from tabfit.operators.metrics import class_quality, confusion_counts, regression_quality, roc_auc
from tabfit.operators.models import (
    SEED,
    fit_forest,
    fit_linear,
    fit_logistic,
    score_rows,
    with_class_count,
)
from tabfit.operators.splitting import training_side
from tabfit.sources import cache_table

@dataclass
class Sides:
    """Cleaned rows split into training and test sides, with their counts.

    Used as a context manager, the narrow kept copy of the rows (if any) is
    released on leaving the block.
    """

    rows_in: int
    rows_kept: int
    train_rows: int
    test_rows: int
    train: DataFrame
    test: DataFrame
    kept: DataFrame | None = None

    def __enter__(self) -> "Sides":
        return self

    def __exit__(self, *exc) -> None:
        self.release()

    def release(self) -> None:
        if self.kept is not None:
            self.kept.unpersist()
            self.kept = None


def keyed_sides(
    df: DataFrame,
    kept: Column,
    key: str,
    weight: float | None = 0.7,
    seed: int = SEED,
    drop: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> Sides:
    """Flag kept rows and their side, and count all four totals in one pass.

    ``kept`` is the cleaning predicate; rows failing it are on neither side.
    The side depends only on ``key`` (see ``tabfit.operators.splitting``);
    without a ``weight`` every kept row is on the training side.
    ``drop`` names helper columns the predicate needed, removed afterwards.

    With ``columns``, the one scan that cleans the source also fills a
    compact copy kept in memory (spilling to disk): the two flags for every
    row and ``columns`` for kept rows only (dropped rows hold nulls, which
    the columnar cache stores almost for free). The counts, the fit, the
    scoring and the metrics then read that copy instead of the source.
    Release it by using the result in a ``with`` block.
    """
    side = F.lit(True) if weight is None else training_side(key, weight, seed)
    flagged = df.withColumn("_kept", F.coalesce(kept, F.lit(False))).withColumn("_train", side)
    k, t = F.col("_kept"), F.col("_train")
    cached = None
    if columns is not None:
        names = list(dict.fromkeys(columns))
        narrow = flagged.select(*[F.when(k, F.col(n)).alias(n) for n in names], k, t)
        cached = narrow.persist(StorageLevel.MEMORY_AND_DISK)
        flagged = cached
    c = flagged.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(k).alias("rows_kept"),
        F.count_if(k & t).alias("train_rows"),
        F.count_if(k & ~t).alias("test_rows"),
    ).first()
    hidden = ["_kept", "_train"] + [d for d in drop if d in flagged.columns]
    return Sides(
        int(c["rows_in"]), int(c["rows_kept"]), int(c["train_rows"]), int(c["test_rows"]),
        flagged.filter(k & t).drop(*hidden), flagged.filter(k & ~t).drop(*hidden), cached,
    )


def fit_and_score(
    sides: Sides,
    features: Sequence[str],
    fit: Callable[[DataFrame], object],
    classes: int | None = 2,
    label: str = "label",
) -> tuple[object | None, DataFrame | None]:
    """Assemble features, fit on the training side and score the test side.

    Without training rows there is no model: both results are None, for which
    the reports of this module return nulls.

    ``classes`` declares the label's class count to the classifier (2 for
    survival or malignancy); pass None for regression targets.
    """
    if sides.train_rows == 0:
        return None, None
    train = assemble_features(sides.train, features)
    if classes is not None:
        train = with_class_count(train, label, classes)
    model = fit(train)
    scored = score_rows(model, assemble_features(sides.test, features))
    return model, scored


@dataclass
class BinaryReport:
    tn: int | None = None
    fp: int | None = None
    fn: int | None = None
    tp: int | None = None
    accuracy: float | None = None
    error_rate: float | None = None
    roc_auc: float | None = None


def binary_report(scored: DataFrame | None, label: str = "label", score: Column | None = None) -> BinaryReport:
    """Confusion counts, hit and miss ratios and ROC area of scored test rows.

    ``score`` defaults to the positive raw score (the margin for logistic
    regression, the class-1 votes for a forest). The scored rows are kept
    for the two passes and released afterwards.
    """
    if scored is None:
        return BinaryReport()
    score = F.col("raw")[1] if score is None else score
    kept = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        c = confusion_counts(kept, label).first()
        area = roc_auc(kept, score, label).area
    finally:
        kept.unpersist()
    total = int(c["total"])
    acc = (c["tn"] + c["tp"]) / total if total else None
    err = (c["fp"] + c["fn"]) / total if total else None
    return BinaryReport(int(c["tn"]), int(c["fp"]), int(c["fn"]), int(c["tp"]), acc, err, area)


def quality_report(scored: DataFrame | None, label: str = "label") -> tuple[float | None, float | None]:
    """Weighted F1 and accuracy of scored test rows."""
    if scored is None:
        return None, None
    row = class_quality(scored, label).first()
    return row["weighted_f1"], row["accuracy"]


def classifier_report(
    scored: DataFrame | None, label: str = "label"
) -> tuple[float | None, float | None, BinaryReport]:
    """Weighted F1, accuracy and the binary report, from one kept copy of the scores."""
    if scored is None:
        return None, None, BinaryReport()
    kept = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        f1, acc = quality_report(kept, label)
        report = binary_report(kept, label)
    finally:
        kept.unpersist()
    return f1, acc, report


def one_row(spark: SparkSession, values: Sequence, schema: str) -> DataFrame:
    """A one-row result table with an explicit schema."""
    return spark.createDataFrame([tuple(values)], schema)


def print_coefficients(what: str, model, names: Sequence[str]) -> None:
    """Print a fitted linear model's intercept and coefficients."""
    terms = "".join(f"\n  {name}: {value:.6g}" for name, value in zip(names, model.coefficients.toArray()))
    print(f"{what}: intercept {model.intercept:.6g}, coefficients{terms}")


def print_history(what: str, model) -> None:
    """Print a fitted model's objective value per solver iteration."""
    history = ", ".join(f"{v:.6g}" for v in model.summary.objectiveHistory)
    print(f"{what}: {model.summary.totalIterations} iterations, objective history [{history}]")


# ---------------------------------------------------------------- generic workflows

BINARY_SCHEMA = (
    "rows_in bigint, rows_kept bigint, train_rows bigint, test_rows bigint, tn bigint, "
    "fp bigint, fn bigint, tp bigint, accuracy double, error_rate double, roc_auc double"
)
QUALITY_SCHEMA = (
    "rows_in bigint, rows_kept bigint, train_rows bigint, test_rows bigint, "
    "weighted_f1 double, accuracy double"
)


def _sides_for(
    df: DataFrame, features: Sequence[str], label: str, key: str,
    kept: Column | None, weight: float | None, seed: int,
) -> Sides:
    if kept is None:
        kept = all_present(df, list(features) + [label])
    return keyed_sides(df, kept, key, weight, seed, columns=[key, label] + list(features))


def logistic_workflow(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    kept: Column | None = None,
    weight: float = 0.7,
    seed: int = SEED,
    **params,
) -> DataFrame:
    """Clean, split by key, fit elastic-net logistic regression, evaluate on hold-out.

    ``kept`` is the cleaning predicate (default: no null or NaN among the
    features and label); ``label`` must hold 0.0/1.0. Returns one row:
    rows in and kept, split sizes, confusion counts, hit and miss ratios
    and the ROC area of the margin.
    """
    data = df.withColumn(label, F.col(label).cast("double"))
    with _sides_for(data, features, label, key, kept, weight, seed) as sides:
        counts = [sides.rows_in, sides.rows_kept, sides.train_rows, sides.test_rows]
        if sides.train_rows == 0:
            # No training rows: no model, so every result is undefined.
            return one_row(df.sparkSession, counts + [None] * 7, BINARY_SCHEMA)
        fit = partial(fit_logistic, label=label, **params)
        model, scored = fit_and_score(sides, features, fit, label=label)
        print_coefficients(f"logistic regression of {label}", model, features)
        r = binary_report(scored, label)
    return one_row(
        df.sparkSession,
        counts + [r.tn, r.fp, r.fn, r.tp, r.accuracy, r.error_rate, r.roc_auc],
        BINARY_SCHEMA,
    )


def forest_workflow(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    kept: Column | None = None,
    weight: float = 0.69,
    seed: int = SEED,
    classes: int = 2,
    **params,
) -> DataFrame:
    """Clean, split by key, fit a random forest, report hold-out weighted F1.

    Returns one row: rows in and kept, split sizes, weighted F1, accuracy.
    """
    data = df.withColumn(label, F.col(label).cast("double"))
    with _sides_for(data, features, label, key, kept, weight, seed) as sides:
        f1 = acc = None
        if sides.train_rows > 0:
            fit = partial(fit_forest, label=label, seed=seed, **params)
            _, scored = fit_and_score(sides, features, fit, classes=classes, label=label)
            f1, acc = quality_report(scored, label)
    return one_row(
        df.sparkSession,
        [sides.rows_in, sides.rows_kept, sides.train_rows, sides.test_rows, f1, acc],
        QUALITY_SCHEMA,
    )


def fit_linear_sides(sides: Sides, features: Sequence[str], target: str, **params) -> tuple[object | None, list[tuple]]:
    """Fit a linear model on the training side, print it, and judge it on each side.

    Returns the model and (side, rows, RMSE, R squared) for 'train' and 'test';
    without training rows no model, and nulls.
    """
    if sides.train_rows == 0:
        return None, [("train", 0, None, None), ("test", sides.test_rows, None, None)]
    train = assemble_features(sides.train, features)
    model = fit_linear(train, label=target, **params)
    print_coefficients(f"linear regression of {target}", model, features)
    print_history(f"linear regression of {target}", model)
    frames = [("train", train), ("test", assemble_features(sides.test, features))]
    return model, [
        (name, *regression_quality(model.transform(frame), target).first()) for name, frame in frames
    ]


def rank_target(df: DataFrame, target: str, kept: Column) -> tuple[DataFrame, int]:
    """Kept rows with the target replaced by its frequency rank among them, and the number of ranks."""
    rows = df.filter(kept)
    ranked, distinct = index_column(rows, frequency_index(rows, target, out="_rank"), target, index="_rank", out="_target")
    return ranked.drop(target).withColumnRenamed("_target", target), distinct


def linear_workflow(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    key: str,
    kept: Column | None = None,
    weight: float = 0.7,
    seed: int = SEED,
    holdout: bool = True,
    index_target: bool = False,
    **params,
) -> DataFrame:
    """Clean, split by key, fit elastic-net linear regression, report fit quality.

    One row per side ('train', and 'test' with ``holdout``): rows, RMSE and
    R squared on that side. Without ``holdout`` the model is fitted on every
    kept row and only the in-sample row is returned. With ``index_target`` the
    target is replaced by its frequency rank (0 for the commonest value).
    """
    if index_target:
        df, _ = rank_target(df, target, all_present(df, [*features, target]) if kept is None else kept)
        kept = F.lit(True)
    data = df.withColumn(target, F.col(target).cast("double"))
    with _sides_for(data, features, target, key, kept, weight if holdout else None, seed) as sides:
        _, rows = fit_linear_sides(sides, features, target, **params)
    return df.sparkSession.createDataFrame(
        rows if holdout else rows[:1], "split string, rows bigint, rmse double, r2 double"
    )


def compare_feature_sets(
    df: DataFrame,
    candidates: Sequence[dict],
    label: str,
    key: str,
    seed: int = SEED,
    concurrent_fits: int = 4,
) -> DataFrame:
    """One random-forest fit per candidate; hold-out weighted F1 of each.

    A candidate is a dict with ``name``, ``features`` (slot order, repeats
    allowed), ``keep_incomplete`` (drop rows missing a listed feature only,
    instead of rows missing any column), ``weight`` (training share) and
    ``drop`` (columns left out before the completeness test).

    The input is scanned once: that scan evaluates every candidate's
    cleaning test and split side as boolean flags, and only the key, the
    label, the features some candidate uses and those flags are kept in
    memory (spilling to disk). Each candidate then filters the compact copy.
    Up to ``concurrent_fits`` fits run at once on the shared session.
    """
    data = df.withColumn(label, F.col(label).cast("double"))
    flags = []
    for i, cand in enumerate(candidates):
        feats = list(cand["features"])
        rows = data.drop(*cand.get("drop", ()))
        cond = all_present(rows, feats) if cand.get("keep_incomplete") else all_present(rows)
        side = training_side(key, float(cand.get("weight", 0.7)), seed)
        flags += [F.coalesce(cond, F.lit(False)).alias(f"_kept{i}"), side.alias(f"_train{i}")]
    used = list(dict.fromkeys([key, label] + [f for c in candidates for f in c["features"]]))

    def one(compact: DataFrame, i: int, cand: dict) -> tuple:
        feats = list(cand["features"])
        k, t = F.col(f"_kept{i}"), F.col(f"_train{i}")
        rows = compact.select(key, label, *dict.fromkeys(feats), k.alias("_k"), t.alias("_t"))
        sides = Sides(
            totals["rows"], totals[f"kept{i}"], totals[f"train{i}"], totals[f"kept{i}"] - totals[f"train{i}"],
            rows.filter("_k AND _t").drop("_k", "_t"), rows.filter("_k AND NOT _t").drop("_k", "_t"),
        )
        f1 = acc = None
        if sides.train_rows > 0:
            fit = partial(fit_forest, label=label, seed=seed)
            _, scored = fit_and_score(sides, feats, fit, label=label)
            f1, acc = quality_report(scored, label)
        return (str(cand["name"]), sides.rows_kept, sides.train_rows, sides.test_rows, f1, acc)

    with cache_table(data.select(*used, *flags)) as compact:
        counts = [F.count(F.lit(1)).alias("rows")]
        for i in range(len(candidates)):
            counts.append(F.count_if(f"_kept{i}").alias(f"kept{i}"))
            counts.append(F.count_if(F.col(f"_kept{i}") & F.col(f"_train{i}")).alias(f"train{i}"))
        totals = compact.agg(*counts).first()  # the one scan of the input
        with ThreadPoolExecutor(max_workers=max(1, concurrent_fits)) as pool:
            rows = list(pool.map(lambda ic: one(compact, *ic), enumerate(candidates)))
    return df.sparkSession.createDataFrame(
        rows,
        "candidate string, rows_used bigint, train_rows bigint, test_rows bigint, "
        "weighted_f1 double, accuracy double",
    )
