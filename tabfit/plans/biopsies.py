"""Tumour biopsy jobs over the typed ``biopsies`` table and raw ``biopsy_lines``.

Scores are 1-10 integers; ``bare_nuclei`` arrives as text that may hold the
marker '?'. Class code 4 is malignant (the positive class), 2 benign.
Intake lines are comma-separated text: an id, nine scores and the class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions import all_present
from tabfit.operators.cleaning import binarize_label, cast_double, converts, drop_marker_rows, parse_records
from tabfit.operators.features import assemble_features
from tabfit.operators.models import fit_forest, score_rows
from tabfit.plans.workflows import (
    Sides,
    classifier_report,
    fit_and_score,
    keyed_sides,
    logistic_workflow,
    one_row,
)
from tabfit.session import scratch_dir
from tabfit.sources import read_table
from tabfit.plans._sql import decimal_number, present

SEED = 5043
MALIGNANT = 4
# Score columns in file order (fields 1-9 of an intake line); field 10 is the class.
SCORES = [
    "clump_thickness", "unif_cell_size", "unif_cell_shape", "marg_adhesion",
    "single_epith_cell_size", "bare_nuclei", "bland_chrom", "norm_nucleoli", "mitoses",
]
RECORD_FIELDS = SCORES + ["class"]
# Position of bare_nuclei in the typed table and in an intake line.
MARKER_POSITION = 6


def biopsies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "biopsies")


def biopsy_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "biopsy_lines")


def scores_as_double(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ten score columns (bare_nuclei text included) as doubles, in one pass."""
    return cast_double(biopsies(spark, base_dir), RECORD_FIELDS)


def without_marker_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose bare_nuclei (column 6) is not exactly '?'; nulls stay."""
    return drop_marker_rows(biopsies(spark, base_dir), MARKER_POSITION, "?")


def malignancy_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """1.0 for class 4 (malignant), else 0.0."""
    df = binarize_label(biopsies(spark, base_dir), "class", MALIGNANT)
    return df.select("sample_id", "class", "label")


def parse_intake_lines(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """Typed records from intake lines, and the lines that do not parse."""
    return parse_records(lines, RECORD_FIELDS, value="value", keep=keep, marker_field=MARKER_POSITION)


def parsed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake lines turned into typed records."""
    return parse_intake_lines(biopsy_lines(spark, base_dir))[0]


def malignancy_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic malignancy model from raw intake lines; hold-out counts and ROC area.

    The number of lines that do not parse is printed.
    """
    lines = biopsy_lines(spark, base_dir)
    parsed, _ = parse_intake_lines(lines)
    records = binarize_label(parsed, "class", MALIGNANT)
    report = logistic_workflow(records, SCORES, "label", "line_id", kept=F.lit(True), seed=SEED)
    lines_in = lines.count()  # read from the file's row counts, without parsing
    print(f"biopsy intake: {lines_in - report.first()['rows_kept']} of {lines_in} lines rejected")
    return report.select(
        F.lit(lines_in).cast("bigint").alias("lines_in"),
        F.col("rows_kept").alias("lines_kept"),
        "train_rows", "test_rows", "tn", "fp", "fn", "tp", "accuracy", "roc_auc",
    )


def intake_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per intake file: lines that convert, lines that fail by reason, and lines that repeat earlier ones.

    A line that does not convert counts once, under the first reason that
    fits: blank, a header, a wrong number of fields, a missing-value marker,
    or fields that are no numbers. Of equal converted lines only the one with
    the lowest line_id is new, so each distinct line is counted for the file
    it first stands in, and a file's other converted lines are re-sent.
    """
    fields = F.transform(F.split("value", ",", -1), lambda x: F.btrim(x, F.lit(" \t\r")))
    reason = (
        F.when(converts("value", len(RECORD_FIELDS) + 1, marker_field=MARKER_POSITION), "converted")
        .when(F.col("value").rlike(r"^\s*$"), "blank")
        .when(fields[0] == "id", "headers")
        .when(F.size(fields) != len(RECORD_FIELDS) + 1, "wrong_length")
        .when(F.array_contains(F.slice(fields, 2, len(RECORD_FIELDS)), "?"), "markers")
        .otherwise("not_numbers")
    )
    lines = biopsy_lines(spark, base_dir).select("source_file", "line_id", "value", reason.alias("outcome"))
    outcomes = ["converted", "blank", "headers", "wrong_length", "markers", "not_numbers"]
    files = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("outcome") == name).alias(name) for name in outcomes]
    )
    first = lines.where("outcome = 'converted'").groupBy("value").agg(F.min_by("source_file", "line_id").alias("source_file"))
    new = first.groupBy("source_file").agg(F.count(F.lit(1)).alias("new"))
    resent = F.col("converted") - F.coalesce("new", F.lit(0))
    return files.join(new, "source_file", "left").select("source_file", "lines", *outcomes, resent.alias("resent"))


def intake_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of malignancy of every intake line that converts, by a saved forest.

    The forest is trained on all complete typed samples and saved under the
    session's checkpoint folder; the lines are scored with the copy loaded
    from there, as a later job would. Scores are null without training rows.
    """
    with malignancy_sides(spark, base_dir, weight=None) as sides:
        model = fit_and_score(sides, SCORES, fit_forest)[0]
    sample = F.btrim(F.substring_index("value", ",", 1), F.lit(" \t\r"))
    lines = biopsy_lines(spark, base_dir).withColumn("sample", sample)
    records = binarize_label(parse_intake_lines(lines, ["line_id", "sample"])[0], "class", MALIGNANT)
    columns = ["line_id", "sample", "label"]
    if model is None:
        missing = F.lit(None).cast("double")
        return records.select(*columns, missing.alias("probability_1"), missing.alias("prediction"))
    path = scratch_dir(spark, "malignancy-forest")
    model.write().save(path)
    scored = score_rows(RandomForestClassificationModel.load(path), assemble_features(records, SCORES))
    malignant = F.col("prob")[1]
    return scored.select(
        *columns, malignant.alias("probability_1"), (malignant > 0.5).cast("double").alias("prediction")
    )


def malignancy_sides(spark: SparkSession, base_dir: str, weight: float | None = 0.7) -> Sides:
    """Complete samples without the missing-value marker, split by patient (all for training without a ``weight``)."""
    raw = biopsies(spark, base_dir)
    marker = raw["bare_nuclei"].eqNullSafe(F.lit("?"))
    df = cast_double(raw.withColumn("_marker", marker), ["bare_nuclei"])
    df = binarize_label(df, "class", MALIGNANT)
    kept = ~F.col("_marker") & all_present(df, SCORES)
    return keyed_sides(df, kept, "sample_id", weight, SEED, columns=["sample_id", "label"] + SCORES)


def malignancy_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest malignancy model on the typed table, split by patient."""
    with malignancy_sides(spark, base_dir) as sides:
        _, scored = fit_and_score(sides, SCORES, fit_forest)
        f1, _, report = classifier_report(scored)
    return one_row(
        spark,
        [sides.rows_in, sides.rows_kept, sides.train_rows, sides.test_rows, f1, report.roc_auc],
        "rows_in bigint, rows_kept bigint, train_rows bigint, test_rows bigint, "
        "weighted_f1 double, roc_auc double",
    )


def malignancy_forest_by_patient(spark: SparkSession, base_dir: str) -> DataFrame:
    """The malignancy forest judged per patient rather than per sample.

    Cleaning, the split by patient and the forest are those of
    :func:`malignancy_forest`. Test samples are grouped by ``sample_id``: a
    patient is malignant when any of their samples is, and is predicted
    malignant when any sample is, that is when the highest class-1
    probability among their samples exceeds 0.5. The grouping is a
    partial-then-final aggregate, so a patient with very many samples costs
    no more than one with a single sample. Returns one row: patients,
    weighted F1, accuracy and the ROC area of that highest probability.
    """
    with malignancy_sides(spark, base_dir) as sides:
        _, scored = fit_and_score(sides, SCORES, fit_forest)
        patients = scored and scored.groupBy("sample_id").agg(
            F.max("label").alias("label"), F.max(F.col("prob")[1]).alias("score")
        ).withColumn("prediction", (F.col("score") > 0.5).cast("double")).withColumn(
            "raw", F.array(-F.col("score"), F.col("score"))
        )
        f1, acc, report = classifier_report(patients)
        count = 0 if scored is None else report.tn + report.fp + report.fn + report.tp
    return one_row(
        spark, [count, f1, acc, report.roc_auc],
        "patients bigint, weighted_f1 double, accuracy double, roc_auc double",
    )


# ------------------------------------------------------------------ reference SQL

_TYPED_SCORES = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" if c != "bare_nuclei"
                          else f"{decimal_number(c)} AS {c}" for c in RECORD_FIELDS)

BIOPSY_SCORES_AS_DOUBLE_SQL = f"SELECT sample_id, {_TYPED_SCORES} FROM biopsies"

BIOPSIES_WITHOUT_MARKER_ROWS_SQL = "SELECT * FROM biopsies WHERE bare_nuclei IS DISTINCT FROM '?'"

BIOPSY_MALIGNANCY_LABEL_SQL = (
    "SELECT sample_id, class, CAST(CASE WHEN class = 4 THEN 1 ELSE 0 END AS DOUBLE) AS label "
    "FROM biopsies"
)

_FIELDS = ", ".join(f"{decimal_number(f'parts[{i + 2}]')} AS {n}" for i, n in enumerate(RECORD_FIELDS))

PARSED_INTAKE_LINES_SQL = f"""
WITH split AS (SELECT line_id, string_split(value, ',') AS parts FROM biopsy_lines),
typed AS (
  SELECT line_id, {_FIELDS} FROM split WHERE len(parts) = 11 AND parts[7] <> '?'
)
SELECT * FROM typed WHERE {present(RECORD_FIELDS)}
"""
