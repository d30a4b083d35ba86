"""Flower species jobs over the ``flowers`` table.

Species text is taken exactly as stored: case, padding and a no-break
space instead of the hyphen make distinct classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions import all_present
from tabfit.operators.features import frequency_index, index_column
from tabfit.operators.models import fit_forest, fit_logistic, nonzero_coefficients
from tabfit.plans.workflows import Sides, fit_and_score, keyed_sides, one_row, quality_report
from tabfit.sources import read_table


SEED = 5043
KEY = "flower_id"
# Measurement columns, in feature slot order.
MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def flowers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flowers")


def species_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct species text mapped to 0.0, 1.0, ... by falling frequency."""
    return frequency_index(flowers(spark, base_dir), "species")


def species_sides(raw: DataFrame) -> tuple[Sides, int]:
    """Complete rows labelled by species rank over the kept rows, split by flower."""
    kept = raw.filter(all_present(raw, MEASUREMENTS + ["species"]))
    dictionary = frequency_index(kept, "species")
    labelled, classes = index_column(kept, dictionary, "species")
    cols = [KEY, "label"] + MEASUREMENTS
    return keyed_sides(labelled, F.lit(True), KEY, 0.7, SEED, columns=cols), classes


def _forest_report(raw: DataFrame) -> DataFrame:
    """Fit the species forest on a table of flowers and report its hold-out quality."""
    sides, classes = species_sides(raw)
    with sides:
        _, scored = fit_and_score(sides, MEASUREMENTS, fit_forest, classes=classes)
        f1, acc = quality_report(scored)
    return one_row(
        raw.sparkSession,
        [sides.rows_kept, classes, sides.train_rows, sides.test_rows, f1, acc],
        "rows_kept bigint, classes bigint, train_rows bigint, test_rows bigint, "
        "weighted_f1 double, accuracy double",
    )


def species_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multiclass random forest on the four measurements; hold-out weighted F1."""
    return _forest_report(flowers(spark, base_dir))


def species_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial elastic-net logistic regression; hold-out weighted F1."""
    sides, classes = species_sides(flowers(spark, base_dir))
    with sides:
        model, scored = fit_and_score(
            sides, MEASUREMENTS, lambda train: fit_logistic(train, family="multinomial"),
            classes=classes,
        )
        f1, acc = quality_report(scored)
    return one_row(
        spark,
        [classes, sides.train_rows, sides.test_rows, f1, acc, model and nonzero_coefficients(model)],
        "classes bigint, train_rows bigint, test_rows bigint, weighted_f1 double, "
        "accuracy double, nonzero_coefficients int",
    )


def normalised_species(col: str = "species"):
    """Species text with case, surrounding spaces and a no-break space for
    the hyphen made uniform; 'unknown' (a missing-label marker) becomes null."""
    text = F.regexp_replace(F.lower(F.btrim(F.col(col))), "\u00a0", "-")
    return F.when(text != F.lit("unknown"), text)


def normalised_species_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The species forest on normalised species text.

    Case and padding variants of one species join its class and 'unknown'
    rows are left out; everything else (features, split by flower, forest
    settings, metrics) is as in :func:`species_forest`, so the two results
    show what label cleaning is worth.
    """
    return _forest_report(flowers(spark, base_dir).withColumn("species", normalised_species()))


# ------------------------------------------------------------------ reference SQL

SPECIES_DICTIONARY_SQL = """
WITH c AS (SELECT species, count(*) AS rows FROM flowers WHERE species IS NOT NULL GROUP BY species)
SELECT species, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, species) - 1 AS DOUBLE) AS label_index
FROM c
"""
