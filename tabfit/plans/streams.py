"""Streaming jobs: intake-line parsing and passenger scoring as data arrives.

Both read their table as a stream of Parquet files, run until the files
present at start are processed, and return the accumulated output table.
Output and checkpoint folders are fresh folders under the session's shared
checkpoint folder unless given; passing the same folders again resumes a
stopped run without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.features import assemble_features
from tabfit.operators.models import fit_logistic, score_rows, with_class_count
from tabfit.plans import biopsies as B
from tabfit.plans import passengers as P
from tabfit.session import scratch_dir
from tabfit.streaming import (
    parse_lines_stream,
    read_output,
    score_stream,
    table_stream,
)

PARSED_SCHEMA = "line_id bigint, " + ", ".join(f"{n} double" for n in B.RECORD_FIELDS)
REJECTED_SCHEMA = "line_id bigint, value string"
SCORES_SCHEMA = "passenger_id bigint, recorded_at timestamp_ntz, probability_1 double, prediction double"


def intake_lines_stream(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Parse ``biopsy_lines`` as a stream; return (parsed records, rejected lines)."""
    work = work_dir or scratch_dir(spark, "intake-stream")
    lines = table_stream(spark, base_dir, "biopsy_lines", max_files_per_trigger)
    query = parse_lines_stream(
        lines.select("line_id", "value"),
        B.RECORD_FIELDS,
        f"{work}/parsed",
        f"{work}/rejected",
        f"{work}/checkpoint",
        marker_field=B.MARKER_POSITION,
    )
    query.awaitTermination()
    return (
        read_output(spark, f"{work}/parsed", PARSED_SCHEMA),
        read_output(spark, f"{work}/rejected", REJECTED_SCHEMA),
    )


def parsed_lines_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed tumour records from intake lines parsed as a stream."""
    parsed, _ = intake_lines_stream(spark, base_dir)
    return parsed


def passenger_scorer(spark: SparkSession, base_dir: str):
    """Fit the survival logistic model once in batch; return a scoring function.

    The function cleans rows as the batch job does, assembles the 13
    features and scores them; it works on batch and streaming frames.
    """
    with P.logistic_sides(spark, base_dir) as sides:
        train = assemble_features(sides.train, P.LOGISTIC_FEATURES)
        model = fit_logistic(with_class_count(train, "label", 2))

    def score(rows: DataFrame) -> DataFrame:
        clean = P.logistic_rows(rows)
        scored = score_rows(model, assemble_features(clean, P.LOGISTIC_FEATURES))
        return scored.select(
            P.KEY, "recorded_at", F.col("prob")[1].alias("probability_1"), "prediction"
        )

    return score


def passenger_scoring_stream(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score passenger records as they arrive with a model fitted once in batch."""
    work = work_dir or scratch_dir(spark, "passenger-scores")
    score = passenger_scorer(spark, base_dir)
    rows = table_stream(spark, base_dir, "passengers", max_files_per_trigger)
    query = score_stream(rows, score, f"{work}/scores", f"{work}/checkpoint")
    query.awaitTermination()
    return read_output(spark, f"{work}/scores", SCORES_SCHEMA)
