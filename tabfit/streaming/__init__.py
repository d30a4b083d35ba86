"""Restartable Structured Streaming versions of parsing, scoring and counting.

Every query writes through a checkpoint location, so a stopped query
resumes where it left off: input files already committed are not read
again, and outputs are written so that a re-run micro-batch replaces its
own earlier attempt instead of adding to it.

- ``parse_lines_stream``     intake lines -> typed records + rejected lines.
- ``score_stream``           rows -> model scores, appended to a Parquet table.
- ``running_confusion``      rows -> running confusion counts, kept in state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabfit.operators.cleaning import parse_records
from tabfit.operators.metrics import confusion_counts


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>.parquet`` as a stream of new files.

    A table stored as a folder is watched as a folder; a table stored as a
    single file is picked out of its parent folder by name. The schema is
    taken from the table itself.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def parse_lines_stream(
    lines: DataFrame,
    names: Sequence[str],
    parsed_dir: str,
    rejected_dir: str,
    checkpoint: str,
    keep: Sequence[str] = ("line_id",),
    marker_field: int | None = 6,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse arriving lines into typed records; set rejected lines aside.

    Each micro-batch is parsed once and written to ``batch=<id>`` folders
    of both outputs with overwrite, so a batch retried after a failure
    replaces its own partial output: every line lands exactly once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            parsed, rejected = parse_records(kept, names, keep=keep, marker_field=marker_field)
            parsed.write.mode("overwrite").parquet(f"{parsed_dir}/batch={batch_id}")
            rejected.write.mode("overwrite").parquet(f"{rejected_dir}/batch={batch_id}")
        finally:
            kept.unpersist()

    return _start(lines.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def score_stream(
    rows: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply a scoring function to arriving rows and append results to Parquet.

    ``score`` is any DataFrame-to-DataFrame function (cleaning, feature
    assembly and a fitted model's ``transform``). The file sink commits each
    batch through its own log, so output is exactly once across restarts.
    """
    scored = score(rows)
    writer = scored.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint, available_now)


def running_confusion(
    rows: DataFrame,
    out_dir: str,
    checkpoint: str,
    label: str = "label",
    prediction: str = "prediction",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep confusion counts up to date as rows arrive.

    The counts are a streaming aggregate whose state lives in the
    checkpoint, so they survive a stop and restart. After each batch the
    current totals replace the one-row table at ``out_dir``.
    """
    counts = confusion_counts(rows, label, prediction)

    def write_totals(totals: DataFrame, batch_id: int) -> None:
        totals.coalesce(1).write.mode("overwrite").parquet(out_dir)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_totals)
    return _start(writer, checkpoint, available_now)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a streaming output folder as a table (empty when nothing was written)."""
    if not _is_directory(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    return df.drop("batch") if "batch" in df.columns else df
