import os

from pyspark.sql import functions as F

from tabfit.streaming import (
    parse_lines_stream,
    read_output,
    running_confusion,
    score_stream,
    table_stream,
)

NAMES = ["a", "b", "c"]


def write_parts(spark, folder, name, frames):
    """Write each frame as its own Parquet file inside ``<folder>/<name>.parquet``."""
    target = os.path.join(folder, f"{name}.parquet")
    for i, rows in enumerate(frames):
        spark.createDataFrame(rows, "line_id bigint, value string").coalesce(1).write.mode(
            "append").parquet(target)
    return target


def test_parse_stream_resumes_without_loss_or_repeats(spark, workdir):
    frames = [
        [(1, "x,1,2,3"), (2, "x,1,?,3")],
        [(3, "x,4,5,6"), (4, "bad")],
        [(5, "x,7,8,9"), (6, "x,7,8,9")],
    ]
    write_parts(spark, workdir, "lines", frames)
    out = os.path.join(workdir, "out")
    dirs = (f"{out}/parsed", f"{out}/rejected", f"{out}/ck")
    # The first run takes one file per batch and is stopped after its first batch.
    first = parse_lines_stream(table_stream(spark, workdir, "lines", max_files_per_trigger=1),
                               NAMES, *dirs, marker_field=2, available_now=False)
    while first.lastProgress is None:
        first.awaitTermination(0.2)
    first.stop()
    # The restart picks up the remaining files and stops when they are done.
    again = parse_lines_stream(table_stream(spark, workdir, "lines", max_files_per_trigger=1),
                               NAMES, *dirs, marker_field=2)
    again.awaitTermination()
    parsed = read_output(spark, f"{out}/parsed", "line_id bigint, a double, b double, c double")
    rejected = read_output(spark, f"{out}/rejected", "line_id bigint, value string")
    assert sorted(r.line_id for r in parsed.collect()) == [1, 3, 5, 6]
    assert sorted(r.line_id for r in rejected.collect()) == [2, 4]


def test_running_confusion_survives_restart(spark, workdir):
    target = os.path.join(workdir, "rows.parquet")
    for rows in ([(1.0, 1.0), (0.0, 1.0)], [(1.0, 0.0), (0.0, 0.0), (0.0, 0.0)]):
        spark.createDataFrame(rows, "label double, prediction double").coalesce(1).write.mode(
            "append").parquet(target)
    out, ck = os.path.join(workdir, "counts"), os.path.join(workdir, "ck")
    q = running_confusion(table_stream(spark, workdir, "rows", 1), out, ck, available_now=False)
    while q.lastProgress is None:
        q.awaitTermination(0.2)
    q.stop()
    q = running_confusion(table_stream(spark, workdir, "rows", 1), out, ck)
    q.awaitTermination()
    c = spark.read.parquet(out).first()
    assert (c.total, c.correct, c.tn, c.fp, c.fn, c.tp) == (5, 3, 2, 1, 1, 1)


def test_score_stream_appends_exactly_once(spark, workdir):
    target = os.path.join(workdir, "rows.parquet")
    for rows in ([(1, 2.0), (2, 3.0)], [(3, 4.0)]):
        spark.createDataFrame(rows, "id bigint, x double").coalesce(1).write.mode("append").parquet(target)
    out, ck = os.path.join(workdir, "scores"), os.path.join(workdir, "ck")

    def score(df):
        return df.select("id", (F.col("x") * 10).alias("s"))

    for _ in range(2):
        q = score_stream(table_stream(spark, workdir, "rows"), score, out, ck)
        q.awaitTermination()
    got = sorted(tuple(r) for r in read_output(spark, out, "id bigint, s double").collect())
    assert got == [(1, 20.0), (2, 30.0), (3, 40.0)]
