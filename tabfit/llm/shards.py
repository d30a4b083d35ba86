"""Shards of nearly equal size, cut by a histogram sort.

Every row has a place, a hash of its key and text. Candidate boundaries
between shards are probed by counting the exact bytes below each of them, and
refined where the count is still off; then the rows move once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabfit.session import stored
from tabfit.sources import read_table

PLACES = 1 << 63
#: Bytes of text that one task numbers, about.
PART_BYTES = 128 << 20


def _below(measured: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Bytes and rows (columns) of what lies before each probe, counted over all partitions."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(probes) + 1), np.int64)
        for batch in batches:
            bucket = np.searchsorted(probes, batch.column("place").to_numpy(), side="right")
            np.add.at(total[0], bucket, batch.column("size").to_numpy())
            total[1] += np.bincount(bucket, minlength=len(probes) + 1)
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_pydict({"bucket": used, "bytes": total[0][used], "rows": total[1][used]})

    counted = measured.mapInArrow(count, "bucket long, bytes long, rows long").groupBy("bucket")
    table = np.zeros((len(probes) + 1, 2), np.int64)
    for bucket, size, rows in counted.agg(F.sum("bytes"), F.sum("rows")).collect():
        table[bucket] = size, rows
    return np.cumsum(table, axis=0)[:-1]


def splitters(measured: DataFrame, shards: int, tolerance: float = 0.001, probes: int = 64) -> list[int]:
    """Boundaries between ``shards`` ranges of ``place`` that hold nearly equal sums of ``size``.

    A boundary is final when the bytes below it are within ``tolerance`` of a
    shard from their goal, or when no row lies between the candidates left.
    """
    total = measured.agg(F.sum("size")).first()[0] or 0
    goals = np.array([total * n / shards for n in range(1, shards)])
    low, high = np.zeros(len(goals), np.int64), np.full(len(goals), PLACES - 1, np.int64)
    under, over = np.zeros(len(goals)), np.full(len(goals), float(total))
    while True:
        nearest = np.minimum(goals - under, over - goals)
        rough = (nearest > tolerance * total / shards) & (high - low > 1) & (over > under)
        if not rough.any():
            return np.where(goals - under <= over - goals, low, high).tolist()
        steps = [
            int(a) + (int(b) - int(a)) * n // (probes + 1) for a, b in zip(low[rough], high[rough], strict=True)
            for n in range(1, probes + 1)
        ]
        tried = np.unique(np.array(steps, np.int64))
        size = _below(measured, tried)[:, 0]  # rows whose place is smaller than the candidate
        for at in np.flatnonzero(rough):
            inside = (tried > low[at]) & (tried < high[at])
            for place, bytes_ in zip(tried[inside], size[inside], strict=True):
                if bytes_ <= goals[at]:
                    if place > low[at]:
                        low[at], under[at] = place, bytes_
                elif place < high[at]:
                    high[at], over[at] = place, bytes_


def _range_of(place: Column, borders: list[int]) -> Column:
    """Number of the last of the sorted ``borders`` that is not above ``place``, found by halving them."""

    def search(first: int, end: int) -> Column:
        if end - first == 1:
            return F.lit(first)
        middle = (first + end) // 2
        return F.when(place < borders[middle], search(first, middle)).otherwise(search(middle, end))

    return search(0, len(borders))


def balanced_shards(docs: DataFrame, key: str, text: str, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Deal all rows into ``shards`` shards whose sizes are nearly equal.

    A row's size is the UTF-8 length of its text (0 if null) plus 1. Returns
    ``row`` (a struct of the input columns), ``size``, ``shard`` from 0 and
    ``slot``, its place in the shard, from 0 without gaps. Rows with equal
    texts but different keys spread over all shards; rows equal in both stay
    in one. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    placed = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.shiftrightunsigned(F.xxhash64(key, text), 1).alias("place"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
    )
    measured = stored(placed.select("place", "size"), "sizes")
    borders = [0, *splitters(measured, shards, tolerance), PLACES]
    # each shard is numbered in several even parts, as places are spread evenly
    total = measured.agg(F.sum("size")).first()[0] or 0
    wanted = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PART_BYTES)
    each = max(-(-wanted // shards), 2)
    steps = [(b - a) // each + 1 for a, b in zip(borders, borders[1:], strict=False)]
    starts = [min(borders[n] + steps[n] * k, borders[n + 1], PLACES - 1) for n in range(shards) for k in range(each)]
    before = _below(measured, np.array(starts, np.int64))[:, 1]
    part = np.arange(len(starts), dtype=np.int32)
    parts = spark.createDataFrame(pa.table({"part": part, "first": before - before[part - part % each]}))

    first, step = (F.array(*[F.lit(n).cast("long") for n in of]) for of in (borders[:-1], steps))
    dealt = placed.withColumn("shard", _range_of(F.col("place"), borders[:-1])).select(
        "*", first[F.col("shard")].alias("low"), step[F.col("shard")].alias("step")
    ).select("row", "place", "size", "shard", F.expr(f"int(shard * {each} + (place - low) div step)").alias("part"))
    order = Window.partitionBy("part").orderBy("place", F.col("row")[key])
    numbered = dealt.repartitionById(len(starts), "part").withColumn("slot", F.row_number().over(order) - 1)
    return numbered.join(F.broadcast(parts), "part", "left").select("row", "size", "shard", (F.col("slot") + F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with their place in the shard."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return balanced_shards(docs, "doc_id", "text").select(
        "row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
