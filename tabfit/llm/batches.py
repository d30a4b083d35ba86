"""Helpers for Arrow batches inside Spark tasks and for samples of labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all ``texts`` joined, and the offsets between them (nulls are empty)."""
    if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("" if "string" in str(texts.type) else b"")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    joined = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return joined[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes.

    Keeps the working memory of a task independent of how many rows Spark
    puts in a batch. A single longer text makes a run of its own.
    """
    _, ends = utf8(batch.column(column))
    start = 0
    while start < len(batch):
        stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(batch))
        yield batch.slice(start, stop - start)
        start = stop


def held_out(key: str | Column) -> Column:
    """True for the quarter of rows kept out of training: crc32 of the key's text, modulo 4, is 2."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sampled(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Return about ``limit`` rows (all, if fewer), chosen by a hash of ``key``.

    The choice does not depend on partitioning, so a recomputed task sees the
    same rows.
    """
    total = rows.count()
    if total <= limit:
        return rows
    grain = 1 << 30
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(grain)) < int(grain * limit / total))
