"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

The rows are dealt into shards. In each shard every tree is a sorted array of
long hash strings, one bit per random hyperplane. A query descends to the
longest prefix that it shares with some string of each tree. From there all
trees ascend together, one bit at a time, until enough rows share a prefix
with the query; only those are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabfit.sources import read_table

HASH_BITS = 32


class PrefixForest:
    """Sorted arrays of hash strings over the rows of one shard."""

    def __init__(self, vectors: np.ndarray, longest: float, trees: int, seed: int = 7) -> None:
        self.vectors, self.trees = vectors, trees
        planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * HASH_BITS), np.float32)
        self.planes = planes
        # one more dimension gives all rows the same length, so near in angle means a large inner product
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0.0))
        codes = self._codes(np.column_stack([vectors, rest]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, points: np.ndarray) -> np.ndarray:
        bits = points.astype(np.float32) @ self.planes > 0
        packed = np.packbits(bits.reshape(len(points), self.trees, HASH_BITS), axis=2)
        return np.ascontiguousarray(packed).view(">u4")[:, :, 0].astype(np.int64).T

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the rows found once at least ``wanted`` (or all) rows share a prefix."""
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        low = np.zeros((HASH_BITS + 1, self.trees, len(queries)), np.int32)
        high = np.full_like(low, len(self.vectors))
        for length in range(1, HASH_BITS + 1):
            start = codes >> HASH_BITS - length << HASH_BITS - length
            for tree, own in enumerate(self.codes):
                low[length, tree] = np.searchsorted(own, start[tree])
                high[length, tree] = np.searchsorted(own, start[tree] + (1 << HASH_BITS - length))
        # the sum over trees bounds the number of different rows
        enough = (high - low).sum(axis=1) >= min(wanted, len(self.vectors))
        for query in range(len(queries)):
            length = int(np.flatnonzero(enough[:, query])[-1])
            while True:
                found = np.zeros(len(self.vectors), bool)
                for tree, own in enumerate(self.order):
                    found[own[low[length, tree, query] : high[length, tree, query]]] = True
                if not length or np.count_nonzero(found) >= wanted:
                    break
                length -= 1
            yield np.flatnonzero(found)


def _numeric(vector: str) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    rows: DataFrame, queries: DataFrame, key: str, vector: str, count: int = 20,
    trees: int = 48, share: float = 0.45, least: int = 1000, shard_rows: int = 8192, query_rows: int = 1024,
) -> DataFrame:
    """Find for each query its ``count`` rows of largest inner product, other than itself.

    Every row is indexed and every shard answers every query. Trees ascend
    until ``share`` of a shard (``least`` rows, if more) is compared: vectors
    without clusters need most of it for a recall of 0.9, clustered ones far
    less. Queries meet a shard in blocks of ``query_rows``.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score`` (in double
    precision), ties in order of ``key``. Vectors that are null, all zero or
    hold a null or non-finite number take no part. Rows equal in key and
    vector count once. Vectors are compared with those of their own dimension.
    """

    def usable(table: DataFrame) -> DataFrame:
        columns = table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return columns.where(_numeric("vector")).dropDuplicates(["id", "vector"]).withColumn("size", F.size("vector"))

    index, asked = usable(rows), usable(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = index.agg(F.count("*"), F.max(length)).first()
    shards = max(1, -(-n // shard_rows))
    blocks = max(1, -(-asked.count() // query_rows))
    spread = F.array(*[F.lit(b) for b in range(blocks)])
    indexed = index.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).withColumn("block", F.explode(spread))
    spread = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"))
    sought = asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")).withColumn("shard", spread)

    def matrix(table: pa.Table) -> np.ndarray:
        values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return values.reshape(len(table), -1)

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(own) and len(asked):
            ids, vectors, points = own["id"].to_numpy(), matrix(own), matrix(asked)
            forest = PrefixForest(vectors, longest, trees)
            wanted = max(least, int(share * len(own)))
            for row, (name, found) in enumerate(zip(asked["id"].to_pylist(), forest.candidates(points, wanted), strict=True)):
                found = found[ids[found] != name]
                score = (vectors[found] * points[row]).sum(axis=1)
                if len(found) > count:
                    best = score >= np.partition(score, len(score) - count)[-count]
                    found, score = found[best], score[best]
                best = np.lexsort((ids[found], -score))[:count]
                for column, values in zip(out, ([name] * len(best), ids[found[best]], score[best]), strict=True):
                    column.extend(values)
        kinds = (own.schema.field("id").type, own.schema.field("id").type, pa.float64())
        return pa.table([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], ["query_id", "id", "score"])

    kind = rows.schema[key].dataType.simpleString()
    found = (
        indexed.groupBy("size", "shard", "block")
        .cogroup(sought.groupBy("size", "shard", "block"))
        .applyInArrow(search, f"query_id {kind}, id {kind}, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = read_table(spark, base_dir, "embeddings")
    return nearest(table, table.where("vec_id % 20 = 0"), "vec_id", "embedding")
