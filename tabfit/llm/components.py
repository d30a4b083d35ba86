"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.session import stored


def connected(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it is linked to, however far.

    Each pass points every node at the smallest node it knows, first from its
    larger neighbours and then from its smaller ones, until nothing changes;
    the number of passes grows with the logarithm of the longest chain. A node
    with very many links is only ever aggregated or joined, never gathered.
    Passes are written to the shared checkpoint folder. Links that hold a null
    or join a node to itself are ignored.
    """

    def pair(first: str, second: str, *names: str) -> Column:
        return F.struct(F.col(first).alias(names[0]), F.col(second).alias(names[1]))

    def kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = stored(edges.where(F.col("high") != F.col("low")).distinct(), "links")
        seen = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("mix")).first()
        return edges, tuple(seen)

    edges, before = kept(
        links.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
            F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
        )
    )
    while before[0]:
        both = edges.select(F.inline(F.array(pair("high", "low", "u", "v"), pair("low", "high", "u", "v"))))
        nearest = both.groupBy("u").agg(F.least(F.min("u"), F.min("v")).alias("top"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("high"), F.col("top").alias("low"))
        smallest = large.groupBy("high").agg(F.min("low").alias("top"))
        small = large.join(smallest, "high").select(
            F.inline(F.array(pair("high", "top", "high", "low"), pair("low", "top", "high", "low")))
        )
        edges, after = kept(small)
        if after == before:
            break
        before = after
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component")).select(
        "node", "component"
    ).union(edges.select("low", "low").distinct())
