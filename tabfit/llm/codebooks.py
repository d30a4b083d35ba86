"""Compression of vectors to a few bytes: one codebook entry for each part of a vector.

The codebooks are learned by ball k-means. The parts assigned to an entry form
a ball around it. Only entries less than twice its radius away can win parts
from it: they are its neighbours. A part nearer to its entry than half the way
to the nearest neighbour is in the ball's stable core and keeps its entry. The
others lie in rings: the further out a part, the more neighbours it is compared
with. Whole numbers keep every comparison exact, so the rings lose nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tabfit.session import stored
from tabfit.sources import read_table

#: Vectors compared at a time, and neighbours compared between two looks at the rings.
ROWS, NEIGHBOURS = 1 << 14, 64
#: Components beyond this size could overflow a distance.
LARGEST = 1 << 24


def reassign(parts: np.ndarray, entries: np.ndarray, now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part (ties: the smaller index) and its squared distance.

    ``now`` is the entry that each part is assigned to so far. All are whole numbers.
    """
    peak = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # floating point is exact, and faster, as long as the sums stay below 2 to the 53
    kind = np.float64 if parts.shape[1] * (2 * peak) ** 2 < 1 << 53 else np.int64
    parts, entries = parts.astype(kind), entries.astype(kind)
    sizes, lengths = (entries**2).sum(axis=1), (parts**2).sum(axis=1)
    apart = sizes[:, None] + sizes - 2 * (entries @ entries.T)
    best, least = now.copy(), ((parts - entries[now]) ** 2).sum(axis=1)
    order = np.argsort(now, kind="stable")
    for ball in np.split(order, np.flatnonzero(np.diff(now[order])) + 1) if len(now) else ():
        far, others = least[ball], apart[now[ball[0]]]
        # by the triangle inequality, an entry over twice the radius away wins no part of the ball
        near = np.flatnonzero(others <= 4 * far.max())
        near = near[np.argsort(others[near], kind="stable")]
        # so many neighbours does the ring of each part reach; in the stable core, only its own entry
        reach = np.searchsorted(others[near], 4 * far, side="right")
        outward = np.argsort(-reach, kind="stable")
        ball, reach = ball[outward], reach[outward]
        ball = ball[: np.searchsorted(-reach, -1, side="left")]
        for at in range(0, len(near), NEIGHBOURS):
            some = ball[: np.searchsorted(-reach[: len(ball)], -at, side="left")]
            if not len(some):
                break
            # in rising order, so the first of equally near entries is the smallest
            tried = np.sort(near[at : at + NEIGHBOURS])
            found = lengths[some, None] + sizes[tried] - 2 * (parts[some] @ entries[tried].T)
            first = found.argmin(axis=1)
            found, first = found[np.arange(len(some)), first], tried[first]
            closer = (found < least[some]) | (found == least[some]) & (first < best[some])
            best[some[closer]], least[some[closer]] = first[closer], found[closer]
    return best, least.astype(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column, all of one length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(column), -1)


def _assigned(books: Broadcast, schema: pa.Schema):
    """Task function: move each vector's parts to their nearest entries.

    Returns the vectors with new ``codes`` and ``error``. After them come, once
    for each task, the count ``n`` and the sum ``total`` of the parts of each
    entry (``part``, ``entry``), with all other columns null.
    """

    def rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

    def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        ends = np.arange(len(values) + 1) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel(), kind))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: np.ndarray = books.value
        parts, entries, width = tables.shape
        totals, counts = np.zeros(tables.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in (batch.slice(at, ROWS) for batch in batches for at in range(0, len(batch), ROWS)):
            vectors = _matrix(batch.column("vector")).reshape(len(batch), parts, width)
            codes, error = _matrix(batch.column("codes")), np.zeros(len(batch), np.int64)
            for n in range(parts):
                codes[:, n], far = reassign(vectors[:, n], tables[n], codes[:, n])
                error += far
                np.add.at(totals[n], codes[:, n], vectors[:, n])
                counts[n] += np.bincount(codes[:, n], minlength=entries)
            kept = {"row": batch.column("row"), "vector": batch.column("vector")}
            yield rows(kept | {"codes": lists(codes, pa.int32()), "error": pa.array(error)})
        part, entry = np.nonzero(counts)
        if len(part):
            sums = {"n": pa.array(counts[part, entry]), "total": lists(totals[part, entry], pa.int64())}
            yield rows({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32())} | sums)

    return assign


def _moved(books: np.ndarray, assigned: DataFrame) -> np.ndarray:
    """Codebooks with every used entry at the rounded-down mean of its parts."""
    sums = [F.sum(F.col("total")[n]).alias(f"t{n}") for n in range(books.shape[2])]
    moved = books.copy()
    for part, entry, n, *total in assigned.where("part is not null").groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
        moved[part, entry] = [value // n for value in total]
    return moved


def compress_vectors(
    rows: DataFrame, key: str, vector: str, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Describe every vector by one codebook entry for each of its ``parts`` equal parts.

    A component x counts as the whole number floor(``scale`` * x). Each part's
    codebook starts as that part of the ``entries`` vectors of smallest key and
    is moved ``rounds`` times. Returns the vectors (``row``: a struct of all
    other columns; ``codes``: entry numbers in part order; ``error``: the squared
    distance to them) and the codebooks (part, entry, component). Every round is
    written to the shared checkpoint folder, so a lost executor repeats one round at most.

    Left out are vectors that are null, empty, or hold a null, non-finite or
    overlarge (LARGEST) component, and those that differ in length from the
    first one or don't divide into ``parts``. Repeated rows count each. With fewer than
    ``entries`` vectors the codebooks are smaller; without any they are empty.
    """
    spark = rows.sparkSession
    others = [F.col(name) for name in rows.columns if name != vector]
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    usable = rows.where(F.coalesce(sound & (F.size(vector) > 0) & (F.size(vector) % parts == 0), F.lit(False)))
    table = usable.select(F.struct(*others).alias("row"), whole.cast("array<int>").alias("vector"))
    order = [F.col("row")[key].asc_nulls_last(), F.col("vector")]
    first = table.orderBy(*order).first()
    length = len(first["vector"]) if first else parts
    table = table.where(F.size("vector") == length)
    start = [row["vector"] for row in table.orderBy(*order).limit(entries).select("vector").collect()]
    books = np.array(start, np.int64).reshape(len(start), parts, length // parts).transpose(1, 0, 2).copy()

    assigned = table.select("*", F.array_repeat(F.lit(0), parts).alias("codes"), F.lit(0).cast("long").alias("error"))
    sums = "part int, entry int, n long, total array<long>"
    schema = StructType([*assigned.schema.fields, *StructType.fromDDL(sums).fields])
    schema = StructType([StructField(f.name, f.dataType) for f in schema])
    for left in range(rounds, -1, -1):
        task = _assigned(spark.sparkContext.broadcast(books), to_arrow_schema(schema))
        assigned = stored(assigned.select("row", "vector", "codes", "error").mapInArrow(task, schema), "vector-codes")
        if left:
            books = _moved(books, assigned)
        assigned = assigned.where("part is null")
    return assigned.select("row", "codes", "error"), books


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings in four bytes each, how far off they are, and how far their label's are in all."""
    table = read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, books = compress_vectors(table, "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("row.label").alias("own")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    return coded.join(by_label, F.col("row.label").eqNullSafe(F.col("own"))).select(
        "row.vec_id", F.concat_ws("", digits).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
