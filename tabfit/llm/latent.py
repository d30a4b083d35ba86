"""Latent semantic space of many short texts: a distributed randomised SVD of their word weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms whose sums travel in one row, and texts that a task multiplies at a time.
SLICE, TEXTS = 1024, 512


def _gram_product(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """``X' X basis`` for the matrix X that has one row for each of ``rows`` (``terms`` and their ``weights``).

    Every task adds up its own texts; the sums of each slice of terms are then added up by one task.
    """
    shared = rows.sparkSession.sparkContext.broadcast(basis)
    width = basis.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = shared.value
        total = np.zeros_like(basis)
        for batch in (batch.slice(at, TEXTS) for batch in batches for at in range(0, len(batch), TEXTS)):
            terms = batch.column("terms").flatten().to_numpy()
            weights = batch.column("weights").flatten().to_numpy().astype(basis.dtype)[:, None]
            sizes = batch.column("terms").value_lengths().to_numpy()
            text = np.repeat(np.arange(len(sizes)), sizes)
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            if len(terms):
                product = np.zeros((len(sizes), width), basis.dtype)
                product[text[starts]] = np.add.reduceat(basis[terms] * weights, starts)
                order = np.argsort(terms, kind="stable")
                first = np.flatnonzero(np.diff(terms[order], prepend=-1))
                total[terms[order][first]] += np.add.reduceat((product[text] * weights)[order], first)
        for at in range(0, len(total), SLICE):
            if total[at : at + SLICE].any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([at], pa.int32()), "sums": [total[at : at + SLICE].tobytes()]})

    def add(parts: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(part.as_buffer(), basis_type).astype(float) for part in parts["sums"])
        return pa.table({"slice": parts["slice"][:1], "sums": [sums.astype(basis_type).tobytes()]})

    basis_type, schema = basis.dtype, "slice int, sums binary"
    out = np.zeros_like(basis)
    for at, sums in rows.mapInArrow(multiply, schema).groupBy("slice").applyInArrow(add, schema).collect():
        out[at : at + SLICE] = np.frombuffer(sums, basis_type).reshape(-1, width)
    return out


def latent_space(rows: DataFrame, terms: int, rank: int, passes: int = 2, seed: int = 11) -> np.ndarray:
    """The ``rank`` strongest directions (columns) among ``terms`` word weights (rows).

    ``rows`` has the numbers of each text's words (``terms``, array of ints) and
    their ``weights``. A random subspace a little larger than ``rank`` is turned
    towards the strongest directions in a few passes over the rows. Only
    matrices of ``terms`` times ``rank`` numbers reach the driver.
    """
    wide = min(terms, rank + 16)
    basis = np.random.default_rng(seed).standard_normal((terms, wide)).astype(np.float32)
    for _ in range(passes):
        basis = np.linalg.qr(_gram_product(rows, basis))[0]
    strength, turn = np.linalg.eigh(basis.T @ _gram_product(rows, basis))
    return np.ascontiguousarray((basis @ turn[:, np.argsort(-strength)])[:, :rank], np.float32)
