"""SimHash fingerprints of texts, and the groups of texts whose fingerprints nearly agree.

A fingerprint bit says whether most word shingles of a text have that bit set
in their hash. Texts link when their fingerprints differ in at most ``radius``
bits. Pairs are found with covering masks: every set of ``radius`` bits is
left out by at least one mask, so two fingerprints within the radius agree on
all bits of some mask and meet in that mask's table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm.batches import slices
from tabfit.llm.components import connected
from tabfit.session import stored
from tabfit.sources import read_table

BITS = 64
HASH_SEED = 42


def simhash(text: bytes, words: int = 3) -> int:
    """Fingerprint of one UTF-8 text, as an unsigned 64-bit number."""
    parts = text.lower().split()
    if not parts:
        return 0
    if len(parts) < words:
        shingles = [b" ".join(parts)]
    else:
        shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 255 * 64):
        block = np.unpackbits(hashes[start : start + 255 * 64].view(np.uint8), bitorder="little").reshape(-1, BITS)
        for at in range(0, len(block), 255):
            ones += np.add.reduce(block[at : at + 255], axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, words: int = 3) -> DataFrame:
    """Return ``key`` and ``bits`` (the fingerprint as a long) of every row.

    Only A to Z are lower-cased and words end at ASCII white space. A text of
    fewer than ``words`` words is one shingle; a null or blank text is 0.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            found = np.fromiter((simhash(t or b"", words) for t in part.column("text").to_pylist()), np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found.view(np.int64))], ["key", "bits"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(fingerprint, f"key {kind}, bits long").withColumnRenamed("key", key)


def cover(free: int, radius: int) -> list[int]:
    """Masks over the bits of ``free`` such that any ``radius`` of them are all left out by one mask.

    Each bit gets a code of ``radius + 1`` binary digits, never zero. Mask
    ``v`` holds the bits whose code shares an odd number of digits with ``v``.
    For any ``radius`` codes some nonzero ``v`` is orthogonal to all of them.
    """
    last = (1 << radius + 1) - 1
    codes = {bit: rank % last + 1 for rank, bit in enumerate(b for b in range(BITS) if free >> b & 1)}
    masks = (sum(1 << b for b, code in codes.items() if (code & v).bit_count() % 2) for v in range(1, last + 1))
    return sorted({mask for mask in masks if mask})


def _split(radius: int):
    """Task function: put each row into the tables of the masks that cover its free bits."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed = batch.column("fixed").to_numpy()
            for agreed in np.unique(fixed):
                own = batch.filter(pa.array(fixed == agreed))
                bits = own.column("bits").to_numpy()
                free = ~int(agreed) & (1 << BITS) - 1
                for mask in cover(free, radius):
                    both = np.array(mask, np.uint64).view(np.int64) | agreed
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), both)), pa.array(bits & both), own.column("bits"), own.column("id")],
                        ["fixed", "value", "bits", "id"],
                    )

    return split


def _joined(radius: int):
    """Task function: links that connect what lies within ``radius`` bits in each small bucket."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, others = [], []
            members, ends = batch.column("members"), 0
            for bucket in members:
                bits = np.array([m["bits"].as_py() for m in bucket.values], np.int64)
                left = np.arange(1, len(bits))
                reached = [0]
                while len(left):
                    if not reached:
                        reached, left = [left[0]], left[1:]
                        continue
                    at = reached.pop()
                    near = np.bitwise_count((bits[left] ^ bits[at]).view(np.uint64)) <= radius
                    rows += [ends + at] * int(near.sum())
                    others += (ends + left[near]).tolist()
                    reached += left[near].tolist()
                    left = left[~near]
                ends += len(bits)
            ids = members.flatten().field("id")
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows, pa.int64())), ids.take(pa.array(others, pa.int64()))], ["a", "b"]
            )

    return link


def near_links(prints: DataFrame, radius: int, bucket_rows: int = 1000) -> DataFrame:
    """Link rows (``id``, ``bits``; no two with equal bits) within ``radius`` bits of each other.

    The links connect exactly the rows that a chain of such pairs connects.
    A bucket of more than ``bucket_rows`` rows is not compared as a whole: its
    rows are dealt out again by masks over the bits that they may still differ
    in, until the buckets are small or at most ``radius`` free bits remain.
    """
    kind = prints.schema["id"].dataType.simpleString()
    rows = prints.select(F.lit(0).cast("long").alias("fixed"), "bits", "id")
    found = None
    while True:
        dealt = rows.mapInArrow(_split(radius), f"fixed long, value long, bits long, id {kind}")
        sizes = (
            dealt.groupBy("fixed", "value")
            .agg(F.count("*").alias("n"), F.min("id").alias("first"))
            .where("n > 1")
            .withColumn("whole", (F.col("n") <= bucket_rows) & (F.bit_count("fixed") < BITS - radius))
        )
        met = stored(dealt.join(sizes, ["fixed", "value"]), "buckets")
        links = (
            met.where("whole")
            .groupBy("fixed", "value")
            .agg(F.collect_list(F.struct("id", "bits")).alias("members"))
            .select("members")
            .mapInArrow(_joined(radius), f"a {kind}, b {kind}")
        )
        close = F.bit_count("fixed") >= BITS - radius
        links = links.union(met.where(close).select("first", "id"))
        found = links if found is None else found.union(links)
        rows = met.where(~F.col("whole") & ~close).select("fixed", "bits", "id")
        if rows.isEmpty():
            return found


def near_duplicates(
    docs: DataFrame, key: str, text: str, words: int = 3, radius: int = 3
) -> DataFrame:
    """Group texts whose fingerprints link at ``radius`` or fewer differing bits.

    Returns one row per input row: ``key``, ``bits`` (long), ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest key that a
    chain of links reaches, its own included. Rows of equal fingerprint are
    reduced to one before any pair is looked for, so a large group of copies
    costs one row. Null and blank texts have fingerprint 0 and link to each
    other. Rows with a null key are grouped, but never name a group, unless no
    row of it has a key.
    """
    prints = stored(fingerprints(docs, key, text, words).withColumnRenamed(key, "id"), "fingerprints")
    firsts = stored(prints.groupBy("bits").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = connected(near_links(firsts, radius), "a", "b")
    named = firsts.join(groups, firsts["id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "bits").select(
        F.col("id").alias(key), "bits", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (3-word shingles, 3 bits)."""
    docs = read_table(spark, base_dir, "documents")
    return near_duplicates(docs, "doc_id", "text").select("doc_id", "fingerprint", "component_id")
