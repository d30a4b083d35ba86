"""Removal of long byte strings that occur more than once in a corpus.

A string of ``match`` bytes that starts at two places of the corpus is
repeated, and every byte it covers is removed from both. The suffixes that
start in the texts are compared through a sorted suffix table:

* Each start belongs to an anchor, the position with the smallest hash within
  the next ``WINDOW`` bytes. Equal strings have equal anchors, so only the
  suffixes at anchors are sorted, one for some fifty starts.
* Sampled splitters deal the suffixes into ranges by the bytes they begin with.
  Each range is sorted by those bytes with a multikey quicksort, and suffixes
  are compared with their neighbours, also across the borders of ranges.
* An anchor whose surroundings repeat as a whole settles all its starts. One
  that repeats in part is divided, and its parts are compared in the same way
  down to single starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm.batches import slices, utf8
from tabfit.session import stored
from tabfit.sources import read_table

#: Bytes after a start among which its anchor lies. The shortest ``match`` is WINDOW + GRAM bytes.
WINDOW = 128
GRAM = 8
#: Starts that an unsettled part of an anchor's range holds at most, from pass to pass.
PARTS = (16, 1)
BLOCK = 1 << 18
#: Suffixes that one task sorts, about.
RANGE_ROWS = 1_000_000
SUFFIX = "head binary, tail long, doc binary, at int, width short, reach short"

FACTOR = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    """Powers of ``base`` modulo 2 to the 64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(FACTOR, 2 * BLOCK)
INVERSES = _powers(pow(FACTOR, -1, 1 << 64), 2 * BLOCK)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    numbers = (numbers ^ numbers >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ numbers >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ numbers >> np.uint64(32)


class Digests:
    """Digests of any stretch (of GRAM bytes or more) of a block of bytes."""

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
        self.data = data
        self.hashes = _mixed(np.ndarray((len(data),), "<u8", padded, strides=(1,)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.hashes * POWERS[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop - GRAM + 1] - self.sums[start]) * INVERSES[start])

    def suffixes(self, core: np.ndarray, size: int, around: tuple, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort keys: the ``size`` bytes at ``core``, which all starts of a row share, and a digest of the others.

        The digest covers all bytes that any start of the row reaches, and how the starts lie around the anchor.
        """
        head = np.lib.stride_tricks.sliding_window_view(self.data, size)[core]
        place = (anchor - around[0]).astype(np.uint64) << np.uint64(32) | (around[1] - around[0]).astype(np.uint64)
        return head, _mixed(self.of(*around) + _mixed(place)).view(np.int64)


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """Order of rows by several keys: sort by the first, then only the ties by the next."""
    order = np.argsort(keys[0], kind="quicksort")
    run = np.zeros(len(order), np.int64)
    for key, after in zip(keys, keys[1:], strict=False):
        ranked = key[order]
        run[1:] = np.cumsum((ranked[1:] != ranked[:-1]) | (run[1:] != run[:-1]))
        tied = np.flatnonzero(np.bincount(run, minlength=len(run))[run] > 1) if len(run) else run
        if not len(tied):
            break
        rows = order[tied]
        order[tied] = rows[np.lexsort((after[rows], run[tied]))]
    return order


def _anchored(match: int):
    """Task function: the suffixes at the anchors of every text, with the starts they stand for."""

    def ranges(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
        begin, total = 0, len(data)
        while begin < total:
            block = data[begin : begin + BLOCK + match]
            last = begin + len(block) == total
            digests = Digests(block)
            # the smallest hash of each window, with its place in the low bits
            least = digests.hashes >> np.uint64(21) << np.uint64(21) | np.arange(len(block), dtype=np.uint64)
            step = 1
            while step < WINDOW:
                least[:-step] = np.minimum(least[:-step], least[step:])
                step *= 2
            start = np.arange(len(block) - match + 1)
            owner = np.searchsorted(ends, start + begin, side="right")
            start = start[start + begin + match <= ends[np.minimum(owner, len(ends) - 1)]]
            if len(start):
                anchor = (least[start] & np.uint64((1 << 21) - 1)).astype(np.int64)
                first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)])
                final = np.append(first[1:], len(start)) - 1
                if not last and len(first) > 1:
                    # the range that the block's end may cut is left to the next block
                    first, final = first[:-1], final[:-1]
                low, high, anchor = start[first], start[final], anchor[first]
                head, tail = digests.suffixes(anchor, match - WINDOW + 1, (low, high + match), anchor)
                yield head, tail, low + begin, high - low, anchor - low
                begin = total if last else begin + int(start[final[-1]]) + 1
            else:
                begin = total if last else begin + BLOCK

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", BLOCK)):
            data, ends = utf8(part.column("text"))
            docs = part.column("doc")
            for head, tail, low, width, reach in ranges(data, ends):
                owner = np.searchsorted(ends, low, side="right") - 1
                yield _suffix_rows(head, tail, docs.take(pa.array(owner)), low - ends[owner], width, reach)

    return suffixes


def _suffix_rows(head, tail, doc, at, width, reach) -> pa.RecordBatch:
    """One row per suffix: sort keys, text, first start, starts after it, distance to the anchor."""
    ends = np.arange(len(head) + 1, dtype=np.int32) * head.shape[1]
    heads = pa.Array.from_buffers(pa.binary(), len(head), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(head))])
    kinds = (pa.int32(), pa.int16(), pa.int16())
    places = [pa.array(c, kind) for c, kind in zip((at, width, reach), kinds, strict=True)]
    return pa.RecordBatch.from_arrays([heads, pa.array(tail), doc, *places], ["head", "tail", "doc", "at", "width", "reach"])


def leading_words(heads: pa.ChunkedArray) -> list[np.ndarray]:
    """Strings of equal length as columns of eight bytes each, whose numbers sort as the bytes do."""
    size = len(heads[0].as_py())
    words = np.empty((-(-size // 8), len(heads)), np.uint64)
    done = 0
    for chunk in heads.chunks:
        padded = np.zeros((len(chunk), 8 * len(words)), np.uint8)
        padded[:, :size] = utf8(chunk)[0].reshape(-1, size)
        words[:, done : done + len(chunk)] = padded.view(">u8").T
        done += len(chunk)
    return list(words)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one range of suffixes and mark those that equal a neighbour.

    ``state`` is 2 if the whole surroundings repeat, 1 if only the shared
    bytes do. ``open`` rows are to be compared in parts: where the shared
    bytes occur in several surroundings, one row of each. The first and last
    row keep their keys: their other neighbour is in another range.
    """
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    table = pa.Table.from_batches(held)
    *head, tail = *leading_words(table["head"]), table["tail"].to_numpy()
    order = multikey_order(*head, tail)
    shared = np.ones(len(order), bool)
    shared[0] = False
    for word in head:
        shared[1:] &= np.diff(word[order]) == 0
    whole = shared.copy()
    whole[1:] &= np.diff(tail[order]) == 0
    state = (shared | np.r_[shared[1:], False]).astype(np.int8) + (whole | np.r_[whole[1:], False])
    run = np.cumsum(~shared) - 1
    several = np.bincount(run, ~whole) > 1
    several[[0, -1]] = True
    open_ = (state > 0) & ~whole & several[run]
    edge = np.zeros(len(order), bool)
    edge[[0, -1]] = True
    kept = (state > 0) | edge
    rows = table.take(pa.array(order[kept]))
    for name, column in (("state", state), ("open", open_), ("edge", edge)):
        rows = rows.append_column(name, pa.array(column[kept]))
    yield from rows.combine_chunks().to_batches(max_chunksize=100_000)


def repeated_suffixes(suffixes: DataFrame, expected: int) -> DataFrame:
    """Suffixes that equal another one: ``doc``, ``at``, ``width``, ``reach``, ``state`` and ``open``.

    ``expected`` is about how many suffixes there are; the number of ranges grows with it.
    """
    spark = suffixes.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), expected // RANGE_ROWS)
    # the text and place break ties, so many equal suffixes spread over several ranges
    dealt = suffixes.repartitionByRange(ranges, "head", "tail", "doc", "at")
    found = stored(dealt.mapInArrow(_compared, SUFFIX + ", state byte, open boolean, edge boolean"), "suffixes")
    place = ["doc", "at", "width", "reach"]
    edges = found.where("edge")
    alike = edges.groupBy("head").agg(F.count("*").alias("heads"))
    same = edges.groupBy("head", "tail").agg(F.count("*").alias("tails"))
    state = F.when(F.col("tails") > 1, 2).when(F.col("heads") > 1, F.greatest("state", F.lit(1))).otherwise(F.col("state"))
    edges = edges.join(alike, "head").join(same, ["head", "tail"]).select(*place, state.cast("byte").alias("state"))
    inner = found.where("not edge").select(*place, "state", "open")
    return inner.union(edges.where("state > 0").withColumn("open", F.lit(True)))


def _surroundings(match: int):
    """Task function: the bytes that an unsettled anchor's starts cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, parts in zip(*(batch.column(c) for c in ("doc", "text", "parts")), strict=True):
                data, places = text.as_buffer(), parts.values
                at = places.field("at").to_pylist()
                width = places.field("width").to_pylist()
                view = memoryview(data)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([doc.as_py()] * len(at), pa.binary()),
                        places.field("at"), places.field("width"), places.field("reach"),
                        pa.array([bytes(view[a : a + w + match]) for a, w in zip(at, width, strict=True)], pa.binary()),
                    ],
                    ["doc", "at", "width", "reach", "bytes"],
                )

    return cut


def _divided(match: int, size: int):
    """Task function: the parts of anchors' ranges, of ``size`` starts, that ``wanted`` names (null: all)."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "bytes", BLOCK)):
            data, ends = utf8(part.column("bytes"))
            at, width, reach = (part.column(c).to_numpy().astype(np.int64) for c in ("at", "width", "reach"))
            digests = Digests(data)
            # a part holds the starts whose distance to the anchor is size * k to size * (k + 1) - 1
            near, far = (reach - width) // size, reach // size
            count = far - near + 1
            row = np.repeat(np.arange(len(count)), count)
            k = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + near[row]
            anchor = reach[row] + ends[row]
            low = np.maximum(anchor - size * (k + 1) + 1, ends[row])
            high = np.minimum(anchor - size * k, ends[row] + width[row])
            head, tail = digests.suffixes(anchor - size * k, match - size + 1, (low, high + match), anchor)
            doc = part.column("doc").take(pa.array(row))
            yield _suffix_rows(head, tail, doc, low - ends[row] + at[row], high - low, anchor - low)

    return divide


def repeated_ranges(texts: DataFrame, match: int) -> DataFrame:
    """Places (``doc``, ``at``, ``width``) where strings of ``match`` repeated bytes start.

    ``texts`` has ``doc`` (binary) and ``text`` (binary). Starts ``at`` to
    ``at + width`` are all repeated.
    """
    if match < WINDOW + GRAM:
        raise ValueError(f"match must be at least {WINDOW + GRAM} bytes")
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    found = repeated_suffixes(texts.mapInArrow(_anchored(match), SUFFIX), 2 * total // WINDOW)
    settled = found.where("state = 2").select("doc", "at", "width")
    place = F.struct("at", "width", "reach")
    unclear = found.where("open").groupBy("doc").agg(F.collect_set(place).alias("parts"))
    fields = "doc binary, at int, width short, reach short, bytes binary"
    around = stored(texts.join(unclear, "doc").mapInArrow(_surroundings(match), fields), "surroundings")
    for size in PARTS:
        parts = int(around.agg(F.sum(F.col("width") / size + 1)).first()[0] or 0)
        found = repeated_suffixes(around.mapInArrow(_divided(match, size), SUFFIX), parts)
        settled = settled.union(found.where("state = 2").select("doc", "at", "width"))
        if size > 1:
            # cut each unclear part out of its anchor's surroundings
            anchor = (F.col("at") + F.col("reach")).alias("anchor")
            parts = found.where("open").select("doc", anchor, F.col("at").alias("low"), F.col("width").alias("more"))
            joined = around.select("*", anchor).join(parts.distinct(), ["doc", "anchor"])
            around = joined.select(
                "doc", F.col("low").alias("at"), F.col("more").alias("width"),
                (F.col("anchor") - F.col("low")).cast("short").alias("reach"),
                F.expr(f"substring(bytes, low - at + 1, more + {match})").alias("bytes"),
            )
    return settled


def _removed(match: int, whole_characters: bool):
    """Task function: take the covered bytes out of each text."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", BLOCK)):
            sizes, gone, runs, kept = [], [], [], []
            for text, places in zip(part.column("text"), part.column("places"), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                sizes.append(len(data))
                if places.values is None or not len(places.values):
                    gone.append(0)
                    runs.append(0)
                    kept.append(data.tobytes())
                    continue
                at = places.values.field("at").to_numpy()
                width = places.values.field("width").to_numpy()
                change = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + width + match, minlength=len(data) + 1)
                covered = np.cumsum(change[: len(data)]) > 0
                if whole_characters:
                    character = np.cumsum(data & 0xC0 != 0x80)
                    covered = (np.bincount(character, covered) > 0)[character]
                gone.append(int(covered.sum()))
                runs.append(int(np.count_nonzero(covered[1:] & ~covered[:-1])) + int(covered[0]))
                kept.append(data[~covered].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
                    pa.array(runs, pa.int64()), pa.array(kept, pa.binary()),
                ],
                ["row", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return remove


def remove_repeats(
    docs: DataFrame, key: str, text: str, match: int = 200, whole_characters: bool = False
) -> DataFrame:
    """Remove every byte that a string of ``match`` bytes found elsewhere too covers.

    Texts count as UTF-8 bytes, a null one as empty, and no string reaches
    over the end of a text. Strings are judged on the input, not on what
    other removals leave. Returns one row per input row: ``row`` (a struct of
    all input columns but ``text``), ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept`` (the other bytes joined, binary; a cut
    may fall inside a character, unless ``whole_characters`` removes the rest
    of such a character too). Repeated rows remove each other's bytes.
    """
    row = F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("row")
    plain = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # equal digests mean equal texts; the key only spreads copies of a text over the tasks
    doc = F.unhex(F.md5(F.concat(F.md5(plain), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary")))
    texts = docs.select(doc.alias("doc"), plain.alias("text"), row)
    long = texts.where(F.length("text") >= match).select("doc", "text")
    places = repeated_ranges(long, match).groupBy("doc").agg(F.collect_set(F.struct("at", "width")).alias("places"))
    fields = docs.select(row).schema["row"].dataType.simpleString()
    joined = texts.join(places, "doc", "left").select(
        "row", "text", F.coalesce("places", F.array().cast("array<struct<at:int,width:short>>")).alias("places")
    )
    schema = f"row {fields}, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.mapInArrow(_removed(match, whole_characters), schema)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur twice are removed."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, "doc_id", "text").select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
