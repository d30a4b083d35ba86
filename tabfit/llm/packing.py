"""Packing of tokenized documents into as few fixed-size sequences as possible.

Only lengths matter for a packing, so it is planned on the histogram of piece
lengths, which has at most one entry per length however many documents there
are. Large pieces are put into groups of equal cardinality and rounded up to
their group's longest; the few sizes left are combined into well-filled
configurations. The real pieces then take the places of the rounded ones, and
small pieces fill what is left over, best fit first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabfit.llm.batches import slices
from tabfit.llm.tokens import encoder, tokenizer_file
from tabfit.session import stored
from tabfit.sources import read_table


def _configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many pieces of each size fill a sequence best, the largest size left among them."""
    first = max(n for n, count in enumerate(left) if count)
    room = capacity - sizes[first]
    # reached[r]: the size that last led to a fill of r, on the way there
    reached = np.full(room + 1, -1, np.int64)
    reached[0] = len(sizes)
    for n in range(first, -1, -1):
        for _ in range(min(left[n] - (n == first), room // sizes[n])):
            new = np.flatnonzero((reached[:-sizes[n]] >= n) & (reached[sizes[n] :] < 0)) + sizes[n]
            if not len(new):
                break
            reached[new] = n
        if reached[room] >= 0:
            break
    fill, counts = int(np.flatnonzero(reached >= 0)[-1]), [0] * len(sizes)
    counts[first] = 1
    while fill:
        counts[reached[fill]] += 1
        fill -= sizes[reached[fill]]
    return counts


def plan_packing(histogram: dict[int, int], capacity: int, groups: int = 96, small_share: int = 8) -> np.ndarray:
    """Plan where pieces go, given how many there are of each length.

    Returns rows of (length, first, count, sequence, offset): pieces ``first``
    to ``first + count`` of a length go to as many sequences from ``sequence``
    on, at ``offset``. Pieces of at most ``capacity / small_share`` are small.
    """
    placed: list[tuple[int, int, int, int, int]] = []
    used: dict[int, int] = defaultdict(int)
    sequences = 0
    # sequences with room: for each room, runs of (first sequence, count)
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        placed.append((length, used[length], count, sequence, offset))
        used[length] += count

    large = sorted((length, n) for length, n in histogram.items() if length * small_share > capacity)
    total = sum(n for _, n in large)
    # groups of equal cardinality, each a queue of [length, count] with the longest last
    members: list[list[list[int]]] = []
    goal, passed = max(1, -(-total // groups)), 0
    for length, n in large:
        while n:
            if passed % goal == 0:
                members.append([])
            taken = min(n, goal - passed % goal)
            members[-1].append([length, taken])
            n, passed = n - taken, passed + taken
    sizes = [group[-1][0] for group in members]
    left = [sum(n for _, n in group) for group in members]
    while any(left):
        counts = _configuration(sizes, left, capacity)
        times = min(left[n] // counts[n] for n in range(len(sizes)) if counts[n])
        slots = [n for n in range(len(sizes) - 1, -1, -1) for _ in range(counts[n])]
        # runs of sequences filled alike so far: (first sequence, count, filled)
        runs = [(sequences, times, 0)]
        for n in slots:
            left[n] -= times
            after = []
            for sequence, count, filled in runs:
                while count:
                    length, there = members[n][-1]
                    taken = min(count, there)
                    put(length, taken, sequence, filled)
                    after.append((sequence, taken, filled + length))
                    sequence, count = sequence + taken, count - taken
                    members[n][-1][1] -= taken
                    if taken == there:
                        members[n].pop()
            runs = after
        for sequence, count, filled in runs:
            rooms[capacity - filled].append((sequence, count))
        sequences += times
    open_rooms = sorted(room for room in rooms if room)
    for length in sorted((x for x in histogram if x * small_share <= capacity), reverse=True):
        count = histogram[length]
        while count:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                added = -(-count // (capacity // length))
                rooms[capacity].append((sequences, added))
                insort(open_rooms, capacity)
                sequences += added
                continue
            room = open_rooms[at]
            sequence, there = rooms[room].pop()
            taken = min(count, there)
            put(length, taken, sequence, capacity - room)
            if taken < there:
                rooms[room].append((sequence + taken, there - taken))
            if not rooms[room]:
                open_rooms.pop(at)
            rest = room - length
            if rest:
                if not rooms[rest]:
                    insort(open_rooms, rest)
                rooms[rest].append((sequence, taken))
            count -= taken
    return np.array(placed, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Cut every tokenized text into pieces of at most ``capacity`` ids.

    Returns ``key``, ``piece``, ``start``, ``length``, ``ids`` (little-endian)
    and the piece's number among those of its length in its partition
    (``part``, ``rank``).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in (piece for batch in batches for piece in slices(batch, "text", 1 << 20)):
            rows, pieces, starts, lengths, ranks, data = [], [], [], [], [], []
            for row, ids in enumerate(encoder(tokenizer).encode(batch.column("text").to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + capacity)]
                    length = len(own) // 4
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(length)
                    ranks.append(seen[length])
                    data.append(own)
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(data, pa.binary()),
                    pa.array([part] * len(rows), pa.int32()), pa.array(ranks, pa.int64()),
                ],
                ["key", "piece", "start", "length", "ids", "part", "rank"],
            )

    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids binary, part int, rank long"
    return rows.mapInArrow(cut, schema).withColumnRenamed("key", key)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` is a written table with ``length`` (1 to ``capacity``), ``part``
    and ``rank`` as from ``token_pieces``; other columns are kept. Sequences
    hold at most ``capacity`` ids, without gaps from offset 0.
    """
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = plan_packing(histogram, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    # the plan has no more rows than lengths and configurations call for, whatever the number of pieces
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            rank = batch.column("base").to_numpy() + batch.column("rank").to_numpy()
            row = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, side="right") - 1
            kept = batch.drop_columns(["base", "rank", "part"])
            kept = kept.append_column("sequence_id", pa.array(plan[row, 3] + rank - plan[row, 1]))
            yield kept.append_column("offset", pa.array(plan[row, 4]))

    joined = pieces.join(bases, ["length", "part"])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name not in ("base", "rank", "part")]
    return joined.mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def pack_documents(
    docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int = 1, capacity: int = 4096
) -> DataFrame:
    """Tokenize all texts and pack them into sequences of at most ``capacity`` ids.

    A null text counts as empty; every text ends with ``end_id``. Only texts
    longer than a sequence are cut. Returns per piece ``key``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. An
    empty table gives an empty result.
    """
    pieces = token_pieces(docs, key, text, tokenizer, end_id, capacity)
    columns = [key, "piece", "start", "length", "part", "rank", F.crc32("ids").alias("ids_crc32")]
    return pack(stored(pieces.select(*columns), "pieces"), capacity)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 ids.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default it is the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, base_dir, "documents")
    packed = pack_documents(docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
