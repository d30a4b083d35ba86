"""Token ids in compressed files: a Re-Pair grammar for each block of texts.

A block's ids are compressed by replacing frequent pairs of neighbouring ids
by new symbols, again and again. The file keeps the rules, how many ids each
symbol stands for, and where every text starts, so one text can be decoded
without the rest of its block. No pair reaches over the end of a text.

Files are Parquet, one row per block, so any store that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm.batches import slices
from tabfit.llm.tokens import encoder, tokenizer_file
from tabfit.session import scratch_dir
from tabfit.sources import read_table

#: Symbols take 16 bits where the vocabulary leaves room for enough rules, else 32.
NARROW, ROOM = 1 << 16, 1 << 12
#: Rules of a block at most, beside a vocabulary that needs 32 bits.
RULES = 1 << 16
BLOCK_IDS = 1 << 21


def compress(ids: np.ndarray, starts: np.ndarray, first_symbol: int, rounds: int = 4, least: int = 12):
    """Replace frequent pairs of ids by symbols from ``first_symbol`` on.

    ``starts`` are the places where texts begin. Each round counts all pairs
    and replaces the most frequent ones, from the left where they overlap,
    as long as they occur ``least`` times and there is room for their rules.
    Returns the symbols, the place of each text among them and the rules (a pair each).
    """
    symbols = ids.astype(np.uint32)
    begins = np.zeros(len(ids) + 1, bool)
    begins[starts] = True
    rules = np.zeros((0, 2), np.uint32)
    if first_symbol + ROOM <= NARROW:
        bits, limit, factor = np.uint32(16), NARROW, np.uint32(2654435761)
    else:
        bits, limit, factor = np.uint64(32), first_symbol + RULES, np.uint64(0x9E3779B97F4A7C15)
    # the highest 20 bits of a product
    spread = bits.dtype.type(2 * int(bits) - 20)
    for left in range(rounds, 0, -1):
        room = (limit - first_symbol - len(rules)) // left
        if room <= 0 or len(symbols) < 2:
            break
        pairs = symbols[:-1].astype(bits.dtype) << bits | symbols[1:]
        joined = ~begins[1 : len(symbols)]
        ordered = np.sort(pairs[joined])
        edges = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1], True]) if len(ordered) else np.zeros(1, int)
        counts = np.diff(edges)
        frequent = np.flatnonzero(counts >= least)
        if not len(frequent):
            break
        if len(frequent) > room:
            frequent = frequent[np.argsort(-counts[frequent], kind="stable")[:room]]
        chosen = np.sort(ordered[edges[frequent]])
        # a table of the pairs' hashes finds most ranks; pairs that share a hash are searched for
        hashed = np.full(1 << 20, -1, np.int32)
        hashed[chosen * factor >> spread] = np.arange(len(chosen))
        rank = hashed[pairs * factor >> spread]
        at = np.flatnonzero((rank >= 0) & joined)
        rank = rank[at]
        shared = np.flatnonzero(chosen[rank] != pairs[at])
        rank[shared] = np.minimum(np.searchsorted(chosen, pairs[at[shared]]), len(chosen) - 1)
        hit = chosen[rank] == pairs[at]
        at, rank = at[hit], rank[hit]
        # of overlapping pairs every second one is replaced
        run = np.flatnonzero(np.r_[True, at[1:] != at[:-1] + 1]) if len(at) else at
        place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at, rank = at[place % 2 == 0], rank[place % 2 == 0]
        symbols[at] = first_symbol + len(rules) + rank
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        second = chosen & (bits.dtype.type(1) << bits) - bits.dtype.type(1)
        rules = np.concatenate([rules, np.stack([chosen >> bits, second], axis=1).astype(np.uint32)])
        symbols, begins = symbols[kept], np.append(begins[:-1][kept], False)
    return symbols, np.flatnonzero(begins), rules


def expansions(rules: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids that each rule stands for, joined, and the offsets between them."""
    found: list[np.ndarray] = []
    for pair in rules.tolist():
        parts = [found[s - first_symbol] if s >= first_symbol else np.array([s], np.uint32) for s in pair]
        found.append(np.concatenate(parts))
    lengths = np.array([len(part) for part in found], np.int64)
    joined = np.concatenate(found) if found else np.zeros(0, np.uint32)
    return joined, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def expand(symbols: np.ndarray, table: tuple[np.ndarray, np.ndarray], first_symbol: int) -> np.ndarray:
    """Ids that ``symbols`` (those of a text, or of many) stand for."""
    ids, offsets = table
    ruled = symbols >= first_symbol
    rule = np.where(ruled, symbols.astype(np.int64) - first_symbol, 0)
    if not len(ids):
        return symbols.astype(np.uint32)
    lengths = np.where(ruled, offsets[rule + 1] - offsets[rule], 1)
    ends = np.cumsum(lengths)
    out = np.repeat(symbols.astype(np.uint32), lengths)
    inner = np.flatnonzero(np.repeat(ruled, lengths))
    source = np.repeat(np.where(ruled, offsets[rule], 0) - (ends - lengths), lengths)
    out[inner] = ids[source[inner] + inner]
    return out


def unfold(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """Ids that a few ``symbols`` stand for, from the rules that they need and no others."""
    while (ruled := symbols >= first_symbol).any():
        place = np.cumsum(1 + ruled)[ruled] - 2
        pairs = rules[symbols[ruled].astype(np.int64) - first_symbol]
        symbols = np.repeat(symbols.astype(np.uint32), 1 + ruled)
        symbols[place], symbols[place + 1] = pairs[:, 0], pairs[:, 1]
    return symbols.astype(np.uint32)


BLOCK_SCHEMA = (
    "part int, ids_before long, n_ids long, first_symbol int, rules binary, rule_lengths binary, symbols binary, "
    "text_starts binary, keys array<{kind}>"
)


def write_token_files(docs: DataFrame, path: str, key: str, text: str, tokenizer: str, end_id: int) -> None:
    """Encode all texts in ascending order of ``key`` and write them to ``path``.

    Each text (empty, if null) ends with ``end_id``. Ranges of keys are encoded
    in parallel; equal keys are ordered by text.
    """
    first_symbol = max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1)
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        keys: list[pa.Array] = []
        texts: list[bytes] = []

        def block() -> pa.RecordBatch:
            nonlocal before, keys, texts
            lengths = np.array([len(t) // 4 for t in texts], np.int64)
            ids = np.frombuffer(b"".join(texts), "<u4")
            symbols, starts, rules = compress(ids, np.cumsum(lengths) - lengths, first_symbol)
            sizes = np.diff(expansions(rules, first_symbol)[1])
            narrow = "<u2" if first_symbol + len(rules) <= NARROW else "<u4"
            own = pa.concat_arrays(keys)
            row = [
                [part], [before], [len(ids)], [first_symbol], [rules.astype("<u4").tobytes()],
                [sizes.astype("<u4").tobytes()], [symbols.astype(narrow).tobytes()], [starts.astype("<u4").tobytes()],
            ]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
            columns = [pa.array(v, k) for v, k in zip(row, kinds, strict=True)]
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own))
            before, keys, texts = before + len(ids), [], []
            return pa.RecordBatch.from_arrays(columns, names)

        names = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]
        held = 0
        for piece in (piece for batch in batches for piece in slices(batch, "text", 1 << 20)):
            keys.append(piece.column("key"))
            found = [ids + end for ids in encoder(tokenizer).encode(piece.column("text").to_pylist())]
            texts += found
            held += sum(map(len, found)) // 4
            if held >= BLOCK_IDS:
                yield block()
                held = 0
        if texts:
            yield block()

    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(ranges, "key").sortWithinPartitions("key", "text")
    schema = BLOCK_SCHEMA.format(kind=docs.schema[key].dataType.simpleString())
    ordered.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)


class Block(NamedTuple):
    """One block of a token file. ``reached`` counts the ids before each symbol, and all of them."""

    keys: pa.Array
    first_symbol: int
    rules: np.ndarray
    symbols: np.ndarray
    starts: np.ndarray
    reached: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch) -> Block:
        value = {name: row.column(name)[0] for name in row.schema.names}
        first = value["first_symbol"].as_py()
        rules = np.frombuffer(value["rules"].as_buffer(), "<u4").reshape(-1, 2)
        width = "<u2" if first + len(rules) <= NARROW else "<u4"
        symbols = np.frombuffer(value["symbols"].as_buffer(), width)
        starts = np.frombuffer(value["text_starts"].as_buffer(), "<u4").astype(np.int64)
        sizes = np.concatenate([np.ones(first, np.int64), np.frombuffer(value["rule_lengths"].as_buffer(), "<u4")])
        return cls(value["keys"].values, first, rules, symbols, starts, np.append(0, np.cumsum(sizes[symbols])))

    def ids(self, text: int, first: int = 0, count: int | None = None) -> np.ndarray:
        """Up to ``count`` ids of one text from its ``first`` on; only the symbols that hold them are expanded."""
        low = self.reached[self.starts[text]]
        high = self.reached[-1] if text + 1 == len(self.starts) else self.reached[self.starts[text + 1]]
        low = min(low + first, high)
        high = high if count is None else min(low + count, high)
        begin, end = np.searchsorted(self.reached, low, side="right") - 1, np.searchsorted(self.reached, high)
        ids = unfold(self.symbols[begin:end], self.rules, self.first_symbol)
        return ids[low - self.reached[begin] :][: high - low]


def read_texts(
    spark: SparkSession, path: str, key: str, wanted: Sequence, first: int = 0, count: int | None = None
) -> DataFrame:
    """Read a few texts out of token files: ``key`` and ``ids`` (little-endian) of those whose key is ``wanted``.

    With ``first`` and ``count``, only that stretch of each text's ids. The other texts of a block stay
    compressed. A key that several texts share gives a row for each, an unknown one gives none.
    """
    files = spark.read.parquet(path)
    sought = set(wanted)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(n, 1) for batch in batches for n in range(len(batch))):
            block = Block.of(row)
            own = [n for n, name in enumerate(block.keys.to_pylist()) if name in sought]
            ids = [block.ids(n, first, count).astype("<u4").tobytes() for n in own]
            yield pa.RecordBatch.from_arrays([block.keys.take(pa.array(own, pa.int64())), pa.array(ids, pa.binary())], ["key", "ids"])

    kind = files.schema["keys"].dataType.elementType.simpleString()
    held = files.where(F.exists("keys", lambda name: name.isin(*sought)) if sought else F.lit(False))
    return held.mapInArrow(decode, f"key {kind}, ids binary").withColumnRenamed("key", key)


def read_token_files(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read token files back: ``key``, ``start`` (ids of all texts before), ``n_tokens`` and ``ids`` (little-endian)."""
    files = spark.read.parquet(path)
    totals = dict(files.groupBy("part").agg(F.sum("n_ids")).collect())
    offset, before = 0, {}
    for part in sorted(totals):
        before[part], offset = offset, offset + totals[part]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(n, 1) for batch in batches for n in range(len(batch))):
            block = Block.of(row)
            data = expand(block.symbols, expansions(block.rules, block.first_symbol), block.first_symbol).astype("<u4")
            begin = block.reached[block.starts]
            lengths = np.diff(np.append(begin, block.reached[-1]))
            base = before[row.column("part")[0].as_py()] + row.column("ids_before")[0].as_py()
            step = 2000
            for at in range(0, len(begin), step):
                own = slice(at, at + step)
                ids = [data[a : a + n].tobytes() for a, n in zip(begin[own], lengths[own], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [block.keys.slice(at, step), pa.array(begin[own] + base), pa.array(lengths[own]), pa.array(ids, pa.binary())],
                    ["key", "start", "n_tokens", "ids"],
                )

    kind = files.schema["keys"].dataType.elementType.simpleString()
    return files.mapInArrow(decode, f"key {kind}, start long, n_tokens long, ids binary").withColumnRenamed("key", key)


def document_tokens(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write all documents as token files and report every document as read back from them.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default it is the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    path = scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, "doc_id", "text", tokenizer, end_id)
    return read_token_files(spark, path, "doc_id").select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
