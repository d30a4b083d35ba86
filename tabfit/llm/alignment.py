"""How the tokens of two tokenizers line up over a corpus, and which ids of one stand for ids of the other.

Tokens of both cut a text at byte offsets. Where both cut, the tokens that end
there are linked, and the tokens between two such places form a group. How
often an id pair is linked in the whole corpus tells how good a match it is.

These counts are made outside memory. Each task sorts the pairs of a stretch of
documents by their second id and writes them as compressed runs, divided by
the low digits of that id. One digit's runs are then merged through a heap. As
all pairs of a second id come together, its highest count is known when the
last of them has passed, and the counts go back to the runs they came from.
"""

from __future__ import annotations

import hashlib
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabfit.llm.batches import slices, utf8
from tabfit.llm.pieces import SPACE, piece_encoder
from tabfit.llm.tokens import Encoder, tokenizer_file
from tabfit.session import stored
from tabfit.sources import read_table

#: Links gathered before a run is written.
RUN_LINKS = 1 << 20
#: Bytes of text whose pairs one task merges, about: more text is divided by more digits of the second id.
MERGED_BYTES = 8 << 20
ID_BITS = 24
#: Records of a run that are opened at a time.
OPENED = 4096
#: Words whose ids a task keeps at hand.
WORDS_KEPT = 300_000


class Tokens:
    """The bytes behind every id of a tokenizer, joined, with the number of each."""

    def __init__(self, names: list[bytes]) -> None:
        self.sizes = np.array([len(name) for name in names], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.joined = np.frombuffer(b"".join(names), np.uint8)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ``ids``, joined."""
        sizes = self.sizes[ids]
        before = np.cumsum(sizes) - sizes
        return self.joined[np.repeat(self.starts[ids] - before, sizes) + np.arange(sizes.sum())]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class Aligner:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, first: str, second: str) -> None:
        self.words, self.pieces = Encoder(first, WORDS_KEPT), piece_encoder(second)
        letters = _byte_letters()
        vocabulary = {at: name for name, at in self.words.tokenizer.get_vocab().items()}
        names = [vocabulary.get(n, "") for n in range(max(vocabulary) + 1)]
        self.first = Tokens([bytes(letters[c] for c in name) if letters.keys() >= set(name) else name.encode() for name in names])
        self.second = Tokens([name if at else name.replace(SPACE.encode(), b" ") for name, at in zip(self.pieces.bytes, self.pieces.is_byte, strict=True)])
        # ids as text, each with the sign that follows it: within a group, at the end of its side, at the end of the text
        signs = [(",", "|", "|"), (",", ";", "")]
        self.texts = np.array([f"{n}{sign}" for side, own in zip((self.first, self.second), signs, strict=True)
                               for n in range(len(side.sizes)) for sign in own], object)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by both tokenizers, the first one reading a space before it."""
        first = self.words.encode([" " + text for text in texts])
        return [np.frombuffer(ids, "<u4").astype(np.int64) for ids in first], self.pieces.encode(texts)[0]

    def align(self, texts: pa.Array, bits: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Line up both tokenizers' tokens.

        Returns the columns of every text, and the pair of every link as one
        number: the last ``bits`` of the second id, the second id, the first id.
        """
        data, ends = utf8(texts)
        first, second = self.encode(texts.to_pylist())
        sides = []
        for ids, tokens in ((first, self.first), (second, self.second)):
            joined = np.concatenate([*ids, np.zeros(0, np.int64)]).astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), [len(own) for own in ids])
            sides.append((joined, owner, tokens))
        # a text takes part if both sides spell it, with a space before it
        size = np.diff(ends) + 1
        sound = size > 1
        for ids, owner, tokens in sides:
            sound &= np.bincount(owner, tokens.sizes[ids], len(size)).astype(np.int64) == size
        text = np.insert(data, ends[:-1], 32) if len(size) else data
        for ids, owner, tokens in sides:
            wrong = tokens.spelled(ids[sound[owner]]) != text[np.repeat(sound, size)]
            if wrong.any():
                sound[np.repeat(np.flatnonzero(sound), size[sound])[wrong]] = False
        (a, a_text, a_end), (b, b_text, b_end) = (
            (ids[sound[owner]], owner[sound[owner]], np.cumsum(tokens.sizes[ids[sound[owner]]])) for ids, owner, tokens in sides
        )
        cut = np.zeros(int(size[sound].sum()) + 1, np.int8)
        cut[a_end] += 1
        cut[b_end] += 1
        a_last, b_last = cut[a_end] == 2, cut[b_end] == 2
        pair = (b[b_last] & (1 << bits) - 1) << 2 * ID_BITS | b[b_last] << ID_BITS | a[a_last]
        count = lambda owner: np.bincount(owner, minlength=len(size))
        columns = {"n_a": count(a_text), "n_b": count(b_text), "n_groups": count(a_text[a_last])}
        columns["groups_sha256"] = self._digests(a, b, a_last, b_last, columns)
        return columns, pair

    def _digests(self, a, b, a_last, b_last, columns) -> np.ndarray:
        """Digest of every text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        # a token comes after those of its own side before it, and those of the other side's earlier groups
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_before = np.append(0, np.flatnonzero(a_last) + 1)
        b_before = np.append(0, np.flatnonzero(b_last) + 1)
        ends = np.cumsum(columns["n_b"])
        b_sign = b_last.astype(np.int64)
        b_sign[ends[columns["n_b"] > 0] - 1] = 2
        signed = np.zeros(len(a) + len(b), np.int64)
        signed[np.arange(len(a)) + b_before[a_group]] = 3 * a + a_last
        signed[np.arange(len(b)) + a_before[b_group + 1]] = 3 * (b + len(self.first.sizes)) + b_sign
        out = np.full(len(ends), "", object)
        stop = np.cumsum(columns["n_a"] + columns["n_b"]).tolist()
        for n, (start, end) in enumerate(zip([0, *stop], stop, strict=False)):
            if end > start:
                out[n] = hashlib.sha256("".join(self.texts[signed[start:end]]).encode()).hexdigest()
        return out


@lru_cache(maxsize=1)
def _aligner(first: str, second: str) -> Aligner:
    return Aligner(first, second)


def _packed(values: np.ndarray) -> bytes:
    """Numbers in compressed form: byte by byte, as neighbours differ little in the high ones."""
    columns = np.ascontiguousarray(values).astype("<i8").view(np.uint8).reshape(-1, 8).T
    return pa.compress(columns.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    columns = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd"), np.uint8)
    return np.ascontiguousarray(columns.reshape(8, -1).T).view("<i8").ravel()


#: A run's texts (digit -1; ``pairs`` holds the place of each link's pair among the run's own), or its pairs of one digit.
RUNS = "run long, digit int, size int, pairs binary, counts binary, texts array<struct<{texts}>>"
TEXTS = "key: {kind}, n_a: long, n_b: long, n_groups: long, groups_sha256: string"


def _runs(first: str, second: str, bits: int, fields: pa.Schema):
    """Task function: align texts, and write their pairs as sorted runs."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held, links, texts = TaskContext.get().partitionId() << 32, 0, [], []

        def row(digit: int, pairs: np.ndarray, counts: np.ndarray, own: pa.Array | None = None) -> pa.RecordBatch:
            values = [run, digit, len(pairs), _packed(pairs), _packed(counts)]
            columns = [pa.array([v], f.type) for v, f in zip(values, fields, strict=False)]
            kind = fields.field("texts").type
            columns.append(pa.nulls(1, kind) if own is None else pa.ListArray.from_arrays([0, len(own)], own).cast(kind))
            return pa.RecordBatch.from_arrays(columns, schema=fields)

        def spilled() -> Iterator[pa.RecordBatch]:
            pairs, places, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            yield row(-1, places, np.zeros(0), pa.concat_arrays(texts))
            digits = pairs >> 2 * ID_BITS
            borders = np.flatnonzero(np.diff(digits, prepend=-1, append=-1)).tolist()
            for start, stop in zip(borders, borders[1:], strict=False):
                yield row(int(digits[start]), pairs[start:stop], counts[start:stop])

        for part in (part for batch in batches for part in slices(batch, "text", 1 << 19)):
            columns, pairs = _aligner(first, second).align(part.column("text"), bits)
            arrays = [part.column("key"), *map(pa.array, columns.values())]
            texts.append(pa.StructArray.from_arrays(arrays, ["key", *columns]))
            links.append(pairs)
            held += len(pairs)
            if held >= RUN_LINKS:
                yield from spilled()
                run, held, links, texts = run + 1, 0, [], []
        if texts:
            yield from spilled()

    return write


def _merged(runs: pa.Table) -> pa.Table:
    """Merge one digit's runs, and tell each run how often its pairs occur in all.

    A pair's number is twice its count, plus 1 if no other pair of its second id has more.
    """

    def opened(at: int) -> Iterator[tuple[int, int, int]]:
        pairs, counts = (_unpacked(runs[name][at].as_py(), sizes[at]) for name in ("pairs", "counts"))
        for start in range(0, len(pairs), OPENED):
            part = slice(start, start + OPENED)
            yield from zip(pairs[part].tolist(), repeat(at), counts[part].tolist())

    sizes = runs["size"].to_pylist()
    out = [array("q") for _ in sizes]
    records = heapq.merge(*map(opened, range(len(sizes))))
    for _, same in groupby(records, lambda record: record[0] >> ID_BITS):
        found = []
        for _, pair in groupby(same, itemgetter(0)):
            _, holders, counts = zip(*pair, strict=True)
            found.append((sum(counts), holders))
        highest = max(found)[0]
        for total, holders in found:
            for at in holders:
                out[at].append(2 * total + (total == highest))
    totals = pa.array([_packed(np.frombuffer(values, np.int64)) for values in out], pa.binary())
    return pa.table([runs["run"], runs["digit"], runs["size"], totals], ["run", "digit", "size", "totals"])


def _summed(fields: pa.Schema):
    """Task function: add up what the links of every text count."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, n in ((batch, n) for batch in batches for n in range(len(batch))):
            texts, size, pairs, digits = (batch.column(c)[n] for c in ("texts", "size", "pairs", "digits"))
            parts = sorted(digits.as_py() or [], key=itemgetter("digit"))
            totals = np.concatenate([np.zeros(0, np.int64), *(_unpacked(own["totals"], own["size"]) for own in parts)])
            own = totals[_unpacked(pairs.as_py(), size.as_py())]
            links = texts.values.field("n_groups")
            stop = np.cumsum(links.to_numpy())
            sums = [np.append(0, np.cumsum(values)) for values in (own & 1, own >> 1)]
            columns = [*texts.values.flatten(), links, *(pa.array(s[stop] - s[stop - links.to_numpy()]) for s in sums)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

    return add


def align_tokenizers(docs: DataFrame, key: str, text: str, first: str, second: str) -> DataFrame:
    """Line up the tokens of a byte-level tokenizer file and of a SentencePiece model file in every text.

    The first tokenizer reads each text with a space before it, as the second
    one adds it by itself. Returns ``key``, the numbers of tokens (``n_a``,
    ``n_b``), of groups and of links, ``groups_sha256`` (digest of the groups,
    written as ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links whose pair is linked
    most often of all pairs of its second id, ties included) and ``count_sum``
    (how often the pairs of the links are linked in all texts, added up).

    Texts that are null or empty, or that one of the tokenizers doesn't spell
    out exactly, have no tokens: zeros and an empty digest. Repeated rows count
    each. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(6, (size // MERGED_BYTES).bit_length()), 16)
    kind = docs.schema[key].dataType.simpleString()
    schema = StructType.fromDDL(RUNS.format(texts=TEXTS.format(kind=kind)))
    runs = stored(rows.mapInArrow(_runs(first, second, bits, to_arrow_schema(schema)), schema), "pair-runs")
    pairs = runs.where("digit >= 0").select("run", "digit", "size", "pairs", "counts")
    totals = pairs.groupBy("digit").applyInArrow(_merged, "run long, digit int, size int, totals binary")
    returned = totals.groupBy("run").agg(F.collect_list(F.struct("digit", "size", "totals")).alias("digits"))
    whole = runs.where("digit = -1").select("run", "size", "pairs", "texts").join(returned, "run", "left")
    counted = StructType.fromDDL(TEXTS.format(kind=kind) + ", n_links: long, n_best: long, count_sum: long")
    return whole.mapInArrow(_summed(to_arrow_schema(counted)), counted).withColumnRenamed("key", key)


def document_alignment(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer line up in every document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by
    default it is the folder that TOKENIZER_DIR names.
    """
    first, second = (tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, base_dir, "documents"), "doc_id", "text", first, second)
