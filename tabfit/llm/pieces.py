"""SentencePiece ids of texts, with the bytes of the original that every piece stands for.

A text is first normalised as the model asks: at each place the longest prefix
that the model's compiled character map knows is replaced, and every normalised
byte remembers where its source began. The pieces of the normalised text are
then projected back through that record to spans of the original bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabfit.llm.batches import slices
from tabfit.llm.tokens import tokenizer_file
from tabfit.sources import read_table

#: The sign that stands for a space inside pieces.
SPACE = "▁"
#: Field numbers of a model file: its normaliser, and there the map and the three switches used here.
NORMALIZER, CHARACTER_MAP, DUMMY_PREFIX, TRIM_SPACES, ESCAPE_SPACES = 3, 2, 3, 4, 5
#: The trainer settings, and there the switch for spaces at the end of words.
TRAINER, SUFFIX_SPACES = 2, 24


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value, shift, at = value | (message[at] & 127) << shift, shift + 7, at + 1
            if message[at - 1] < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at : at + size]
            at += size
        else:
            yield tag >> 3, number()


class CharacterMap:
    """Longest-prefix replacement through a compiled map: a double-array trie, then the replacements."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]
        self.known: dict[str, tuple[int, str] | None] = {}
        # printable characters that no entry begins with, unless a character outside ASCII follows
        plain = [chr(c) for c in range(33, 127) if not any(self._longest(chr(c) + chr(d))[0] for d in range(128))]
        self.run = re.compile(f"[{re.escape(''.join(plain))}]+(?![^\\x00-\\x7f])") if plain else re.compile(r"(?!)")

    def _longest(self, text: str) -> tuple[int, int]:
        """Bytes of the longest entry that ``text`` begins with (0: none), and where its replacement begins."""
        found, place, unit = (0, 0), 0, self.units[0]
        for length, byte in enumerate(text.encode(), 1):
            place ^= (unit >> 10 << ((unit & 512) >> 6)) ^ byte
            unit = self.units[place] if place < len(self.units) else 0
            if unit & 0x800000FF != byte:
                break
            if unit & 256:
                leaf = place ^ unit >> 10 << ((unit & 512) >> 6)
                found = length, self.units[leaf] & 0x7FFFFFFF
        return found

    def chunks(self, text: str) -> Iterator[tuple[str, int]]:
        """Normalised pieces of ``text``, each with the number of source bytes it stands for."""
        at = 0
        while at < len(text):
            if run := self.run.match(text, at):
                for letter in run[0]:
                    yield letter, 1
                at = run.end()
                continue
            size, start = self._longest(text[at : at + 32])
            if size:
                yield self.texts[start : self.texts.index(0, start)].decode(), size
                at += len(text[at : at + 32].encode()[:size].decode())
            else:
                yield text[at], len(text[at].encode())
                at += 1


class PieceEncoder:
    """Encode texts as a SentencePiece model file does, without begin, end or sampling."""

    def __init__(self, path: str) -> None:
        self.whole = SentencePieceProcessor(model_file=path)
        model = self.whole.serialized_model_proto()
        spec = {}
        for field, value in _fields(model):
            if field == NORMALIZER:
                spec |= dict(_fields(value))
            elif field == TRAINER and dict(_fields(value)).get(SUFFIX_SPACES):
                raise ValueError("models that put spaces at the end of words are not supported")
        compiled = spec.get(CHARACTER_MAP, b"")
        self.characters = CharacterMap(compiled) if compiled else None
        self.prefix, self.trim = spec.get(DUMMY_PREFIX, 1), spec.get(TRIM_SPACES, 1)
        self.space = SPACE if spec.get(ESCAPE_SPACES, 1) else " "
        # the same model for texts that are already normalised: later fields of a message override earlier ones
        off = bytes([CHARACTER_MAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0, TRIM_SPACES << 3, 0, ESCAPE_SPACES << 3, 0])
        self.bare = SentencePieceProcessor(model_proto=model + bytes([NORMALIZER << 3 | 2, len(off)]) + off)
        names = [self.whole.id_to_piece(n) for n in range(len(self.whole))]
        self.is_byte = np.array([self.whole.is_byte(n) for n in range(len(names))])
        #: Bytes that each id stands for in a normalised text.
        self.bytes = [bytes([int(n[3:-1], 16)]) if b else n.encode() for n, b in zip(names, self.is_byte, strict=True)]
        self.sizes = np.array([len(b) for b in self.bytes])

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) where the source of it begins."""
        if self.characters is None and not self.trim:
            out = text.replace(" ", self.space)
            if self.prefix and text:
                out = self.space + out
            return out, self._aligned(text)
        done, sources, at, spaced = [], [], 0, bool(self.trim)
        for chunk, size in self.characters.chunks(text) if self.characters else ((c, len(c.encode())) for c in text):
            if spaced:
                chunk = chunk.lstrip(" ")
            if chunk:
                if self.prefix and not done:
                    done.append(self.space)
                    sources.append(at)
                done.append(chunk.replace(" ", self.space))
                sources.append(at)
                spaced = bool(self.trim) and chunk.endswith(" ")
            at += size
        if self.trim:
            while done and done[-1].endswith(self.space):
                done[-1] = done[-1].removesuffix(self.space)
                at = sources[-1]
                if not done[-1]:
                    done.pop()
                    sources.pop()
        sizes = [len(chunk.encode()) for chunk in done]
        return "".join(done), np.append(np.repeat(np.array(sources, np.int32), sizes), np.int32(at))

    def _aligned(self, text: str) -> np.ndarray:
        """Sources of a text in which only spaces are replaced."""
        data = np.frombuffer(text.encode(), np.uint8)
        width = len(self.space.encode())
        # the first byte of a character is the source of all of its bytes
        starts = np.maximum.accumulate(np.where(data & 0xC0 != 0x80, np.arange(len(data), dtype=np.int32), 0))
        out = np.repeat(starts, np.where(data == 32, width, 1)) if width > 1 else starts
        first = np.zeros(width if self.prefix and text else 0, np.int32)
        return np.concatenate([first, out, np.array([len(data)], np.int32)])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text, and the borders of their sources: piece n covers bytes ``[n]`` to ``[n + 1]``.

        Where one source character became several pieces, its last piece covers it and the others are empty.
        """
        normal = [self.normalise(text) for text in texts]
        ids = self.bare.encode([text for text, _ in normal], num_threads=1, return_type="numpy")
        borders = []
        for own, (text, source) in zip(ids, normal, strict=True):
            sizes = self.sizes[own]
            unknown = np.flatnonzero(own == self.whole.unk_id())
            if len(unknown):
                sizes[unknown] = self._unknown_sizes(text, own, unknown)
            borders.append(source[np.concatenate([[0], np.cumsum(sizes)])] if len(own) else np.zeros(0, np.int32))
        return ids, borders

    def _unknown_sizes(self, text: str, ids: np.ndarray, unknown: np.ndarray) -> list[int]:
        """Bytes behind unknown pieces, for models that don't spell unknown characters in bytes."""
        pieces = self.bare.encode(text, return_type=str)
        return [len(pieces[n].encode()) for n in unknown]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts of lists of ids."""
        return self.whole.decode(ids, num_threads=1) if ids else []


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, one for all tasks of a Python process."""
    return PieceEncoder(path)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.zeros(0, np.int32)]), pa.int32()))


def encode_pieces(docs: DataFrame, key: str, text: str, model: str) -> DataFrame:
    """Encode every text with the SentencePiece model file at ``model``.

    Returns ``key``, ``ids`` and ``borders``: piece ``n`` stands for the UTF-8
    bytes ``borders[n]`` to ``borders[n + 1]`` of the original text. A null or
    empty text has no ids and no borders. Each row is encoded on its own, so
    repeated rows give repeated results and an empty table gives none.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", 1 << 20)):
            ids, borders = piece_encoder(model).encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("key"), _lists(ids), _lists(borders)], ["key", "ids", "borders"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>, borders array<int>").withColumnRenamed("key", key)


def decode_pieces(encoded: DataFrame, ids: str, model: str, out: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` (an array of ints; null: none) stand for, as column ``out``."""
    schema = encoded.withColumn(out, F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int32)
            ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            texts = piece_encoder(model).decode(np.split(values, ends[:-1])) if len(batch) else []
            columns = {name: batch.column(name) for name in batch.schema.names} | {out: pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays([columns[field.name] for field in schema], schema.names)

    return encoded.mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: digests of its ids and of the text they give back.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; by default it is the folder that TOKENIZER_DIR names.
    """
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    encoded = encode_pieces(read_table(spark, base_dir, "documents"), "doc_id", "text", model)
    covered = F.coalesce(F.try_element_at("borders", F.lit(-1)), F.lit(0)).alias("bytes_covered")
    decoded = decode_pieces(encoded.select("doc_id", "ids", covered), "ids", model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "bytes_covered",
    )
