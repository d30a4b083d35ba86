"""Language identification of whole texts, with language spans for mixed ones.

Each word is scored for every language by the byte n-grams it contains. The
writing system of a word narrows the languages it may belong to. A Viterbi
pass over the words of a text, with a penalty for each change of language,
then labels spans; the language with most letters is the text's own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm.batches import held_out, sampled, slices, utf8
from tabfit.sources import read_table

#: First code points of ranges that share a writing system, and the system's number; 0 is none.
SCRIPTS = (
    (0x00, 0), (0x41, 1), (0x5B, 0), (0x61, 1), (0x7B, 0), (0xC0, 1), (0x250, 0), (0x370, 2),
    (0x400, 3), (0x530, 4), (0x590, 5), (0x600, 6), (0x700, 0), (0x900, 7), (0x980, 8), (0xE00, 9),
    (0xE80, 0), (0x10A0, 10), (0x1100, 11), (0x1200, 0), (0x1E00, 1), (0x1F00, 2), (0x2000, 0),
    (0x3040, 12), (0x3100, 0), (0x3400, 13), (0xA000, 0), (0xAC00, 11), (0xD7B0, 0), (0x20000, 13),
    (0x32000, 0),
)
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NUMBERS = np.array([number for _, number in SCRIPTS], np.uint8)
SCRIPT_COUNT = int(SCRIPT_NUMBERS.max()) + 1

GRAM_BUCKETS = 1 << 16
#: Numbers of languages.
NUMBER = np.uint16
#: White space put after every text, so that its last letters are scored without those of the next one.
APART = "   "
#: Bytes of text labelled at a time.
PART = 4 << 20
#: Bytes whose n-grams are looked up at a time; the scores of each take many times its size.
PIECE = 1 << 17
UNDETERMINED = "und"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their n-gram scores (bucket by language) and the scripts each is written in."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes that start at each position, letters in lower case."""
    low = np.concatenate([LOWER[data], np.full(3, 32, np.uint8)]).astype(np.uint32)
    joined = low[:-3] | low[1:-2] << np.uint32(8) | low[2:-1] << np.uint32(16) | low[3:] << np.uint32(24)
    return (joined * np.uint32(2654435761)) >> np.uint32(16)


def _scripts(data: np.ndarray) -> np.ndarray:
    """Writing system of the character that starts at each byte; 0 inside characters."""
    found = SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, np.arange(128), side="right") - 1]
    out = np.where(data < 128, found[np.minimum(data, 127)], 0).astype(np.uint8)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
        first, second, third, fourth = (padded[lead + i] for i in range(4))
        point = np.where(
            first < 0xE0,
            (first & 0x1F) << 6 | second & 0x3F,
            np.where(
                first < 0xF0,
                (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F,
                (first & 0x07) << 18 | (second & 0x3F) << 12 | (third & 0x3F) << 6 | fourth & 0x3F,
            ),
        )
        out[lead] = SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, point, side="right") - 1]
    return out


def _words(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start of every word; a text's end also ends its last word."""
    space = SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    firsts = ends[:-1][ends[:-1] < ends[1:]]
    begins[firsts] = ~space[firsts]
    return np.flatnonzero(begins)


def fit_languages(docs: DataFrame, text: str, lang: str, key: str, sample_rows: int = 20_000) -> LanguageModel:
    """Learn n-gram scores from labelled texts.

    At most about ``sample_rows`` labelled rows are used, chosen by a hash of
    ``key``; rows with a null text or language are passed over. Without any
    labelled row the model knows no language and labels every text ``und``.
    """
    rows = sampled(docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()), key, sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in set(names):
                own = batch.filter(pa.array(names == name))
                for part in slices(own, "text", PIECE):
                    data, ends = utf8(part.column("text"))
                    inside = np.ones(len(data), bool)
                    inside[ends[1:, None] - np.arange(1, len(APART) + 1)] = False
                    seen = totals.setdefault(name, np.zeros(GRAM_BUCKETS + SCRIPT_COUNT, np.int64))
                    seen[:GRAM_BUCKETS] += np.bincount(_grams(data)[inside], minlength=GRAM_BUCKETS)
                    seen[GRAM_BUCKETS:] += np.bincount(_scripts(data), minlength=SCRIPT_COUNT)
        for name, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "slot": used, "n": seen[used]})

    counted = (
        rows.select(F.col(lang).cast("string").alias("lang"), F.concat(text, F.lit(APART)).alias("text"))
        .mapInArrow(count, "lang string, slot long, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counted["lang"].unique())
    table = np.zeros((GRAM_BUCKETS + SCRIPT_COUNT, len(languages)))
    table[counted["slot"].to_numpy(int), np.searchsorted(languages, counted["lang"].to_numpy(str))] = counted["n"]
    grams = table[:GRAM_BUCKETS] + 0.5
    grams = np.log(grams / grams.sum(axis=0))
    written = table[GRAM_BUCKETS:]
    scripts = written >= 0.01 * written[1:].sum(axis=0)
    if languages:
        grams -= grams.mean(axis=1, keepdims=True)
    return LanguageModel(list(map(str, languages)), grams.astype(np.float32), scripts)


def _word_scores(model: LanguageModel, data: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Score of each word (row) for each language (column), from the bytes up to the next word or the text's end."""
    borders = np.union1d(starts, ends[1:] - len(APART))
    scores = np.empty((len(borders), len(model.languages)), np.float32)
    script = np.empty(len(borders), np.uint8)
    cuts = np.unique(np.append(np.searchsorted(borders, np.arange(0, len(data), PIECE)), len(borders)))
    for first, end in zip(cuts, cuts[1:], strict=False):
        low, high = borders[first], borders[end] if end < len(borders) else len(data)
        piece, at = data[low : high + 3], borders[first:end] - low
        scores[first:end] = np.add.reduceat(model.grams[_grams(piece)[: high - low]], at, axis=0)
        script[first:end] = np.maximum.reduceat(_scripts(piece)[: high - low], at)
    word = np.searchsorted(borders, starts)
    scores, script = scores[word], script[word]
    allowed = model.scripts[script]
    allowed |= ~allowed.any(axis=1, keepdims=True) | (script == 0)[:, None]
    scores[~allowed] -= 50
    return scores


def _best_path(scores: np.ndarray, ends: np.ndarray, penalty: float) -> np.ndarray:
    """Language of every word on the best path of each text.

    All texts advance word by word together, longest first, so each step
    handles one word of every text that still has one.
    """
    lengths = np.diff(ends)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = ends[:-1][order], lengths[order]
    came = np.zeros(scores.shape, NUMBER)
    own = np.arange(scores.shape[1], dtype=NUMBER)
    alive = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    total = np.zeros((len(lengths), scores.shape[1]), np.float64)
    for step, n in enumerate(alive.tolist()):
        at, now = begin[:n] + step, total[:n]
        if step:
            best = now.argmax(axis=1)
            switched = now[np.arange(n), best] - penalty
            change = switched[:, None] > now
            came[at] = np.where(change, best[:, None], own)
            now = np.where(change, switched[:, None], now)
        total[:n] = now + scores[at]
    path = np.zeros(len(scores), NUMBER)
    state = total.argmax(axis=1)
    for step in range(len(alive) - 1, -1, -1):
        at = begin[: alive[step]] + step
        path[at] = state[: alive[step]]
        state[: alive[step]] = came[at, path[at]]
    return path


def label_languages(
    docs: DataFrame, model: LanguageModel, key: str, text: str, switch_penalty: float = 12.0
) -> DataFrame:
    """Label every text with its language.

    Returns ``key``, ``lang_pred``, ``score`` (the share of the text's bytes
    in words labelled so) and ``spans``: an array of (start, length, lang) in
    UTF-8 bytes, where neighbouring words of one language form a span. A null
    text, or one without a letter, is ``und`` with score 0 and no spans.
    Repeated rows are labelled alike; an empty table gives an empty result.
    """
    spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("lang", pa.string())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for part in (part for batch in batches for part in slices(batch, "text", PART)):
            data, ends = utf8(part.column("text"))
            starts = _words(data, ends)
            words = np.searchsorted(starts, ends)
            share = np.zeros(len(part))
            winner = np.full(len(part), len(model.languages))
            firsts = np.zeros(0, np.int64)
            marks, path = words * 0, np.zeros(0, NUMBER)
            if len(starts) and model.languages:
                path = _best_path(_word_scores(model, data, ends, starts), words, switch_penalty)
                owner = np.searchsorted(words, np.arange(len(starts)), side="right") - 1
                stops = np.minimum(np.append(starts[1:], len(data)), ends[owner + 1] - len(APART))
                size = np.zeros((len(part), len(model.languages)))
                np.add.at(size, (owner, path), stops - starts)
                known = part.column("lettered").to_numpy(zero_copy_only=False).astype(bool) & (size.sum(axis=1) > 0)
                winner = np.where(known, size.argmax(axis=1), winner)
                share = np.where(known, size.max(axis=1) / np.maximum(size.sum(axis=1), 1), 0.0)
                new = np.ones(len(path), bool)
                new[1:] = (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])
                new &= known[owner]
                firsts = np.flatnonzero(new)
                marks = np.searchsorted(firsts, words)
                last = np.append(firsts[1:], len(path)) - 1
                last = np.minimum(last, words[owner[firsts] + 1] - 1) if len(firsts) else last
            begin = starts[firsts] - ends[owner[firsts]] if len(firsts) else firsts
            length = stops[last] - starts[firsts] if len(firsts) else firsts
            found = pa.StructArray.from_arrays(
                [
                    pa.array(begin, pa.int32()),
                    pa.array(length, pa.int32()),
                    pa.array(names[path[firsts]] if len(firsts) else [], pa.string()),
                ],
                names=["start", "length", "lang"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key"),
                    pa.array(names[winner], pa.string()),
                    pa.array(share),
                    pa.ListArray.from_arrays(pa.array(marks, pa.int32()), found).cast(spans),
                ],
                names=["key", "lang_pred", "score", "spans"],
            )

    rows = docs.select(
        F.col(key).alias("key"),
        F.concat(F.coalesce(text, F.lit("")), F.lit(APART)).alias("text"),
        F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    )
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, lang_pred string, score double, spans array<struct<start:int,length:int,lang:string>>"
    return rows.mapInArrow(label, schema).withColumnRenamed("key", key)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by a model learned from the documents that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_languages(docs.where(~held_out("doc_id")), "text", "lang", "doc_id")
    labelled = label_languages(docs, model, "doc_id", "text")
    return labelled.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "spans")
