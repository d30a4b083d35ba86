"""Benchmark passages that leaked into a corpus, paraphrases included.

The passages span a latent semantic space, found by a randomised SVD of their
word weights. Every stretch of every document is projected into that space and
compared with all passages there. Near ones are then checked word by word: the
longest common subsequence must hold most of the passage, and its answer (the
last sentence, or the text given as such) must be there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tabfit.llm.batches import slices
from tabfit.llm.latent import latent_space
from tabfit.session import stored
from tabfit.sources import read_table

WORD = re.compile(r"\w+")
#: A document is compared in windows of WINDOW words, one every STEP words.
STEP, WINDOW = 8, 32
#: Longer passages are cut, so a window covers a good part of any.
PASSAGE = 64
#: Pairs of a step and a passage that are compared at a time.
CELLS = 1 << 19


def common_words(one: list[str], other: list[str]) -> int:
    """Length of the longest common subsequence of two word lists (bit-parallel)."""
    places: dict[str, int] = {}
    for at, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << at
    full = (1 << len(one)) - 1
    row = full
    for word in other:
        match = row & places.get(word, 0)
        if match:
            row = (row + match | row - match) & full
    return len(one) - row.bit_count()


def _passages(benchmark: DataFrame, item: str, text: str, answer: str | None) -> DataFrame:
    """Distinct passages of at most PASSAGE words: ``item``, ``words`` and the words of the ``answer``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, own, answers = [], [], []
            bodies = zip(batch.column("text").to_pylist(), batch.column("answer").to_pylist(), strict=True)
            for row, (body, said) in enumerate(bodies):
                words = WORD.findall(body.lower())
                parts = -(-len(words) // PASSAGE)
                sentences = [WORD.findall(part.lower()) for part in re.split(r"[.!?\n]+", body)]
                last = WORD.findall((said or "").lower()) or next((s for s in reversed(sentences) if s), [])
                for n in range(parts):
                    rows.append(row)
                    own.append(words[len(words) * n // parts : len(words) * (n + 1) // parts])
                    answers.append(last[-PASSAGE:] if n == parts - 1 else [])
            lists = [pa.array(words, pa.list_(pa.string())) for words in (own, answers)]
            items = batch.column("item").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([items, *lists], ["item", "words", "answer"])

    said = F.col(answer) if answer else F.lit(None).cast("string")
    rows = benchmark.where(F.col(text).isNotNull())
    rows = rows.select(F.col(item).alias("item"), F.col(text).alias("text"), said.alias("answer"))
    kind = benchmark.schema[item].dataType.simpleString()
    return rows.mapInArrow(split, f"item {kind}, words array<string>, answer array<string>").distinct()


def _blocks(passages: DataFrame, size: int) -> Iterator[list[tuple]]:
    """Bring the passages to the driver in blocks of about ``size``, one at a time."""
    blocks = -(-passages.count() // size)
    for n in range(blocks):
        own = passages.where(F.pmod(F.xxhash64(*passages.columns), F.lit(blocks)) == n).collect()
        if own:
            yield [tuple(row) for row in own]


class Passages(NamedTuple):
    """Passages in their latent space.

    ``directions`` has a row for each term, and one of zeros for words that no
    passage has. ``latent`` has a row for each passage, of length 1, and
    ``lengths`` what they were before.
    """

    passages: list[tuple]
    names: pa.Array
    terms: dict[str, int]
    directions: np.ndarray
    latent: np.ndarray
    lengths: np.ndarray

    def projected(self, places: np.ndarray) -> np.ndarray:
        """Latent vector of each step (row) of ``places``, term numbers or -1."""
        columns = places.reshape(-1, STEP).T
        out = self.directions[columns[0]]
        for column in columns[1:]:
            out += self.directions[column]
        return out


def _latent(spark: SparkSession, passages: list[tuple], kind: pa.DataType) -> Passages:
    """Weigh the passages' words by their rarity among the passages, and find their latent space.

    The space grows with the square root of the passages, so that different ones stay apart.
    """
    terms = {word: n for n, word in enumerate(sorted({word for _, words, _ in passages for word in words}))}
    own = [np.array([terms[word] for word in words], np.int32) for _, words, _ in passages]
    held = np.bincount(np.concatenate([np.unique(words) for words in own]), minlength=len(terms))
    weights = np.log((len(own) + 1) / held)
    starts = np.cumsum([0, *map(len, own)])
    entries = pa.table({
        "terms": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(own))),
        "weights": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(weights[np.concatenate(own)])),
    })
    space = latent_space(spark.createDataFrame(entries), len(terms), int(9 * np.sqrt(len(own))) + 8)
    directions = np.vstack([space * weights[:, None], np.zeros(space.shape[1])]).astype(np.float32)
    latent = np.add.reduceat(directions[np.concatenate(own)], starts[:-1])
    lengths = np.linalg.norm(latent, axis=1) + 1e-6
    names = pa.array([name for name, _, _ in passages], kind)
    return Passages(passages, names, terms, directions, latent / lengths[:, None], lengths)


def find_leaks(
    docs: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, passage: str, answer: str | None = None,
    least_cosine: float = 0.35, least_share: float = 0.28, least_common: float = 0.6, block: int = 5_000,
) -> DataFrame:
    """Find the benchmark items that documents contain, word for word or paraphrased.

    Returns ``key``, ``item``, ``cosine`` (of the passage and a stretch of the
    text, in the latent space) and ``common`` (the share of the passage's words
    found in order), once for each pair, by its best passage. Stretches below
    ``least_cosine``, or that reach less than ``least_share`` of the passage's
    length in its direction, are not checked for its words.
    Words compare without case and punctuation. Null texts hold nothing; items
    without words are passed over. A benchmark of more than ``block`` passages
    is compared in blocks, so what the driver and tasks hold of it is bounded.
    """
    spark = docs.sparkSession
    kinds = f"key {docs.schema[key].dataType.simpleString()}, item {benchmark.schema[item].dataType.simpleString()}"
    schema = f"{kinds}, cosine double, common double"
    passages = stored(_passages(benchmark, item, passage, answer), "passages")
    plain = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    found = plain.where("false").select("key", F.lit(None).cast(benchmark.schema[item].dataType).alias("item"),
                                        F.lit(0.0).alias("cosine"), F.lit(0.0).alias("common"))
    for own in _blocks(passages, block):
        known = spark.sparkContext.broadcast(_latent(spark, own, to_arrow_type(benchmark.schema[item].dataType)))
        found = found.union(plain.mapInArrow(_searched(known, least_cosine, least_share, least_common), schema))
    best = found.groupBy("key", "item").agg(F.max("cosine").alias("cosine"), F.max("common").alias("common"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), "cosine", "common")


def _searched(model: Broadcast, least_cosine: float, least_share: float, least_common: float):
    """Task function: compare all windows of every text with all passages, and check the near ones."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Passages = model.value
        # so many steps are compared at a time; a window reaches over the steps after them
        several, beyond = -(-CELLS // len(known.passages)), WINDOW // STEP - 1
        for part in (part for batch in batches for part in slices(batch, "text", 1 << 19)):
            texts = [WORD.findall(t.lower()) for t in part.column("text").to_pylist()]
            # every text fills whole steps; the unused places count nothing
            steps = np.array([-(-len(words) // STEP) for words in texts])
            places = np.full(int(steps.sum()) * STEP, -1)
            at = np.cumsum(steps) - steps
            for words, begin in zip(texts, at * STEP, strict=True):
                places[begin : begin + len(words)] = [known.terms.get(word, -1) for word in words]
            owner = np.repeat(np.arange(len(texts)), steps)
            hits: dict[tuple[int, int], tuple[float, float]] = {}
            for first in range(0, len(owner), several):
                rows = owner[first : first + several + beyond]
                steps_held = known.projected(places[first * STEP : (first + several + beyond) * STEP])
                window = steps_held.copy()
                for shift in range(1, beyond + 1):
                    window[:-shift] += steps_held[shift:] * (rows[shift:] == rows[:-shift])[:, None]
                window = window[:several]
                reached = window @ known.latent.T
                length = np.linalg.norm(window, axis=1)
                step, n = np.nonzero(reached > least_share * known.lengths)
                likely = reached[step, n] > least_cosine * length[step]
                seen = -1
                for step, n in zip(step[likely].tolist(), n[likely].tolist(), strict=True):
                    if step != seen:
                        seen, row = step, int(rows[step])
                        begin = (first + step - int(at[row])) * STEP
                        around = set(texts[row][max(0, begin - PASSAGE) : begin + WINDOW + PASSAGE])
                    _, words, answer = known.passages[n]
                    # words that are not there at all need no comparison in order
                    if sum(map(around.__contains__, words)) < least_common * len(words):
                        continue
                    near = texts[row][max(0, begin - len(words)) : begin + WINDOW + len(words)]
                    common = common_words(words, near) / len(words)
                    if common >= least_common and common_words(answer, near) >= least_common * len(answer):
                        cosine = float(reached[step, n] / length[step])
                        hits[row, n] = max(hits.get((row, n), (0.0, 0.0)), (common, cosine))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key").take(pa.array([row for row, _ in hits], pa.int64())),
                    known.names.take(pa.array([n for _, n in hits], pa.int64())),
                    pa.array([c for _, c in hits.values()], pa.float64()), pa.array([c for c, _ in hits.values()], pa.float64()),
                ],
                ["key", "item", "cosine", "common"],
            )

    return search


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains."""
    docs, benchmark = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    return find_leaks(docs, "doc_id", "text", benchmark, "item_id", "text")
