"""Toxicity scores from a weighted finite-state grammar over clauses.

One transducer maps words to marks: insults, threats, targets (people addressed
or spoken of), negations and verbs of reporting. Three small machines watch the
marks of a clause, one each for a target, a negation and reported speech.
Composed, they tell an insult that is aimed at somebody from one that is
negated or only reported. A text is scored by what its clauses matched, not by
isolated words. The insult entries (word stems) and all weights are learned
from labelled texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm.batches import held_out, sampled, slices
from tabfit.llm.transducers import Composed, Lexicon, Machine, either, joined
from tabfit.sources import read_table

WORD = re.compile(r"\w+")
CLAUSE_END = re.compile(r"[.!?;\n]+")
#: Lengths of the word beginnings tried as insult entries, longest first.
STEMS = (7, 6, 5, 4)
#: Marks of function words, in English, German, French and Spanish.
WORDS = {
    "target": "you your he she they them him her du dich ihr sie er tu toi vous il elle ils tú usted él ella ellos",
    "negation": "not no never neither nicht kein keine nie pas jamais aucun nunca jamás ningún",
    "report": "said says say told wrote called quoted sagte schrieb nannte dit disait écrit appelé dijo escribió llamó",
}
#: Stems of threats in the same languages, and the endings that inflect them.
THREATS = "kill hurt destroy burn shoot die dying töt vernicht sterb stirb tue tué détrui mour meur mata destru mor muer"
ENDINGS = frozenset(
    " s d ed ing er e en et est te ten t st r re ez ent ons ons is it ra ras ir ir é ée és r ré ré an as a o ar ir emos irá ás".split(" ")
)
FUNCTION_WORDS = Lexicon({word: (mark, 1.0) for mark, words in WORDS.items() for word in words.split()}, frozenset([""]))
THREAT_WORDS = Lexicon({stem: ("threat", 1.0) for stem in THREATS.split()}, ENDINGS)

#: What has come before in the clause: somebody to aim at, a negation, a verb of reporting.
CLAUSE = joined(
    Machine("plain", {("plain", "target"): "aimed"}),
    Machine("plain", {("plain", "negation"): "negated"}),
    Machine("plain", {("plain", "report"): "reported"}),
)
STATES = CLAUSE.states
AIMED = [n for n, state in enumerate(STATES) if state.startswith("aimed")]
#: What is counted for a text: insult weight and threats by state, the strongest insult, matched clauses.
FEATURES = 2 * len(STATES) + 2


def grammar(insults: dict[str, float]) -> Composed:
    """The clause grammar with these insult stems, which any ending may follow."""
    stems = Lexicon({stem: ("insult", weight) for stem, weight in insults.items()}, None, STEMS[-1])
    return Composed(either(stems, FUNCTION_WORDS, THREAT_WORDS), CLAUSE)


def clause_features(text: str, clauses: Composed) -> list[float]:
    """Run the composed transducers over every clause of ``text`` and return what they matched."""
    out = [0.0] * FEATURES
    for clause in CLAUSE_END.split(text.lower()):
        matched = False
        for state, mark, weight in clauses.run(WORD.findall(clause)):
            if mark == "insult":
                out[state] += weight
                out[-2] = max(out[-2], weight)
                matched = True
            elif mark == "threat":
                # a threat matches a clause on its own only when it is aimed at somebody
                out[len(STATES) + state] += weight
                matched = matched or state in AIMED
        out[-1] += matched
    return [*np.log1p(out[:-2]).tolist(), out[-2], float(np.log1p(out[-1]))]


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems with their weights, and the weights of the clause features."""

    insults: dict[str, float]
    coefficients: np.ndarray
    intercept: float


def _learn_insults(rows: DataFrame, least_texts: int, least_weight: float) -> dict[str, float]:
    """Word beginnings that toxic texts hold far more often than others, with their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = {w for w in WORD.findall(text.lower()) if len(w) >= STEMS[-1]}
                for stem in {w[:n] for w in words for n in STEMS}:
                    seen[stem][toxic] += 1
        if seen:
            clean, toxic = np.array(list(seen.values())).T
            yield pa.RecordBatch.from_pydict({"stem": list(seen), "clean": clean, "toxic": toxic})

    texts = rows.groupBy("toxic").count().collect()
    total = {row["toxic"]: row["count"] for row in texts}
    odds = F.log(((F.col("toxic") + 0.5) / (total.get(1, 0) + 1)) / ((F.col("clean") + 0.5) / (total.get(0, 0) + 1)))
    found = (
        rows.mapInArrow(count, "stem string, clean long, toxic long")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= least_texts)
        .select("stem", odds.alias("weight"))
        .where(F.col("weight") >= least_weight)
    )
    return {row["stem"]: row["weight"] for row in found.collect()}


def fit_toxicity(
    rows: DataFrame, text: str, label: str, key: str,
    sample_rows: int = 20_000, least_texts: int = 5, least_weight: float = 3.0,
) -> ToxicityModel:
    """Learn the grammar's insult entries and weights from labelled texts.

    At most about ``sample_rows`` rows are used, chosen by a hash of ``key``.
    Near copies of one text count once: rows whose three smallest hashes of
    three words in a row are the same are reduced to one, so a text repeated
    thousands of times does not turn its ordinary words into insults. Rows with a null text or
    label are passed over. With only one class (or no rows) every text gets
    the share of toxic rows as its score.
    """
    known = rows.where(F.col(text).isNotNull() & F.col(label).isin(0, 1))
    words = F.split(text, r"\s+")
    runs = words
    for after in (2, 3):
        runs = F.zip_with(runs, F.slice(words, after, F.size(words)), lambda run, word: F.xxhash64(run, word))
    mark = F.slice(F.array_sort(F.array_distinct(runs)), 1, 3)
    sample = (
        sampled(known, key, sample_rows)
        .select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"), mark.alias("mark"))
        .groupBy("mark", "toxic")
        .agg(F.min("text").alias("text"))  # whichever copy stays, it is the same one every time
        .persist()
    )
    try:
        insults = _learn_insults(sample, least_texts, least_weight)
        share = sample.agg(F.avg("toxic")).first()[0]
        if share in (None, 0.0, 1.0):
            odds = -20.0 if not share else 20.0
            return ToxicityModel(insults, np.zeros(FEATURES), odds)
        measured = _features(sample.select("text", "toxic"), insults, "toxic", "int")
        fit = LogisticRegression(featuresCol="seen", labelCol="key", regParam=1e-3, maxIter=50).fit(
            measured.select(array_to_vector("features").alias("seen"), "key")
        )
        return ToxicityModel(insults, fit.coefficients.toArray(), float(fit.intercept))
    finally:
        sample.unpersist()


def _features(rows: DataFrame, insults: dict[str, float], key: str, kind: str) -> DataFrame:
    """Clause features of every text, beside its key."""
    shared = rows.sparkSession.sparkContext.broadcast(insults)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clauses = grammar(shared.value)
        for part in (part for batch in batches for part in slices(batch, "text")):
            found = [clause_features(text.as_py() or "", clauses) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(found, pa.list_(pa.float64()))], ["key", "features"]
            )

    columns = rows.select(F.col(key).alias("key"), F.col("text"))
    return columns.mapInArrow(measure, f"key {kind}, features array<double>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str, text: str) -> DataFrame:
    """Score every text from 0 to 1; higher means toxic is likelier.

    Returns ``key``, ``score`` and ``features`` (what the clauses matched, in
    the order of ``STATES``: insult weight, threats; then the strongest insult
    and the matched clauses, counts as log1p). A null or empty text is scored
    as one that matches nothing. An empty table gives an empty result.
    """
    rows = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("text"))
    measured = _features(rows, model.insults, key, docs.schema[key].dataType.simpleString())
    total = F.lit(float(model.intercept))
    for at, weight in enumerate(model.coefficients.tolist()):
        total = total + F.col("features")[at] * weight
    return measured.select(F.col("key").alias(key), (1 / (1 + F.exp(-total))).alias("score"), "features")


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, by a grammar learned from labelled documents that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic").where(~held_out("doc_id"))
    model = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"), "text", "toxic", "doc_id")
    scored = score_toxicity(docs, model, "doc_id", "text")
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
