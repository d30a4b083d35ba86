"""Corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the session, the documents
the stage before it kept, and the folder of tables, and returns the documents
it keeps; the last returns where every piece of text goes. ``run`` applies all
of them, writing each result to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm.fingerprints import near_duplicates
from tabfit.llm.languages import UNDETERMINED, fit_languages, label_languages
from tabfit.llm.leaks import find_leaks
from tabfit.llm.packing import pack_documents
from tabfit.llm.suffixes import remove_repeats
from tabfit.llm.tokens import tokenizer_file
from tabfit.session import stored
from tabfit.sources import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a text or a letter.

    Where no document says its language, all others stay too.
    """
    model = fit_languages(docs, "text", "lang", "doc_id")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # the whole row goes along as the key, so nothing has to be joined to it afterwards
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return label_languages(rows, model, "row", "text").where(F.col("lang_pred") != UNDETERMINED).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id.

    Rows that repeat a doc_id count as copies of each other. Documents without a doc_id all stay.
    """
    groups = near_duplicates(docs, "doc_id", "text").where(F.col("doc_id").isNotNull())
    own = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first")
    )
    known = stored(own.where("rows > 1 or not first"), "copies")
    # fewer documents go than stay, so Spark can often send out their ids instead of moving all texts
    single = docs.join(known, "doc_id", "left_anti").select(docs.columns)
    again = docs.join(known.where("first"), "doc_id", "left_semi").select(docs.columns)
    return single.union(again.dropDuplicates(["doc_id"])) if known.where("first").take(1) else single


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take strings of 200 bytes that occur twice out of the texts; drop documents of which nothing is left."""
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    left = remove_repeats(docs, "doc_id", "text", whole_characters=True).where("n_removed = 0 or n_removed < n_bytes")
    columns = {name: F.col("row")[name] for name in docs.columns if name != "text"}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return left.select(*[(text if name == "text" else columns[name]).alias(name) for name in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    leaks = find_leaks(docs, "doc_id", "text", benchmark, "item_id", "text")
    found = stored(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 ids."""
    return pack_documents(docs, "doc_id", "text", tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
