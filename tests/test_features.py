import random

from pyspark.sql import functions as F

from tabfit.operators.features import (
    assemble_features,
    features_array,
    frequency_index,
    index_column,
    index_labels,
    ordered_positions,
)


def test_assemble_repeats_and_booleans(spark):
    df = spark.createDataFrame([(1, True, 2.5)], "a int, b boolean, c double")
    row = features_array(assemble_features(df, ["a", "b", "a", "c"])).first()
    assert row.features == [1.0, 1.0, 1.0, 2.5]


def test_frequency_index_ties_by_text(spark):
    df = spark.createDataFrame([(9.0,), (10.0,), (42.0,), (42.0,), (None,)], "v double")
    got = {r.v: (r.rows, r.label_index) for r in frequency_index(df, "v").collect()}
    assert got == {42.0: (2, 0.0), 10.0: (1, 1.0), 9.0: (1, 2.0)}


def test_frequency_index_strings_by_code_point(spark):
    values = ["b", "B", " b", "a c", "a-c", "b", "B"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.s for r in frequency_index(df, "s").orderBy("label_index").collect()]
    assert got == ["B", "b", " b", "a-c", "a c"]


def test_ordered_positions_match_a_sort(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 50), f"t{rng.randint(0, 10**6):07d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "id int, cnt int, txt string").repartition(9)
    got = {r.id: r.position for r in ordered_positions(df, [F.desc("cnt"), F.asc("txt"), F.asc("id")]).collect()}
    want = {row[0]: i for i, row in enumerate(sorted(rows, key=lambda r: (-r[1], r[2], r[0])))}
    assert got == want


def test_index_column_attaches_labels_and_class_count(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",), ("z",), (None,)], "s string")
    dictionary = frequency_index(df, "s")
    indexed, classes = index_column(df, dictionary, "s")
    assert classes == 3
    got = sorted((r.s, r.label) for r in indexed.collect() if r.s is not None)
    assert got == [("x", 0.0), ("x", 0.0), ("y", 1.0), ("z", 2.0)]
    assert indexed.schema["label"].metadata["ml_attr"]["num_vals"] == 3


def test_index_labels(spark):
    df = spark.createDataFrame([(9.0,), (10.0,), (42.0,), (42.0,)], "v double")
    got = sorted((r.v, r.label) for r in index_labels(df, "v").collect())
    assert got == [(9.0, 2.0), (10.0, 1.0), (42.0, 0.0), (42.0, 0.0)]


def test_normalised_species(spark):
    from tabfit.plans.flowers import normalised_species

    # Made-up species spellings: case, padding, a no-break space, the unknown marker.
    values = ["flos-aurea", " FLOS-AUREA ", "Flos\u00a0aurea", "unknown", None]
    df = spark.createDataFrame([(v,) for v in values], "species string")
    got = [r[0] for r in df.select(normalised_species()).collect()]
    assert got == ["flos-aurea", "flos-aurea", "flos-aurea", None, None]
