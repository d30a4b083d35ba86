import hashlib

from pyspark.sql import functions as F

from tabfit.functions import all_present, decimal_text_to_double, key_fraction, nearest


def test_decimal_text(spark):
    cases = [
        ("7.25", 7.25), (" 7.25 ", 7.25), ("0", 0.0), ("\t3\r", 3.0), ("-2.5", -2.5),
        (".5", 0.5), ("5.", 5.0), ("1e3", 1000.0), ("?", None), ("", None), (None, None),
        ("N/A", None), ("12,5", None), ("x5", None), ("5d", None), ("NaN", None),
        ("Infinity", None), ("0x10", None), ("1 2", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(decimal_text_to_double("t")).collect()]
    assert got == [v for _, v in cases]


def test_key_fraction_matches_md5(spark):
    keys = [0, 1, 42, 10000019371, 2**40 + 7]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = [r[0] for r in df.select(key_fraction("k", 5043)).collect()]
    want = [int(hashlib.md5(f"5043:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in keys]
    assert got == want


def test_all_present_checks_nan_only_for_floats(spark):
    df = spark.createDataFrame(
        [(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, ""), (3.0, None)], "x double, s string"
    )
    kept = df.filter(all_present(df)).collect()
    assert [(r.x, r.s) for r in kept] == [(1.0, "a"), (2.0, "")]


def test_nearest_ties_go_low(spark):
    df = spark.createDataFrame([(3.0, 1.0, 1.0), (2.0, 2.0, 5.0)], "a double, b double, c double")
    idx, best = nearest([F.col("a"), F.col("b"), F.col("c")])
    got = [tuple(r) for r in df.select(idx, best).collect()]
    assert got == [(1, 1.0), (0, 2.0)]
