import math

from tabfit.operators.profiling import describe_columns, first_rows, missing_profile, row_count


def test_describe(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    row = describe_columns(df, ["v"]).first()
    assert (row.position, row.column_name, row.n, row.mean, row.min, row.max) == (1, "v", 2, 1.5, 1.0, 2.0)
    assert math.isclose(row.stddev, 0.7071067811865476)
    one = describe_columns(spark.createDataFrame([(5,)], "v int"), ["v"]).first()
    assert one.n == 1 and one.stddev is None
    none = describe_columns(spark.createDataFrame([(None,)], "v int"), ["v"]).first()
    assert none.n == 0 and none.mean is None and none.min is None


def test_missing_profile(spark):
    df = spark.createDataFrame(
        [("", 1.0, 1), (" ", float("nan"), None), (None, None, 3), ("?", 2.0, 4)], "s string, d double, i int"
    )
    rows = {r.column_name: r for r in missing_profile(df).collect()}
    assert (rows["s"].data_type, rows["s"].nulls, rows["s"].empties, rows["s"].nans) == ("string", 1, 1, 0)
    assert (rows["d"].data_type, rows["d"].nulls, rows["d"].empties, rows["d"].nans) == ("double", 1, 0, 1)
    assert (rows["i"].data_type, rows["i"].nulls) == ("int", 1)
    assert [r.position for r in missing_profile(df).collect()] == [1, 2, 3]


def test_first_rows_ordered(spark):
    df = spark.range(1000).selectExpr("(id * 7919) % 1000 AS k").repartition(7)
    assert [r.k for r in first_rows(df, 5, ["k"]).collect()] == [0, 1, 2, 3, 4]
    assert row_count(df).first().rows == 1000
