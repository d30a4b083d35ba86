from tabfit.operators.cleaning import (
    binarize_label,
    cast_double,
    drop_columns,
    drop_incomplete,
    drop_marker_rows,
    filter_outcomes,
    parse_records,
    rename_columns,
    select_columns,
)


def test_cast_double_and_marker(spark):
    df = spark.createDataFrame([("1",), ("?",), (None,), ("",)], "v string")
    assert [r.v for r in cast_double(df, ["v"]).collect()] == [1.0, None, None, None]
    kept = drop_marker_rows(df, "v").collect()
    assert [r.v for r in kept] == ["1", None, ""]
    assert drop_marker_rows(df, 0).collect() == kept


def test_cast_double_types(spark):
    df = spark.createDataFrame([(3, True, " 4 ", 1.5)], "i int, b boolean, s string, d double")
    row = cast_double(df, ["i", "b", "s", "d"]).first()
    assert tuple(row) == (3.0, 1.0, 4.0, 1.5)
    assert [f.dataType.simpleString() for f in cast_double(df, ["i", "b", "s", "d"]).schema] == ["double"] * 4


def test_drop_incomplete_keeps_empty_strings(spark):
    df = spark.createDataFrame(
        [(1, 1.0, ""), (2, float("nan"), "x"), (3, None, "y"), (4, 2.0, None), (5, 3.0, "z")],
        "id int, x double, s string",
    )
    assert [r.id for r in drop_incomplete(df).collect()] == [1, 5]
    assert [r.id for r in drop_incomplete(df, ["x"]).collect()] == [1, 4, 5]


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert select_columns(df, ["c", "a"]).columns == ["c", "a"]
    assert drop_columns(df, ["b", "missing"]).columns == ["a", "c"]
    assert rename_columns(df, {"a": "x"}).columns == ["x", "b", "c"]


def test_binarize_and_outcomes(spark):
    df = spark.createDataFrame([(4,), (2,), (3,)], "class int")
    assert [r.label for r in binarize_label(df, "class", 4).collect()] == [1.0, 0.0, 0.0]
    scored = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 0.0, 1.0), (3, 1.0, 0.0), (4, 0.0, 0.0)], "id int, label double, prediction double"
    )
    assert [r.id for r in filter_outcomes(scored, correct=False).collect()] == [2, 3]
    assert [r.id for r in filter_outcomes(scored, correct=True, predicted=1.0).collect()] == [1]


NAMES = ["f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8", "f9", "cls"]


def test_parse_records_rejects_bad_lines(spark):
    # Made-up intake lines covering each way a line can be malformed.
    lines = [
        (1, "id,a,b,c,d,e,f,g,h,i,class"),         # header
        (2, "100,1,2,3,4,5,6,7,8,9,2"),             # good
        (3, "101, 1 ,2,3,4,5,6,7,8,9,4\r"),         # padded, CR line end: good
        (4, "102,1,2,3,4,5,?,7,8,9,2"),             # marker in field 6
        (5, "103,1,2,3,4,5,6,7,8,9,2,"),            # trailing empty field
        (6, ""),                                    # empty line
        (7, "104,1,2,3"),                           # short
        (8, "105,1,2,3,4,5,x5,7,8,9,2"),            # damaged
        (9, "106,?,2,3,4,5,6,7,8,9,2"),             # marker elsewhere
        (10, "100,1,2,3,4,5,6,7,8,9,2"),            # re-sent copy of line 2
        (11, "abc,1,2,3,4,5,6,7,8,9,4"),            # id is not checked
    ]
    df = spark.createDataFrame(lines, "line_id bigint, value string")
    parsed, rejected = parse_records(df, NAMES, keep=["line_id"])
    assert sorted(r.line_id for r in parsed.collect()) == [2, 3, 10, 11]
    assert sorted(r.line_id for r in rejected.collect()) == [1, 4, 5, 6, 7, 8, 9]
    row = parsed.filter("line_id = 3").first()
    assert tuple(row)[1:] == (1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 4.0)
