import os

from tabfit.sources import cache_table, csv_headerless, csv_inferred, publish_view, text_lines


def write(path, name, text, newline=""):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", newline=newline) as f:
        f.write(text)


def test_csv_inferred_edge_cases(spark, workdir):
    write(workdir, "a.csv", ",a,b,c\r\n0,1,,?\r\n1,2.5,3,4\r\n\r\n")
    df = csv_inferred(spark, workdir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [
        ("_c0", "int"), ("a", "double"), ("b", "int"), ("c", "string")
    ]
    assert [tuple(r) for r in df.orderBy("_c0").collect()] == [(0, 1.0, None, "?"), (1, 2.5, 3, "4")]


def test_csv_quotes_and_explicit_schema(spark, workdir):
    # Made-up passenger names with a quoted comma, doubled quotes and padding.
    write(workdir, "p.csv", 'id,name,fare\n1,"Smith, ""Bo"" Mr.","?"\n2,"  pad  ",""\n3,,"7.25"\n')
    df = csv_inferred(spark, workdir)
    rows = {r.id: (r.name, r.fare) for r in df.collect()}
    assert rows == {1: ('Smith, "Bo" Mr.', "?"), 2: ("  pad  ", None), 3: (None, "7.25")}
    typed = csv_inferred(spark, workdir, schema="id bigint, name string, fare string")
    assert typed.schema["id"].dataType.simpleString() == "bigint"
    assert typed.count() == 3


def test_headerless_and_text_lines(spark, workdir):
    write(workdir, "f.txt", '5.1,3.5,"flos-aurea"\n4.9,,"  FLOS "\n')
    df = csv_headerless(spark, workdir)
    assert df.columns == ["_c0", "_c1", "_c2"]
    assert [tuple(r) for r in df.collect()] == [("5.1", "3.5", "flos-aurea"), ("4.9", None, "  FLOS ")]
    lines_dir = os.path.join(workdir, "lines")
    write(lines_dir, "l.txt", "head\r\n a \r\n\r\nmid\rline\nlast\r\n")
    got = [r.value for r in text_lines(spark, lines_dir).collect()]
    assert got == ["head", " a ", "", "mid\rline", "last"]


def test_shared_view_visible_from_other_session(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, s string")
    name = publish_view(df, "tabfit_test_view")
    other = spark.newSession()
    assert sorted(tuple(r) for r in other.sql(f"SELECT * FROM {name}").collect()) == [(1, "a"), (2, "b")]
    publish_view(df.filter("id = 2"), "tabfit_test_view")
    assert other.sql(f"SELECT count(*) FROM {name}").first()[0] == 1


def test_cache_table_releases(spark):
    df = spark.range(100)
    with cache_table(df) as kept:
        assert kept.is_cached and kept.count() == kept.count() == 100
    assert not df.is_cached
