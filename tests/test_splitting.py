import math

from pyspark.sql import functions as F

from tabfit.operators.splitting import keyed_split, random_split, split_by_key, train_test_split


def test_keyed_split_is_stable_and_keeps_keys_together(spark):
    df = spark.range(20000).select((F.col("id") % 5000).alias("key"), F.col("id").alias("row"))
    a = {(r.key, r.row, r.part) for r in keyed_split(df, "key").collect()}
    b = {(r.key, r.row, r.part) for r in keyed_split(df.repartition(13), "key").collect()}
    assert a == b
    parts_per_key = {}
    for key, _, part in a:
        parts_per_key.setdefault(key, set()).add(part)
    assert all(len(p) == 1 for p in parts_per_key.values())
    train, test = split_by_key(df, "key")
    assert train.count() + test.count() == 20000
    assert train.join(test, "row").count() == 0
    share = sum(1 for k, p in parts_per_key.items() if p == {"train"}) / 5000
    assert abs(share - 0.7) < 4 * math.sqrt(0.21 / 5000)


def test_random_split_covers_input(spark):
    df = spark.range(10000).withColumn("x", F.col("id") * 2)
    out = random_split(df, (0.7, 0.3), 5043)
    rows = out.collect()
    assert sorted(r.id for r in rows) == list(range(10000))
    n_train = sum(1 for r in rows if r.part == "train")
    assert abs(n_train - 7000) <= 4 * math.sqrt(0.21 * 10000)


def test_null_keys_go_to_test(spark):
    df = spark.createDataFrame([(None,), (1,)], "key bigint")
    parts = [r.part for r in keyed_split(df, "key").orderBy("key").collect()]
    assert parts[0] == "test" and len(parts) == 2


def test_train_test_split_both_ways(spark):
    df = spark.range(5000).withColumn("key", F.col("id") % 1000)
    train, test = train_test_split(df, (0.7, 0.3), 5043, key="key")
    kt, ke = split_by_key(df, "key", 0.7, 5043)
    assert (train.count(), test.count()) == (kt.count(), ke.count())
    a, b = train_test_split(df, (0.7, 0.3), 5043)
    assert a.count() + b.count() == 5000 and a.join(b, "id").count() == 0
