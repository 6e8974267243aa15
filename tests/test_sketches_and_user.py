import random
from collections import Counter

from pyspark.sql import functions as F

from streamlens.operators import user
from streamlens.operators.sketches import frequent_items
from streamlens.operators.user import apply_combiner, apply_filter, apply_function, apply_table_function, tap


def test_frequent_items_meet_their_bounds(spark):
    rng = random.Random(5)
    # A skewed vocabulary: one item a third of the stream, a long tail.
    items = ["hot"] * 3000 + [f"w{int(rng.paretovariate(1.1))}" for _ in range(6000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(w,) for w in items], "word string").repartition(6)
    support, error = 0.01, 0.002
    got = {r["word"]: r["est_count"] for r in frequent_items(df, "word", support, error).collect()}
    truth = Counter(items)
    n = len(items)
    for w, f in truth.items():
        if f >= support * n:
            assert w in got
        if f < (support - 2 * error) * n:
            assert w not in got
    for w, est in got.items():
        assert truth[w] - error * n <= est <= truth[w]


def test_combiner_equals_builtin_sum(spark):
    rows = [(k % 3, None if k % 11 == 0 else k * 1_000_000_000) for k in range(200)]
    df = spark.createDataFrame(rows, "g long, v long").repartition(5)
    got = apply_combiner(df, ["g"], "v", 0, lambda a, b: a + b, "total")
    builtin = df.groupBy("g").agg(F.coalesce(F.sum("v"), F.lit(0)).alias("total"))
    assert sorted(got.collect()) == sorted(builtin.collect())


def test_combiner_keeps_large_numbers_exact(spark):
    df = spark.createDataFrame([(1, 9007199254740993), (1, None), (2, None)], "g long, v long").coalesce(1)
    got = apply_combiner(df, ["g"], "v", 0, lambda a, b: a + b, "total")
    assert sorted(got.collect()) == [(1, 9007199254740993), (2, 0)]


def test_combiner_folds_many_keys_in_few_python_calls(spark):
    # 60,000 keys of two rows each; a Python call with its own table per key would take minutes.
    df = spark.range(0, 120_000, 1, 4).select((F.col("id") % 60_000).alias("g"), F.col("id").alias("v"))
    got = apply_combiner(df, ["g"], "v", 0, lambda a, b: a + b, "total")
    assert "FlatMapGroupsInPandas" not in got._jdf.queryExecution().toString()
    assert got.filter("total != 2 * g + 60000").count() == 0
    assert got.count() == 60_000


def test_combiner_hands_partials_on_and_merges_them(spark, monkeypatch):
    monkeypatch.setattr(user, "HELD_KEYS", 1)
    df = spark.range(0, 50_000, 1, 2).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    got = apply_combiner(df, ["g"], "v", 0, lambda a, b: a + b, "total")
    assert sorted(got.collect()) == sorted(df.groupBy("g").agg(F.sum("v")).collect())


def test_combiner_keeps_keys_exact(spark):
    # Large ids beside a null, not-a-number beside null, and the hour that clocks in Berlin show twice.
    rows = [(9007199254740993, float("nan"), 1729987200, 1), (9007199254740992, float("nan"), 1729987200, 2),
            (None, None, 1729987200, 4), (None, float("nan"), 1729990800, 8), (None, None, 1729990800, 16),
            (None, None, 1729987200, 32)]
    df = (spark.createDataFrame(rows, "id long, x double, s long, v long").coalesce(1)
          .select("id", "x", F.timestamp_seconds("s").alias("at"), "v"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        for keys in (["id"], ["x"], ["at"], ["at", "id"]):
            got = apply_combiner(df, keys, "v", 0, lambda a, b: a + b, "total")
            want = df.groupBy(*[c for c in df.columns if c in keys]).agg(F.sum("v").alias("total"))
            assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_combiner_folds_text(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "zz"), ("b", None), (None, "y")], "g string, v string").repartition(3)
    got = apply_combiner(df, ["g"], "v", "", max, "last", "string")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([("a", "zz"), ("b", ""), (None, "y")], key=str)


def test_user_function_and_filter_equal_builtins(spark):
    df = spark.createDataFrame([(2147483000, 1000), (-4, None), (3, 5), (None, 1)], "a int, b int")
    summed = apply_function(df, lambda a, b: a.astype("Int64") + b.astype("Int64"), ["a", "b"], "d", "long")
    assert sorted(summed.collect(), key=str) == sorted(
        df.withColumn("d", F.col("a").cast("long") + F.col("b").cast("long")).collect(), key=str)
    kept = apply_filter(df, lambda a: (a.astype("Int64") % 2) == 0, ["a"])
    assert sorted(kept.collect(), key=str) == sorted(df.filter(F.col("a") % 2 == 0).collect(), key=str)


def test_table_function_emits_rows_per_input(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "id long, t string")

    def words(text):
        for i, w in enumerate((text or "").split(" ") if text is not None else []):
            yield i, w
    out = apply_table_function(df, words, "t", ["id"], "pos int, word string", name="test_words")
    assert sorted(map(tuple, out.collect())) == [(1, 0, "a"), (1, 1, "b"), (3, 0, "")]


def test_tap_leaves_rows_unchanged_and_records_metrics(spark):
    df = spark.createDataFrame([(1, None), (None, 2), (3, 4)], "a int, b int")
    observed, obs = tap(df, "t", {"rows": F.count(F.lit(1)),
                                  "null_a": F.count(F.when(F.col("a").isNull(), 1))})
    assert sorted(observed.collect(), key=str) == sorted(df.collect(), key=str)
    assert obs.get == {"rows": 3, "null_a": 1}
