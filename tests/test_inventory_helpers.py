import datetime as dt

from streamlens.operators.relational import (count_with_lookup, counts_as_text, counts_from_text, drop_header,
                                             first_sorted, sort_rows, sum_by, union_all)
from streamlens.plans import words

from .conftest import rows_of


def test_a_request_sums_the_totals_of_its_known_words(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up sentences and requests for the test.
    sent = spark.createDataFrame([(1, "spout_a", base, "a b a"), (2, "spout_b", base, "b c"),
                                  (3, "file", base, "a a a")],
                                 "sentence_id long, source string, emitted_at timestamp, sentence string")
    later = base + dt.timedelta(hours=1)
    req = spark.createDataFrame([(1, later, "a a zz"), (2, later, None), (3, later, "")],
                                "request_id long, requested_at timestamp, args string")
    totals = words.lookup_counts(sent, req)
    assert [tuple(r)[1:] for r in totals.where("request_id = 1").orderBy("pos").collect()] == [(0, "a", 2), (1, "a", 2), (2, "zz", None)]
    assert rows_of(words.lookup_totals(totals, req)) == [(1, 4), (2, 0), (3, 0)]


def test_small_helpers(spark):
    df = spark.createDataFrame([("ID", 1), ("id", 2), ("x", 3), ("y", None)], "k string, n long")
    assert [r.k for r in drop_header(df, "k").collect()] == ["x", "y"]
    text = counts_as_text(df, "n")
    assert dict(text.dtypes)["n"] == "string"
    back = counts_from_text(text.union(spark.createDataFrame([("z", "x1")], "k string, n string")), "n")
    assert [r.n for r in back.orderBy("k").collect()] == [1, 2, 3, None, None]
    assert [r.k for r in sort_rows(df, "n").collect()] == ["x", "id", "ID", "y"]
    assert [r.k for r in first_sorted(df, "k", 2).collect()] == ["ID", "id"]
    assert union_all(df, df).count() == 8
    assert sorted(sum_by(union_all(df, df), "k", "n").collect())[0].n == 2
    lookup = spark.createDataFrame([("x", "X1"), ("x", "X2")], "k string, d string")
    joined = count_with_lookup(df, lookup, "k", "c")
    assert sorted((r.k, r.c, r.d) for r in joined.collect() if r.k == "x") == [("x", 1, "X1"), ("x", 1, "X2")]
