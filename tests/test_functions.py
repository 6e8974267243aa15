import pytest
from pyspark.sql import functions as F

from streamlens.functions.text import csv_split, field, has_unclosed_quote, tokens
from streamlens.operators.records import legacy_split, pad_empty_fields

# Tokenizer edge cases of the legacy single-space splitter (made-up text for the test).
TOKEN_CASES = [
    ("a  b  ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("  a", ["", "", "a"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("a\nb ", ["a\nb"]),
    ("a\tb \t", ["a\tb", "\t"]),
    ("The the THE", ["The", "the", "THE"]),
    ("café café", ["café", "café"]),
    (None, []),
]


@pytest.mark.parametrize("text,expected", TOKEN_CASES)
def test_tokens_follow_the_legacy_splitter(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(tokens("s")).first()[0] == expected


def _python_tokens(text):
    if text is None or (text != "" and text.strip(" ") == ""):
        return []
    return text.rstrip(" ").split(" ")


def test_tokens_match_a_python_splitter_on_random_text(spark):
    import random
    rng = random.Random(7)
    alphabet = ["a", "b", " ", "  ", "\t", "\n", "é", ""]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = dict(df.select("i", tokens("s").alias("t")).collect())
    assert all(got[i] == _python_tokens(t) for i, t in enumerate(texts))


# Made-up delimited lines for the test, including a deliberately unclosed quote.
CSV_CASES = [
    ('a,"b,c",d,,', ["a", "b,c", "d", None, None], False),
    ('"x,y"', ["x,y"], False),
    ('1,2,"3', None, True),
    ('"say ""hi""",2', ['say "hi"', "2"], False),
    ("", [None], False),
]


@pytest.mark.parametrize("line,fields,unclosed", CSV_CASES)
def test_quote_aware_fields(spark, line, fields, unclosed):
    df = spark.createDataFrame([(line,)], "l string").withColumn("f", csv_split("l"))
    row = df.select(F.size("f"), has_unclosed_quote("l"),
                    F.array(*[field("f", i) for i in range(5)])).first()
    assert row[1] == unclosed
    if fields is not None:
        assert row[0] == len(fields)
        assert row[2][:len(fields)] == fields


def test_legacy_split_pads_and_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a,,,b,,",), ("x,y",)], "l string")
    got = [r[0] for r in df.select(legacy_split(pad_empty_fields("l"))).collect()]
    assert got == [["a", " ", " ", " b"], ["x", "y"]]


def test_long_quoted_lines_split_in_linear_time(spark):
    many = ",".join(['"a,b"'] * 200_000)
    late = '"x"' + ",y" * 100_000
    df = spark.createDataFrame([(many,), (late,), ('\u0001a,"\u0001b,\n",c',)], "l string")
    got = df.select(F.size(csv_split("l")).alias("n"), F.get(csv_split("l"), F.lit(1)).alias("second")).collect()
    assert [tuple(r) for r in got] == [(200_000, '"a,b"'), (100_001, "y"), (3, '"\u0001b,\n"')]
