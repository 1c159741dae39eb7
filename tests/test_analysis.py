"""Analysis rules: token boundaries, lowercasing, over-long tokens, length norms."""

from pyspark.sql import functions as F

from inkdex.functions.text import quantize_length
from inkdex.operators.indexing import over_long_tokens, tokenize


def _tokens(spark, text):
    notes = spark.createDataFrame([(0, "n", None, text, None, None)],
                                  "notebook_id bigint, path string, title string, body string, "
                                  "mtime string, section string")
    t = tokenize(notes).filter(F.col("field") == "body").orderBy("pos").collect()
    return " ".join(f"{r['pos']}:{r['term']}" for r in t)


def test_token_boundaries_and_case(spark):
    assert _tokens(spark, "Hello, World!") == "0:hello 1:world"
    assert _tokens(spark, "don't foo_bar v1.2") == "0:don 1:t 2:foo 3:bar 4:v1 5:2"
    assert _tokens(spark, "Straße CAFÉ") == "0:straße 1:café"
    assert _tokens(spark, "ΟΔΟΣ") == "0:οδοσ"
    assert _tokens(spark, "日本語 x²") == "0:日本語 1:x²"


def test_long_tokens_leave_gaps(spark):
    assert _tokens(spark, "a " + "x" * 39 + " b") == "0:a 1:" + "x" * 39 + " 2:b"
    assert _tokens(spark, "a " + "x" * 40 + " b") == "0:a 2:b"
    assert _tokens(spark, "é" * 20) == ""


def test_empty_and_null_text(spark):
    assert _tokens(spark, "?!") == ""
    assert _tokens(spark, "") == ""
    assert _tokens(spark, None) == ""


def test_over_long_tokens_report_as_written(spark):
    notes = spark.createDataFrame([(0, "n", None, "a " + "Xy" * 20 + " b", None, None)],
                                  "notebook_id bigint, path string, title string, body string, "
                                  "mtime string, section string")
    r = over_long_tokens(notes).collect()
    assert [(x["pos"], x["token"], x["byte_length"]) for x in r] == [(1, "Xy" * 20, 40)]


def test_length_quantization(spark):
    cases = {0: 0, 39: 39, 40: 40, 41: 40, 42: 42, 55: 54, 56: 56, 59: 56, 60: 60,
             100: 96, 1000: 984, 20000: 18456}
    df = spark.createDataFrame([(k,) for k in cases], "dl bigint")
    got = {r["dl"]: r["q"] for r in df.select("dl", quantize_length(F.col("dl")).alias("q")).collect()}
    assert got == cases
