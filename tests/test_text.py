import pytest
from pyspark.sql import functions as F

from rivulet.functions.text import strip_whitespace, text_column, tokens, utf8_text
from rivulet.operators.wordcount import explode_tokens, word_counts


def _tokens(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return [r.word for r in explode_tokens(df, "value").collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a  b", ["a", "", "b"]),
        (" a ", ["", "a", ""]),
        ("", [""]),
        ("a\tb\nc", ["a\tb\nc"]),
        ("Go go go,", ["Go", "go", "go,"]),
        ("x y　z", ["x y　z"]),
    ],
)
def test_split_at_single_spaces_only(spark, text, expected):
    assert _tokens(spark, [text]) == expected


def test_null_text_gives_no_token(spark):
    df = spark.createDataFrame([(None,), ("a",)], "value string")
    assert [r.word for r in explode_tokens(df, "value").collect()] == ["a"]


def test_word_counts_keep_case_and_empty_tokens(spark):
    df = spark.createDataFrame([("Go go go,",), ("go  go",), (None,)], "value string")
    got = {r.word: r["count"] for r in word_counts(df, "value").collect()}
    assert got == {"Go": 1, "go": 3, "go,": 1, "": 1}


def test_utf8_decoding_replaces_ill_formed_bytes_like_python(spark):
    samples = [b"a\xffb", b"\xe2\x82", b"ok", b"", b"\xf0\x9f\x98\x80", b"\xc3\x28", None]
    df = spark.createDataFrame([(bytearray(s) if s is not None else None,) for s in samples], "v binary")
    got = [r.t for r in df.select(utf8_text(F.col("v")).alias("t")).collect()]
    assert got == [s.decode("utf-8", "replace") if s is not None else None for s in samples]


def test_different_bad_bytes_group_together(spark):
    # Two different ill-formed bytes both decode to U+FFFD: one word.
    df = spark.createDataFrame([(bytearray(b"\xff"),), (bytearray(b"\xfe"),)], "v binary")
    rows = word_counts(df, "v").collect()
    assert [(r.word, r["count"]) for r in rows] == [("�", 2)]


def test_strip_removes_unicode_white_space_at_ends_only(spark):
    df = spark.createDataFrame([(" \t a  b 　",), (" \t ",), ("x",)], "s string")
    got = [r.s for r in df.select(strip_whitespace(F.col("s")).alias("s")).collect()]
    assert got == ["a  b", "", "x"]


def test_text_expression_types(spark):
    df = spark.createDataFrame([(1, bytearray(b"hi"))], "n bigint, b binary")
    assert df.select(text_column(df, "n + 1")).first()[0] == "2"
    assert df.select(text_column(df, "b")).first()[0] == "hi"
    with pytest.raises(ValueError):
        text_column(df, "array(n)")
    with pytest.raises(ValueError):
        text_column(df, "map('k', n)")


def test_tokens_keeps_trailing_empty(spark):
    df = spark.createDataFrame([("a ",)], "s string")
    assert df.select(tokens(F.col("s"))).first()[0] == ["a", ""]


def test_tokens_equal_python_split_on_any_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from([" ", "a", "B", "\t", "\n", " ", "　", "﻿", "é", "状", ","])
    texts = st.lists(st.text(alphabet=alphabet, max_size=12), min_size=1, max_size=25)

    @settings(max_examples=15, deadline=None)
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "value string")
        got = sorted(r.word for r in explode_tokens(df, "value").collect())
        assert got == sorted(t for v in values for t in v.split(" "))

    check()
