"""Java-style split and trim against a small Python model of the JVM rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfline.functions.text import java_split, java_trim, only_char


def model_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


SEPARATORS = ["/", "-", " ", "(", "人", ": "]


def test_split_literals(spark):
    # Strings made up for the test.
    rows = [("a/b/",), ("//",), ("",), ("A/2001/9//",), ("A/2001/9/ ",), (None,), ("/a",), ("a\n/",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(java_split(F.col("s"), "/")).collect()]
    assert got == [["a", "b"], [], [""], ["A", "2001", "9"], ["A", "2001", "9", " "], None, ["", "a"], ["a\n"]]


def test_trim_keeps_wide_spaces(spark):
    rows = [("\t x 　 ",), (" y ",), ("\x00\x1fz\x20",), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(java_trim("s")).collect()]
    assert got == ["x 　", " y ", "z", ""]


def test_only_char(spark):
    rows = [("-",), ("---",), ("",), ("-5",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(only_char("s", "-")).collect()]
    assert got == [True, True, False, False, None]


alphabet = st.sampled_from(list("/a -(人:\t　") + [": ", "b", "\x00"])
texts = st.lists(alphabet, max_size=12).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=20, max_size=60))
def test_split_and_trim_match_model(spark, values):
    # Many generated rows go through one DataFrame per example.
    df = spark.createDataFrame([(v,) for v in values], "s string")
    cols = [java_split(F.col("s"), sep).alias(f"p{i}") for i, sep in enumerate(SEPARATORS)]
    out = df.select("s", *cols, java_trim("s").alias("t")).collect()
    for r in out:
        for i, sep in enumerate(SEPARATORS):
            assert r[f"p{i}"] == model_split(r["s"], sep), (r["s"], sep)
        assert r["t"] == model_trim(r["s"])
