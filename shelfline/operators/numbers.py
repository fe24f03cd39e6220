"""Whole text files of numbers: validation, per-file mean, global sum and count.

Tokens of a file: CRLF becomes one space, then the text is split on single spaces
(Java rules, trailing empty tokens dropped). A token is a number when, trimmed of
U+0000..U+0020, it is an optional '-', digits, and optionally '.' and digits.

Each file is one row, so every per-file result is computed with array
functions inside that row: no explode and no shuffle. A file of any size costs
one pass over its characters in the task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import java_split, java_trim

NUMBER_PATTERN = "^-?[0-9]+(\\.[0-9]+)?\\z"


def file_tokens(content: Column) -> Column:
    """Tokens of a file's text: CRLF as one space, split on single spaces."""
    return java_split(F.replace(content, F.lit("\r\n"), F.lit(" ")), " ")


def is_number(tok: Column) -> Column:
    """True for a token that is a number once trimmed."""
    return F.regexp_like(java_trim(tok), F.lit(NUMBER_PATTERN))


def assess_files(files: DataFrame, path: str = "file_path", content: str = "content") -> DataFrame:
    """Per file with a token: token count, sum, bad-token count and the first bad token.

    A file that is empty, or holds nothing but line ends and spaces, has no tokens, and so
    neither a mean nor anything to put right: it gives no row.
    """
    toks = file_tokens(F.col(content))
    staged = files.where(F.col(content).isNotNull() & (F.col(content) != "")).select(
        F.col(path).alias("file_path"), toks.alias("__t")
    )
    bad = F.filter(F.col("__t"), lambda t: ~is_number(t))
    total = F.aggregate(
        F.col("__t"),
        F.lit(0.0).cast("double"),
        lambda acc, t: acc + F.when(is_number(t), java_trim(t).cast("double")).otherwise(F.lit(0.0)),
    )
    return staged.where(F.size("__t") > 0).select(
        "file_path",
        F.size("__t").cast("bigint").alias("numbers"),
        total.alias("total"),
        F.size(bad).cast("bigint").alias("bad_tokens"),
        F.get(bad, 0).alias("first_bad"),
    )


def file_mean(assessed: DataFrame, strict: bool = False) -> DataFrame:
    """Files whose tokens are all numbers: token count and mean.

    With ``strict`` the job fails on the first file with a non-number token
    instead of leaving it to :func:`bad_files`.
    """
    if strict:
        assessed = assessed.withColumn(
            "bad_tokens",
            F.when(
                F.col("bad_tokens") > 0,
                F.raise_error(F.concat(F.lit("not a number: "), F.col("first_bad"), F.lit(" in "), F.col("file_path"))),
            ).otherwise(F.col("bad_tokens")),
        )
    return assessed.where(F.col("bad_tokens") == 0).select(
        "file_path", "numbers", (F.col("total") / F.col("numbers")).alias("mean")
    )


def bad_files(assessed: DataFrame) -> DataFrame:
    """Quarantine: files with at least one non-number token."""
    return assessed.where(F.col("bad_tokens") > 0).select("file_path", "bad_tokens", "first_bad")


def sum_count_global(assessed: DataFrame) -> DataFrame:
    """One row over the valid files: total of their numbers and how many; (0.0, 0) if none."""
    ok = assessed.where(F.col("bad_tokens") == 0)
    return ok.agg(
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum("numbers"), F.lit(0)).cast("bigint").alias("numbers"),
    )


def assess_lines(lines: DataFrame, path: str = "file_path", line: str = "value") -> DataFrame:
    """What :func:`assess_files` tells, from the lines of files of any size.

    Lines were split at every line feed; a carriage return before it belongs to the line end.
    Tokens are counted and added up per task before one row per task and file is exchanged. Of
    several tokens that are no numbers, the first in code-point order is named.
    """
    text = F.regexp_replace(F.col(line), "\\r\\z", "")
    tokens = F.when(text != "", java_split(text, " ")).otherwise(F.array().cast("array<string>"))
    bad = F.filter("__t", lambda t: ~is_number(t))
    total = F.aggregate(
        "__t", F.lit(0.0), lambda acc, t: acc + F.when(is_number(t), java_trim(t).cast("double")).otherwise(F.lit(0.0))
    )
    per_line = lines.select(F.col(path).alias("file_path"), tokens.alias("__t")).where(F.size("__t") > 0)
    return per_line.select("file_path", F.size("__t").alias("n"), total.alias("total"), bad.alias("bad")).groupBy("file_path").agg(
        F.sum("n").alias("numbers"),
        F.sum("total").alias("total"),
        F.sum(F.size("bad")).alias("bad_tokens"),
        F.min(F.array_min("bad")).alias("first_bad"),
    )
