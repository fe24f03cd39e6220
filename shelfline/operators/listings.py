"""Book-listing cleaning: nine clean attributes and a reject reason per record.

A raw listing has five text fields: ``type`` ("label: category"), ``info``
("author[ / translator] / press / date / price"), ``title``, ``star`` and
``people`` ("(123人评价)"). Let ``parts`` be ``info`` split on '/' (Java rules,
see :mod:`shelfline.functions.text`); negative indexes count from the end.

=========  ============================================================
name       ``parts[0]``, not trimmed
date       ``trim(parts[-2])``
price      ``trim(parts[-1])``, currency text kept
year       text of ``date`` before its first '-'
type       ``trim(split(type, ": ")[1])``
people     ``trim(split(split(people, "(")[1], "人")[0])``
ebook      passed through (always 'no' for the CSV crawl)
star       passed through
title      passed through
=========  ============================================================

The first reason that applies rejects the record: ``null_info``, ``short_info``
(fewer than three parts), ``bad_date`` (date made only of '-'), ``bad_type``
(type null or without a part 1), ``bad_people`` (people null, without a part 1,
or that part made only of '人'). Valid records have a null reason.

Everything is one narrow projection: no shuffle, no UDF, so the cleaning
runs in the same stage as the scan and unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import java_split, java_trim, only_char, part_from_end
from shelfline.operators.parsed import keep

CLEAN_ATTRIBUTES = ["name", "date", "year", "price", "type", "people", "ebook", "star", "title"]
RAW_FIELDS = ["type", "info", "title", "star", "people"]
REJECT_REASONS = ["null_info", "short_info", "bad_date", "bad_type", "bad_people"]

_INFO = "__info_parts"
_TYPE = "__type_parts"
_PEOPLE = "__people_parts"
_DATE = "__date"
_P1 = "__people_p1"


def _with_parts(df: DataFrame) -> DataFrame:
    # Split once into helper columns so each split runs once per row.
    return df.withColumns(
        {
            _INFO: java_split(F.col("info"), "/"),
            _TYPE: java_split(F.col("type"), ": "),
            _PEOPLE: java_split(F.col("people"), "("),
        }
    ).withColumns(
        {
            _DATE: java_trim(part_from_end(F.col(_INFO), 2)),
            _P1: F.get(F.col(_PEOPLE), 1),
        }
    )


def _reason() -> Column:
    return (
        F.when(F.col("info").isNull(), F.lit("null_info"))
        .when(F.size(F.col(_INFO)) < 3, F.lit("short_info"))
        .when(only_char(F.col(_DATE), "-"), F.lit("bad_date"))
        .when(F.col("type").isNull() | (F.size(F.col(_TYPE)) < 2), F.lit("bad_type"))
        .when(
            F.col("people").isNull() | (F.size(F.col(_PEOPLE)) < 2) | only_char(F.col(_P1), "人"),
            F.lit("bad_people"),
        )
    )


def assess(df: DataFrame, ebook: Column | None = None) -> DataFrame:
    """Add ``reject_reason`` and the nine clean attributes, prefixed ``clean_``.

    Raw columns are kept, so the caller can keep valid rows or quarantine the
    rest. ``ebook`` defaults to the row's ``ebook`` column when it has one, else
    the constant 'no' of the CSV crawl.
    """
    if ebook is None:
        ebook = F.col("ebook") if "ebook" in df.columns else F.lit("no")
    staged = _with_parts(df)
    out = staged.withColumns(
        {
            "reject_reason": _reason(),
            "clean_name": F.get(F.col(_INFO), 0),
            "clean_date": F.col(_DATE),
            "clean_year": F.substring_index(F.col(_DATE), "-", 1),
            "clean_price": java_trim(part_from_end(F.col(_INFO), 1)),
            "clean_type": java_trim(F.get(F.col(_TYPE), 1)),
            "clean_people": java_trim(F.substring_index(F.col(_P1), "人", 1)),
            "clean_ebook": ebook,
            "clean_star": F.col("star"),
            "clean_title": F.col("title"),
        }
    )
    return out.drop(_INFO, _TYPE, _PEOPLE, _DATE, _P1)


def reject_reasons(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` plus ``reject_reason`` (null for a valid record)."""
    return assess(df).select(*keys, "reject_reason")


def clean_rows(assessed: DataFrame, keys: list[str]) -> DataFrame:
    """Valid records of :func:`assess`: ``keys`` and the nine clean attributes."""
    return keep(assessed, F.col("reject_reason").isNull()).select(
        *keys, *[F.col("clean_" + a).alias(a) for a in CLEAN_ATTRIBUTES]
    )


def quarantine_rows(assessed: DataFrame, keys: list[str]) -> DataFrame:
    """Rejected records of :func:`assess`: ``keys``, the raw fields and the reason."""
    raw = [c for c in RAW_FIELDS + ["ebook"] if c in assessed.columns]
    return assessed.where(F.col("reject_reason").isNotNull()).select(*keys, *raw, "reject_reason")


def clean(df: DataFrame, keys: list[str]) -> DataFrame:
    """Valid records only, as ``keys`` plus the nine clean attributes."""
    return clean_rows(assess(df), keys)


def info_split(df: DataFrame, keys: list[str]) -> DataFrame:
    """Name, date and price of rows whose info splits into at least three parts."""
    parts = java_split(F.col("info"), "/")
    return (
        df.select(*keys, parts.alias(_INFO))
        .where(F.size(F.col(_INFO)) >= 3)
        .select(
            *keys,
            F.get(F.col(_INFO), 0).alias("name"),
            java_trim(part_from_end(F.col(_INFO), 2)).alias("date"),
            java_trim(part_from_end(F.col(_INFO), 1)).alias("price"),
        )
    )


def year_of(df: DataFrame, keys: list[str]) -> DataFrame:
    """Date and year text of rows with a date that is not only '-'."""
    return (
        info_split(df, keys)
        .where(~only_char(F.col("date"), "-"))
        .select(*keys, "date", F.substring_index(F.col("date"), "-", 1).alias("year"))
    )


def category_of(df: DataFrame, keys: list[str]) -> DataFrame:
    """Category (part 1 of type split on ': ', trimmed) where there is one."""
    parts = java_split(F.col("type"), ": ")
    return (
        df.select(*keys, parts.alias(_TYPE))
        .where(F.size(F.col(_TYPE)) >= 2)
        .select(*keys, java_trim(F.get(F.col(_TYPE), 1)).alias("category"))
    )


def rater_count_of(df: DataFrame, keys: list[str]) -> DataFrame:
    """Text between '(' and '人' in people, where the record would not be rejected for it."""
    p1 = F.get(java_split(F.col("people"), "("), 1)
    return (
        df.select(*keys, p1.alias(_P1))
        .where(F.col(_P1).isNotNull() & ~only_char(F.col(_P1), "人"))
        .select(*keys, java_trim(F.substring_index(F.col(_P1), "人", 1)).alias("raters"))
    )


def reject_summary(assessed: DataFrame) -> DataFrame:
    """Rows per reject reason, 'valid' for clean rows (one partial+final aggregate)."""
    return assessed.groupBy(F.coalesce(F.col("reject_reason"), F.lit("valid")).alias("reject_reason")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def validity_counts(assessed: DataFrame) -> DataFrame:
    """One row: valid_count and total_count, from a single pass."""
    return assessed.agg(
        F.count_if(F.col("reject_reason").isNull()).alias("valid_count"),
        F.count(F.lit(1)).alias("total_count"),
    )


# Price text of a clean listing, after stripping white space including U+00A0 and
# U+3000: each pattern below names its currency; a bare number has none stated.
_NUMBER = "([0-9]+(?:\\.[0-9]+)?)"
PRICE_PATTERNS = [
    ("^" + _NUMBER + "元\\z", "CNY"),
    ("^CNY " + _NUMBER + "\\z", "CNY"),
    ("^USD " + _NUMBER + "\\z", "USD"),
    ("^NT\\$ " + _NUMBER + "\\z", "TWD"),
    ("^" + _NUMBER + "\\z", None),
]
FREE_PRICE = "免费"
_PRICE_EDGE = "".join(chr(c) for c in range(0x21)) + "\u00a0\u3000"


def price_amount(df: DataFrame, keys: list[str], price: str = "price") -> DataFrame:
    """Currency and amount (DECIMAL(12,2)) of a price text; '免费' (free) is 0 with no
    currency; text matching no pattern gives null for both."""
    text = F.btrim(F.col(price), F.lit(_PRICE_EDGE))
    currency = F.lit(None).cast("string")
    amount = F.lit(None).cast("decimal(12,2)")
    for pattern, cur in reversed(PRICE_PATTERNS):
        hit = F.regexp_like(text, F.lit(pattern))
        currency = F.when(hit, F.lit(cur).cast("string")).otherwise(currency)
        amount = F.when(hit, F.regexp_extract(text, pattern, 1).try_cast("decimal(12,2)")).otherwise(amount)
    free = text == F.lit(FREE_PRICE)
    amount = F.when(free, F.lit(0).cast("decimal(12,2)")).otherwise(amount)
    return df.select(*keys, F.col(price).alias("price"), currency.alias("currency"), amount.alias("amount"))
