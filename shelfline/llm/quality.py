"""Keep good documents by a decision list learned from labelled ones.

A document is measured once: words, symbols, repeated lines, repeated word windows and
a few shares of them. From labelled documents, sequential covering learns an ordered
list of rules. Each rule is a conjunction of thresholds on these measures, grown
condition by condition for the greatest information gain and then pruned on labelled
documents it has not seen. Rows that a rule covers leave before the next is learned. The
list is applied as one Spark conditional expression, whose text names the rule that
rejected a document.

All counting runs on Spark over every labelled row; the driver sees one small table
of counts per step (measures x bins).

Defined cases: a null text has no words and fails the base rule, as any text with fewer
than ``MIN_WORDS``; null or missing labels teach nothing; without labels, or with too few
for a reliable rule, only the base rule rejects; repeated rows are judged alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.spans import bind
from shelfline.llm.words import WORD, fold, staged, text_or_empty
from shelfline.sources.tables import read_table

MIN_WORDS = 20
WINDOW = 8
#: Per cent of a text's words that may stand in repeated windows.
MAX_REPEAT = 30


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words stand in a window of ``window`` words that the text has twice or more.

    Equal windows are found by sorting their hashes, so long texts cost n log n.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(
            placed,
            lambda s: F.filter(
                s, lambda e, i: F.get(s, i - 1)["h"].eqNullSafe(e["h"]) | F.get(s, i + 1)["h"].eqNullSafe(e["h"])
            ),
        )
        places = F.sort_array(F.transform(twice, lambda e: e["i"]))
        return bind(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda v, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - v, F.lit(window)))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    starts = F.sequence(F.lit(1), F.size(words) - window + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))
    any_twice = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > window, any_twice).otherwise(0)


def text_measures(text: Column | str) -> Column:
    """A struct of counts for one text."""
    t = text_or_empty(text)

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
        )

    def count(pattern: str) -> Column:
        return F.regexp_count(t, F.lit(pattern)).cast("long")

    lines = F.filter(F.split(t, "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    return F.struct(
        bind(F.regexp_extract_all(t, F.lit(WORD), F.lit(0)), of_words).alias("words"),
        (F.length(t) - count(r"[\x20\x09-\x0D]")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        count(r"[\p{Lu}]").alias("n_upper"),
        count(r"[!?]").alias("n_marks"),
        count(r"[0-9]").alias("n_digits"),
    )


def measured(documents: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``row`` (the ``keep`` columns) and one column per count."""
    m = documents.select(F.struct(*keep).alias("row"), text_measures(text).alias("m"))
    return m.select("row", "m.words.*", *[f"m.{c}" for c in MEASURED])


MEASURED = ("word_chars", "n_symbols", "n_dup_lines", "n_upper", "n_marks", "n_digits")

#: What rules may test, from the counts above. A share of nothing is 0.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature]).cast("double")
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


Rule = tuple[Condition, ...]


def _matches(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _gain(good: int, bad: int, good_before: int, bad_before: int) -> float:
    """Information gained per bad document that a narrower rule still covers."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (good + bad)) - math.log2(bad_before / (good_before + bad_before)))


def learn_rules(
    labelled: DataFrame,
    bins: int = 32,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.98,
    min_covered: int = 8,
) -> list[Rule]:
    """Learn rejecting rules from rows with the counts, ``bad`` (boolean) and ``unseen`` (boolean).

    Rows with ``unseen`` take no part in growing; they prune each rule, and a rule is
    accepted only if, over all rows, it covers ``min_covered`` bad ones at
    ``min_precision``.
    """
    values = [F.expr(e).cast("double") for e in FEATURES.values()]
    steps = [k / bins for k in range(1, bins)]
    cuts = labelled.agg(*[F.percentile_approx(v, steps, 10_000) for v in values]).first()
    thresholds = {f: sorted(set(c or [])) for f, c in zip(FEATURES, cuts, strict=True)}
    tests = [_binned(f, t, v) for (f, t), v in zip(thresholds.items(), values, strict=True) if t]
    rules: list[Rule] = []
    while tests and len(rules) < max_rules:
        left = labelled.where(~F.coalesce(_any(rules), F.lit(False)))
        rule = _grow(left, tests, thresholds, max_conditions)
        rule = _prune(left, rule, min_precision, min_covered) if rule else ()
        if not rule:
            break
        rules.append(rule)
    return rules


def _binned(feature: str, cuts: list[float], value: Column) -> Column:
    """A feature's name and how many of its cuts lie below the value."""
    below = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value)
    return F.struct(F.lit(feature).alias("feature"), F.size(below).alias("bin"))


def _any(rules: list[Rule]) -> Column:
    out = F.lit(False)
    for rule in rules:
        out = out | _matches(rule)
    return out


def _grow(left: DataFrame, tests: list[Column], thresholds: dict[str, list[float]], most: int) -> Rule:
    """Add the condition with the greatest gain until only bad rows are covered or nothing is gained."""
    rule: Rule = ()
    while len(rule) < most:
        counted = (
            left.where(~F.col("unseen") & _matches(rule))
            .select("bad", F.explode(F.array(*tests)).alias("t"))
            .groupBy("t.feature", "t.bin", "bad")
            .count()
            .collect()
        )
        counts: dict[str, list[list[int]]] = {f: [[0, 0] for _ in range(len(t) + 1)] for f, t in thresholds.items()}
        for r in counted:
            counts[r.feature][r.bin][int(r.bad)] += r["count"]
        best, choice = 0.0, None
        for feature, cells in counts.items():
            good, bad = sum(c[0] for c in cells), sum(c[1] for c in cells)
            low = [0, 0]
            for cell, cut in zip(cells, thresholds[feature], strict=False):
                low = [low[0] + cell[0], low[1] + cell[1]]
                for above, (g, b) in ((False, low), (True, (good - low[0], bad - low[1]))):
                    if (gain := _gain(g, b, good, bad)) > best:
                        best, choice = gain, (Condition(feature, above, cut), g)
        if choice is None:
            break
        rule += (choice[0],)
        if not choice[1]:
            break
    return rule


def _prune(left: DataFrame, rule: Rule, min_precision: float, min_covered: int) -> Rule:
    """The leading part of a rule that does best on unseen rows, or nothing if it is not reliable."""
    parts = [rule[:k] for k in range(1, len(rule) + 1)]
    sums = []
    for k, part in enumerate(parts):
        for name, rows in (("seen", F.lit(True)), ("new", F.col("unseen"))):
            for bad in (True, False):
                hit = _matches(part) & rows & (F.col("bad") == bad)
                sums.append(F.coalesce(F.sum(hit.cast("long")), F.lit(0)).alias(f"{name}_{bad}_{k}"))
    n = left.agg(*sums).first()

    def worth(k: int) -> float:
        bad, good = n[f"new_True_{k}"], n[f"new_False_{k}"]
        return (bad - good) / max(1, bad + good)

    k = max(range(len(parts)), key=lambda k: (worth(k), -k))
    bad, good = n[f"seen_True_{k}"], n[f"seen_False_{k}"]
    return parts[k] if bad >= min_covered and bad >= min_precision * (bad + good) and worth(k) > 0 else ()


def _base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT * F.col("n_words"))


def verdicts(measures: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (the first rule that applies, as text) and ``kept``."""
    rejected = F.lit(None).cast("string")
    for rule in reversed(rules):
        rejected = F.when(_matches(rule), " and ".join(map(str, rule))).otherwise(rejected)
    out = measures.withColumn("base_failed", _base_failed())
    out = out.withColumn("rejected_by", rejected)
    return out.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def _labelled(measures: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Measures of labelled documents that pass the base rule; the others need no further rule."""
    known = labels.where(F.col("quality").isNotNull()).select(F.col(key).alias("label_key"), "quality")
    rows = measures.where(~_base_failed()).join(known, F.col("row")[key] == F.col("label_key"))
    rows = rows.withColumns({"bad": F.col("quality") == 0, "unseen": fold("label_key", 3) == 0})
    return staged(rows.drop("row", "label_key", "quality"), "quality-labelled")


def good_documents(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that pass, columns unchanged. ``labels`` has ``key`` and ``quality`` (0 bad, 1 good)."""
    seen = documents.join(labels.where(F.col("quality").isNotNull()).select(key), key, "left_semi")
    rules = learn_rules(_labelled(measured(seen, text, [key]), labels, key))
    judged = verdicts(measured(documents, text, documents.columns), rules)
    return judged.where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = read_table(spark, data_dir, "documents")
    measures = staged(measured(documents, "text", ["doc_id"]), "quality-measures")
    rules = learn_rules(_labelled(measures, read_table(spark, data_dir, "labels"), "doc_id"))
    return verdicts(measures, rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rejected_by",
    )
