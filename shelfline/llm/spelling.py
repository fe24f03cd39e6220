"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

The words form a trie, kept as a table with a row per prefix: which letters follow it, and
whether it is a word itself. The search walks that table from the root downwards, one level per
step. Its frontier holds pairs of prefixes that are one edit apart, which stand for all words
that begin with them: how far a word has been read, the node reached, and the edit spent. A
level joins the frontier with the trie at both ends and goes on by the letters the two nodes
have in common; where both are words, these are neighbours. New pairs begin at every node, with
two of its letters (a replacement) or with one letter (an insertion). No two words are ever
compared as a whole, and a prefix shared by many words is walked once.

Runs of letters above ``LONGEST`` characters, which are no words of a language, would need a
level for each character. They are matched by hashes of what remains after every deletion.

Each word points to its most frequent neighbour if that is far more frequent; following these
pointers leads to the word's root form.

Defined cases: null and empty texts have no words; repeated documents count again; of equally
frequent neighbours the first in code-point order is taken; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.words import staged, text_or_empty

#: Letters of a word: ASCII, and the Latin-1 block of accented ones.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words up to this length are found through the trie.
LONGEST = 40


def vocabulary(documents: DataFrame, text: str = "text", least_chars: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of every word of the texts that is long and frequent enough; A-Z in lower case."""
    # A match begins and ends with a run of letters, since the loop takes all it can get.
    found = F.regexp_extract_all(text_or_empty(text), F.lit(f"{LETTERS}{{{least_chars},}}+"), F.lit(0))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = documents.select(F.explode(found).alias("word")).groupBy(lower.alias("word")).agg(F.count("*").alias("n"))
    return words.where(F.col("n") >= least_count)


def trie(words: DataFrame) -> DataFrame:
    """One row per prefix: ``node``, its ``depth``, the ``letters`` that follow it, and whether it ``ends`` a word."""
    size = F.length("word")
    steps = words.select("word", F.explode(F.sequence(F.lit(0), size)).alias("depth"))
    letter = F.when(F.col("depth") < size, F.substring("word", F.col("depth") + 1, F.lit(1)))
    nodes = steps.groupBy(F.substring("word", F.lit(1), F.col("depth")).alias("node"), "depth")
    return nodes.agg(F.collect_set(letter).alias("letters"), F.max(F.col("depth") == size).alias("ends"))


def _beginnings(nodes: DataFrame) -> DataFrame:
    """Pairs of prefixes whose first difference lies at these nodes: ``a`` and the longer or later ``b``."""
    letters = F.array_sort("letters")
    inserted = F.transform(letters, lambda c: F.struct(F.col("node").alias("a"), F.concat("node", c).alias("b")))
    replaced = F.flatten(F.transform(letters, lambda c, i: F.transform(
        F.slice(letters, F.lit(1), i), lambda d: F.struct(F.concat("node", d).alias("a"), F.concat("node", c).alias("b"))
    )))
    return nodes.select(F.explode(F.concat(inserted, replaced)).alias("pair")).select("pair.*")


def trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words that are one edit apart, each pair once."""
    nodes = staged(trie(words), "spelling-trie", by=["depth"])
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    found, frontier = words.select(F.col("word").alias("a"), F.col("word").alias("b")).where("false"), None
    for depth in range(1, deepest + 1):
        pairs = _beginnings(nodes.where(F.col("depth") == depth - 1))
        if frontier is not None:
            pairs = pairs.union(frontier)
        left = nodes.where(F.col("depth").isin(depth - 1, depth)).select(
            F.col("node").alias("a"), F.col("letters").alias("after_a"), F.col("ends").alias("a_ends")
        )
        right = nodes.where(F.col("depth") == depth).select(
            F.col("node").alias("b"), F.col("letters").alias("after_b"), F.col("ends").alias("b_ends")
        )
        common = F.array_intersect("after_a", "after_b")
        # A letter put into a run of its like is the last of the run, or pairs would be met twice.
        doubled = F.when(F.col("b") == F.concat("a", F.right("b", F.lit(1))), F.right("b", F.lit(1))).otherwise("")
        met = pairs.join(left, "a").join(right, "b").select(
            "a", "b", F.array_remove(common, doubled).alias("letters"), (F.col("a_ends") & F.col("b_ends")).alias("words")
        )
        level = staged(met.where(F.col("words") | (F.size("letters") > 0)), "spelling-frontier")
        found = found.union(level.where("words").select("a", "b"))
        onward = level.select("a", "b", F.explode("letters").alias("letter"))
        frontier = onward.select(F.concat("a", "letter").alias("a"), F.concat("b", "letter").alias("b"))
    return found


def _remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each word as a whole (place -1), and of what each deletion leaves."""
    base = 0x9E3779B97F4A7C15
    inverse = np.uint64(pow(base, -1, 1 << 64))
    for batch in batches:
        for key, word in zip(batch["key"].to_pylist(), batch["word"].to_pylist(), strict=True):
            codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
            power = np.full(len(codes), base, np.uint64)
            power[0] = 1
            power = power.cumprod(dtype=np.uint64)
            upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * power)))
            # Within a run of equal characters, every deletion leaves the same.
            place = np.flatnonzero(np.append(codes[1:] != codes[:-1], True))
            rest = upto[place] + (upto[-1] - upto[place + 1]) * inverse
            hashes = np.append(upto[-1], rest).view(np.int64)
            yield pa.RecordBatch.from_pydict({"key": np.full(len(hashes), key), "place": np.append(-1, place), "rest": hashes})


def long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words that are one edit apart, by what deletions leave of them."""
    keyed = words.select(F.xxhash64("word").alias("key"), "word")
    rests = staged(keyed.mapInArrow(_remainders, "key long, place long, rest long"), "spelling-rests")
    a = rests.select(F.col("key").alias("a_key"), F.col("place").alias("at"), "rest")
    b = rests.where("place >= 0").select(F.col("key").alias("b_key"), "place", "rest")
    inserted = a.where("at < 0").join(b, "rest").select("a_key", "b_key")
    replaced = a.withColumnRenamed("at", "place").join(b, ["rest", "place"]).where("a_key < b_key").select("a_key", "b_key")
    met = inserted.union(replaced).distinct()
    met = met.join(keyed.select(F.col("key").alias("a_key"), F.col("word").alias("a")), "a_key")
    met = met.join(keyed.select(F.col("key").alias("b_key"), F.col("word").alias("b")), "b_key")
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "b")


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct words that are one edit apart, each pair once."""
    size = F.length("word")
    if (words.agg(F.max(size)).first()[0] or 0) <= LONGEST:
        return trie_neighbours(words)
    short = trie_neighbours(words.where(size <= LONGEST))
    # Two words of the greatest length the trie has were met there.
    long = long_neighbours(words.where(size >= LONGEST))
    return short.union(long.where(F.greatest(F.length("a"), F.length("b")) > LONGEST))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a word has none; every round doubles the distance covered."""
    now, far = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots"), True
    while far:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = now.join(onward, "root", "left")
        now = staged(joined.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("far")), "spelling-roots")
        far = now.where("far").limit(1).count() > 0
        now = now.drop("far")
    return now


def variants(documents: DataFrame, text: str = "text", ratio: int = 10, **options) -> DataFrame:
    """Every word with its ``form`` (a neighbour at least ``ratio`` times as frequent), ``root``, and counts.

    ``n`` counts the word, ``n_near`` its neighbours, ``form_n`` the form. ``options`` go to
    ``vocabulary``.
    """
    words = staged(vocabulary(documents, text, **options), "spelling-words")
    near = staged(neighbours(words), "spelling-neighbours")
    both = near.select(F.col("a").alias("word"), F.col("b").alias("other")).union(near.select("b", "a"))
    counts = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = both.join(counts, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    frequent = -F.col("best.less") >= ratio * F.col("n")
    formed = staged(
        words.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(formed.where("form IS NOT NULL"))
    joined = formed.join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
