"""Find secrets: credential assignments, access keys, hex keys, and random strings.

Random strings are found by token efficiency. A byte-pair vocabulary packs ordinary
words, even invented ones, into few tokens; a random string falls apart into tokens of
one or two characters. A candidate is a run of at least ``min_chars`` letters, digits
and ``+/_=-``, or of at least ``min_mixed_chars`` if it holds a digit, as few words do;
it is a secret when its characters per token are below ``max_ratio``. Runs in the form
of well-known digests and identifiers (hex digests of standard lengths, UUIDs, times,
plain numbers) are excluded first.

Defined cases: null reads as the empty text, which has no spans; repeated rows are
scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.spans import as_text, count_kind, masked, overlaps, regex_matches, regex_spans, without_match
from shelfline.llm.words import text_or_empty
from shelfline.sources.tables import read_table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_KEY = r"[0-9a-f]{24,}+"
#: Digests: md5, sha1, sha224, sha256, sha384, sha512 in either case. Identifiers: UUIDs, times, numbers.
KNOWN = (
    r"^(?:(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9]{2}-?[0-9]{2}-?[0-9]{2}Z?|[0-9+/_=-]+)$"
)
#: The vocabulary's own rule for splitting text before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def characters_per_token(strings: Column, vocabulary: str | None = None) -> Column:
    """For an array of strings, each one's characters per token.

    ``vocabulary`` is the path of a tiktoken rank file on every worker; by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names there.
    """

    @F.pandas_udf("array<double>")
    def ratios(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        for batch in batches:
            yield batch.map(lambda run: [len(s) / len(_encoding(path).encode_ordinary(s)) for s in run])

    return ratios(strings)


def secret_spans(
    documents: DataFrame,
    text: str = "text",
    vocabulary: str | None = None,
    min_chars: int = 20,
    min_mixed_chars: int = 16,
    max_ratio: float = 2.0,
) -> DataFrame:
    """``row`` (all columns), ``base`` (spans by pattern) and ``spans`` (with random strings)."""
    t = text_or_empty(text)

    def long_value(match: Column) -> Column:
        return F.length(F.regexp_extract(match, ASSIGNED, 1)) >= 6

    def unknown(match: Column) -> Column:
        mixed = (F.length(match) >= min_mixed_chars) & F.regexp_like(match, F.lit("[0-9]"))
        return ((F.length(match) >= min_chars) | mixed) & ~F.regexp_like(match, F.lit(KNOWN))

    base = F.concat(
        regex_spans(t, ASSIGNED, "assign", 0, long_value),
        regex_spans(t, ACCESS_KEY, "access", 1),
        regex_spans(t, HEX_KEY, "hex", 2),
    )
    run = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}+" % min(min_chars, min_mixed_chars)
    found = documents.select(
        F.struct(*documents.columns).alias("row"),
        base.alias("base"),
        regex_matches(t, run, "random", 3, unknown).alias("runs"),
    )
    found = found.withColumn("ratios", characters_per_token(F.col("runs.match"), vocabulary))
    random = F.filter(
        F.col("runs"),
        lambda s, i: (F.get(F.col("ratios"), i) < max_ratio) & ~overlaps(s, F.col("base")),
    )
    return found.select("row", "base", F.concat("base", F.transform(random, without_match)).alias("spans"))


def without_secrets(documents: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents with every secret in their text replaced by ``[kind]``; other columns unchanged.

    A null text stays null.
    """
    found = secret_spans(documents, text, **options)
    clean = masked(F.col("row")[text], F.col("spans"), lambda kind: F.concat(F.lit("["), kind, F.lit("]")))
    return found.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_spans(documents)
    return found.select(
        "row.doc_id",
        *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )
