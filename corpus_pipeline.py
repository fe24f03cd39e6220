"""Prepare a corpus for training: filter, deduplicate, mask secrets, mix sources, encode.

``documents`` (doc_id, text, lang, source, n_chars) passes through the stages in order.
Every stage reads all that the one before it kept, as a table written in the shared
folder, so a failed run repeats one stage at most. All stages but the last return the
columns of ``documents``.

Defined cases: null, empty and very short texts are rejected by the first stage; of equal and near
texts the smallest id stays, with all rows that repeat it; without labels only the fixed rules
reject; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import mixing, near_text, pieces, quality, secrets
from shelfline.llm.words import staged
from shelfline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and those a rule learned from ``labels`` rejects."""
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    return near_text.without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials, keys and random strings by their kind."""
    masked = secrets.without_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The final table: every document's pieces, and the text they decode to."""
    return pieces.encoded(docs).drop("text").withColumnRenamed("decoded", "text")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
