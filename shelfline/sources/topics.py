"""Topic sources: Kafka, and folders of envelope files with Kafka's columns.

Both give the same envelope columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), so every job runs
unchanged on a broker or on an archived copy of a topic.

Kafka needs the ``spark-sql-kafka`` package on the classpath; these functions
only build the reader, so they can be inspected without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENVELOPE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
)
ENVELOPE_KEY = ["topic", "partition", "offset"]


def kafka_options(
    bootstrap_servers: str,
    topics: str | list[str],
    starting_offsets: str = "latest",
    ending_offsets: str | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``format("kafka")``: subscribe to topics from the given offsets.

    Progress is never committed to a consumer group; a streaming query keeps it
    in its checkpoint, and a bounded read keeps none.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics if isinstance(topics, str) else ",".join(topics),
        "startingOffsets": starting_offsets,
    }
    if ending_offsets is not None:
        opts["endingOffsets"] = ending_offsets
    opts.update(extra or {})
    return opts


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | list[str],
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of topics: new messages only unless resuming from a checkpoint.

    ``max_offsets_per_trigger`` caps a micro-batch, so catching up on a backlog
    runs as many bounded batches instead of one unbounded one.
    """
    extra = {"maxOffsetsPerTrigger": str(max_offsets_per_trigger)} if max_offsets_per_trigger else None
    opts = kafka_options(bootstrap_servers, topics, starting_offsets, extra=extra)
    return spark.readStream.format("kafka").options(**opts).load()


def kafka_replay(spark: SparkSession, bootstrap_servers: str, topics: str | list[str]) -> DataFrame:
    """Bounded read of every partition from its earliest to its latest offset."""
    opts = kafka_options(bootstrap_servers, topics, "earliest", "latest")
    return spark.read.format("kafka").options(**opts).load()


def envelope_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Bounded read of an archived topic: Parquet files with the envelope columns."""
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def envelope_file_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of an archived topic folder; new files become new micro-batches."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def envelope_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Streaming read of an archived topic stored as a table: a Parquet file, or a folder of them."""
    # The braces make a pattern that this one name matches. A stream takes a single file only by pattern.
    return envelope_file_stream(spark, f"{data_dir.rstrip('/')}/{{{table}.parquet}}")
