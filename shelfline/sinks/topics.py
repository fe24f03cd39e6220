"""Publishing keyless JSON messages to a topic.

A :class:`TopicSink` is a Kafka topic (``format("kafka")``, needs the
``spark-sql-kafka`` package) or a folder that stands for one: Parquet files with
the ``key`` and ``value`` a consumer would read. Kafka writes ask for
acknowledgement from all in-sync replicas; a send that still fails fails the
task, and Spark retries it, so delivery is at least once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

# Producer settings: every replica acknowledges, and the producer never reorders
# or duplicates on its own retries.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
}


@dataclass(frozen=True)
class TopicSink:
    topic: str
    bootstrap_servers: str | None = None
    folder: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (self.bootstrap_servers is None) == (self.folder is None):
            raise ValueError("give exactly one of bootstrap_servers or folder")

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def options(self) -> dict[str, str]:
        """Writer options for Kafka: servers, topic and producer settings."""
        return {"kafka.bootstrap.servers": self.bootstrap_servers or "", "topic": self.topic, **PRODUCER_OPTIONS, **self.extra}

    def write(self, messages: DataFrame) -> None:
        """Publish a bounded DataFrame of ``key`` and ``value``."""
        if self.is_kafka:
            messages.select("key", "value").write.format("kafka").options(**self.options()).save()
        else:
            messages.select("key", "value").write.mode("append").parquet(self.folder)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Writer for a streaming DataFrame of ``key`` and ``value``."""
        m = messages.select("key", "value")
        if self.is_kafka:
            return m.writeStream.format("kafka").options(**self.options())
        return m.writeStream.format("parquet").option("path", self.folder)

    def read_back(self, spark: SparkSession) -> DataFrame:
        """The published messages: ``key`` (bytes) and ``value`` (text)."""
        if self.is_kafka:
            df = (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("subscribe", self.topic)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .load()
            )
            return df.selectExpr("key", "CAST(value AS STRING) AS value")
        return spark.read.parquet(self.folder).selectExpr("key", "CAST(value AS STRING) AS value")
