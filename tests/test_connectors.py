"""Sources and sinks: JDBC, topics, CSV with a header, whole files and file lines."""

import os
from collections import Counter

import pytest
from shelfline.sinks.topics import PRODUCER_OPTIONS, TopicSink
from shelfline.sources.topics import kafka_options


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_kafka_options():
    opts = kafka_options("broker:9092", ["a", "b"], "earliest", "latest")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }
    capped = kafka_options("broker:9092", "a", extra={"maxOffsetsPerTrigger": "1000"})
    assert capped["maxOffsetsPerTrigger"] == "1000" and capped["startingOffsets"] == "latest"
    sink = TopicSink(topic="out", bootstrap_servers="broker:9092")
    assert sink.options()["kafka.acks"] == "all" == PRODUCER_OPTIONS["kafka.acks"]
    assert sink.options()["topic"] == "out"
    with pytest.raises(ValueError):
        TopicSink(topic="out")


def test_topic_folder_round_trip(spark, scratch):
    # Messages made up for the test.
    msgs = spark.createDataFrame([(None, '{"a":1}'), (None, "{}")], "key binary, value string")
    sink = TopicSink(topic="t", folder=scratch + "/topic")
    sink.write(msgs)
    assert bag(sink.read_back(spark)) == bag(msgs)
