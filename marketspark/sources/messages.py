"""Keyed message sinks: a folder of (seq, key, value) files, or a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketspark.sources.writers import overwrite


def write_message_folder(messages: DataFrame, path: str) -> None:
    """Write keyed messages as Parquet, one folder per publish run."""
    overwrite(messages.select("seq", "key", "value"), path)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish keyed messages to a Kafka topic with acks=all.

    Needs the spark-sql-kafka package on the classpath.
    """
    (
        messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .save()
    )
