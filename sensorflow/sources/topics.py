"""Message topics as Parquet folders with Kafka's columns.

Without a broker a topic is a folder of Parquet files holding ``key``,
``value``, ``topic``, ``partition``, ``offset`` and ``timestamp``, so the same
transforms read a real Kafka source (``format("kafka")``) or files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import path_exists

KAFKA_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def publish(messages: DataFrame, path: str, partitions: int = 3) -> None:
    """Append keyed messages to a topic folder; the partition follows the key, like Kafka's default partitioner.

    Offsets grow within a partition and go on from those already there.  They have gaps, as offsets may.
    """
    spark = messages.sparkSession
    last = spark.read.parquet(path).agg(F.max("offset")).first()[0] if path_exists(spark, path) else None
    out = messages.select(
        "key",
        "value",
        "topic",
        F.pmod(F.xxhash64(F.col("key")), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    out.write.mode("append").parquet(path)


def read_topic(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_kafka_stream(
    spark,
    bootstrap_servers: str,
    topics: str,
    min_offsets_per_trigger: int = 10_000,
    max_trigger_delay: str = "10s",
    starting_offsets: str = "earliest",
) -> DataFrame:
    """A topic read as a stream from Kafka, with the same six columns the file topics have.

    A micro-batch starts once ``min_offsets_per_trigger`` records wait or
    ``max_trigger_delay`` has passed, and takes all that is there, so a busy
    topic never falls behind.  Needs the Kafka connector on the classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .option("minOffsetsPerTrigger", min_offsets_per_trigger)
        .option("maxTriggerDelay", max_trigger_delay)
        .option("failOnDataLoss", "true")
        .load()
        .select(*KAFKA_COLUMNS)
    )


def publish_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publishes keyed messages (``key``, ``value``, ``topic``) to Kafka; the broker assigns partitions and offsets."""
    (
        messages.select("key", "value", "topic")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
