"""Read the event topic as a stream of ``message_id``, ``received_at`` and ``payload``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, shiftleft

from tallyhouse.sources.wire import MESSAGE_FIELDS, decode

MESSAGE_SCHEMA = "message_id bigint, received_at timestamp, payload string"

_PARTITION_BITS = 16


def kafka_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Ids are unique and follow offset order per partition."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Subscribe to a topic. Requires Spark's Kafka connector, to which ``options`` are passed."""
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return kafka_messages(
        spark.readStream.format("kafka").options(**default_options | options).load()
    )


def read_recorded_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Replay recorded messages from a Parquet file or directory, including files added later."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only as a glob pattern.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse payloads, adding ``is_broken`` and the declared fields (all null if malformed).

    Null and blank payloads contain no event and are dropped. The ``_source`` field is renamed to
    ``event_kind`` because tables use ``_source`` for the ingestion channel.
    """
    non_blank = messages.filter(col("payload").rlike(r"[^ \t\r\n]"))
    return decode(non_blank, "payload", MESSAGE_FIELDS).withColumnRenamed(
        "_source", "event_kind"
    )
