"""The transaction topic: publishing messages and reading them as a stream.

With a broker, messages go through Spark's Kafka source and sink (keyed by
card_id, so a card's messages share a partition). Without one, the topic is a
folder of Parquet files with the columns topic_partition, msg_offset,
publish_time and value, read by the file stream source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schemas import MESSAGES


@dataclass(frozen=True)
class Topic:
    """Where the transaction topic lives: Kafka options, or a folder (or glob) of files."""
    kafka: dict = field(default_factory=dict)
    path: str | None = None
    base_path: str | None = None
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka)


def publish(messages: DataFrame, topic: Topic) -> None:
    """Append messages (key, value) to the topic; to a folder when no broker is configured."""
    if topic.is_kafka:
        (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
         .write.format("kafka").options(**topic.kafka).save())
    else:
        messages.write.mode("append").parquet(topic.path)


def read_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic as a stream of (topic_partition, msg_offset, publish_time, value), earliest first."""
    if topic.is_kafka:
        reader = spark.readStream.format("kafka").options(**topic.kafka).option("startingOffsets", "earliest")
        if topic.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", topic.max_offsets_per_trigger)
        raw = reader.load()
        return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                          F.col("timestamp").alias("publish_time"), F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(MESSAGES)
    if topic.base_path:
        reader = reader.option("basePath", topic.base_path)
    if topic.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", topic.max_files_per_trigger)
    return reader.parquet(topic.path).select(*[f.name for f in MESSAGES.fields])
