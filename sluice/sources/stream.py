"""The raw change topic: keyed JSON envelopes, tombstones and junk.

``parse_envelopes`` works on a batch or a streaming DataFrame with the topic
record columns (key, value, topic, partition, offset, timestamp), so the same
code reads a Kafka topic, a folder of landed records or one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json as J
from sluice.functions.timestamps import parse_api_time
from sluice.sources.landed import LANDED_SCHEMAS

# Envelope keys that must be JSON strings.
REQUIRED_STRINGS = ("eventType", "corpId", "processInstanceId", "source", "receivedAt")
# Envelope keys that may be absent or JSON null, else strings.
OPTIONAL_STRINGS = ("eventId", "processCode")

ENVELOPE_COLUMNS = ("topic", "partition", "offset", "delivered_at", "record_key", "event_type", "corp_id",
                    "process_instance_id", "process_code", "event_id", "source", "received_at", "payload",
                    "reject_reason")


def parse_envelopes(records: DataFrame) -> DataFrame:
    """One row per non-tombstone record with its envelope or a ``reject_reason``."""
    text = F.col("value").cast("string")
    v = F.col("_v")
    well_formed = J.is_object(v) & F.coalesce(F.expr("is_valid_utf8(cast(value as string))"), F.lit(False))
    fields_ok = J.is_object(v, "$.payload")
    for name in REQUIRED_STRINGS:
        fields_ok = fields_ok & J.is_string(v, f"$.{name}")
    for name in OPTIONAL_STRINGS:
        fields_ok = fields_ok & J.is_optional_string(v, f"$.{name}")
    reason = F.when(~well_formed, F.lit("malformed_json")).when(~fields_ok, F.lit("missing_field"))

    def env(col, name):
        return F.when(F.col("reject_reason").isNull(), col).alias(name)

    return (records.filter(F.col("value").isNotNull())
            .withColumn("_v", J.parse(text))
            .withColumn("reject_reason", reason)
            .select(
                "topic", "partition", "offset",
                F.col("timestamp").alias("delivered_at"),
                F.col("key").cast("string").alias("record_key"),
                env(J.text(v, "$.eventType"), "event_type"),
                env(J.text(v, "$.corpId"), "corp_id"),
                env(J.text(v, "$.processInstanceId"), "process_instance_id"),
                env(J.text(v, "$.processCode"), "process_code"),
                env(J.text(v, "$.eventId"), "event_id"),
                env(J.text(v, "$.source"), "source"),
                env(parse_api_time(J.text(v, "$.receivedAt")), "received_at"),
                env(F.to_json(J.at(v, "$.payload")), "payload"),
                env(text, "raw_value_ok"),
                text.alias("raw_value"),
                "reject_reason",
            ).drop("raw_value_ok"))


def read_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed topic records from a folder of Parquet files (earliest first)."""
    reader = spark.readStream.schema(LANDED_SCHEMAS["stream_records"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Stream the change topic from Kafka (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load()
            .select("key", "value", "topic", "partition", "offset", "timestamp"))
