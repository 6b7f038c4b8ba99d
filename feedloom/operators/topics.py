"""Inspection of topic tables: the batch counterparts of a broker's
command-line tools, computed from the messages themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions import avro_binary as AB
from feedloom.functions.joins import small_side


def describe(messages: DataFrame, pattern: str | None = None) -> DataFrame:
    """Per (topic, partition) with messages: count, offset range, time range.

    A plain aggregate: partial counts and min/max are combined map-side, so
    a partition holding most of a topic costs no more than any other.
    """
    if pattern is not None:
        messages = messages.where(F.col("topic").rlike(pattern))
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def first_n(messages: DataFrame, n: int) -> DataFrame:
    """The first ``n`` messages in (offset, partition) order.

    ``orderBy`` + ``limit`` is planned as a top-k (TakeOrderedAndProject):
    each task keeps only its best ``n`` rows, so nothing but ``n`` rows per
    task ever moves.
    """
    return messages.orderBy("offset", "partition").limit(n)


def null_key(messages: DataFrame) -> DataFrame:
    """Messages whose key is null (an empty key is not null)."""
    return messages.where(F.col("key").isNull())


def schema_usage(messages: DataFrame, registered_ids: DataFrame) -> DataFrame:
    """Per (topic, header schema id): message count, whether the id is
    registered, and the first and last message time. Bodies are not read."""
    v = F.col("value")
    framed = messages.where(
        (F.octet_length(v) >= AB.HEADER_BYTES) & (v.substr(F.lit(1), F.lit(1)) == F.lit(AB.MAGIC))
    ).withColumn("schema_id", AB.header_schema_id(v))
    counts = framed.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    ids = registered_ids.select(F.col("schema_id").alias("__rid")).distinct()
    joined = counts.join(small_side(ids), counts["schema_id"] == ids["__rid"], "left")
    return joined.select(
        "topic",
        "schema_id",
        "messages",
        F.col("__rid").isNotNull().alias("registered"),
        "first_time",
        "last_time",
    )
