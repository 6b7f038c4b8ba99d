"""Spreading a small scan over every core before CPU-heavy work.

A file that Parquet cannot split (one row group) is read by one task, and
everything after it (JSON parsing, decoding, pattern matching) would run on
one core. When a batch scan yields fewer partitions than the cluster's
default parallelism, the rows are dealt round-robin over that many
partitions. Large inputs already have more splits than cores and are left
as they are, so this never adds a shuffle at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
