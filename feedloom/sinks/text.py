"""Text file sinks: one line per row, exactly once per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.streaming.runner import run_available


def stream_lines(spark: SparkSession, lines: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Write a stream with one string column ``value`` as text part files;
    returns the lines written so far. The file sink's own log makes the
    output exactly-once across restarts."""
    run_available(lines.writeStream.format("text").option("path", folder).option("checkpointLocation", checkpoint))
    return spark.read.text(folder).select(F.col("value").alias("line"))
