"""The raw feed: landed documents, one per line, ``(seq, received_at, value)``.

``seq`` is the landing number, unique and increasing; it serves as the
offset of any message produced from the line, so publishing needs no
counter and a replayed line produces the same message again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.sources.spread import spread
from feedloom.sources.topics import MAX_FILES_PER_BATCH, stream_parquet

FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The landed feed, spread over all cores when the files are few."""
    return spread(spark.read.schema(FEED_SCHEMA).parquet(path))


def stream_feed(spark: SparkSession, path: str, max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """The landed feed as a stream: new files in the landing folder become
    new micro-batches."""
    return stream_parquet(spark, path, FEED_SCHEMA, max_files=max_files)


def stream_text_feed(spark: SparkSession, folder: str, max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Plain text files with one document per line as a stream: ``received_at`` (when
    the file was last written) and ``value``. A line ends with ``\\n``, ``\\r\\n`` or ``\\r``."""
    reader = spark.readStream.option("maxFilesPerTrigger", str(max_files)) if max_files else spark.readStream
    return reader.text(folder).select(F.col("_metadata.file_modification_time").alias("received_at"), "value")
