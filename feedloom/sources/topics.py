"""Topic tables: message logs stored as Parquet with a broker's envelope.

Every topic operator uses the columns of Spark's Kafka source::

    key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
    timestamp TIMESTAMP, timestampType INT

A topic table is a Parquet folder (or file) with these columns. It is read
with Spark's own file source, batch or streaming, so the operators between
source and sink cannot tell it from Kafka; ``kafka_stream`` gives the same
envelope from a broker where the Kafka connector is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def _topic_filter(topics: list[str] | None, pattern: str | None):
    cond = F.lit(True)
    if topics is not None:
        cond = cond & F.col("topic").isin(*topics)
    if pattern is not None:
        cond = cond & F.col("topic").rlike(pattern)
    return cond


def read_topics(
    spark: SparkSession, path: str, topics: list[str] | None = None, pattern: str | None = None
) -> DataFrame:
    """Batch read of the envelopes of some topics, from their first offset.

    A list of names becomes a pushed ``IN`` filter on the scan; a pattern is
    a regular expression searched in the topic name, case-sensitive.
    """
    df = spark.read.schema(ENVELOPE).parquet(path)
    return df.where(_topic_filter(topics, pattern)).select(*ENVELOPE_COLUMNS)


def replay(
    spark: SparkSession, path: str, topic: str, start_offsets: dict[int, int] | None = None
) -> DataFrame:
    """Every message of one topic from the first offset (or a given offset per
    partition), envelopes unchanged."""
    df = read_topics(spark, path, topics=[topic])
    if start_offsets:
        cond = F.lit(False)
        covered = []
        for part, start in start_offsets.items():
            cond = cond | ((F.col("partition") == part) & (F.col("offset") >= start))
            covered.append(part)
        cond = cond | ~F.col("partition").isin(*covered)
        df = df.where(cond)
    return df


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A streaming file source needs a folder; a single file becomes its
    folder plus a glob that selects only it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None


# Files per micro-batch: bounds what one batch caches and writes, so a
# backlog (or a first run over a large landing folder) is processed in steps.
MAX_FILES_PER_BATCH = 1000


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Streaming read of a Parquet folder (or single file) from its start,
    at most ``max_files`` new files per micro-batch."""
    folder, glob = _split_file(spark, path)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def stream_topics(
    spark: SparkSession, path: str, topics: list[str] | None = None, pattern: str | None = None,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Streaming read of the envelopes of some topics (subscribe by name or pattern)."""
    stream = stream_parquet(spark, path, ENVELOPE, max_files)
    return stream.where(_topic_filter(topics, pattern)).select(*ENVELOPE_COLUMNS)


def kafka_stream(spark: SparkSession, servers: str, topics: list[str] | None = None, pattern: str | None = None,
                 starting: str = "latest") -> DataFrame:
    """The same envelope from a Kafka broker (needs the Kafka connector on
    the classpath). Subscribes by list or by pattern."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", ",".join(topics))
    return reader.option("startingOffsets", starting).load().select(*ENVELOPE_COLUMNS)
