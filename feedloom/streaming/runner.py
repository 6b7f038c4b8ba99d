"""Running Structured Streaming jobs and their sinks.

Sinks written from ``foreachBatch`` go to one folder per micro-batch,
``<table>/batch_id=<n>``, written with ``overwrite``. A batch that is
replayed after a failure (Spark re-runs the last uncommitted batch with the
same id) rewrites the same folder, so every sink is exactly-once without a
transaction log. Readers read the table folder and ignore the batch column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows of a sink table."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def write_batches(df: DataFrame, table: str) -> None:
    """Idempotent write of the rows of several batches, each named by ``batch_id``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(table)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_sink(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows written so far to a batch-folder sink table."""
    if not exists(spark, table):
        return spark.createDataFrame([], schema)
    batch = [] if BATCH_COLUMN in schema.fieldNames() else [T.StructField(BATCH_COLUMN, T.LongType())]
    return spark.read.schema(T.StructType(list(schema.fields) + batch)).parquet(table).select(*schema.fieldNames())


def run_available(writer) -> None:
    """Process everything available now, then stop (``availableNow``)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def console_preview(df: DataFrame, batch_id: int, rows: int = 20) -> None:
    """What the console sink prints for a micro-batch: a header and the
    first rows."""
    print("-------------------------------------------")
    print(f"Batch: {batch_id}")
    print("-------------------------------------------")
    df.show(rows, truncate=False)


def stream_sink(spark: SparkSession, table: str, schema: T.StructType, max_files: int = 1000) -> DataFrame:
    """A batch-folder sink table read as a stream (new batches arrive as new
    files), at most ``max_files`` files per micro-batch."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    reader = spark.readStream.schema(full).option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(table).select(*schema.fieldNames())


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """The batch ids written to a batch-folder table, from its folder names."""
    if not exists(spark, table):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(BATCH_COLUMN + "="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)
