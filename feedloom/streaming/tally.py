"""Exact distinct counts kept up to date by a stream.

The stream's own state remembers every (group, value) it has let through, so a
value counts once however often and however late it comes. State is keyed by
group and value together: a group with very many values is spread over all
tasks. Each micro-batch adds the number of its new values per group to the
table of counts, under its batch number; the counts are the sums of these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.streaming.runner import read_sink, run_available, write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose streams keep their state on disk and
    not in the executors' heaps. The caller's settings stay as they are."""
    own = spark.newSession()
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return own


def count_distinct(values: DataFrame, groups: list[str], kinds: dict[str, str], table: str, checkpoint: str) -> None:
    """Count the distinct values in the stream ``values`` (the columns ``groups``, ``kind`` and
    ``value``) per group and kind, and add them to ``table``. ``kinds`` names the column of
    each kind's counts."""

    def each_batch(new: DataFrame, batch_id: int) -> None:
        counts = [F.count_if(F.col("kind") == kind).alias(column) for kind, column in kinds.items()]
        write_batch(new.groupBy(*groups).agg(*counts), table, batch_id)

    new = values.dropDuplicates([*groups, "kind", "value"])
    run_available(new.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint))


def read_counts(spark: SparkSession, table: str, groups: T.StructType, kinds: dict[str, str]) -> DataFrame:
    """The counts so far, a row per group."""
    columns = list(kinds.values())
    rows = read_sink(spark, table, T.StructType([*groups.fields, *(T.StructField(c, T.LongType()) for c in columns)]))
    return rows.groupBy(*groups.fieldNames()).agg(*[F.sum(c).alias(c) for c in columns])
