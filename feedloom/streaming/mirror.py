"""A mirror of a captured table, kept from its capture messages.

Each micro-batch of decoded capture rows is reduced to its latest row per key
(``max_by`` on the message position, combined map-side) and appended to a plain
table under the batch's number. The mirror is the latest row per key of that
table. Messages seen again (redeliveries, a replayed batch) have positions that
are there already, so they change nothing, and no batch rewrites what another
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedloom.operators.tables import latest_by_key
from feedloom.streaming.runner import read_sink, run_available, write_batch


def read_mirror(spark: SparkSession, folder: str, schema: T.StructType, key: str, order: list[str]) -> DataFrame:
    """The mirror as of its latest batch. ``schema`` has the table's columns and ``order``."""
    columns = [c for c in schema.fieldNames() if c not in order]
    return latest_by_key(read_sink(spark, folder, schema), key, order, columns).select(*columns)


def maintain_mirror(spark: SparkSession, rows: DataFrame, key: str, order: list[str], columns: list[str],
                    folder: str, checkpoint: str) -> DataFrame:
    """Take a stream of rows (with their ``order`` position columns) into the
    mirror at ``folder``; returns the mirror after the last batch."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_by_key(batch, key, order, [*columns, *order]).select(*columns, *order), folder, batch_id)

    run_available(rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    return read_mirror(spark, folder, T.StructType([rows.schema[c] for c in [*columns, *order]]), key, order)
