"""Table sources and the scan spreader."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedloom.session import new_run_dir
from feedloom.sources.spread import spread
from feedloom.sources.tables import TableSource


def test_read_range_and_appended_rows(spark, tables_dir):
    source = TableSource.parquet(tables_dir, "staff")
    ids = sorted(r.id for r in source.read(spark).select("id").collect())
    lo, hi = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    got = sorted(r.id for r in source.read_range(spark, "id", lo, hi).collect())
    assert got == [i for i in ids if lo < i <= hi]
    folder = f"{new_run_dir(spark, 'test_sources')}/appended"
    # Made-up appended rows above the table's highest id.
    extra = source.read(spark).orderBy("id").limit(2).withColumn("id", F.col("id") + F.lit(ids[-1]))
    extra.write.parquet(folder)
    grown = source.with_appended(folder)
    assert grown.max_value(spark, "id") == ids[-1] + ids[1]
    assert grown.read(spark).count() == len(ids) + 2


def test_spread_only_when_splits_are_few(spark, tables_dir):
    one = spark.read.parquet(os.path.join(tables_dir, "feed_lines.parquet"))
    cores = spark.sparkContext.defaultParallelism
    assert spread(one).rdd.getNumPartitions() >= cores
    many = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(many) is many
