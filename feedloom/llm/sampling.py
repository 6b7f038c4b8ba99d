"""Bounded samples of labelled texts, for fitting a classifier on the driver.

Texts of every length take part. What comes to the driver is pieces of a fixed
size, so the number of pieces per label bounds it. A hash draws them on the
executors, the same ones on every run. Exact copies are drawn together and
come once.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.storage import stored


def _unit(*columns: Column) -> Column:
    """A hash's upper 53 bits, as a number from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit("sample")), 11) / F.lit(float(1 << 53))


def _with_share(rows: DataFrame, per_label: int) -> DataFrame:
    """``rows`` (``label``, ``pieces``) plus the ``share`` of its label's pieces to draw."""
    sizes = rows.groupBy("label").agg(F.least(F.lit(1.0), F.lit(per_label) / F.sum("pieces")).alias("share"))
    return rows.join(F.broadcast(sizes), "label")


def _collected(drawn: DataFrame) -> pd.DataFrame:
    found = drawn.dropDuplicates(["label", "piece"]).withColumn("place", _unit(F.col("piece"))).toPandas()
    return found.sort_values(["label", "place"], ignore_index=True)[["label", "piece"]]


def few_labels(labels: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows (``key``, ``label``) of each value of ``label``, drawn by a hash of
    ``key``. That bounds them, so they are marked for broadcast: a join with
    the documents moves no text."""
    rows = labels.select(key, label).where(F.col(key).isNotNull() & F.col(label).isNotNull())
    sizes = rows.groupBy(label).agg(F.least(F.lit(1.0), F.lit(per_label) / F.count(F.lit(1))).alias("share"))
    return F.broadcast(rows.join(F.broadcast(sizes), label).where(_unit(F.col(key)) < F.col("share")).drop("share"))


def labelled_windows(labelled: DataFrame, label: str, text: str, per_label: int, size: int) -> pd.DataFrame:
    """About ``per_label`` windows of ``size`` bytes (``piece``) of each ``label``, from all places of all texts."""
    rows = labelled.select(F.col(label).alias("label"), F.col(text).cast("binary").alias("text")).where("label IS NOT NULL AND length(text) > 0")
    rows = rows.select("label", "text", _unit(F.col("text")).alias("hash"), F.ceil(F.length("text") / size).alias("pieces"))
    starts = F.filter(F.sequence(F.lit(1), F.length("text"), F.lit(size)), lambda at: _unit(F.col("hash"), at) < F.col("share"))
    cut = F.transform(starts, lambda at: F.substring(F.col("text"), at, F.lit(size)))
    return _collected(_with_share(rows, per_label).select("label", F.explode(cut).alias("piece")))


def labelled_texts(labelled: DataFrame, label: str, text: str, per_label: int, size: int, per_text: int) -> pd.DataFrame:
    """Texts (``piece``) of each ``label`` with about ``per_label`` pieces of ``size`` characters in all.

    A text stays whole up to ``per_text`` pieces. A longer one gives that many, spread
    over its whole length and kept together as one text."""
    rows = labelled.select(F.col(label).alias("label"), F.col(text).alias("text")).where("label IS NOT NULL AND length(text) > 0")
    # No more texts than pieces are needed. Filters on text and label alone run before a
    # join that brought the two together, so that it moves few texts.
    few = []
    for value, n in rows.groupBy("label").count().collect():
        few.append(rows.where((F.col("label") == value) & (_unit(F.col("text"), F.lit("text")) < min(1.0, per_label / n))))
    rows = stored(reduce(DataFrame.unionByName, few, rows.where("false")), "sampling")
    length = F.length("text")
    rows = rows.select("label", "text", length.alias("length"), _unit(F.col("text")).alias("hash"), F.least(F.ceil(length / size), F.lit(per_text)).alias("pieces"))
    # One piece from each of `per_text` equal parts, at the same place in every part.
    part = F.col("length") / per_text
    begin = lambda i: (i * part + F.col("offset") * (part - size)).cast("int") + 1
    spread = F.transform(F.sequence(F.lit(0), F.lit(per_text - 1)), lambda i: F.substring(F.col("text"), begin(i), F.lit(size)))
    drawn = _with_share(rows, per_label).where("hash < share").withColumn("offset", _unit(F.col("hash"), F.lit("offset")))
    return _collected(drawn.select("label", F.when(F.col("length") <= size * per_text, F.col("text")).otherwise(F.array_join(spread, " ")).alias("piece")))
