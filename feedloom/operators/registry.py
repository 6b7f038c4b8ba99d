"""Schema registry operations as Spark jobs over the registry table.

Schema texts compare by their parsed JSON: ``to_json(parse_json(text))``
gives one canonical text per schema (object keys sorted, no white space),
so a re-indented submission matches the stored schema.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from feedloom.functions.avro_schema import can_read, parse_schema
from feedloom.sources.registry import latest_per_subject


def canonical(text: Column) -> Column:
    return F.to_json(F.try_parse_json(text))


@F.pandas_udf(BooleanType())
def _readable(reader: pd.Series, writer: pd.Series) -> pd.Series:
    """Avro schema resolution of one (reader, writer) pair per row."""
    out = []
    for r, w in zip(reader, writer):
        try:
            out.append(can_read(parse_schema(r), parse_schema(w)))
        except (ValueError, KeyError, TypeError):
            out.append(False)
    return pd.Series(out, dtype="boolean")


def compatibility(registry: DataFrame) -> DataFrame:
    """For every registered version, whether its subject's latest version
    can read data written with it."""
    latest = latest_per_subject(registry).select("subject", F.col("schema_json").alias("__reader"))
    joined = registry.join(latest, "subject", "inner")
    return joined.select("schema_id", "subject", "version", _readable("__reader", "schema_json").alias("readable"))


def register(registry: DataFrame, submissions: DataFrame, registered_at: Column | None = None) -> DataFrame:
    """The registry after registering ``submissions`` (``seq, subject,
    schema_json``) in ``seq`` order.

    A submission whose schema parses equal to one already registered under
    its subject (or to an earlier submission) adds nothing. Each other one
    becomes a new version of its subject with the next global id.

    Registrations arrive a few at a time, so numbering the new ones is a
    window over the submissions only, never over the registry.
    """
    when = registered_at if registered_at is not None else F.current_timestamp()
    subs = submissions.withColumn("__canon", canonical(F.col("schema_json")))
    known = registry.select("subject", canonical(F.col("schema_json")).alias("__canon")).distinct()
    fresh = subs.join(known, ["subject", "__canon"], "left_anti")
    firsts = fresh.groupBy("subject", "__canon").agg(F.min_by("schema_json", "seq").alias("schema_json"), F.min("seq").alias("seq"))
    top = registry.agg(F.max("schema_id").alias("m")).first()["m"] or 0
    versions = registry.groupBy("subject").agg(F.max("version").alias("__max_version"))
    numbered = (
        firsts.join(versions, "subject", "left")
        .withColumn("__n", F.row_number().over(Window.orderBy("seq")))
        .withColumn("__v", F.row_number().over(Window.partitionBy("subject").orderBy("seq")))
    )
    added = numbered.select(
        (F.lit(top) + F.col("__n")).cast("int").alias("schema_id"),
        "subject",
        (F.coalesce(F.col("__max_version"), F.lit(0)) + F.col("__v")).cast("int").alias("version"),
        "schema_json",
        when.alias("registered_at"),
    )
    return registry.select("schema_id", "subject", "version", "schema_json", "registered_at").unionByName(added)


def id_for(registry: DataFrame, subject: str, schema_json: str) -> int | None:
    """The id under which ``schema_json`` is registered for ``subject``."""
    row = (
        registry.where(F.col("subject") == subject)
        .where(canonical(F.col("schema_json")) == canonical(F.lit(schema_json)))
        .agg(F.min("schema_id").alias("id"))
        .first()
    )
    return None if row is None else row["id"]
