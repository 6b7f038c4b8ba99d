"""The schema registry as a table: ``(schema_id, subject, version, schema_json, registered_at)``.

Subjects follow the topic-name strategy: ``<topic>-value`` and ``<topic>-key``.
Lookups bring schemas to the driver to build a plan: at most the registry,
whose size follows the number of schema versions, never message volume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.avro_schema import AvroType, parse_schema


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    text: str

    @property
    def avro(self) -> AvroType:
        return parse_schema(self.text)


def value_subject(topic: str) -> str:
    return f"{topic}-value"


def key_subject(topic: str) -> str:
    return f"{topic}-key"


def latest_per_subject(registry: DataFrame) -> DataFrame:
    """One row per subject: its highest version, with id and text unchanged.

    An aggregate (``max_by``) rather than a window, so a subject with many
    versions is reduced map-side before the shuffle.
    """
    latest = registry.groupBy("subject").agg(
        F.max_by(F.struct("version", "schema_id", "schema_json"), "version").alias("r")
    )
    return latest.select(
        "subject",
        F.col("r.version").alias("version"),
        F.col("r.schema_id").alias("schema_id"),
        F.col("r.schema_json").alias("schema_json"),
    )


def _collect(df: DataFrame) -> list[RegisteredSchema]:
    rows = df.select("schema_id", "subject", "version", "schema_json").collect()
    return [RegisteredSchema(r.schema_id, r.subject, r.version, r.schema_json) for r in rows]


def schemas_by_id(registry: DataFrame, ids: list[int]) -> dict[int, RegisteredSchema]:
    return {s.schema_id: s for s in _collect(registry.where(F.col("schema_id").isin(ids)))}


def subject_schemas(registry: DataFrame, subject: str) -> dict[int, RegisteredSchema]:
    """Every version registered under ``subject``, by schema id."""
    return {s.schema_id: s for s in _collect(registry.where(F.col("subject") == subject))}


def all_schemas(registry: DataFrame) -> dict[int, RegisteredSchema]:
    """Every registered schema by id: a header may name any of them."""
    return {s.schema_id: s for s in _collect(registry)}


def latest_schema(registry: DataFrame, subject: str) -> RegisteredSchema:
    found = _collect(latest_per_subject(registry.where(F.col("subject") == subject)))
    if not found:
        raise LookupError(f"no schema registered under {subject!r}")
    return found[0]


