"""Jobs over the schema registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import registry as REG
from feedloom.plans import settings as S
from feedloom.sources import registry as RG
from feedloom.sources.tables import read_table


# Reference SQL (DuckDB) for latest_schema_per_subject.
LATEST_SCHEMA_PER_SUBJECT_SQL = """
SELECT subject, version, schema_id, schema_json
FROM schema_registry
QUALIFY row_number() OVER (PARTITION BY subject ORDER BY version DESC) = 1
"""


def latest_schema_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, its highest version with id and schema text unchanged."""
    return RG.latest_per_subject(read_table(spark, tables_dir, S.REGISTRY_TABLE))


def schema_compatibility_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered version, whether its subject's latest can read it."""
    return REG.compatibility(read_table(spark, tables_dir, S.REGISTRY_TABLE))


def register_schemas(spark: SparkSession, tables_dir: str, submissions: DataFrame) -> DataFrame:
    """The registry after registering ``submissions`` (seq, subject, schema_json)."""
    return REG.register(read_table(spark, tables_dir, S.REGISTRY_TABLE), submissions)
