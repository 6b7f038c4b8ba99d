"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedloom.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back. It cuts
    the lineage, so a lost executor repeats one step only, and gives the next
    step sizes to plan with."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
