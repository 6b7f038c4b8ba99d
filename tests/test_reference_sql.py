"""Jobs with a plain relational form against their reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
import pytest

from feedloom.plans import registry_jobs, stream_jobs, table_jobs, topic_jobs

JOBS = [
    (topic_jobs.describe_topics, topic_jobs.DESCRIBE_TOPICS_SQL),
    (topic_jobs.filter_null_key, topic_jobs.FILTER_NULL_KEY_SQL),
    (topic_jobs.first_messages, topic_jobs.FIRST_MESSAGES_SQL),
    (topic_jobs.replay_topic, topic_jobs.REPLAY_TOPIC_SQL),
    (topic_jobs.schema_usage_by_topic, topic_jobs.SCHEMA_USAGE_BY_TOPIC_SQL),
    (registry_jobs.latest_schema_per_subject, registry_jobs.LATEST_SCHEMA_PER_SUBJECT_SQL),
    (table_jobs.snapshot_table, table_jobs.SNAPSHOT_TABLE_SQL),
    (table_jobs.read_new_rows, table_jobs.READ_NEW_ROWS_SQL),
    (table_jobs.check_table_constraints, table_jobs.CHECK_TABLE_CONSTRAINTS_SQL),
    (table_jobs.fill_generated_columns, table_jobs.FILL_GENERATED_COLUMNS_SQL),
    (stream_jobs.read_topics_by_pattern, stream_jobs.READ_TOPICS_BY_PATTERN_SQL),
]


def _plain(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    return bytes(value) if isinstance(value, (bytearray, memoryview)) else value


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_equals_its_reference(spark, data_root, job, sql):
    tables = os.path.join(data_root, "sf0.001")
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{tables}/*.parquet"):
        db.execute(f"CREATE VIEW {os.path.basename(path).removesuffix('.parquet')} AS SELECT * FROM read_parquet('{path}')")
    want = Counter(tuple(map(_plain, r)) for r in db.execute(sql).fetchall())
    assert Counter(tuple(map(_plain, r)) for r in job(spark, tables).collect()) == want and want
