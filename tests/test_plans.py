"""Plan shape: filters reach the scan, columns are pruned, no job funnels the
whole input through one task."""

from __future__ import annotations

import re

from feedloom.plans import table_jobs as TJ
from feedloom.plans import topic_jobs as TP


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_id_range_reaches_the_scan(spark, tables_dir):
    plan = _plan(TJ.read_new_rows(spark, tables_dir, lo=5))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThan(id,5)" in pushed and "LessThanOrEqual(id," in pushed


def test_topic_filter_and_pruning_reach_the_scan(spark, tables_dir):
    plan = _plan(TP.replay_topic(spark, tables_dir))
    assert "EqualTo(topic,capture-staff)" in plan
    plan = _plan(TP.describe_topics(spark, tables_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "value" not in schema and "key" not in schema


def test_generated_ids_do_not_use_a_single_task_over_the_rows(spark, tables_dir):
    plan = _plan(TJ.fill_generated_columns(spark, tables_dir))
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the tasks' totals (one row per task) are gathered in one place.
            assert re.search(r"HashAggregate\(keys=\[__part#\d+\]", lines[i + 1])


def test_first_messages_is_a_top_k(spark, tables_dir):
    assert "TakeOrderedAndProject" in _plan(TP.first_messages(spark, tables_dir))
