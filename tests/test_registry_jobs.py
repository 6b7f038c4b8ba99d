"""Registry jobs on the registered schemas."""

from __future__ import annotations

import json
import os

from feedloom.functions.avro_schema import can_read, parse_schema
from feedloom.plans import registry_jobs as RJ


def test_schema_compatibility_check(spark, tables_dir):
    reg = spark.read.parquet(os.path.join(tables_dir, "schema_registry.parquet")).collect()
    latest = {}
    for r in reg:
        latest[r.subject] = max(r.version, latest.get(r.subject, 0))
    # The newer probe schema adds a field without a default; all others only add defaults and widen types.
    want = {r.schema_id: r.subject != "probe-value" or r.version == latest[r.subject] for r in reg}
    got = {r.schema_id: r.readable for r in RJ.schema_compatibility_check(spark, tables_dir).collect()}
    assert got == want and not all(want.values())


def test_union_resolves_when_some_branch_does():
    text, number = parse_schema('"string"'), parse_schema('"long"')
    optional = parse_schema(["null", "string"])
    assert can_read(text, optional) and can_read(optional, text) and can_read(optional, optional)
    assert not can_read(number, optional) and not can_read(optional, number)


def test_register_reuses_identical_schema(spark, tables_dir):
    reg = spark.read.parquet(os.path.join(tables_dir, "schema_registry.parquet"))
    first = reg.orderBy("schema_id").first()
    # Made-up submissions: an existing schema re-indented, and a new subject.
    subs = spark.createDataFrame(
        [(1, first.subject, json.dumps(json.loads(first.schema_json), indent=2)),
         (2, "new-topic-value", '{"type": "record", "name": "n", "fields": [{"name": "a", "type": "long"}]}')],
        "seq long, subject string, schema_json string")
    after = RJ.register_schemas(spark, tables_dir, subs).collect()
    assert len(after) == reg.count() + 1
    new = [r for r in after if r.subject == "new-topic-value"]
    assert new[0].version == 1 and new[0].schema_id == reg.agg({"schema_id": "max"}).first()[0] + 1
