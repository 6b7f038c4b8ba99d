"""Streaming jobs: restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from feedloom.plans import stream_jobs as SJ
from feedloom.plans import table_jobs as TJ
from feedloom.session import new_run_dir


def test_poll_emits_each_row_once(spark, tables_dir):
    got = [r.id for r in SJ.poll_table_stream(spark, tables_dir, interval="200 milliseconds").collect()]
    ids = [r.id for r in spark.read.parquet(os.path.join(tables_dir, "staff.parquet")).select("id").collect()]
    assert sorted(got) == sorted(ids)


def test_resume_capture_continues_from_stored_marks(spark, tables_dir):
    start = TJ.capture_mark(spark, tables_dir)
    got = [r.id for r in SJ.resume_capture(spark, tables_dir, interval="200 milliseconds").collect()]
    ids = [r.id for r in spark.read.parquet(os.path.join(tables_dir, "staff.parquet")).where(F.col("id") > start)
           .select("id").collect()]
    assert sorted(got) == sorted(ids) and len(got) == len(set(got))


def test_mirror_merge_is_idempotent_under_redelivery(spark):
    from feedloom.plans import settings as S
    from feedloom.streaming.mirror import maintain_mirror

    run = new_run_dir(spark, "test_mirror")
    landing = f"{run}/landing"
    schema = "partition int, offset long, id long, name string, email string, department string, modified timestamp"
    # Made-up capture rows: id 1 updated once, ids 2, 3 and 7 once.
    first = [(0, 1, 1, "a", None, "x", None), (0, 2, 1, "b", None, "x", None),
             (0, 3, 2, "c", None, "y", None), (0, 4, 3, "d", None, "y", None), (0, 5, 7, "e", None, "z", None)]
    spark.createDataFrame(first, schema).write.mode("append").parquet(landing)

    def mirror():
        stream = spark.readStream.schema(schema).parquet(landing)
        return maintain_mirror(spark, stream, "id", ["offset", "partition"], S.STAFF_COLUMNS,
                               f"{run}/mirror", f"{run}/checkpoint")

    once = sorted((r.id, r.name) for r in mirror().collect())
    assert once == [(1, "b"), (2, "c"), (3, "d"), (7, "e")]
    # The same messages delivered again, plus an older copy of id 1: nothing changes.
    spark.createDataFrame(first + [(0, 1, 1, "a", None, "x", None)], schema).write.mode("append").parquet(landing)
    assert sorted((r.id, r.name) for r in mirror().collect()) == once


def _feed(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "feed_lines.parquet")).select("seq", "value").collect()


def test_json_feed_to_topic_messages(spark, tables_dir):
    import json

    from tests import bruteforce as BF

    want = []
    for r in _feed(spark, tables_dir):
        doc, ambiguous = BF.one_object(r.value)
        if not ambiguous and BF.outcome(r.value, avro=False) == "published":
            want.append([(k, doc[k]) for k in BF.POST])
    got = SJ.json_feed_to_topic(spark, tables_dir).collect()
    assert all(m.key is None for m in got)
    decoded = [json.loads(m.value.decode("utf-8"), object_pairs_hook=list) for m in got]
    key = json.dumps
    assert sorted(map(key, decoded)) == sorted(map(key, want))


def test_avro_feed_to_topic_messages(spark, tables_dir):
    import json

    from tests import bruteforce as BF

    reg = spark.read.parquet(os.path.join(tables_dir, "schema_registry.parquet")).collect()
    schemas = {r.schema_id: json.loads(r.schema_json) for r in reg if r.schema_id == 1}
    want = []
    for r in _feed(spark, tables_dir):
        doc, ambiguous = BF.one_object(r.value)
        if not ambiguous and BF.outcome(r.value, avro=True) == "published":
            want.append({k: doc[k] for k in BF.POST})
    got = []
    for m in SJ.avro_feed_to_topic(spark, tables_dir).collect():
        fault, sid, rec = BF.framed(bytes(m.value), schemas)
        assert fault is None and sid == 1
        got.append(rec)
    assert sorted(map(json.dumps, got)) == sorted(map(json.dumps, want))


def test_route_tables_to_topics_round_trip(spark, tables_dir):
    import json

    from tests import bruteforce as BF

    out = TJ.route_tables_to_topics(spark, tables_dir).collect()
    staff = spark.read.parquet(os.path.join(tables_dir, "staff.parquet")).collect()
    inserts = spark.read.parquet(os.path.join(tables_dir, "staff_inserts.parquet"))
    staff_schema = TJ.derived_schema(spark.read.parquet(os.path.join(tables_dir, "staff.parquet")), "staff")
    insert_schema = TJ.derived_schema(inserts, "staff_inserts")
    by_topic = {"capture-staff": [], "capture-staff_inserts": []}
    for m in out:
        assert m.key is None
        sid = int.from_bytes(m.value[1:5], "big")
        schema = staff_schema if m.topic == "capture-staff" else insert_schema
        fault, _, rec = BF.framed(bytes(m.value), {sid: json.loads(json.dumps(schema))})
        assert fault is None
        by_topic[m.topic].append(rec)
    assert sorted(r["id"] for r in by_topic["capture-staff"]) == sorted(s.id for s in staff)
    assert sorted(r["load_seq"] for r in by_topic["capture-staff_inserts"]) == sorted(
        r.load_seq for r in inserts.collect())
    assert {int.from_bytes(m.value[1:5], "big") for m in out if m.topic == "capture-staff"} == {4}


def test_publishing_logs_delivery_counts(spark, tables_dir, caplog):
    import logging

    from tests import bruteforce as BF

    lines = _feed(spark, tables_dir)
    want = sum(1 for r in lines if BF.outcome(r.value, avro=False) == "published")
    with caplog.at_level(logging.INFO, logger="feedloom.delivery"):
        SJ.json_feed_to_topic(spark, tables_dir)
    reports = [r.getMessage() for r in caplog.records if r.name == "feedloom.delivery"]
    assert reports and all("delivered" in m for m in reports)
    delivered = sum(int(m.split(": ")[1].split(" delivered")[0]) for m in reports)
    ambiguous = sum(1 for r in lines if BF.outcome(r.value, avro=False) is None)
    assert abs(delivered - want) <= ambiguous


@pytest.mark.parametrize("job", [
    SJ.json_topic_to_table, SJ.avro_topic_to_table, SJ.read_topics_by_pattern, SJ.mirror_captured_table,
    SJ.capture_topic_to_text_file,
])
def test_jobs_continue_in_their_state_folder(spark, data_root, tmp_path, job):
    given = os.path.join(data_root, "sf0.001")
    log = spark.read.parquet(os.path.join(given, "topic_log.parquet"))
    spark.read.parquet(os.path.join(given, "schema_registry.parquet")).write.parquet(
        str(tmp_path / "schema_registry.parquet"))
    state = new_run_dir(spark, "test_state")
    early = F.col("timestamp") < "2020-04-01"
    counts = []
    for part in (early, ~early):
        log.where(part).write.mode("append").parquet(str(tmp_path / "topic_log.parquet"))
        got = job(spark, str(tmp_path), state=state)
        counts.append(got.count())
    whole = job(spark, given)
    assert 0 < counts[0] < counts[1] == whole.count()
    assert got.exceptAll(whole).count() == 0
