"""Jobs that keep tables up to date over several calls, against plain Python."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import Row

from feedloom.plans import stream_jobs as SJ
from feedloom.plans import table_jobs as TJ
from feedloom.session import new_run_dir
from tests.bruteforce import first_invalid, framed, is_int, one_object, outcome
from tests.test_ingestion import _post
from tests.test_job_outputs import _line, _record
from tests.test_table_jobs import apply_in_order

READ_AT = datetime(2020, 6, 1)
FEED = "seq long, received_at timestamp, value string"


@pytest.fixture(scope="module")
def read(spark, tables_dir):
    return lambda name: spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).collect()


def _rows(df):
    rows = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def _versions(messages, staff, schemas):
    """The versions of every row, message by message."""
    state, versions = {}, defaultdict(list)

    def apply(key, row, at):
        if state.get(key) != row:
            if state.get(key) is not None:
                versions[key][-1][-1] = at
            if row is not None:
                versions[key].append([*row, at, None])
        state[key] = row

    for m in sorted(messages, key=lambda m: (m.offset, m.partition)):
        fault, _, record = framed(None if m.value is None else bytes(m.value), schemas)
        if m.value is None:
            name = (bytes(m.key) if m.key is not None else b"").decode("utf-8", "replace")
            if name.lstrip("-").isascii() and name.lstrip("-").isdigit() and str(int(name)) == name:
                apply(int(name), None, m.timestamp)
        elif fault is None and record.get("id") is not None:
            made = None if record["modified"] is None else datetime(1970, 1, 1) + timedelta(milliseconds=record["modified"])
            apply(record["id"], (record["name"], record["email"], record["department"], made), m.timestamp)
    now = {r.id: (r.name, r.email, r.department, r.modified.replace(microsecond=r.modified.microsecond // 1000 * 1000)) for r in staff}
    for key in {*state, *now}:
        apply(key, now.get(key), READ_AT)
    return {(key, n, *version) for key, found in versions.items() for n, version in enumerate(found, 1)}


def test_captured_row_history(spark, tables_dir, read):
    schemas = {r.schema_id: json.loads(r.schema_json) for r in read("schema_registry")}
    messages = [m for m in read("topic_log") if m.topic == "capture-staff"]
    got = _rows(TJ.captured_row_history(spark, tables_dir))
    assert got == _versions(messages, read("staff"), schemas)
    assert {r[0] for r in got if r[-1] is None} == {r.id for r in read("staff")}


def test_row_versions_with_removals_and_repeats(spark):
    """Made-up changes: repeated, removed, removed twice, and back again."""
    at = lambda day: datetime(2020, 1, day)
    row = lambda name: Row(name=name, size=None)
    changes = [(1, row("a")), (1, row("a")), (1, None), (1, None), (1, row("a")), (2, None), (2, row(None)), (3, row("c"))]
    changes = [(key, Row(offset=i, partition=0), at(i + 1), r) for i, (key, r) in enumerate(changes)]
    schema = "id long, at struct<offset: long, partition: int>, timestamp timestamp, row struct<name: string, size: int>"
    table = spark.createDataFrame([(1, "b", None), (2, None, None), (4, "d", 4)], "id long, name string, size int")
    got = _rows(TJ.row_versions(spark.createDataFrame(changes, schema), table, "2020-06-01"))
    assert got == {
        (1, 1, "a", None, at(1), at(3)), (1, 2, "a", None, at(5), READ_AT), (1, 3, "b", None, READ_AT, None),
        (2, 1, None, None, at(7), None), (3, 1, "c", None, at(8), READ_AT), (4, 1, "d", 4, READ_AT, None),
    }


def _fits_latest(value):
    doc, _ = one_object(value)
    return first_invalid({**doc, "retweet_count": 0}) is None and is_int(doc["retweet_count"], 64) and isinstance(doc.get("source"), str)


def test_capture_growing_table(spark, tables_dir, read):
    inserts = sorted(read("staff_inserts"), key=lambda r: (r.loaded_at.date(), r.load_seq))
    ids = [r.id for r in read("staff")]
    want = set()
    for day, load in groupby(inserts, key=lambda r: r.loaded_at.date()):
        mark = max(ids, default=None)
        accepted, _, _ = apply_in_order(ids, list(load), check=True)
        want |= {(r.load_seq, new, day, mark is None or new > mark) for new, r in accepted}
        ids += [new for new, _ in accepted]
    run = new_run_dir(spark, "test_growing")
    # The first days alone, then all of them: the second call adds the rest.
    days = sorted({r.loaded_at.date() for r in inserts})
    spark.read.parquet(os.path.join(tables_dir, "staff.parquet")).write.parquet(f"{run}/staff.parquet")
    schema = spark.read.parquet(os.path.join(tables_dir, "staff_inserts.parquet")).schema
    for part in (days[: len(days) // 2], days[len(days) // 2 :]):
        rows = [r for r in inserts if r.loaded_at.date() in part]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{run}/staff_inserts.parquet")
        got = _rows(SJ.capture_growing_table(spark, run, state=f"{run}/state"))
    assert got == want
    published = sorted(r.offset for r in spark.read.parquet(f"{run}/state/topics/capture-staff").collect())
    assert published == sorted(r[1] for r in want if r[3])


def test_seeded_table_to_text_file(spark, tables_dir, read):
    accepted, _, _ = apply_in_order([], sorted(read("staff_inserts"), key=lambda r: r.load_seq), check=True)
    rows = [Row(id=new, name=r.name, email=r.email, department=r.department, modified=r.modified or r.loaded_at) for new, r in accepted]
    assert _rows(SJ.seeded_table_to_text_file(spark, tables_dir)) == {(r.id, _line(_record(r))) for r in rows}


def test_posts_after_deletions(spark, read):
    """Lines of the feed in three landings, with made-up notices before and after their posts."""
    lines = [tuple(r) for r in read("feed_lines")]
    newest = {}
    for seq, at, value in lines:
        if outcome(value, avro=False) == "published" and is_int(one_object(value)[0]["id"], 64):
            key = one_object(value)[0]["id"]
            newest[key] = max(newest.get(key, (at, seq, value)), (at, seq, value))
    ids = sorted(newest)
    notice = lambda key: (-key, READ_AT, json.dumps({"delete": {"status": {"id": key}}}))
    run = new_run_dir(spark, "test_withdrawn")
    parts = [[notice(i) for i in ids[::5]], lines[::2], lines[1::2] + [notice(i) for i in ids[1::5]], [notice(i) for i in ids[2::5]]]
    for part in parts:
        spark.createDataFrame(part, FEED).repartition(2).write.mode("append").parquet(f"{run}/feed_lines.parquet")
        got = SJ.posts_after_deletions(spark, run, state=f"{run}/state")
    gone = {*ids[::5], *ids[1::5], *ids[2::5]} | {
        doc["delete"]["status"]["id"] for _, _, value in lines
        if isinstance(doc := one_object(value)[0], dict) and isinstance(doc.get("delete"), dict) and isinstance(doc["delete"].get("status"), dict)
        and is_int(doc["delete"]["status"].get("id"), 64)
    }
    post = lambda value: (lambda p: (p[1], p[0], *p[2:]))(_post(value))
    assert _rows(got) == {post(value) for key, (_, _, value) in newest.items() if key not in gone}
    stored = spark.read.parquet(f"{run}/state/tables/posts")
    assert stored.where("value IS NOT NULL").select("id").distinct().count() == len(newest.keys() - gone)
