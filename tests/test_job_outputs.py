"""Capture, conversion and load jobs against rows worked out in plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedloom.functions.avro_schema import record_schema_for
from feedloom.plans import settings as S
from feedloom.plans import stream_jobs as SJ
from feedloom.plans import table_jobs as TJ
from feedloom.plans import topic_jobs as TP
from feedloom.session import new_run_dir
from feedloom.sources.tables import TableSource
from tests import bruteforce as BF
from tests.test_table_jobs import apply_in_order

FAST = "200 milliseconds"


@pytest.fixture(scope="module")
def tables(spark, tables_dir):
    names = ("staff", "staff_inserts", "topic_log", "schema_registry", "feed_lines")
    return {n: spark.read.parquet(os.path.join(tables_dir, f"{n}.parquet")).collect() for n in names}


@pytest.fixture(scope="module")
def schemas(tables):
    return {r.schema_id: json.loads(r.schema_json) for r in tables["schema_registry"]}


@pytest.fixture(scope="module")
def captured(tables, schemas):
    """The records of the capture topic, redeliveries included."""
    records = [BF.framed(m.value, schemas)[2] for m in tables["topic_log"] if m.topic == "capture-staff"]
    return [r for r in records if r]


def _millis(ts) -> int:
    import calendar

    return calendar.timegm(ts.timetuple()) * 1000 + ts.microsecond // 1000


def _record(row) -> dict:
    return {c: row[c] for c in S.STAFF_COLUMNS[:-1]} | {"modified": _millis(row.modified)}


def _line(record: dict) -> str:
    import datetime as dt

    def text(name, value):
        if name == "modified":
            day = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=value)
            return day.isoformat(timespec="milliseconds") + "Z"
        return str(value).replace("\\", "\\\\").replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t")

    return "Struct{" + ",".join(f"{n}={text(n, record[n])}" for n in S.STAFF_COLUMNS if record[n] is not None) + "}"


def _new(tables, captured):
    mark = max((r["id"] for r in captured), default=0)
    return [_record(r) for r in tables["staff"] if r.id > mark]


def test_table_capture_to_topic(spark, tables_dir, tables, schemas, captured):
    got = SJ.table_capture_to_topic(spark, tables_dir, FAST).collect()
    key = json.dumps
    assert {(m.topic, m.key) for m in got} <= {("capture-staff", None)}
    assert sorted(key(BF.framed(m.value, schemas)[2]) for m in got) == sorted(map(key, _new(tables, captured)))


def test_capture_tables_incremental(spark, tables_dir, tables, captured):
    got = Counter(tuple(r) for r in SJ.capture_tables_incremental(spark, tables_dir, FAST).collect())
    want = [("capture-staff", r["id"]) for r in _new(tables, captured)]
    assert got == Counter(want + [("capture-staff_inserts", r.load_seq) for r in tables["staff_inserts"]])


def test_text_files_of_the_capture_topic(spark, tables_dir, tables, captured):
    earlier = [_line(r) for r in captured]
    assert Counter(r.line for r in SJ.capture_topic_to_text_file(spark, tables_dir).collect()) == Counter(earlier)
    got = Counter(r.line for r in SJ.table_to_text_file(spark, tables_dir, FAST).collect())
    assert got == Counter(earlier + [_line(r) for r in _new(tables, captured)])


def test_load_and_capture_loads_once_in_a_state_folder(spark, tables_dir, tables, captured):
    accepted, _, _ = apply_in_order([r.id for r in tables["staff"]],
                                    sorted(tables["staff_inserts"], key=lambda r: r.load_seq), check=True)
    want = sorted([r["id"] for r in _new(tables, captured)] + [i for i, _ in accepted])
    state = new_run_dir(spark, "test_load_and_capture")
    for _ in range(2):
        assert sorted(r.id for r in SJ.load_and_capture(spark, tables_dir, FAST, state=state).collect()) == want


def test_publish_json_topic(spark, tables_dir, tables):
    got = {m.offset: json.loads(m.value) for m in SJ.publish_json_topic(spark, tables_dir).collect()}
    assert len(got) == len(tables["staff"])
    for r in tables["staff"]:
        assert {k: v for k, v in got[r.id].items() if k != "modified"} == {c: r[c] for c in S.STAFF_COLUMNS[:-1]}


def test_feed_fanout_publishes_to_both_topics(spark, tables_dir, tables, schemas):
    got = SJ.feed_fanout_json_avro(spark, tables_dir).collect()
    for topic, avro in (("feed-json", False), ("feed-avro", True)):
        docs = [BF.one_object(r.value)[0] for r in tables["feed_lines"] if BF.outcome(r.value, avro) == "published"]
        values = [m.value for m in got if m.topic == topic]
        ids = [BF.framed(v, schemas)[2]["id"] if avro else json.loads(v)["id"] for v in values]
        assert Counter(map(str, ids)) == Counter(str(d["id"]) for d in docs)


def _json_post(value):
    """The nine fields of a JSON message; None for one that isn't an object."""
    try:
        doc = json.loads(value.decode("utf-8")) if value is not None else None
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    fits = {"bigint": lambda v: BF.is_int(v, 64), "int": lambda v: BF.is_int(v, 32),
            "boolean": lambda v: isinstance(v, bool), "string": lambda v: isinstance(v, str)}
    return {n: doc.get(n) if fits["bigint" if n == "retweet_count" else t](doc.get(n)) else None
            for n, t in S.POST_FIELDS}


def test_convert_json_topic_to_avro(spark, tables_dir, tables, schemas):
    got = {(r.partition, r.offset): r.value for r in TP.convert_json_topic_to_avro(spark, tables_dir).collect()}
    want = {}
    for m in tables["topic_log"]:
        post = _json_post(m.value) if m.topic == "feed-json" else None
        if post and None not in post.values() and BF.is_int(post["retweet_count"], 32):
            want[m.partition, m.offset] = post | {"source": "web"}
    valid = {(m.partition, m.offset) for m in tables["topic_log"]
             if m.topic == "feed-json" and m.value and "\ufffd" not in m.value.decode("utf-8", errors="replace")}
    assert {k: BF.framed(v, schemas)[1:] for k, v in got.items() if k in valid} == {
        k: (2, v) for k, v in want.items() if k in valid}


def test_posts_from_topics(spark, tables_dir, tables, schemas):
    found = {}
    for m in tables["topic_log"]:
        if m.topic == "feed-json":
            post = _json_post(m.value)
        else:
            post = BF.framed(m.value, schemas)[2] if m.topic == "feed-avro" else None
        if post and post["id"] is not None:
            place = (m.timestamp, m.topic, m.partition, m.offset)
            found.setdefault(post["id"], []).append((place, {"source": "web"} | post))
    got = {r.id: r.asDict() for r in TP.posts_from_topics(spark, tables_dir).collect()}
    assert set(got) == set(found)
    for i, messages in found.items():
        places = [p for p, _ in messages]
        newest = max(messages, key=lambda m: m[0])[1]
        times = {"messages": len(messages), "first_time": min(places)[0], "last_time": max(places)[0]}
        assert got[i] == newest | times


def test_capture_topic_lag(spark, tables_dir, tables, captured):
    got = {r.topic: tuple(r)[1:] for r in TJ.capture_topic_lag(spark, tables_dir).collect()}
    loads = [r.load_seq for r in tables["staff_inserts"]]
    assert got == {
        "capture-staff": (max((r["id"] for r in captured), default=None), max(r.id for r in tables["staff"]),
                          len(_new(tables, captured))),
        "capture-staff_inserts": (None, max(loads), len(loads)),
    }


def test_unsigned_keys_and_quoting_of_mysql(spark):
    from feedloom.functions.avro_schema import parse_schema
    from feedloom.operators.records import encode_avro

    source = TableSource.jdbc("jdbc:mysql://localhost/made_up", "staff")
    assert source.extreme_query(spark, "MAX", "id") == "SELECT MAX(`id`) AS m FROM staff"
    keys = spark.createDataFrame([("9007199254740993",), ("9223372036854775807",)], "id string")
    keys = keys.select(F.col("id").cast("decimal(20,0)"))
    schema = record_schema_for(keys.schema, "staff", {"id"})
    assert schema["fields"] == [{"name": "id", "type": "long"}]
    got = [BF.decode_body(r.v, 0, schema)[0]["id"] for r in encode_avro(keys, parse_schema(schema), "v").collect()]
    assert got == [9007199254740993, 9223372036854775807]
    with pytest.raises(Exception, match="outside the Avro long range"):
        encode_avro(keys.select((F.col("id") + 1).cast("decimal(20,0)").alias("id")), parse_schema(schema), "v").collect()
