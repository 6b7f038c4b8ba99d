"""Topic decoding jobs against a brute-force Python decoder, message by message."""

from __future__ import annotations

import json
import os

import pytest

from feedloom.plans import topic_jobs as TJ
from tests import bruteforce as BF


@pytest.fixture(scope="module")
def topic(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "topic_log.parquet")).collect()


@pytest.fixture(scope="module")
def registry(spark, tables_dir):
    rows = spark.read.parquet(os.path.join(tables_dir, "schema_registry.parquet")).collect()
    return {r.schema_id: (r.subject, r.version, json.loads(r.schema_json)) for r in rows}


def _subject(registry, subject):
    return {i: s for i, (sub, _, s) in registry.items() if sub == subject}


def test_avro_decode_records(spark, tables_dir, topic, registry):
    schemas = {i: s for i, (_, _, s) in registry.items()}
    got = {(r.partition, r.offset): r for r in TJ.avro_decode_records(spark, tables_dir).collect()}
    want = {}
    for m in topic:
        if m.topic != "feed-avro":
            continue
        fault, sid, rec = BF.framed(m.value, schemas)
        if fault is None:
            want[(m.partition, m.offset)] = (sid, rec)
    assert set(got) == set(want)
    for k, (sid, rec) in want.items():
        r = got[k]
        assert r.schema_id == sid
        if rec is None:
            assert r.id is None and r.text is None
            continue
        for f in BF.POST:
            assert r[f] == rec[f], (k, f)
        assert r.source == rec.get("source")


def test_avro_read_latest_schema_fills_defaults(spark, tables_dir, topic, registry):
    schemas = _subject(registry, "feed-avro-value")
    got = {(r.partition, r.offset): r for r in TJ.avro_read_latest_schema(spark, tables_dir).collect()}
    for m in topic:
        if m.topic != "feed-avro":
            continue
        fault, sid, rec = BF.framed(m.value, schemas)
        if fault is not None:
            assert (m.partition, m.offset) not in got
        elif rec is not None:
            r = got[(m.partition, m.offset)]
            assert r.source == rec.get("source", "web")
            assert r.retweet_count == rec["retweet_count"]


def test_avro_decode_rejects(spark, tables_dir, topic, registry):
    per_topic = dict.fromkeys(("feed-avro", "capture-staff"), {i: s for i, (_, _, s) in registry.items()})
    got = {(r.topic, r.partition, r.offset): r.reason for r in TJ.avro_decode_rejects(spark, tables_dir).collect()}
    want = {}
    for m in topic:
        if m.topic in per_topic:
            fault, _, _ = BF.framed(m.value, per_topic[m.topic])
            if fault:
                want[(m.topic, m.partition, m.offset)] = fault
    assert got == want


def test_avro_decode_keys(spark, tables_dir, topic, registry):
    schemas = _subject(registry, "feed-avro-key")
    got = {(r.partition, r.offset): r.name for r in TJ.avro_decode_keys(spark, tables_dir).collect()}
    want = {}
    for m in topic:
        if m.topic == "feed-avro" and m.key is not None:
            fault, _, rec = BF.framed(m.key, schemas)
            want[(m.partition, m.offset)] = None if fault or rec is None else rec["name"]
    assert got == want


def test_capture_topic_to_table_and_json_lines(spark, tables_dir, topic, registry):
    schemas = _subject(registry, "capture-staff-value")
    rows = {(r.partition, r.offset): r for r in TJ.capture_topic_to_table(spark, tables_dir).collect()}
    lines = {(r.partition, r.offset): r.line for r in TJ.avro_topic_to_json(spark, tables_dir).collect()}
    for m in topic:
        if m.topic != "capture-staff":
            continue
        fault, _, rec = BF.framed(m.value, schemas)
        k = (m.partition, m.offset)
        if fault or rec is None:
            assert k not in rows and k not in lines
            continue
        r = rows[k]
        assert (r.id, r.name, r.email, r.department) == (rec["id"], rec["name"], rec["email"], rec["department"])
        key_text, body = lines[k].split("\t", 1)
        assert key_text == ("null" if m.key is None else m.key.decode("utf-8", errors="replace"))
        wrapped = {f: ({"string": rec[f]} if rec[f] is not None else None) for f in ("name", "email", "department")}
        assert json.loads(body) == {"id": rec["id"], **wrapped, "modified": rec["modified"]}


def test_json_decode_records_keeps_bad_messages(spark, tables_dir, topic):
    got = {(r.partition, r.offset): r for r in TJ.json_decode_records(spark, tables_dir).collect()}
    msgs = [m for m in topic if m.topic == "feed-json"]
    assert len(got) == len({(m.partition, m.offset) for m in msgs})
    for m in msgs:
        try:
            doc = json.loads(m.value.decode("utf-8")) if m.value is not None else None
        except (UnicodeDecodeError, ValueError):
            continue
        r = got[(m.partition, m.offset)]
        if not isinstance(doc, dict):
            assert r.id is None and r.text is None
            continue
        assert r.id == (doc.get("id") if BF.is_int(doc.get("id"), 64) else None)
        assert r.retweet_count == (doc.get("retweet_count") if BF.is_int(doc.get("retweet_count"), 32) else None)
        assert r.favorited == (doc.get("favorited") if isinstance(doc.get("favorited"), bool) else None)
        if isinstance(doc.get("text"), str) or doc.get("text") is None:
            assert r.text == doc.get("text")


def test_json_decoding_keeps_json_types(spark):
    from feedloom.operators.records import decode_json
    from feedloom.plans import settings as S

    # Made-up messages: what each gives for (id, text, favorited).
    cases = {
        '{"id": 1, "text": "a", "favorited": true} ': (1, "a", True),
        '{"id": 1} junk': (None, None, None),
        "{'id': 1}": (None, None, None),
        '[{"id": 1}]': (None, None, None),
        '{"id": "1", "text": {"a": 1}, "favorited": "true"}': (None, None, None),
        '{"id": 1.5, "text": true, "favorited": 1}': (None, None, None),
        '{"id": 2, "text": 12.50, "user": {"text": 7}}': (2, "12.50", None),
        '{"id": 2, "text": 1e3}': (2, "1e3", None),
        '{"id": 2, "text": 123456789012345678901234567890123456789012345}':
            (2, "123456789012345678901234567890123456789012345", None),
        '{"id": 3, "id": 4, "ID": 5}': (4, None, None),
        "": (None, None, None),
        None: (None, None, None),
    }
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "n int, value string")
    got = {r.n: (r.id, r.text, r.favorited) for r in decode_json(rows, "value", S.POST_SCHEMA, ["n"]).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_values_of_another_subjects_schema_are_decoded(spark, tables_dir, topic, registry, tmp_path):
    # Made up: a captured staff message that was sent to the posts topic.
    log = spark.read.parquet(os.path.join(tables_dir, "topic_log.parquet"))
    message = next(m for m in topic if m.topic == "capture-staff" and BF.framed(m.value, {4: registry[4][2]})[2])
    sent = spark.createDataFrame([message.asDict() | {"topic": "feed-avro"}], log.schema)
    sent.write.parquet(str(tmp_path / "topic_log.parquet"))
    spark.read.parquet(os.path.join(tables_dir, "schema_registry.parquet")).write.parquet(
        str(tmp_path / "schema_registry.parquet"))
    record = BF.framed(message.value, {4: registry[4][2]})[2]
    row = TJ.avro_decode_records(spark, str(tmp_path)).first()
    assert (row.schema_id, row.id, row.text) == (4, record["id"], None)
    assert TJ.avro_decode_rejects(spark, str(tmp_path)).count() == 0


def test_inspect_capture_topic_limits_before_filtering(spark, tables_dir, topic, registry):
    first = sorted((m for m in topic if m.topic == "capture-staff"), key=lambda m: (m.offset, m.partition))[:10]
    got = {(r.partition, r.offset) for r in TJ.inspect_capture_topic(spark, tables_dir).collect()}
    schemas = {i: s for i, (_, _, s) in registry.items()}
    assert got == {(m.partition, m.offset) for m in first if m.key is None and BF.framed(m.value, schemas)[2]}


def _quarantine_reason(value: bytes | None):
    if value is None:
        return "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        doc, end = json.JSONDecoder().raw_decode(text.lstrip(" \t\n\r"))
    except ValueError:
        return "not_json"
    if text.lstrip(" \t\n\r")[end:].strip(" \t\n\r"):
        return "not_json"
    if not isinstance(doc, dict):
        return "not_object"
    kinds = {"id": 64, "retweet_count": 32, "favorite_count": 32}
    for k in BF.POST:
        v = doc.get(k)
        if v is None:
            continue
        if k in kinds:
            ok = BF.is_int(v, kinds[k])
        elif k in ("favorited", "retweeted"):
            ok = isinstance(v, bool)
        else:
            ok = isinstance(v, str) or (isinstance(v, (int, float)) and not isinstance(v, bool))
        if not ok:
            return f"bad_type:{k}"
    return None


def test_json_decode_quarantine(spark, tables_dir, topic):
    got = {(r.partition, r.offset): r.reason for r in TJ.json_decode_quarantine(spark, tables_dir).collect()}
    for m in topic:
        if m.topic != "feed-json":
            continue
        want = _quarantine_reason(m.value)
        if want == "?":
            continue
        assert got.get((m.partition, m.offset)) == want, (m.partition, m.offset, m.value[:80] if m.value else None)
