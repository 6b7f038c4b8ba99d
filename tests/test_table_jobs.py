"""Table jobs against a brute-force procedure applying rows one at a time."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from feedloom.plans import table_jobs as TJ
from tests import bruteforce as BF

LIMITS = {"name": 100, "email": 200, "department": 200}


@pytest.fixture(scope="module")
def staff(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "staff.parquet")).collect()


@pytest.fixture(scope="module")
def inserts(spark, tables_dir):
    rows = spark.read.parquet(os.path.join(tables_dir, "staff_inserts.parquet")).collect()
    return sorted(rows, key=lambda r: r.load_seq)


def _too_long(r) -> list[str]:
    return [f"{c}_length" for c, n in LIMITS.items() if r[c] is not None and len(r[c]) > n]


def apply_in_order(existing_ids: list[int], inserts, check: bool):
    """The load as a database applies it, statement by statement."""
    ids = set(existing_ids)
    top = max(ids, default=0)
    accepted, refused, assigned = [], [], {}
    for r in inserts:
        if check and _too_long(r):
            refused.append(r.load_seq)
            continue
        if r.id is None:
            new = top + 1
        else:
            if check and r.id in ids:
                refused.append(r.load_seq)
                continue
            new = r.id
        ids.add(new)
        top = max(top, new)
        assigned[r.load_seq] = new
        accepted.append((new, r))
    return accepted, refused, assigned


def test_fill_generated_columns(spark, tables_dir, staff, inserts):
    _, _, assigned = apply_in_order([s.id for s in staff], inserts, check=False)
    got = {r.load_seq: r for r in TJ.fill_generated_columns(spark, tables_dir).collect()}
    assert set(got) == {r.load_seq for r in inserts}
    for r in inserts:
        assert got[r.load_seq].id == assigned[r.load_seq]
        assert got[r.load_seq].modified == (r.modified or r.loaded_at)


def test_write_staff_table(spark, tables_dir, staff, inserts):
    accepted, _, _ = apply_in_order([s.id for s in staff], inserts, check=True)
    got = sorted(TJ.write_staff_table(spark, tables_dir).collect(), key=lambda r: r.id)
    want = sorted([(s.id, s.name, s.email, s.department, s.modified) for s in staff]
                  + [(i, r.name, r.email, r.department, r.modified or r.loaded_at) for i, r in accepted])
    assert [tuple(r) for r in got] == want


def test_seed_staff_table(spark, tables_dir, inserts):
    accepted, _, _ = apply_in_order([], inserts, check=True)
    got = sorted(tuple(r) for r in TJ.seed_staff_table(spark, tables_dir).collect())
    assert got == sorted((i, r.name, r.email, r.department, r.modified or r.loaded_at) for i, r in accepted)


def test_check_table_constraints(spark, tables_dir, staff, inserts):
    existing = {s.id for s in staff}
    want, seen = set(), set()
    for r in inserts:
        want |= {(r.load_seq, rule) for rule in _too_long(r)}
        if r.id is not None:
            if r.id in existing:
                want.add((r.load_seq, "existing_id"))
            if r.id in seen:
                want.add((r.load_seq, "duplicate_id"))
            seen.add(r.id)
    got = {(r.load_seq, r.rule) for r in TJ.check_table_constraints(spark, tables_dir).collect()}
    assert got == want


def _captured(spark, tables_dir):
    topic = spark.read.parquet(os.path.join(tables_dir, "topic_log.parquet")).collect()
    reg = spark.read.parquet(os.path.join(tables_dir, "schema_registry.parquet")).collect()
    schemas = {r.schema_id: json.loads(r.schema_json) for r in reg if r.subject == "capture-staff-value"}
    latest = {}
    for m in sorted((m for m in topic if m.topic == "capture-staff"), key=lambda m: (m.offset, m.partition)):
        fault, _, rec = BF.framed(m.value, schemas)
        if fault is None and rec is not None:
            latest[rec["id"]] = rec
    return latest


@pytest.mark.parametrize("job", ["batch", "stream"])
def test_mirror_captured_table(spark, tables_dir, job):
    from feedloom.plans import stream_jobs as SJ

    latest = _captured(spark, tables_dir)
    build = TJ.latest_captured_rows if job == "batch" else SJ.mirror_captured_table
    got = {r.id: r for r in build(spark, tables_dir).collect()}
    assert set(got) == set(latest)
    for i, rec in latest.items():
        r = got[i]
        assert (r.name, r.email, r.department) == (rec["name"], rec["email"], rec["department"])
        assert int(r.modified.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) == rec["modified"]


def test_capture_reconcile(spark, tables_dir, staff):
    latest = _captured(spark, tables_dir)
    want = {}
    now = {s.id: s for s in staff}
    for i, s in now.items():
        if i not in latest:
            want[i] = "not_captured"
        else:
            c = latest[i]
            ms = (int(s.modified.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) // 1000) if s.modified else None
            if (s.name, s.email, s.department, ms) != (c["name"], c["email"], c["department"], c["modified"]):
                want[i] = "changed"
    for i in latest:
        if i not in now:
            want[i] = "deleted"
    got = {r.id: r.status for r in TJ.capture_reconcile(spark, tables_dir).collect()}
    assert got == want


def _iso(ts: dt.datetime) -> str:
    us = int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    ms = us // 1000
    d = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    return d.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ms % 1000:03d}Z"


def test_render_record_text(spark, tables_dir, staff):
    def esc(s):
        return s.replace("\\", "\\\\").replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t")

    got = {r.id: r.line for r in TJ.render_record_text(spark, tables_dir).collect()}
    for s in staff:
        parts = [f"id={s.id}"] + [f"{c}={esc(s[c])}" for c in ("name", "email", "department") if s[c] is not None]
        parts.append(f"modified={_iso(s.modified)}")
        assert got[s.id] == "Struct{" + ",".join(parts) + "}"
        assert "\n" not in got[s.id]


def test_json_encode_records(spark, tables_dir, staff):
    got = {r.id: json.loads(r.value.decode("utf-8")) for r in TJ.json_encode_records(spark, tables_dir).collect()}
    for s in staff:
        assert got[s.id] == {"id": s.id, "name": s.name, "email": s.email, "department": s.department,
                             "modified": _iso(s.modified)}


def test_avro_encode_records_round_trip(spark, tables_dir, staff):
    reg = spark.read.parquet(os.path.join(tables_dir, "schema_registry.parquet")).collect()
    schemas = {r.schema_id: json.loads(r.schema_json) for r in reg if r.schema_id == 4}
    got = {r.id: bytes(r.value) for r in TJ.avro_encode_records(spark, tables_dir).collect()}
    for s in staff:
        fault, sid, rec = BF.framed(got[s.id], schemas)
        assert fault is None and sid == 4
        us = int(s.modified.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        assert rec == {"id": s.id, "name": s.name, "email": s.email, "department": s.department, "modified": us // 1000}


def test_table_rows_to_avro_bodies(spark, tables_dir, inserts):
    expected_schema = {"type": "record", "name": "staff_inserts", "fields": [
        {"name": "load_seq", "type": "long"},
        {"name": "loaded_at", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "id", "type": ["null", "long"], "default": None},
        {"name": "name", "type": ["null", "string"], "default": None},
        {"name": "email", "type": ["null", "string"], "default": None},
        {"name": "department", "type": ["null", "string"], "default": None},
        {"name": "modified", "type": ["null", {"type": "long", "logicalType": "timestamp-millis"}], "default": None},
    ]}
    df = spark.read.parquet(os.path.join(tables_dir, "staff_inserts.parquet"))
    assert TJ.derived_schema(df, "staff_inserts") == expected_schema

    def ms(ts):
        return None if ts is None else int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) // 1000

    got = {r.load_seq: bytes(r.body) for r in TJ.table_rows_to_avro(spark, tables_dir).collect()}
    for r in inserts:
        rec, end = BF.decode_body(got[r.load_seq], 0, expected_schema)
        assert end == len(got[r.load_seq])
        assert rec == {"load_seq": r.load_seq, "loaded_at": ms(r.loaded_at), "id": r.id, "name": r.name,
                       "email": r.email, "department": r.department, "modified": ms(r.modified)}
