"""Ingestion jobs that keep counts, numbers and progress, against plain Python."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from feedloom.plans import stream_jobs as SJ
from feedloom.plans import table_jobs as TJ
from feedloom.session import new_run_dir
from tests.bruteforce import POST, TERMS, framed, is_int, mentions, one_object, outcome


@pytest.fixture(scope="module")
def feed(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "feed_lines.parquet")).collect()


def _mentions_by_hour(values):
    posts, accounts = defaultdict(set), defaultdict(set)
    for value in values:
        doc, _ = one_object(value)
        if doc is None or not is_int(doc.get("id"), 64) or not isinstance(doc.get("text"), str):
            continue
        try:
            at = datetime.strptime(doc.get("created_at"), "%a %b %d %H:%M:%S %z %Y").astimezone(timezone.utc)
        except (TypeError, ValueError):
            continue
        for term in TERMS:
            if mentions(doc["text"], [term]):
                group = at.replace(minute=0, second=0, tzinfo=None), term
                posts[group].add(doc["id"])
                user = doc.get("user")
                accounts[group] |= {user["id"]} if isinstance(user, dict) and is_int(user.get("id"), 64) else set()
    return {(*group, len(ids), len(accounts[group])) for group, ids in posts.items()}


def _as_tuples(df):
    return [tuple(r) for r in df.collect()]


def test_term_mentions_by_hour(spark, tables_dir, feed):
    got = _as_tuples(SJ.term_mentions_by_hour(spark, tables_dir))
    assert len(got) == len(set(got)) and set(got) == _mentions_by_hour(r.value for r in feed)


def test_mentions_in_any_order_and_after_a_restart(spark, feed):
    """The feed arrives backwards, half of it before a restart, with lines repeated after it."""
    run = new_run_dir(spark, "test_mentions")
    lines = sorted(feed, key=lambda r: -r.seq)
    schema = "seq long, received_at timestamp, value string"
    for part in (lines[: len(lines) // 2], lines[len(lines) // 3 :]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{run}/feed_lines.parquet")
        got = SJ.term_mentions_by_hour(spark, run, state=f"{run}/state")
    assert set(_as_tuples(got)) == _mentions_by_hour(r.value for r in feed)


class _Number(str):
    """A number as the document spells it."""


def _post(value):
    doc = json.loads(value, parse_int=_Number, parse_float=_Number)
    plain, _ = one_object(value)
    text = lambda k: str(doc[k]) if isinstance(doc[k], str) else None
    whole = lambda k, bits: plain[k] if is_int(plain[k], bits) else None
    flag = lambda k: plain[k] if isinstance(plain[k], bool) else None
    return (text("created_at"), whole("id", 64), text("id_str"), text("text"), whole("retweet_count", 32),
            whole("favorite_count", 32), flag("favorited"), flag("retweeted"), text("lang"))


def test_landed_files_are_delivered_once(spark, feed):
    run = new_run_dir(spark, "test_landing")
    want = Counter()
    cut = len(feed) // 2
    for call, part in enumerate((feed[:cut], feed[cut:], []), 1):
        lines = [piece for r in part for piece in re.split("\r\n|\n|\r", r.value or "")]
        spark.createDataFrame([(line,) for line in lines], "value string").repartition(3).write.mode("append").text(f"{run}/landing")
        want.update((call, *_post(line)) for line in lines if outcome(line, avro=False) == "published")
        got = SJ.landed_files_to_table(spark, f"{run}/landing", f"{run}/state", f"{run}/posts")
        assert Counter(_as_tuples(got)) == want
    topic = SJ.json_topic(f"{run}/state")
    places = [r[0] for f in (topic.folder, topic.quarantine) for r in spark.read.parquet(f).select(F.col("offset" if f == topic.folder else "seq")).collect()]
    assert len(places) == len(set(places))


def test_delivery_progress(spark, tables_dir, feed):
    want = Counter()
    for r in feed:
        day = r.received_at.date()
        for topic, avro in (("feed-json", False), ("feed-avro", True)):
            found = outcome(r.value, avro)
            want[day, topic, "delivered"] += found == "published"
            want[day, topic, "refused"] += found not in ("published", "no_match")
    run = new_run_dir(spark, "test_progress")
    for _ in range(2):  # the second call has nothing to publish
        got = SJ.delivery_progress(spark, tables_dir, state=run).collect()
        assert Counter({(r.day, r.topic, k): r[k] for r in got for k in ("delivered", "refused")}) == want
        assert len(got) == 2 * len({r.received_at.date() for r in feed})
    messages = spark.read.parquet(f"{run}/topics/feed-json").count()
    assert messages == sum(n for (_, topic, k), n in want.items() if topic == "feed-json" and k == "delivered")


def _strict(rows):
    for passed, r in enumerate(sorted(rows)):
        doc, _ = one_object(r[2])
        missing = None if doc is None else [k for k in POST if k not in doc]
        if missing != []:
            return [(r[0], "not_json" if doc is None else "missing_field", missing, passed)]
    return []


def test_capture_topic_is_brought_level(spark, tables_dir):
    read = lambda name: spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).collect()
    schemas = {r.schema_id: json.loads(r.schema_json) for r in read("schema_registry")}
    millis = lambda t: (t - datetime(1970, 1, 1)) // (datetime(1970, 1, 1, 0, 0, 0, 1000) - datetime(1970, 1, 1))
    table = {r.id: (r.name, r.email, r.department, millis(r.modified)) for r in read("staff")}

    def captured(messages):
        state = {}
        for m in sorted(messages, key=lambda m: (m.offset, m.partition)):
            fault, _, row = framed(None if m.value is None else bytes(m.value), schemas)
            if m.value is None and m.key is not None and re.fullmatch("0|-?[1-9][0-9]*", bytes(m.key).decode("utf-8", "replace")):
                state.pop(int(bytes(m.key)), None)
            elif row and fault is None and row.get("id") is not None:
                state[row["id"]] = tuple(row.get(c) for c in ("name", "email", "department", "modified"))
        return state

    before = captured(m for m in read("topic_log") if m.topic == "capture-staff")
    run = new_run_dir(spark, "test_sync")
    got = {bytes(m.key).decode(): m.value for m in TJ.sync_capture_topic(spark, tables_dir, state=run).collect()}
    assert set(got) == {str(i) for i in table.keys() | before.keys() if table.get(i) != before.get(i)}
    for key, value in got.items():
        row = framed(None if value is None else bytes(value), schemas)[2]
        assert (None if row is None else tuple(row.values())[1:]) == table.get(int(key))
    added = spark.read.parquet(f"{run}/topics/capture-staff").collect()
    assert len({m.offset for m in added}) == len(added) == len(got)
    after = captured([*(m for m in read("topic_log") if m.topic == "capture-staff"), *added])
    assert after == table and TJ.sync_capture_topic(spark, tables_dir, state=run).count() == 0
