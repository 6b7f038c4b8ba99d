"""Avro and JSON column functions on hand-made rows, including odd ones."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from feedloom.functions import avro_binary as AB
from feedloom.functions import avro_schema as AS
from feedloom.functions import json_doc as J
from feedloom.operators import records as R

POST = AS.parse_schema({"type": "record", "name": "Post", "fields": [
    {"name": "created_at", "type": "string"}, {"name": "id", "type": "long"},
    {"name": "id_str", "type": "string"}, {"name": "text", "type": "string"},
    {"name": "retweet_count", "type": "int"}, {"name": "favorite_count", "type": "int"},
    {"name": "favorited", "type": "boolean"}, {"name": "retweeted", "type": "boolean"},
    {"name": "lang", "type": "string"}]})
ROW = AS.parse_schema({"type": "record", "name": "staff", "fields": [
    {"name": "id", "type": "long"},
    {"name": "name", "type": ["null", "string"], "default": None},
    {"name": "email", "type": ["null", "string"], "default": None},
    {"name": "department", "type": ["null", "string"], "default": None},
    {"name": "modified", "type": {"type": "long", "logicalType": "timestamp-millis"}}]})

# Bodies written by the Apache Avro Java library for the same values.
LONG_GOLDEN = {0: "00", -1: "01", 1: "02", 63: "7e", 64: "8001",
               2**63 - 1: "feffffffffffffffff01", -(2**63): "ffffffffffffffffff01"}
POST_GOLDEN = ("3c576564204d61722031312030383a31353a3330202b303030302032303230d8040633303018c3a92023434f5649442d31398001"
               "000001046672")
ROW_GOLDEN = "020206616e6e0002066f707380d08fa59863"


def test_long_golden_bytes(spark):
    df = spark.createDataFrame([(k,) for k in LONG_GOLDEN], "x long")
    number = AS.parse_schema({"type": "record", "name": "n", "fields": [{"name": "x", "type": "long"}]})
    got = {r.x: r.h for r in AB.encode_into(df, number, "b").select("x", F.lower(F.hex("b")).alias("h")).collect()}
    assert got == LONG_GOLDEN


def test_record_golden_bytes(spark):
    post = spark.createDataFrame([("Wed Mar 11 08:15:30 +0000 2020", 300, "300", "é #COVID-19", 64, 0, False, True, "fr")],
                                 AS.spark_schema(POST))
    assert AB.encode_into(post, POST, "b").select(F.lower(F.hex("b"))).first()[0] == POST_GOLDEN
    row = spark.sql("SELECT 1L id, 'ann' name, CAST(NULL AS STRING) email, 'ops' department, "
                    "TIMESTAMP'2024-01-01 00:00:00' modified")
    assert AB.encode_into(row, ROW, "b", 1).select(F.lower(F.hex("b"))).first()[0] == "0000000001" + ROW_GOLDEN


def test_rows_that_do_not_fit(spark):
    number = AS.parse_schema({"type": "record", "name": "n", "fields": [{"name": "x", "type": "int"}]})
    for value, fault in ((None, "x: null value for non-null Avro field"), (2**31, "x: value outside the Avro int range")):
        with pytest.raises(PythonException, match=fault):
            AB.encode_into(spark.createDataFrame([(1,), (value,)], "x long"), number, "b").collect()
    floats = AS.parse_schema({"type": "record", "name": "n", "fields": [{"name": "x", "type": "double"}]})
    with pytest.raises(AS.SchemaError):
        AB.encode_into(spark.range(1).withColumn("x", F.lit(1.0)), floats, "b")


def test_nested_records_and_symbols(spark):
    inner = {"type": "record", "name": "in", "fields": [{"name": "k", "type": ["string", "null"]}, {"name": "e", "type": {"type": "enum", "name": "c", "symbols": ["red", "blue"]}}]}
    outer = AS.parse_schema({"type": "record", "name": "out", "fields": [{"name": "r", "type": ["null", inner]}, {"name": "b", "type": "bytes"}]})
    rows = [(("ab", "blue"), b"x"), (None, b""), ((None, "red"), b"yz")]
    df = spark.createDataFrame(rows, "r struct<k: string, e: string>, b binary").coalesce(1)
    got = [bytes(r.v).hex() for r in AB.encode_into(df, outer, "v").collect()]
    assert got == ["02" "00" "046162" "02" "0278", "00" "00", "02" "02" "00" "04797a"]


def test_framed_faults(spark):
    body = bytes.fromhex(ROW_GOLDEN)
    values = [
        b"\x00\x00\x00\x00\x04" + body,  # decodable
        b"\x00\x00\x00",  # too short
        b"\x01\x00\x00\x00\x04" + body,  # wrong first byte
        b"\x00\x00\x00\x00\x4d" + body,  # id 77 is not a writer
        b"\x00\x00\x00\x00\x04" + body[:7],  # body ends early
        b"\x00\x00\x00\x00\x04\x02\x06",  # bad union index
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    d = R.decode_framed(df, "value", {4: ROW})
    got = {r.i: r.f for r in d.df.select("i", F.col(d.fault).alias("f")).collect()}
    assert got == {0: None, 1: "too_short", 2: "bad_magic", 3: "unknown_schema", 4: "bad_body", 5: "bad_body", 6: None}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.one_of(st.none(), st.text(max_size=40)),
                          st.integers(-(2**31), 2**31 - 1), st.booleans()), min_size=1, max_size=30))
def test_round_trip(spark, rows):
    schema = AS.parse_schema({"type": "record", "name": "r", "fields": [
        {"name": "a", "type": "long"}, {"name": "s", "type": ["null", "string"]},
        {"name": "n", "type": "int"}, {"name": "b", "type": "boolean"}]})
    # Strings with lone surrogates cannot be UTF-8 encoded; they are not data a table can hold.
    rows = [(a, s.encode("utf-8", "replace").decode("utf-8") if s else s, n, b) for a, s, n, b in rows]
    df = spark.createDataFrame(rows, "a long, s string, n int, b boolean")
    enc = AB.encode_into(df, schema, "body", 9)
    dec = R.decode_framed(enc, "body", {9: schema})
    out = dec.df.select(F.col(dec.records[9]).alias("r"), F.col(dec.fault).alias("e")).collect()
    assert sorted((r.r.a, r.r.s, r.r.n, r.r.b) for r in out) == sorted(rows)
    assert not any(r.e for r in out)


def test_single_object_and_terms(spark):
    # Made-up documents covering the accepted and refused shapes.
    docs = ['{"a":1}', '  {"a":1}  ', '{"a":1} junk', '{"a":1}}', '{"a":1}]', '{"a":1},{"b":2}',
            '[{"a":1}]', 'null', '', '{"a":1', None]
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    got = [r.ok for r in df.select(J.single_object(F.col("d")).isNotNull().alias("ok")).collect()]
    assert got == [True, True] + [False] * 9
    texts = ["x #COVID-19", "#covid-19!", "#conovirus", "line\n#COVID-19\nend", "(#COVID-19)",
             "#coronavirus", "#COVID-190", "COVID-19", "a#COVID-19", "#COVID-19é", "#conovirus_x", "＃COVID-19", None]
    tf = spark.createDataFrame([(t,) for t in texts], "t string")
    hits = [r.m for r in tf.select(J.mentions_any(F.col("t"), ["#conovirus", "#COVID-19"]).alias("m")).collect()]
    assert hits == [True] * 5 + [False] * 8


def test_compatibility_rules():
    v1 = AS.parse_schema({"type": "record", "name": "P", "fields": [{"name": "n", "type": "int"}]})
    v2 = AS.parse_schema({"type": "record", "name": "P", "fields": [
        {"name": "n", "type": "long"}, {"name": "s", "type": "string", "default": "web"}]})
    v3 = AS.parse_schema({"type": "record", "name": "P", "fields": [
        {"name": "n", "type": "long"}, {"name": "x", "type": "double"}]})
    assert AS.can_read(v2, v1) and AS.can_read(v2, v2)
    assert not AS.can_read(v1, v2)  # long does not narrow to int
    assert not AS.can_read(v3, v1)  # x has no default


def test_decode_edge_inputs(spark):
    empty = spark.createDataFrame([], "value binary")
    d = R.decode_framed(empty, "value", {4: ROW})
    assert d.df.count() == 0
    nulls = spark.createDataFrame([(None,), (None,)], "value binary")
    d = R.decode_framed(nulls, "value", {4: ROW})
    rows = d.df.select(F.col(d.fault).alias("f"), F.col(d.records[4]).alias("r")).collect()
    assert [(r.f, r.r) for r in rows] == [(None, None), (None, None)]
    # Two writers in one column: each row is decoded with the schema its header names.
    other = AS.parse_schema({"type": "record", "name": "o", "fields": [{"name": "flag", "type": "boolean"}]})
    body = bytes.fromhex(ROW_GOLDEN)
    mixed = spark.createDataFrame([(b"\x00\x00\x00\x00\x04" + body,), (b"\x00\x00\x00\x00\x09\x01",)], "value binary")
    d = R.decode_framed(mixed, "value", {4: ROW, 9: other})
    got = d.df.select(F.col(d.schema_id).alias("s"), F.col(d.records[4]).alias("a"), F.col(d.records[9]).alias("b")).collect()
    got = sorted(got, key=lambda r: r.s)
    assert got[0].s == 4 and got[0].a.name == "ann" and got[0].b is None
    assert got[1].s == 9 and got[1].b.flag is True and got[1].a is None


def _java_bytes(spark, schema_json: str, rows: list[tuple]) -> list[bytes]:
    """Bodies written by the Avro Java library on Spark's classpath."""
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_json)
    writer = jvm.org.apache.avro.generic.GenericDatumWriter(schema)
    out = []
    for a, s, n, b in rows:
        rec = jvm.org.apache.avro.generic.GenericData.Record(schema)
        rec.put("a", jvm.java.lang.Long.valueOf(str(a)))
        rec.put("s", s)
        rec.put("n", jvm.java.lang.Integer.valueOf(str(n)))
        rec.put("b", jvm.java.lang.Boolean.valueOf(b))
        buf = jvm.java.io.ByteArrayOutputStream()
        enc = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(buf, None)
        writer.write(rec, enc)
        enc.flush()
        out.append(bytes(buf.toByteArray()))
    return out


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1),
                          st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)),
                          st.integers(-(2**31), 2**31 - 1), st.booleans()), min_size=1, max_size=20))
def test_matches_the_java_library(spark, rows):
    import json as _json

    schema_doc = {"type": "record", "name": "r", "fields": [
        {"name": "a", "type": "long"}, {"name": "s", "type": ["null", "string"]},
        {"name": "n", "type": "int"}, {"name": "b", "type": "boolean"}]}
    java = _java_bytes(spark, _json.dumps(schema_doc), rows)
    schema = AS.parse_schema(schema_doc)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, a long, s string, n int, b boolean")
    ours = {r.i: bytes(r.body) for r in AB.encode_into(df, schema, "body").select("i", "body").collect()}
    assert [ours[i] for i in range(len(rows))] == java
    framed = spark.createDataFrame([(i, b"\x00\x00\x00\x00\x07" + body) for i, body in enumerate(java)], "i int, value binary")
    d = R.decode_framed(framed, "value", {7: schema})
    back = {r.i: r.r for r in d.df.select("i", F.col(d.records[7]).alias("r")).collect()}
    assert [(back[i].a, back[i].s, back[i].n, back[i].b) for i in range(len(rows))] == rows
