"""Batch jobs over topic tables: replay, inspection, decoding and rejects.

Decoding jobs fetch the writer schemas from the registry table when the plan
is built (those of the topic's subject where rows of one kind are wanted, else
all, since a header may name any registered id), then decode every
message in one pass over the topic (see ``operators.records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions import json_doc as J
from feedloom.functions.avro_schema import spark_type
from feedloom.functions.barrier import fenced
from feedloom.operators import records as R
from feedloom.operators import topics as TP
from feedloom.plans import settings as S
from feedloom.sources import registry as RG
from feedloom.sources.tables import read_table, table_path
from feedloom.sources.topics import read_topics, replay


# Reference SQL (DuckDB, tables as views under their names) for the
# inspection jobs below; tests compare the jobs with it.
DESCRIBE_TOPICS_SQL = """
SELECT topic, "partition", count(*) AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM topic_log
WHERE regexp_matches(topic, '^feed-')
GROUP BY topic, "partition"
"""

FILTER_NULL_KEY_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_log
WHERE key IS NULL
"""

FIRST_MESSAGES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_log
WHERE topic = 'capture-staff'
ORDER BY "offset", "partition"
LIMIT 10
"""

REPLAY_TOPIC_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_log
WHERE topic = 'capture-staff'
"""

SCHEMA_USAGE_BY_TOPIC_SQL = """
WITH framed AS (
    SELECT topic, ('0x' || hex(value[2:5]))::INTEGER AS schema_id, "timestamp"
    FROM topic_log
    WHERE topic IN ('feed-avro', 'capture-staff')
      AND octet_length(value) >= 5 AND value[1:1] = '\x00'::BLOB
)
SELECT topic, schema_id, count(*) AS messages,
       bool_or(schema_id IN (SELECT schema_id FROM schema_registry)) AS registered,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM framed
GROUP BY topic, schema_id
"""


def _topics(spark: SparkSession, tables_dir: str, topics=None, pattern=None) -> DataFrame:
    return read_topics(spark, table_path(tables_dir, S.TOPIC_TABLE), topics=topics, pattern=pattern)


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, S.REGISTRY_TABLE)


def writer_schemas(spark: SparkSession, tables_dir: str, subject: str):
    return {i: s.avro for i, s in RG.subject_schemas(_registry(spark, tables_dir), subject).items()}


def registered_writers(spark: SparkSession, tables_dir: str):
    """Every registered record schema that can be decoded."""
    schemas = {i: s.avro for i, s in RG.all_schemas(_registry(spark, tables_dir)).items()}
    return {i: t for i, t in schemas.items() if R.decodable(t)}


# --- envelopes ------------------------------------------------------------------------


def replay_topic(spark: SparkSession, tables_dir: str, topic: str = S.CAPTURE_TOPIC,
                 start_offsets: dict[int, int] | None = None) -> DataFrame:
    """Every message of one topic from its first offset, envelopes unchanged."""
    return replay(spark, table_path(tables_dir, S.TOPIC_TABLE), topic, start_offsets)


def first_messages(spark: SparkSession, tables_dir: str, topic: str = S.CAPTURE_TOPIC, n: int = 10) -> DataFrame:
    """The first ``n`` messages of a topic in offset order."""
    return TP.first_n(_topics(spark, tables_dir, topics=[topic]), n)


def filter_null_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of every topic whose key is null."""
    return TP.null_key(_topics(spark, tables_dir))


def describe_topics(spark: SparkSession, tables_dir: str, pattern: str = "^feed-") -> DataFrame:
    """Per partition of each matching topic: messages, offset and time range."""
    return TP.describe(_topics(spark, tables_dir), pattern)


def schema_usage_by_topic(spark: SparkSession, tables_dir: str,
                          topics: tuple[str, ...] = (S.AVRO_TOPIC, S.CAPTURE_TOPIC)) -> DataFrame:
    """Messages per (topic, header schema id), whether the id is registered,
    and when it was first and last used."""
    return TP.schema_usage(_topics(spark, tables_dir, topics=list(topics)), _registry(spark, tables_dir))


# --- JSON topic ----------------------------------------------------------------------


def json_decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON topic parsed against the nine-field post schema, one row per
    message; bad messages become rows of nulls."""
    msgs = _topics(spark, tables_dir, topics=[S.JSON_TOPIC])
    return R.decode_json(msgs, "value", S.POST_SCHEMA, ["partition", "offset"])


def json_quarantine_reason(value, doc) -> "F.Column":
    """Why a JSON message cannot be fully decoded into the post schema;
    ``doc`` is the value parsed as one JSON value (see ``single_value``)."""
    bad_field = None
    for name, t in S.POST_FIELDS:
        m = J.member(doc, name)
        fits = J.fits(m, t, strings_take_numbers=True)
        bad = m.isNotNull() & ~J.is_null(m) & ~F.coalesce(fits, F.lit(False))
        label = F.lit(f"bad_type:{name}")
        bad_field = F.when(bad, label) if bad_field is None else bad_field.when(bad, label)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(value.cast("string")), F.lit("not_utf8"))
        .when(doc.isNull(), F.lit("not_json"))
        .when(~F.startswith(J.json_type(doc), F.lit("OBJECT")), F.lit("not_object"))
        .otherwise(bad_field)
    )


def json_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON messages that cannot be fully decoded, with the first reason."""
    J.keep_repeated_keys(spark)
    msgs = _topics(spark, tables_dir, topics=[S.JSON_TOPIC])
    parsed = fenced(msgs.withColumn("__doc", J.single_value(F.col("value").cast("string"))), ["__doc"])
    out = parsed.select("partition", "offset", json_quarantine_reason(F.col("value"), F.col("__doc")).alias("reason"))
    return out.where(F.col("reason").isNotNull())


def convert_json_topic_to_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON messages with all nine fields decoded, re-encoded as framed Avro
    under the latest post schema (missing reader fields take defaults)."""
    latest = RG.latest_schema(_registry(spark, tables_dir), RG.value_subject(S.AVRO_TOPIC))
    reader = latest.avro
    decoded = json_decode_records(spark, tables_dir)
    complete = F.lit(True)
    for name in S.POST_NAMES:
        complete = complete & F.col(name).isNotNull()
    cols = []
    for f in reader.fields:
        dt = spark_type(f.type)
        cols.append((F.col(f.name) if f.name in S.POST_NAMES else F.lit(f.default)).cast(dt).alias(f.name))
    rows = decoded.where(complete).select("partition", "offset", *cols)
    return R.encode_avro(rows, reader, "value", latest.schema_id).select("partition", "offset", "value")


# --- Avro topics ----------------------------------------------------------------------


POSITION = ["partition", "offset"]


def _decode_topic(spark, tables_dir, topic):
    """Values of a topic, decoded with the schemas of its value subject."""
    writers = writer_schemas(spark, tables_dir, RG.value_subject(topic))
    return R.decode_framed(_topics(spark, tables_dir, topics=[topic]), "value", writers, POSITION)


def avro_decode_records(spark: SparkSession, tables_dir: str, topic: str = S.AVRO_TOPIC) -> DataFrame:
    """Framed Avro values decoded each with the schema its header names,
    fields by name without conforming versions; refused messages give no row."""
    msgs = _topics(spark, tables_dir, topics=[topic])
    d = R.decode_framed(msgs, "value", registered_writers(spark, tables_dir), POSITION)
    fields = R.by_name(d, dict(S.POST_FIELDS) | {"retweet_count": "bigint", "source": "string"})
    return d.df.where(F.col(d.fault).isNull()).select(*POSITION, F.col(d.schema_id).alias("schema_id"), *fields)


def avro_read_latest_schema(spark: SparkSession, tables_dir: str, topic: str = S.AVRO_TOPIC) -> DataFrame:
    """A topic of mixed writer versions under the latest registered schema
    of its value subject. Fails before reading when the latest version
    cannot read an older one."""
    reader = RG.latest_schema(_registry(spark, tables_dir), RG.value_subject(topic)).avro
    d = _decode_topic(spark, tables_dir, topic)
    cols = R.conform(d, reader)
    return d.df.where(F.col(d.fault).isNull()).select("partition", "offset", *cols)


def avro_decode_rejects(spark: SparkSession, tables_dir: str,
                        topics: tuple[str, ...] = (S.AVRO_TOPIC, S.CAPTURE_TOPIC)) -> DataFrame:
    """Messages of the Avro topics that cannot be decoded, with the reason."""
    msgs = _topics(spark, tables_dir, topics=list(topics))
    d = R.decode_framed(msgs, "value", registered_writers(spark, tables_dir), ["topic", *POSITION])
    return d.df.where(F.col(d.fault).isNotNull()).select("topic", "partition", "offset", F.col(d.fault).alias("reason"))


def avro_decode_keys(spark: SparkSession, tables_dir: str, topic: str = S.AVRO_TOPIC) -> DataFrame:
    """The ``name`` field of framed Avro message keys; null for keys that are
    not a well-framed record under a registered key schema."""
    writers = writer_schemas(spark, tables_dir, RG.key_subject(topic))
    msgs = _topics(spark, tables_dir, topics=[topic]).where(F.col("key").isNotNull())
    d = R.decode_framed(msgs, "key", writers, POSITION)
    return d.df.select(*POSITION, *R.by_name(d, {"name": "string"}))


def _line(d: R.FramedDecode) -> "F.Column":
    key_text = F.coalesce(F.col("key").cast("string"), F.lit("null"))
    return F.concat(key_text, F.lit("\t"), R.avro_json(d))


def avro_topic_to_json(spark: SparkSession, tables_dir: str, topic: str = S.CAPTURE_TOPIC) -> DataFrame:
    """Each decodable message as its key text, a tab, and the record in
    Avro's JSON encoding, as a console consumer prints them."""
    msgs = _topics(spark, tables_dir, topics=[topic])
    d = R.decode_framed(msgs, "value", registered_writers(spark, tables_dir), [*POSITION, "key"])
    return R.decoded_rows(d).select(*POSITION, _line(d).alias("line"))


def inspect_capture_topic(spark: SparkSession, tables_dir: str, topic: str = S.CAPTURE_TOPIC, n: int = 10) -> DataFrame:
    """Replay a topic, render its first ``n`` messages, keep those whose key
    is null (the limit applies before the key filter)."""
    head = TP.first_n(_topics(spark, tables_dir, topics=[topic]), n)
    d = R.decode_framed(head, "value", registered_writers(spark, tables_dir), [*POSITION, "key"])
    return R.decoded_rows(d).where(F.col("key").isNull()).select(*POSITION, _line(d).alias("line"))


def decoded_capture(spark: SparkSession, tables_dir: str, topic: str = S.CAPTURE_TOPIC,
                    columns: dict[str, str] = S.STAFF_TYPES) -> DataFrame:
    """Decodable messages of a capture topic as typed table rows with their
    position (partition, offset, then the table's ``columns``)."""
    d = R.decode_framed(_topics(spark, tables_dir, topics=[topic]), "value", registered_writers(spark, tables_dir), POSITION)
    return R.decoded_rows(d).select(*POSITION, *R.by_name(d, columns))


def posts_from_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of the JSON and the Avro topic in one table: per id the fields of
    its newest message, the number of messages, and the first and last time."""
    place = ["timestamp", "topic", *POSITION]
    wide = T.StructType([T.StructField(f.name, T.LongType() if f.name == "retweet_count" else f.dataType)
                         for f in S.POST_SCHEMA])
    texts = _topics(spark, tables_dir, topics=[S.JSON_TOPIC]).where(F.is_valid_utf8(F.col("value").cast("string")))
    from_json = R.decode_json(texts, "value", wide, place).withColumn("source", F.lit("web"))
    subject = RG.value_subject(S.AVRO_TOPIC)
    framed = R.decode_framed(_topics(spark, tables_dir, topics=[S.AVRO_TOPIC]), "value",
                             writer_schemas(spark, tables_dir, subject), place)
    reader = RG.latest_schema(_registry(spark, tables_dir), subject).avro
    from_avro = R.decoded_rows(framed).select(*place, *R.conform(framed, reader))
    names = [*S.POST_NAMES, "source"]
    posts = from_json.unionByName(from_avro.select(*place, *names)).where(F.col("id").isNotNull())
    newest = posts.groupBy("id").agg(
        F.max_by(F.struct(*[n for n in names if n != "id"]), F.struct(*place)).alias("post"),
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return newest.select("id", "post.*", "messages", "first_time", "last_time")


def capture_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture topic decoded into typed staff rows, one per message."""
    return decoded_capture(spark, tables_dir).select("partition", "offset", *S.STAFF_COLUMNS)
