"""Streaming jobs: the feed pipelines and table capture, end to end.

Each job keeps its state (checkpoints, marks, topic tables, quarantines and
output tables) in the folder ``state``. Called again with the same folder, it
continues where it stopped; without one, it starts anew in a fresh folder under
the session's shared checkpoint folder. A job runs its streams until the input
available now is processed (or, for table polling, until a poll finds nothing
new), and returns the content of its output table.
"""

from __future__ import annotations

import json
import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.avro_schema import parse_schema
from feedloom.functions.scan import cut_lineage
from feedloom.operators import feed as FD
from feedloom.operators import records as R
from feedloom.operators.tables import apply_inserts
from feedloom.plans import settings as S
from feedloom.plans import table_jobs as TJ
from feedloom.plans.feed_jobs import post_schema
from feedloom.plans.topic_jobs import registered_writers, writer_schemas
from feedloom.session import new_run_dir
from feedloom.sources import registry as RG
from feedloom.sources.feed import read_feed, stream_feed
from feedloom.sources.tables import TableSource, read_table, table_path
from feedloom.sources.topics import ENVELOPE, ENVELOPE_COLUMNS, stream_topics
from feedloom.streaming import capture as CP
from feedloom.streaming import consume as CS
from feedloom.streaming import tally as TL
from feedloom.streaming import withdrawals as WD
from feedloom.streaming.publish import FeedTopic, publish_batches, publish_feed, publish_text_files, read_messages, retry_refusals
from feedloom.sinks.tables import save_table
from feedloom.sinks.text import stream_lines
from feedloom.streaming.mirror import maintain_mirror
from feedloom.streaming.runner import BATCH_COLUMN, batch_ids, exists, read_sink, run_available, stream_sink, write_batch, write_batches

# Reference SQL (DuckDB, tables as views under their names) for the jobs
# whose final content has a plain relational form.
READ_TOPICS_BY_PATTERN_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_log
WHERE regexp_matches(topic, '^feed-')
"""

POLL_TABLE_STREAM_SQL = """
SELECT id, name, email, department, modified FROM staff
"""

PROGRESS = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("delivered", T.LongType()), T.StructField("refused", T.LongType())]
)

STAFF_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("modified", T.TimestampType()),
    ]
)


def _feed_path(tables_dir: str) -> str:
    return table_path(tables_dir, S.FEED_TABLE)


def _topic_log(tables_dir: str) -> str:
    return table_path(tables_dir, S.TOPIC_TABLE)


def json_topic(run: str, terms: list[str] | None = None) -> FeedTopic:
    return FeedTopic(S.JSON_TOPIC, f"{run}/topics/{S.JSON_TOPIC}", f"{run}/quarantine/{S.JSON_TOPIC}",
                     S.POST_NAMES, terms or S.DEFAULT_TERMS, S.FEED_TOPIC_PARTITIONS)


def avro_topic(spark: SparkSession, tables_dir: str, run: str, terms: list[str] | None = None) -> FeedTopic:
    return FeedTopic(S.AVRO_TOPIC, f"{run}/topics/{S.AVRO_TOPIC}", f"{run}/quarantine/{S.AVRO_TOPIC}",
                     S.POST_NAMES, terms or S.DEFAULT_TERMS, S.FEED_TOPIC_PARTITIONS,
                     schema=post_schema(spark, tables_dir), schema_id=S.POST_WRITER_SCHEMA_ID)


# --- feed to topics ---------------------------------------------------------------------


def json_feed_to_topic(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Landed feed lines mentioning a tracked term, published as JSON of the
    nine post fields; refused lines are quarantined with their reason."""
    run = state or new_run_dir(spark, "json_feed_to_topic")
    t = json_topic(run)
    publish_feed(spark, _feed_path(tables_dir), [t], f"{run}/checkpoints/publish")
    return read_messages(spark, t).select("key", "value")


def avro_feed_to_topic(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Landed feed lines mentioning a tracked term and fitting the registered
    post schema, published as registry-framed Avro."""
    run = state or new_run_dir(spark, "avro_feed_to_topic")
    t = avro_topic(spark, tables_dir, run)
    publish_feed(spark, _feed_path(tables_dir), [t], f"{run}/checkpoints/publish")
    return read_messages(spark, t).select("key", "value")


def feed_fanout_json_avro(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """One read of the feed publishing to both the JSON and the Avro topic."""
    run = state or new_run_dir(spark, "feed_fanout_json_avro")
    topics = [json_topic(run), avro_topic(spark, tables_dir, run)]
    publish_feed(spark, _feed_path(tables_dir), topics, f"{run}/checkpoints/publish")
    out = None
    for t in topics:
        msgs = read_messages(spark, t).select("topic", "key", "value")
        out = msgs if out is None else out.unionByName(msgs)
    return out


MENTIONS = {"post": "posts", "account": "accounts"}
MENTION_GROUPS = T.StructType([T.StructField("hour", T.TimestampType()), T.StructField("term", T.StringType())])


def term_mentions_by_hour(spark: SparkSession, tables_dir: str, terms: list[str] | None = None,
                          state: str | None = None) -> DataFrame:
    """Per UTC hour and tracked term, how many posts mention it and by how many
    accounts. Late lines count in the hour of their post, repeated lines once."""
    run = state or new_run_dir(spark, "term_mentions_by_hour")
    own = TL.state_session(spark)
    lines = FD.parse(stream_feed(own, _feed_path(tables_dir)))
    TL.count_distinct(FD.term_mentions(lines, terms or S.DEFAULT_TERMS), MENTION_GROUPS.fieldNames(), MENTIONS,
                      f"{run}/tables/mentions", f"{run}/checkpoints/mentions")
    return TL.read_counts(spark, f"{run}/tables/mentions", MENTION_GROUPS, MENTIONS)


LANDED_POSTS = T.StructType([T.StructField("landing", T.IntegerType()), *S.POST_SCHEMA.fields])


def landed_files_to_table(spark: SparkSession, landing: str, state: str, table: str,
                          terms: list[str] | None = None) -> DataFrame:
    """Plain JSON-lines files in the folder ``landing`` through the JSON topic into the
    typed posts at ``table``. A later call with the same folders reads only files that
    landed since; ``landing`` is the number of the call that delivered a row."""
    call = len(batch_ids(spark, f"{state}/calls"))  # finished ones; a call that failed is continued
    topic = json_topic(state, terms)
    publish_text_files(spark, landing, [topic], f"{state}/numbers", f"{state}/checkpoints/publish")
    posts = CS.json_rows(stream_sink(spark, topic.folder, ENVELOPE), S.POST_SCHEMA)
    posts = posts.select(F.lit(call + 1).alias("landing"), *S.POST_NAMES)
    CS.stream_to_table(posts, table, f"{state}/checkpoints/consume")
    write_batch(spark.range(1), f"{state}/calls", call)
    return read_sink(spark, table, LANDED_POSTS)


def delivery_progress(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The feed published to both topics, one batch per UTC day; per day and topic, the
    messages delivered and the lines refused. A later call with the same
    ``state`` publishes the days that have come since."""
    run = state or new_run_dir(spark, "delivery_progress")
    topics = [json_topic(run), avro_topic(spark, tables_dir, run)]
    day = F.floor(F.unix_seconds("received_at") / 86400).alias(BATCH_COLUMN)  # since 1970
    feed = read_feed(spark, _feed_path(tables_dir)).select("*", day)
    done = batch_ids(spark, f"{run}/progress")
    publish_batches(feed.where(~F.col(BATCH_COLUMN).isin(done)) if done else feed, topics, f"{run}/progress")
    rows = read_sink(spark, f"{run}/progress", T.StructType([T.StructField(BATCH_COLUMN, T.IntegerType()), *PROGRESS]))
    return rows.select(F.date_from_unix_date(BATCH_COLUMN).alias("day"), *PROGRESS.fieldNames())


def posts_after_deletions(spark: SparkSession, tables_dir: str, terms: list[str] | None = None,
                          state: str | None = None) -> DataFrame:
    """Tracked posts of the feed without those that a delete notice withdraws, whether
    the notice comes before or after its post."""
    run = state or new_run_dir(spark, "posts_after_deletions")
    WD.keep_posts(spark, _feed_path(tables_dir), S.POST_NAMES, terms or S.DEFAULT_TERMS, f"{run}/tables/posts", f"{run}/checkpoints/posts")
    posts = R.decode_json(WD.read_posts(spark, f"{run}/tables/posts"), "value", S.POST_SCHEMA, [])
    return posts.select("id", *[c for c in S.POST_NAMES if c != "id"])


def retry_refused_lines(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Feed lines quarantined for a value of the wrong type, tried again under the latest post
    schema; those that fit now are published and leave the quarantine. A second call
    with the same ``state`` tries only lines that came since or still don't fit."""
    run = state or new_run_dir(spark, "retry_refused_lines")
    topic = avro_topic(spark, tables_dir, run)
    publish_feed(spark, _feed_path(tables_dir), [topic], f"{run}/checkpoints/publish")
    latest = RG.latest_schema(read_table(spark, tables_dir, S.REGISTRY_TABLE), RG.value_subject(S.AVRO_TOPIC))
    upgraded = replace(topic, schema=latest.avro, schema_id=latest.schema_id)
    return retry_refusals(spark, read_feed(spark, _feed_path(tables_dir)), upgraded).select(F.col("offset").alias("seq"), "value")


# --- topics to tables --------------------------------------------------------------------


def read_topics_by_pattern(spark: SparkSession, tables_dir: str, pattern: str = "^feed-",
                           state: str | None = None) -> DataFrame:
    """Envelopes of every topic matching ``pattern``, subscribed as a stream
    from the beginning and kept in a checkpointed file sink."""
    run = state or new_run_dir(spark, "read_topics_by_pattern")
    stream = stream_topics(spark, _topic_log(tables_dir), pattern=pattern)
    out = f"{run}/tables/envelopes"
    run_available(stream.writeStream.format("parquet").option("path", out)
                  .option("checkpointLocation", f"{run}/checkpoints/subscribe"))
    return spark.read.schema(ENVELOPE).parquet(out)


def json_topic_to_table(spark: SparkSession, tables_dir: str, console: bool = True,
                        state: str | None = None) -> DataFrame:
    """The JSON topic as a stream of typed post rows plus the key."""
    run = state or new_run_dir(spark, "json_topic_to_table")
    msgs = stream_topics(spark, _topic_log(tables_dir), topics=[S.JSON_TOPIC])
    return CS.json_topic_to_table(spark, msgs, S.POST_SCHEMA, f"{run}/tables/posts",
                                  f"{run}/checkpoints/consume", console)


def _avro_consume(spark: SparkSession, tables_dir: str, msgs: DataFrame, run: str, console: bool) -> DataFrame:
    registry = read_table(spark, tables_dir, S.REGISTRY_TABLE)
    subject = RG.value_subject(S.AVRO_TOPIC)
    reader = RG.latest_schema(registry, subject).avro
    writers = writer_schemas(spark, tables_dir, subject)
    return CS.avro_topic_to_table(spark, msgs, writers, reader, f"{run}/tables/posts", f"{run}/rejects/{S.AVRO_TOPIC}",
                                  f"{run}/checkpoints/consume", console)


def avro_topic_to_table(spark: SparkSession, tables_dir: str, console: bool = True,
                        state: str | None = None) -> DataFrame:
    """The Avro topic as a stream of rows under the latest registered schema."""
    run = state or new_run_dir(spark, "avro_topic_to_table")
    msgs = stream_topics(spark, _topic_log(tables_dir), topics=[S.AVRO_TOPIC])
    return _avro_consume(spark, tables_dir, msgs, run, console)


def json_feed_to_table(spark: SparkSession, tables_dir: str, console: bool = False,
                       state: str | None = None) -> DataFrame:
    """Feed lines through the JSON topic to typed rows: both streaming jobs."""
    run = state or new_run_dir(spark, "json_feed_to_table")
    t = json_topic(run)
    publish_feed(spark, _feed_path(tables_dir), [t], f"{run}/checkpoints/publish")
    msgs = stream_sink(spark, t.folder, ENVELOPE)
    return CS.json_topic_to_table(spark, msgs, S.POST_SCHEMA, f"{run}/tables/posts",
                                  f"{run}/checkpoints/consume", console)


def avro_feed_to_table(spark: SparkSession, tables_dir: str, console: bool = False,
                       state: str | None = None) -> DataFrame:
    """Feed lines through the Avro topic to rows of the latest schema."""
    run = state or new_run_dir(spark, "avro_feed_to_table")
    t = avro_topic(spark, tables_dir, run)
    publish_feed(spark, _feed_path(tables_dir), [t], f"{run}/checkpoints/publish")
    msgs = stream_sink(spark, t.folder, ENVELOPE)
    return _avro_consume(spark, tables_dir, msgs, run, console)


# --- table capture -----------------------------------------------------------------------


def _staff_source(tables_dir: str) -> TableSource:
    return TableSource.parquet(tables_dir, S.STAFF_TABLE)


def poll_table_stream(spark: SparkSession, tables_dir: str, interval: str = "1 second",
                      state: str | None = None) -> DataFrame:
    """Every staff row, each once, from polls of the table every second."""
    run = state or new_run_dir(spark, "poll_table_stream")
    rows = f"{run}/tables/rows"
    tables = {S.STAFF_TABLE: CP.Captured(_staff_source(tables_dir), "id", 0, CP.rows_sink(rows))}
    CP.poll_tables(spark, tables, f"{run}/marks", f"{run}/checkpoints/poll", interval)
    return CP.read_rows(spark, rows, STAFF_SCHEMA)


def resume_capture(spark: SparkSession, tables_dir: str, interval: str = "1 second", polls_before_stop: int = 1,
                   polls_to_finish: int = 4, state: str | None = None) -> DataFrame:
    """Capture from the last captured id, stop after ``polls_before_stop``
    polls, restart from the stored progress and finish; the union of the
    rows both runs emitted."""
    run = state or new_run_dir(spark, "resume_capture")
    source = _staff_source(tables_dir)
    start = TJ.capture_mark(spark, tables_dir)
    top = source.max_value(spark, "id") or start
    span = max(1, math.ceil((top - start) / polls_to_finish))
    rows = f"{run}/tables/rows"
    tables = {S.STAFF_TABLE: CP.Captured(source, "id", start, CP.rows_sink(rows), max_span=span)}
    marks, checkpoint = f"{run}/marks", f"{run}/checkpoints/poll"
    CP.poll_tables(spark, tables, marks, checkpoint, interval, stop_after=polls_before_stop, stop_when_idle=False)
    CP.poll_tables(spark, tables, marks, checkpoint, interval)
    return CP.read_rows(spark, rows, STAFF_SCHEMA)


def capture_sink(folder: str, schema: dict, schema_id: int, topic: str, offset_column: str,
                 rows_folder: str | None = None):
    """Sink of a capture poll: rows as framed Avro messages on ``topic`` with
    the increasing column as offset (and, optionally, the rows themselves)."""
    avro = parse_schema(schema)

    def sink(rows: DataFrame, batch_id: int) -> None:
        encoded = R.encode_avro(rows, avro, "value", schema_id)
        msgs = encoded.select(
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.lit(topic).alias("topic"),
            F.lit(0).alias("partition"),
            F.col(offset_column).cast("bigint").alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        write_batch(msgs, folder, batch_id)
        if rows_folder is not None:
            write_batch(rows, rows_folder, batch_id)

    return sink


def _capture_staff(spark: SparkSession, tables_dir: str, run: str, source: TableSource,
                   interval: str, rows_folder: str | None = None) -> str:
    """Poll staff rows above the captured mark into the run's capture topic."""
    staff_schema = TJ.derived_schema(read_table(spark, tables_dir, S.STAFF_TABLE), S.STAFF_TABLE)
    return _capture_above(spark, TJ.capture_mark(spark, tables_dir), staff_schema, run, source, interval, rows_folder)


def _capture_above(spark: SparkSession, start: int, staff_schema: dict, run: str, source: TableSource,
                   interval: str, rows_folder: str | None = None) -> str:
    topic_folder = f"{run}/topics/{S.CAPTURE_TOPIC}"
    sink = capture_sink(topic_folder, staff_schema, TJ.CAPTURE_SCHEMA_ID, S.CAPTURE_TOPIC, "id", rows_folder)
    tables = {S.STAFF_TABLE: CP.Captured(source, "id", start, sink)}
    CP.poll_tables(spark, tables, f"{run}/marks", f"{run}/checkpoints/poll", interval)
    return topic_folder


def table_capture_to_topic(spark: SparkSession, tables_dir: str, interval: str = "1 second",
                           state: str | None = None) -> DataFrame:
    """Staff rows above the last captured id, published as Avro messages of
    the capture topic by a table poll."""
    run = state or new_run_dir(spark, "table_capture_to_topic")
    folder = _capture_staff(spark, tables_dir, run, _staff_source(tables_dir), interval)
    return read_sink(spark, folder, ENVELOPE).select("topic", "key", "value")


def capture_tables_incremental(spark: SparkSession, tables_dir: str, interval: str = "1 second",
                               state: str | None = None) -> DataFrame:
    """Several tables captured at once, each by its own increasing column
    and its own stored mark, each into the topic prefix + table name."""
    run = state or new_run_dir(spark, "capture_tables_incremental")
    names = [S.STAFF_TABLE, S.INSERTS_TABLE]
    frames = {t: read_table(spark, tables_dir, t) for t in names}
    schemas = {S.CAPTURE_PREFIX + t: TJ.derived_schema(df, t) for t, df in frames.items()}
    ids = TJ.registered_ids(spark, tables_dir, schemas)
    starts = {S.STAFF_TABLE: TJ.capture_mark(spark, tables_dir), S.INSERTS_TABLE: 0}
    tables = {}
    for t in names:
        topic = S.CAPTURE_PREFIX + t
        column = TJ.INCREASING[t]
        sink = capture_sink(f"{run}/topics/{topic}", schemas[topic], ids[topic], topic, column)
        tables[t] = CP.Captured(TableSource.parquet(tables_dir, t), column, starts[t], sink)
    CP.poll_tables(spark, tables, f"{run}/marks", f"{run}/checkpoints/poll", interval)
    out = None
    for t in names:
        topic = S.CAPTURE_PREFIX + t
        msgs = read_sink(spark, f"{run}/topics/{topic}", ENVELOPE).select("topic", F.col("offset").alias("row_id"))
        out = msgs if out is None else out.unionByName(msgs)
    return out


def load_and_capture(spark: SparkSession, tables_dir: str, interval: str = "1 second",
                     state: str | None = None) -> DataFrame:
    """Append the accepted submitted rows to the staff table, then capture
    the rows above the captured mark into the capture topic. The rows are
    loaded once: a later call with the same ``state`` only captures."""
    run = state or new_run_dir(spark, "load_and_capture")
    appended = f"{run}/tables/staff_appended"
    if not exists(spark, f"{appended}/_SUCCESS"):
        result = TJ.load(spark, tables_dir)
        save_table(result.refused, TableSource("refused", path=f"{run}/refused/{S.STAFF_TABLE}"), "append")
        save_table(result.accepted, TableSource(S.STAFF_TABLE, path=appended), "append")
    source = _staff_source(tables_dir).with_appended(appended)
    rows = f"{run}/tables/captured_rows"
    _capture_staff(spark, tables_dir, run, source, interval, rows_folder=rows)
    return CP.read_rows(spark, rows, STAFF_SCHEMA)


LOADED_ROWS = T.StructType([
    T.StructField("load_seq", T.LongType()), T.StructField("id", T.LongType()), T.StructField("captured", T.BooleanType()),
    T.StructField(BATCH_COLUMN, T.IntegerType()),
])


def capture_growing_table(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Submitted rows loaded into the staff table day by day, with a capture by id after each
    load: which loaded rows it delivers, and which it misses because their id is
    not above the mark. A later call with the same ``state`` loads the days that have come since.

    All days are applied in one pass, in the order of day and statement. Each day's rows,
    refusals, messages and mark get a batch of their own, the mark last: a
    day without a mark is loaded again.
    """
    run = state or new_run_dir(spark, "capture_growing_table")
    appended, topic, marks = f"{run}/tables/staff_appended", f"{run}/topics/{S.CAPTURE_TOPIC}", f"{run}/marks"
    done = batch_ids(spark, marks)
    staff = read_table(spark, tables_dir, S.STAFF_TABLE).select(*S.STAFF_COLUMNS)
    earlier = read_sink(spark, appended, T.StructType([*STAFF_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.IntegerType())]))
    table = staff.unionByName(earlier.where(F.col(BATCH_COLUMN).isin(done)).drop(BATCH_COLUMN))
    top = table.agg(F.max("id")).first()[0]
    day = F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")  # since 1970
    loads = read_table(spark, tables_dir, S.INSERTS_TABLE).withColumn(BATCH_COLUMN, day).where(~F.col(BATCH_COLUMN).isin(done))
    loads = loads.withColumn("statement", F.struct(BATCH_COLUMN, "load_seq"))
    result = apply_inserts(loads, table.select("id"), top or 0, S.STAFF_RULES, "statement", [*S.STAFF_COLUMNS, "load_seq", BATCH_COLUMN])
    accepted = cut_lineage(result.accepted)
    # A row per day.
    highest = loads.select(BATCH_COLUMN).distinct().join(accepted.groupBy(BATCH_COLUMN).agg(F.max("id").alias("top")), BATCH_COLUMN, "left")
    so_far = lambda last: F.greatest(F.lit(top), F.max("top").over(Window.orderBy(BATCH_COLUMN).rowsBetween(Window.unboundedPreceding, last)))
    days = cut_lineage(highest.select(BATCH_COLUMN, so_far(-1).cast("bigint").alias("lo"), so_far(0).cast("bigint").alias("hi")))
    rows = accepted.join(F.broadcast(days), BATCH_COLUMN).withColumn("captured", F.coalesce(F.col("id") > F.col("lo"), F.lit(True)))
    schema = parse_schema(TJ.derived_schema(staff, S.STAFF_TABLE))
    messages = R.encode_avro(rows.where("captured"), schema, "value", TJ.CAPTURE_SCHEMA_ID).select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(S.CAPTURE_TOPIC).alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), BATCH_COLUMN,
    )
    write_batches(result.refused.select("statement.*", "rule"), f"{run}/refused/{S.STAFF_TABLE}")
    write_batches(rows.select(*S.STAFF_COLUMNS, BATCH_COLUMN), appended)
    write_batches(messages, topic)
    write_batches(rows.select(*LOADED_ROWS.fieldNames()), f"{run}/loads")
    write_batches(days, marks)
    loaded = read_sink(spark, f"{run}/loads", LOADED_ROWS)
    return loaded.select("load_seq", "id", F.date_from_unix_date(BATCH_COLUMN).alias("loaded_on"), "captured")


def publish_json_topic(spark: SparkSession, tables_dir: str, topic: str = "staff-json") -> DataFrame:
    """Staff rows appended as JSON messages to a one-partition topic table
    (offset from ``id``, time from ``modified``)."""
    run = new_run_dir(spark, "publish_json_topic")
    staff = read_table(spark, tables_dir, S.STAFF_TABLE)
    msgs = staff.select(
        F.lit(None).cast("binary").alias("key"),
        R.encode_json(staff, S.STAFF_COLUMNS).alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        F.col("modified").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    folder = f"{run}/topics/{topic}"
    msgs.write.mode("append").parquet(folder)
    return spark.read.schema(ENVELOPE).parquet(folder).select(*ENVELOPE_COLUMNS)


def mirror_captured_table(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """A mirror of the captured table kept by merging the capture topic's
    messages by id, as a stream; redeliveries and replays change nothing."""
    run = state or new_run_dir(spark, "mirror_captured_table")
    msgs = stream_topics(spark, _topic_log(tables_dir), topics=[S.CAPTURE_TOPIC])
    rows = _decoded_stream(spark, tables_dir, msgs)
    return maintain_mirror(spark, rows, "id", ["offset", "partition"], S.STAFF_COLUMNS,
                           f"{run}/tables/mirror", f"{run}/checkpoints/mirror")


# --- text files ----------------------------------------------------------------------------


def _text_lines(decoded_rows: DataFrame) -> DataFrame:
    return decoded_rows.select(TJ.record_text(decoded_rows, S.STAFF_COLUMNS).alias("value"))


def _decoded_stream(spark: SparkSession, tables_dir: str, msgs: DataFrame) -> DataFrame:
    """Decodable capture messages as table rows with their position."""
    d = R.decode_framed(msgs, "value", registered_writers(spark, tables_dir), ["partition", "offset"])
    return R.decoded_rows(d).select("partition", "offset", *R.by_name(d, S.STAFF_TYPES))


def capture_topic_to_text_file(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The capture topic decoded as a stream and written as text lines."""
    run = state or new_run_dir(spark, "capture_topic_to_text_file")
    msgs = stream_topics(spark, _topic_log(tables_dir), topics=[S.CAPTURE_TOPIC])
    lines = _text_lines(_decoded_stream(spark, tables_dir, msgs))
    return stream_lines(spark, lines, f"{run}/text", f"{run}/checkpoints/text")


def table_to_text_file(spark: SparkSession, tables_dir: str, interval: str = "1 second",
                       state: str | None = None) -> DataFrame:
    """Capture new staff rows into the capture topic, then write the whole
    topic (earlier messages and new ones) as text lines."""
    run = state or new_run_dir(spark, "table_to_text_file")
    folder = _capture_staff(spark, tables_dir, run, _staff_source(tables_dir), interval)
    earlier = stream_topics(spark, _topic_log(tables_dir), topics=[S.CAPTURE_TOPIC])
    new = stream_sink(spark, folder, ENVELOPE)
    lines = _text_lines(_decoded_stream(spark, tables_dir, earlier.unionByName(new)))
    return stream_lines(spark, lines, f"{run}/text", f"{run}/checkpoints/text")


def seeded_table_to_text_file(spark: SparkSession, tables_dir: str, interval: str = "1 second") -> DataFrame:
    """The whole way from nothing: the staff table created and filled from the submitted rows, captured
    into its topic, and the topic written as text lines.

    The table's id is an unsigned 64-bit number, which databases hand out as
    DECIMAL(20,0); one beyond the signed range fails the capture."""
    run = new_run_dir(spark, "seeded_table_to_text_file")
    result = TJ.load(spark, tables_dir, empty=True)
    table = TableSource(S.STAFF_TABLE, path=f"{run}/tables/{S.STAFF_TABLE}")
    save_table(result.accepted.withColumn("id", F.col("id").cast("decimal(20,0)")), table, "overwrite")
    save_table(result.refused, TableSource("refused", path=f"{run}/refused/{S.STAFF_TABLE}"), "overwrite")
    registered = RG.schemas_by_id(read_table(spark, tables_dir, S.REGISTRY_TABLE), [TJ.CAPTURE_SCHEMA_ID])
    # Nothing was captured before: the first mark is below every id.
    start = (table.min_value(spark, "id") or 1) - 1
    folder = _capture_above(spark, start, json.loads(registered[TJ.CAPTURE_SCHEMA_ID].text), run, table, interval)
    lines = stream_lines(spark, _text_lines(_decoded_stream(spark, tables_dir, stream_sink(spark, folder, ENVELOPE))), f"{run}/text", f"{run}/checkpoints/text")
    return lines.select(F.regexp_extract("line", r"^Struct\{id=(-?[0-9]+)", 1).cast("bigint").alias("id"), "line")
