"""Batch jobs over the relational tables: encoding rows as messages,
loading submitted rows, and keeping captured copies in step.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.avro_schema import parse_schema, record_schema_for
from feedloom.functions.numbering import numbered
from feedloom.functions.text import escape_controls, iso_millis_utc, record_line
from feedloom.operators import records as R
from feedloom.operators import registry as REG
from feedloom.operators import tables as TB
from feedloom.plans import settings as S
from feedloom.plans.topic_jobs import decoded_capture, registered_writers
from feedloom.session import new_run_dir
from feedloom.sinks.tables import save_table
from feedloom.sources import registry as RG
from feedloom.sources.tables import TableSource, read_table, snapshot, table_path
from feedloom.sources.topics import ENVELOPE, read_topics
from feedloom.streaming.runner import batch_ids, batch_path, read_sink, write_batch

# Columns each table promises are never null, as NOT NULL constraints in the
# database would declare them (Parquet files carry every column as nullable).
NOT_NULL = {
    S.STAFF_TABLE: {"id", "modified"},
    S.INSERTS_TABLE: {"load_seq", "loaded_at"},
}
# The column each captured table is read by, in increasing order.
INCREASING = {S.STAFF_TABLE: "id", S.INSERTS_TABLE: "load_seq"}
# Writer schema of the capture topic (subject capture-staff-value).
CAPTURE_SCHEMA_ID = 4


# Reference SQL (DuckDB, tables as views under their names); tests compare
# the jobs below with it.
SNAPSHOT_TABLE_SQL = """
SELECT id, name, email, department, modified FROM staff
"""

READ_NEW_ROWS_SQL = """
SELECT id, name, email, department, modified
FROM staff
WHERE id > 0 AND id <= (SELECT max(id) FROM staff)
"""

CHECK_TABLE_CONSTRAINTS_SQL = """
SELECT load_seq, 'name_length' AS rule FROM staff_inserts WHERE length(name) > 100
UNION ALL
SELECT load_seq, 'email_length' FROM staff_inserts WHERE length(email) > 200
UNION ALL
SELECT load_seq, 'department_length' FROM staff_inserts WHERE length(department) > 200
UNION ALL
SELECT load_seq, 'existing_id' FROM staff_inserts WHERE id IN (SELECT id FROM staff)
UNION ALL
SELECT i.load_seq, 'duplicate_id' FROM staff_inserts i
WHERE EXISTS (SELECT 1 FROM staff_inserts j WHERE j.id = i.id AND j.load_seq < i.load_seq)
"""

# The running form of "one more than the highest id so far": g counts rows
# without an id, and a missing id is g + the running max of (id - g).
FILL_GENERATED_COLUMNS_SQL = """
WITH base AS (SELECT coalesce(max(id), 0) AS b FROM staff),
counted AS (
    SELECT load_seq, id, modified, loaded_at,
           sum(CASE WHEN id IS NULL THEN 1 ELSE 0 END)
               OVER (ORDER BY load_seq ROWS UNBOUNDED PRECEDING) AS g
    FROM staff_inserts
),
peaks AS (
    SELECT *, max(CASE WHEN id IS NOT NULL THEN id - g END)
                  OVER (ORDER BY load_seq ROWS UNBOUNDED PRECEDING) AS p
    FROM counted
)
SELECT load_seq, coalesce(id, g + greatest(b, coalesce(p, b))) AS id,
       coalesce(modified, loaded_at) AS modified
FROM peaks, base
"""


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, S.STAFF_TABLE)


def _inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, S.INSERTS_TABLE)


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, S.REGISTRY_TABLE)


# --- rows as messages -------------------------------------------------------------------


def json_encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staff row as a UTF-8 JSON value that keeps null fields."""
    staff = _staff(spark, tables_dir)
    return staff.select("id", R.encode_json(staff, S.STAFF_COLUMNS).alias("value"))


def avro_encode_records(spark: SparkSession, tables_dir: str, schema_id: int = CAPTURE_SCHEMA_ID) -> DataFrame:
    """Each staff row as registry-framed Avro under a registered schema."""
    schema = RG.schemas_by_id(_registry(spark, tables_dir), [schema_id])[schema_id].avro
    staff = _staff(spark, tables_dir)
    return R.encode_avro(staff, schema, "value", schema_id).select("id", "value")


def derived_schema(df: DataFrame, table: str) -> dict:
    """The Avro record a capture derives from a table's columns."""
    return record_schema_for(df.schema, table, NOT_NULL.get(table))


def table_rows_to_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submitted row as an Avro body (no header) under the schema
    derived from the table's column types and nullability."""
    rows = _inserts(spark, tables_dir)
    schema = parse_schema(derived_schema(rows, S.INSERTS_TABLE))
    return R.encode_avro(rows, schema, "body").select("load_seq", "body")


def record_text(df: DataFrame, columns: list[str]) -> "F.Column":
    """``Struct{...}`` line of the non-null fields, escaped to one line."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    parts = []
    for c in columns:
        col = F.col(c)
        if types[c].startswith("timestamp"):
            parts.append((c, iso_millis_utc(col)))
        elif types[c] == "string":
            parts.append((c, escape_controls(col)))
        else:
            parts.append((c, col.cast("string")))
    return record_line(parts)


def render_record_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staff row as one line of text in the file sink's record style."""
    staff = _staff(spark, tables_dir)
    return staff.select("id", record_text(staff, S.STAFF_COLUMNS).alias("line"))


# --- reading the table ----------------------------------------------------------------


def snapshot_table(spark: SparkSession, tables_dir: str, readers: int = 8) -> DataFrame:
    """The staff table as it stands before capture, read in parallel."""
    return snapshot(spark, TableSource.parquet(tables_dir, S.STAFF_TABLE), "id", readers).select(*S.STAFF_COLUMNS)


def read_increment(spark: SparkSession, source: TableSource, column: str, lo: int) -> tuple[DataFrame, int]:
    """Rows with ``lo < column <= hi`` and the new mark ``hi``, the highest
    value when the read starts (``lo`` when the table is empty)."""
    hi = source.max_value(spark, column)
    if hi is None or hi <= lo:
        return source.read(spark).where(F.lit(False)), lo
    return source.read_range(spark, column, lo, hi), hi


def read_new_rows(spark: SparkSession, tables_dir: str, lo: int = 0) -> DataFrame:
    """Staff rows above the last id seen and at most the highest id present
    when the read starts."""
    df, _ = read_increment(spark, TableSource.parquet(tables_dir, S.STAFF_TABLE), "id", lo)
    return df.select(*S.STAFF_COLUMNS)


# --- loading rows ---------------------------------------------------------------------------


def fill_generated_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and timestamps the database would give submitted rows, without
    any constraint check."""
    staff = _staff(spark, tables_dir)
    base = staff.agg(F.max("id")).first()[0] or 0
    rows = TB.assign_ids(_inserts(spark, tables_dir), "load_seq", "id", base)
    return rows.select("load_seq", F.col("assigned_id").alias("id"), F.coalesce("modified", "loaded_at").alias("modified"))


def check_table_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (submitted row, broken constraint) pair."""
    return TB.constraint_report(_inserts(spark, tables_dir), _staff(spark, tables_dir), S.STAFF_RULES, "load_seq")


def load(spark: SparkSession, tables_dir: str, empty: bool = False) -> TB.LoadResult:
    """Apply the submitted rows to the staff table (or to an empty one)."""
    inserts = _inserts(spark, tables_dir)
    if empty:
        return TB.apply_inserts(inserts, None, 0, S.STAFF_RULES, "load_seq", S.STAFF_COLUMNS)
    staff = _staff(spark, tables_dir)
    base = staff.agg(F.max("id")).first()[0] or 0
    return TB.apply_inserts(inserts, staff.select("id"), base, S.STAFF_RULES, "load_seq", S.STAFF_COLUMNS)


def write_staff_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff table after appending the accepted submitted rows; refused
    rows are recorded with their constraint. The table's existing files are
    never rewritten: accepted rows go to a folder appended to the table."""
    run = new_run_dir(spark, "write_staff_table")
    result = load(spark, tables_dir)
    appended = f"{run}/tables/{S.STAFF_TABLE}_appended"
    save_table(result.accepted, TableSource(S.STAFF_TABLE, path=appended), "append")
    save_table(result.refused, TableSource("refused", path=f"{run}/refused/{S.STAFF_TABLE}"), "append")
    table = TableSource.parquet(tables_dir, S.STAFF_TABLE).with_appended(appended)
    return table.read(spark).select(*S.STAFF_COLUMNS)


def seed_staff_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A staff table dropped, re-created and filled from the submitted rows;
    refused rows are recorded with their constraint."""
    run = new_run_dir(spark, "seed_staff_table")
    result = load(spark, tables_dir, empty=True)
    target = TableSource(S.STAFF_TABLE, path=f"{run}/tables/{S.STAFF_TABLE}")
    save_table(result.accepted, target, "overwrite")
    save_table(result.refused, TableSource("refused", path=f"{run}/refused/{S.STAFF_TABLE}"), "overwrite")
    return target.read(spark).select(*S.STAFF_COLUMNS)


# --- captured copies ----------------------------------------------------------------------


def latest_captured_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captured table as its capture topic holds it, in one batch: per
    id, the row of the message with the greatest offset."""
    msgs = decoded_capture(spark, tables_dir)
    return TB.latest_by_key(msgs, "id", ["offset", "partition"], S.STAFF_COLUMNS).select(*S.STAFF_COLUMNS)


def capture_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids not yet captured, deleted since capture, or changed since."""
    captured = latest_captured_rows(spark, tables_dir)
    millis = (F.unix_millis, F.unix_millis)
    return TB.reconcile(_staff(spark, tables_dir), captured, "id", compare={"modified": millis},
                        columns=[c for c in S.STAFF_COLUMNS if c != "id"])


def captured_changes(messages: DataFrame, writers: dict, columns: dict[str, str], key: str = "id") -> DataFrame:
    """What each message of a capture topic says: its ``key``, place (``at``) and ``timestamp``, and the
    ``row`` it sets, null if it removes the key.

    A message without a value removes the key that its own key names in decimal
    digits. Other messages that can't be decoded say nothing."""
    decoded = R.decode_framed(messages, "value", writers, ["key", "partition", "offset", "timestamp"])
    fields = decoded.df.select("key", "partition", "offset", "timestamp", decoded.fault, decoded.schema_id, *R.by_name(decoded, columns))
    row = F.when(F.col(decoded.schema_id).isNotNull(), F.struct(*[c for c in columns if c != key]))
    named = F.col("key").cast("string").try_cast("bigint")
    removed = F.when(named.cast("string") == F.col("key").cast("string"), named)
    said = fields.where(F.col(decoded.fault).isNull()).select(
        F.when(row.isNotNull(), F.col(key)).otherwise(removed).alias(key), F.struct("offset", "partition").alias("at"), "timestamp", row.alias("row")
    )
    return said.where(F.col(key).isNotNull())


def captured_state(messages: DataFrame, writers: dict, columns: dict[str, str], key: str = "id") -> DataFrame:
    """What a capture topic says about each key: the ``row`` of its last message, null if that removed it."""
    said = captured_changes(messages, writers, columns, key).withColumn("said", F.struct("row"))
    return said.groupBy(key).agg(F.max_by("said", "at").alias("said")).select(key, "said.row")


def row_versions(changes: DataFrame, table: DataFrame, read_at: str, key: str = "id") -> DataFrame:
    """Every version of each key's row (``version``, from 1) with the time it held, from its captured
    ``changes`` and then the ``table`` as read at ``read_at``. A message that repeats the
    row as it is starts no version. One key's changes are sorted in one task, on disk if need be."""
    now = table.select(key, F.struct(*[c for c in table.columns if c != key]).alias("row"))
    gone = changes.select(key).distinct().join(now, key, "left_anti").withColumn("row", F.lit(None).cast(now.schema["row"].dataType))
    last = now.unionByName(gone).select(key, F.lit(None).cast(changes.schema["at"].dataType).alias("at"), F.lit(read_at).cast("timestamp").alias("timestamp"), "row")
    in_order = Window.partitionBy(key).orderBy(F.col("at").asc_nulls_last())
    changed = changes.unionByName(last).withColumn("before", F.lag("row").over(in_order)).where(~F.col("row").eqNullSafe(F.col("before")))
    versions = changed.select(
        key, F.count("row").over(in_order).cast("int").alias("version"), "row",
        F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(in_order).alias("valid_to"),
    )
    return versions.where("row IS NOT NULL").select(key, "version", "row.*", "valid_from", "valid_to")


def captured_row_history(spark: SparkSession, tables_dir: str, read_at: str = S.TABLES_READ_AT) -> DataFrame:
    """Every version a captured staff row has had and the time it held, so that the table can be
    read as of any moment. Times of the rows compare in whole milliseconds."""
    messages = read_topics(spark, table_path(tables_dir, S.TOPIC_TABLE), topics=[S.CAPTURE_TOPIC])
    changes = captured_changes(messages, registered_writers(spark, tables_dir), S.STAFF_TYPES)
    staff = _staff(spark, tables_dir).select(*S.STAFF_COLUMNS).withColumn("modified", F.timestamp_millis(F.unix_millis("modified")))
    return row_versions(changes, staff, read_at)


def out_of_step(table: DataFrame, captured: DataFrame, key: str = "id") -> DataFrame:
    """The table's rows that ``captured`` (see ``captured_state``) lacks or has otherwise, and the keys
    it has that the table does not (``in_table`` false, other columns null). Times compare in
    whole milliseconds, nulls equal nulls."""
    others = [f for f in table.schema.fields if f.name != key]
    value = lambda c, f: F.unix_millis(c) if f.dataType.typeName() == "timestamp" else c
    same = F.lit(True)
    for f in others:
        same &= value(F.col(f"t.{f.name}"), f).eqNullSafe(value(F.col(f"row.{f.name}"), f))
    present = table.withColumn("in_table", F.lit(True)).alias("t")
    both = present.join(captured.where("row IS NOT NULL").alias("c"), F.col(f"t.{key}") == F.col(f"c.{key}"), "full_outer")
    differs = both.where(F.col("t.in_table").isNull() | F.col("row").isNull() | ~same)
    return differs.select(
        F.coalesce(f"t.{key}", f"c.{key}").alias(key), *[F.col(f"t.{f.name}").alias(f.name) for f in others],
        F.coalesce("t.in_table", F.lit(False)).alias("in_table"),
    )


def sync_capture_topic(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """The messages that bring the capture topic level with the staff table: rows missed or
    changed since their capture, and removals of deleted rows. They are appended
    to the topic in the folder ``state``, after all earlier messages, so a second call
    with it finds nothing to do."""
    run = state or new_run_dir(spark, "sync_capture_topic")
    topic = f"{run}/topics/{S.CAPTURE_TOPIC}"
    calls = len(batch_ids(spark, topic))
    log = read_topics(spark, table_path(tables_dir, S.TOPIC_TABLE), topics=[S.CAPTURE_TOPIC])
    messages = log.unionByName(read_sink(spark, topic, ENVELOPE)) if calls else log
    writers = registered_writers(spark, tables_dir)
    captured = captured_state(messages, writers, S.STAFF_TYPES)
    changes = out_of_step(_staff(spark, tables_dir).select(*S.STAFF_COLUMNS), captured)
    # Written first: numbering reads the rows twice.
    path = f"{run}/changes/call={calls}"
    changes.write.mode("overwrite").parquet(path)
    changes = spark.read.schema(changes.schema).parquet(path)
    last = messages.agg(F.max("offset")).first()[0]
    changes = numbered(changes, "offset", 0 if last is None else last + 1)
    encoded = R.encode_avro(changes.where("in_table"), writers[CAPTURE_SCHEMA_ID], "value", CAPTURE_SCHEMA_ID).select("id", "offset", "value")
    removals = changes.where("not in_table").select("id", "offset", F.lit(None).cast("binary").alias("value"))
    rows = encoded.unionByName(removals).select(
        F.encode(F.col("id").cast("string"), "UTF-8").alias("key"), "value", F.lit(S.CAPTURE_TOPIC).alias("topic"),
        F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    write_batch(rows, topic, calls)
    return spark.read.schema(ENVELOPE).parquet(batch_path(topic, calls)).select("key", "value")


def capture_mark(spark: SparkSession, tables_dir: str, topic: str = S.CAPTURE_TOPIC) -> int:
    """The highest id among decodable messages of a capture topic (0 if none)."""
    row = decoded_capture(spark, tables_dir, topic, {"id": "bigint"}).agg(F.max("id")).first()
    return row[0] or 0


def capture_topic_lag(spark: SparkSession, tables_dir: str, tables: dict[str, str] = INCREASING) -> DataFrame:
    """How far each capture topic is behind its table: the highest captured
    value of the table's increasing column, the highest in the table, and the
    number of rows above the captured one."""
    writers = registered_writers(spark, tables_dir)
    out = None
    for table, column in tables.items():
        topic = S.CAPTURE_PREFIX + table
        messages = read_topics(spark, table_path(tables_dir, S.TOPIC_TABLE), topics=[topic])
        decoded = R.decode_framed(messages, "value", writers, [])
        mark = R.decoded_rows(decoded).select(*R.by_name(decoded, {column: "bigint"})).agg(F.max(column)).first()[0]
        waits = F.lit(True) if mark is None else F.col(column) > mark
        row = read_table(spark, tables_dir, table).agg(
            F.lit(topic).alias("topic"), F.lit(mark).cast("bigint").alias("captured_id"),
            F.max(column).alias("table_id"), F.count_if(waits).alias("waiting"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def capture_messages(rows: DataFrame, schema: dict, schema_id: int, topic: str) -> DataFrame:
    """Rows as messages ``(topic, key, value)`` framed under ``schema_id``."""
    avro = parse_schema(schema)
    return R.encode_avro(rows, avro, "value", schema_id).select(
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), "value"
    )


def registered_ids(spark: SparkSession, tables_dir: str, schemas: dict[str, dict]) -> dict[str, int]:
    """Ids of the value schemas of some topics, registering those that are new."""
    reg = _registry(spark, tables_dir)
    subs = spark.createDataFrame(
        [(i, RG.value_subject(t), json.dumps(s)) for i, (t, s) in enumerate(sorted(schemas.items()))],
        "seq long, subject string, schema_json string",
    )
    after = REG.register(reg, subs)
    out = {}
    for t, s in schemas.items():
        out[t] = REG.id_for(after, RG.value_subject(t), json.dumps(s))
    return out


def route_tables_to_topics(spark: SparkSession, tables_dir: str,
                           tables: tuple[str, ...] = (S.STAFF_TABLE, S.INSERTS_TABLE),
                           prefix: str = S.CAPTURE_PREFIX) -> DataFrame:
    """Each listed table in full, as Avro messages on the topic prefix +
    table name, under a value schema derived from the table."""
    frames = {t: read_table(spark, tables_dir, t) for t in tables}
    schemas = {prefix + t: derived_schema(df, t) for t, df in frames.items()}
    ids = registered_ids(spark, tables_dir, schemas)
    out = None
    for t, df in frames.items():
        topic = prefix + t
        msgs = capture_messages(df, schemas[topic], ids[topic], topic)
        out = msgs if out is None else out.unionByName(msgs)
    return out
