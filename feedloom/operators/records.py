"""Record codecs as DataFrame-to-DataFrame operators (batch or streaming).

JSON is written by ``to_json`` and read through VARIANT, which keeps the JSON
types that ``from_json`` would convert. Avro is encoded
(``functions.avro_binary``) and decoded (``functions.avro_arrow``) over Arrow
batches: one pass over the messages decodes every writer schema a topic
carries, each row with the schema its header names, and the result is then
conformed to a reader schema with column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from feedloom.functions import avro_arrow as AA
from feedloom.functions import avro_binary as AB
from feedloom.functions import json_doc as J
from feedloom.functions.avro_schema import AvroType, SchemaError, can_read, spark_type
from feedloom.functions.barrier import fenced
from feedloom.functions.text import iso_millis_utc

# --- JSON --------------------------------------------------------------------------


def json_ready(c: Column, dt: T.DataType) -> Column:
    """Timestamps as ISO-8601 UTC text with milliseconds; other types as is."""
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return iso_millis_utc(c)
    return c


def encode_json(df: DataFrame, columns: list[str] | None = None, keep_nulls: bool = True) -> Column:
    """UTF-8 JSON of an object holding ``columns`` (default: all), nulls kept."""
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    obj = F.struct(*[json_ready(F.col(c), types[c]).alias(c) for c in columns])
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.encode(F.to_json(obj, opts), "UTF-8")


def decode_json(df: DataFrame, value: str, schema: T.StructType, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the fields of ``schema`` (strings, integers and
    booleans), read from the JSON text or UTF-8 bytes in column ``value``.

    Every row stays: a value that is not exactly one JSON object gives nulls,
    and a field whose JSON value does not fit its type is null while the
    other fields keep their values. Names match with case; of a repeated key
    the last value counts.
    """
    J.keep_repeated_keys(df.sparkSession)
    text = F.col(value).cast("string")
    parsed = fenced(df.select(*keep, text.alias("__text"), J.single_object(text).alias("__doc")), ["__doc"])
    doc = F.col("__doc")
    fields = [J.typed_member(doc, F.col("__text"), f.name, f.dataType.simpleString()).alias(f.name) for f in schema]
    return parsed.select(*keep, *fields)


# --- Avro encode ----------------------------------------------------------------------


def encode_avro(df: DataFrame, schema: AvroType, out: str, schema_id: int | None = None) -> DataFrame:
    """Adds column ``out``: each row's Avro body under record ``schema``
    (fields taken by name), framed with ``schema_id`` when one is given.
    A row that does not fit the schema fails the job."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaError(f"columns missing for schema fields: {missing}")
    return AB.encode_into(df, schema, out, schema_id)


# --- Avro decode -----------------------------------------------------------------------


@dataclass
class FramedDecode:
    """Messages with their header id, fault (null when decodable) and one
    struct column per writer schema holding the decoded record."""

    df: DataFrame
    schema_id: str
    fault: str
    records: dict[int, str]
    writers: dict[int, AvroType]


def _raw_type(t: AvroType) -> T.DataType:
    """Spark type the Arrow decoder emits (timestamps as epoch numbers)."""
    if t.kind == "union":
        return _raw_type(t.nullable_branch)
    if t.kind == "record":
        return T.StructType([T.StructField(f.name, _raw_type(f.type)) for f in t.fields])
    if t.kind == "long":
        return T.LongType()
    return spark_type(t)


def _typed(c: Column, t: AvroType) -> Column:
    """Decoded struct with epoch numbers turned into timestamps."""
    t = t.nullable_branch or t
    if t.kind == "record":
        return F.when(c.isNotNull(), F.struct(*[_typed(c.getField(f.name), f.type).alias(f.name) for f in t.fields]))
    if t.kind == "long" and t.logical == "timestamp-millis":
        return F.timestamp_millis(c)
    if t.kind == "long" and t.logical == "timestamp-micros":
        return F.timestamp_micros(c)
    return c


def _has_timestamps(t: AvroType) -> bool:
    t = t.nullable_branch or t
    if t.kind == "record":
        return any(_has_timestamps(f.type) for f in t.fields)
    return t.kind == "long" and t.logical in ("timestamp-millis", "timestamp-micros")


def decode_framed(
    df: DataFrame,
    value: str,
    writers: dict[int, AvroType],
    keep: list[str] | None = None,
) -> FramedDecode:
    """Decode registry-framed Avro in column ``value`` with the writer schema
    its header names, in one pass over the messages. Only the
    columns in ``keep`` (default: all) go through the decoder and come back.

    ``fault`` is null for decodable messages and for null values; otherwise
    ``too_short``, ``bad_magic``, ``unknown_schema`` (id not among
    ``writers``) or ``bad_body`` (ends early, bad union index or length).

    The bodies are decoded by ``mapInArrow`` over Arrow batches with
    vectorized array operations (this Spark build has no Avro connector);
    the rest of the plan stays in the JVM.
    """
    if not writers:
        raise SchemaError("no writer schemas to decode with")
    keep = df.columns if keep is None else keep
    sid, fault = "__sid", "__fault"
    records = {wid: f"__rec{wid}" for wid in writers}
    # Raises for unsupported types before any data is read.
    raw = {wid: _raw_type(writers[wid]) for wid in sorted(writers)}
    out_schema = T.StructType(
        [df.schema[c] for c in keep]
        + [T.StructField(sid, T.IntegerType()), T.StructField(fault, T.StringType())]
        + [T.StructField(records[wid], t) for wid, t in raw.items()]
    )
    names = out_schema.fieldNames()
    schemas = {wid: (writers[wid], to_arrow_type(t)) for wid, t in raw.items()}

    def run(batches):
        return AA.decode_column(batches, schemas, names)

    decoded = df.select(*keep, F.col(value).alias("__framed")).mapInArrow(run, out_schema)
    typed = {records[w]: _typed(F.col(records[w]), writers[w]) for w in writers if _has_timestamps(writers[w])}
    if typed:
        decoded = decoded.withColumns(typed)
    return FramedDecode(decoded, sid, fault, records, writers)


def decodable(t: AvroType) -> bool:
    """Whether ``decode_framed`` can read records of this schema."""
    try:
        return isinstance(_raw_type(t), T.StructType)
    except SchemaError:
        return False


def decoded_rows(decoded: FramedDecode) -> DataFrame:
    """The messages that hold a decoded record: no fault, and not a null value."""
    return decoded.df.where(F.col(decoded.fault).isNull() & F.col(decoded.schema_id).isNotNull())


def _default_literal(default, dt: T.DataType) -> Column:
    return F.lit(default).cast(dt)


def conform(decoded: FramedDecode, reader: AvroType) -> list[Column]:
    """Columns of ``reader``'s fields for each decoded message, resolving
    every writer against the reader: reader-only fields take their default,
    promotions widen, writer-only fields are dropped.

    Raises before any data is read when the reader cannot read a writer.
    """
    for wid, w in decoded.writers.items():
        if not can_read(reader, w):
            raise SchemaError(f"reader schema cannot read writer schema {wid}")
    out = []
    sid = F.col(decoded.schema_id)
    for f in reader.fields:
        dt = spark_type(f.type)
        expr = None
        for wid, w in decoded.writers.items():
            rec = F.col(decoded.records[wid])
            piece = rec.getField(f.name).cast(dt) if w.field(f.name) else _default_literal(f.default, dt)
            expr = F.when(sid == wid, piece) if expr is None else expr.when(sid == wid, piece)
        out.append(expr.alias(f.name))
    return out


def by_name(decoded: FramedDecode, fields: dict[str, str]) -> list[Column]:
    """The named ``fields`` cast to the given Spark types, whatever schema wrote
    them, without conforming: a field a writer lacks is null for its messages."""
    sid = F.col(decoded.schema_id)
    out = []
    for name, spark_type_name in fields.items():
        expr = F.when(F.lit(False), F.lit(None).cast(spark_type_name))
        for wid, w in sorted(decoded.writers.items()):
            if w.field(name) is not None:
                expr = expr.when(sid == wid, F.col(decoded.records[wid]).getField(name).try_cast(spark_type_name))
        out.append(expr.alias(name))
    return out


def avro_json(decoded: FramedDecode) -> Column:
    """Each decoded record in Avro's JSON encoding: fields in schema order, a
    non-null union value wrapped as ``{"<type>": value}``, timestamps as their
    epoch number."""
    sid = F.col(decoded.schema_id)
    expr = None
    for wid, w in sorted(decoded.writers.items()):
        piece = F.to_json(_avro_json_struct(F.col(decoded.records[wid]), w), {"ignoreNullFields": "false"})
        expr = F.when(sid == wid, piece) if expr is None else expr.when(sid == wid, piece)
    return expr


def _avro_json_value(c: Column, t: AvroType) -> Column:
    if t.kind == "union":
        inner = t.nullable_branch
        label = inner.name if inner.name else inner.kind
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(_avro_json_value(c, inner).alias(label)))
    if t.kind == "long" and t.logical == "timestamp-millis":
        return F.unix_millis(c)
    if t.kind == "long" and t.logical == "timestamp-micros":
        return F.unix_micros(c)
    if t.kind == "record":
        return _avro_json_struct(c, t)
    return c


def _avro_json_struct(rec: Column, t: AvroType) -> Column:
    return F.struct(*[_avro_json_value(rec.getField(f.name), f.type).alias(f.name) for f in t.fields])

