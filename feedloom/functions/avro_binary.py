"""Avro binary encoding of DataFrame rows, and registry framing.

Columns are brought into the form that the schema stores (timestamps as epoch
numbers, enum symbols as positions) by column expressions; the bytes are then
made batch by batch (``avro_encode``), in a function over Arrow arrays. Only the
schema's own fields are sent there.

Registry framing is byte 0x00, a four-byte big-endian schema id, then the
body.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.avro_encode import check_encodable, encode_rows
from feedloom.functions.avro_schema import AvroType, SchemaError

MAGIC = b"\x00"
HEADER_BYTES = 5


# --- encoding -------------------------------------------------------------------


def _whole_number(c: Column, name: str) -> Column:
    """A decimal as a long; one that is not a 64-bit integer fails the job."""
    fits = c.between(F.lit(-(2**63)), F.lit(2**63 - 1)) & (c == F.floor(c))
    return F.when(c.isNull() | fits, c.try_cast("bigint")).otherwise(
        F.raise_error(F.lit(f"{name}: value outside the Avro long range")))


def _stored_form(c: Column, t: AvroType, where: str) -> Column:
    t = t.nullable_branch or t
    if t.kind == "record":
        parts = [_stored_form(c.getField(f.name), f.type, f"{where}.{f.name}").alias(f.name) for f in t.fields]
        return F.when(c.isNotNull(), F.struct(*parts))
    if t.kind == "long" and t.logical in ("timestamp-millis", "timestamp-micros"):
        return F.unix_millis(c) if t.logical == "timestamp-millis" else F.unix_micros(c)
    if t.kind == "enum":
        place = F.array_position(F.array(*[F.lit(x) for x in t.symbols]), c)
        return F.when(place == 0, F.raise_error(F.lit(f"{where}: not an enum symbol"))).otherwise(place - 1)
    if t.kind in ("long", "int"):
        return c.cast("bigint")
    return c.cast({"string": "string", "bytes": "binary", "boolean": "boolean", "null": "void"}[t.kind])


def encode_into(df: DataFrame, t: AvroType, out: str, schema_id: int | None = None,
                fields: dict[str, Column] | None = None) -> DataFrame:
    """Adds column ``out``: the Avro body (framed when ``schema_id`` is
    given) of record ``t``, its fields taken from same-named columns or from
    ``fields``. A row that does not fit the schema fails the job."""
    if t.kind != "record":
        raise SchemaError("a record schema is required")
    check_encodable(t)
    fields = fields or {}
    parts = []
    for f in t.fields:
        source = fields.get(f.name, F.col(f"`{f.name}`"))
        if f.name not in fields and isinstance(df.schema[f.name].dataType, T.DecimalType):
            source = _whole_number(source, f.name)
        parts.append(_stored_form(source, f.type, f.name).alias(f.name))
    header = b"" if schema_id is None else MAGIC + schema_id.to_bytes(4, "big", signed=True)

    def encode(rows: pa.Array) -> pa.Array:
        return encode_rows(rows, t, header)

    return df.withColumn(out, F.arrow_udf(encode, T.BinaryType())(F.struct(*parts)))


# --- framing ----------------------------------------------------------------------------


def header_schema_id(value: Column) -> Column:
    """The schema id of a framed value (null when shorter than the header)."""
    word = F.conv(F.hex(value.substr(F.lit(2), F.lit(4))), 16, 10).cast("bigint")
    signed = F.when(word >= 2**31, word - 2**32).otherwise(word)
    return F.when(F.octet_length(value) >= HEADER_BYTES, signed.cast("int"))
