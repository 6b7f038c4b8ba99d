"""Avro schemas as small Python values.

Schemas are metadata: a handful of short JSON texts held in the registry
table. They are read once when a job is built and drive the encoder
(``avro_binary``) and the decoder (``avro_arrow``); no record data passes
through here.

Supported types are the ones ingestion tables need: null, boolean, int, long,
string, bytes, enum, nested records, unions of null with one other type, and
the ``timestamp-millis`` / ``timestamp-micros`` logical types on long.
``float``, ``double``, ``fixed``, ``array`` and ``map`` are understood by
the compatibility check but refused by the codecs when a job is built.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

_NO_DEFAULT = object()


class SchemaError(ValueError):
    """A schema that is malformed or outside what a codec supports."""


@dataclass(frozen=True)
class Field:
    name: str
    type: "AvroType"
    default: object = _NO_DEFAULT

    @property
    def has_default(self) -> bool:
        return self.default is not _NO_DEFAULT


@dataclass(frozen=True)
class AvroType:
    kind: str
    logical: str | None = None
    name: str | None = None
    fields: tuple[Field, ...] = field(default_factory=tuple)
    branches: tuple["AvroType", ...] = field(default_factory=tuple)
    symbols: tuple[str, ...] = field(default_factory=tuple)
    items: "AvroType | None" = None
    size: int | None = None

    def field(self, name: str) -> Field | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None

    @property
    def nullable_branch(self) -> "AvroType | None":
        """For a union of null and one type, that other type."""
        if self.kind != "union":
            return None
        others = [b for b in self.branches if b.kind != "null"]
        if len(others) == 1 and len(self.branches) == 2:
            return others[0]
        return None


def parse_schema(text: str | dict | list) -> AvroType:
    """Parse Avro schema JSON (text or already-loaded JSON)."""
    doc = json.loads(text) if isinstance(text, str) else text
    return _parse(doc, namespace=None, named={})


def _qualify(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def _parse(doc, namespace, named) -> AvroType:
    if isinstance(doc, str):
        if doc in PRIMITIVES:
            return AvroType(doc)
        full = _qualify(doc, namespace)
        if full in named:
            return named[full]
        if doc in named:
            return named[doc]
        raise SchemaError(f"unknown type {doc!r}")
    if isinstance(doc, list):
        return AvroType("union", branches=tuple(_parse(b, namespace, named) for b in doc))
    if not isinstance(doc, dict) or "type" not in doc:
        raise SchemaError(f"not a schema: {doc!r}")
    kind = doc["type"]
    if isinstance(kind, (dict, list)):
        return _parse(kind, namespace, named)
    logical = doc.get("logicalType")
    if kind in PRIMITIVES:
        return AvroType(kind, logical=logical)
    if kind in ("record", "error"):
        ns = doc.get("namespace", namespace)
        full = _qualify(doc["name"], ns)
        inner_ns = full.rsplit(".", 1)[0] if "." in full else None
        fields = []
        placeholder = AvroType("record", name=full)
        named[full] = placeholder
        for f in doc.get("fields", []):
            ftype = _parse(f["type"], inner_ns, named)
            fields.append(Field(f["name"], ftype, f["default"] if "default" in f else _NO_DEFAULT))
        rec = AvroType("record", name=full, fields=tuple(fields))
        named[full] = rec
        return rec
    if kind == "enum":
        full = _qualify(doc["name"], doc.get("namespace", namespace))
        t = AvroType("enum", name=full, symbols=tuple(doc["symbols"]))
        named[full] = t
        return t
    if kind == "fixed":
        full = _qualify(doc["name"], doc.get("namespace", namespace))
        t = AvroType("fixed", name=full, size=int(doc["size"]))
        named[full] = t
        return t
    if kind == "array":
        return AvroType("array", items=_parse(doc["items"], namespace, named))
    if kind == "map":
        return AvroType("map", items=_parse(doc["values"], namespace, named))
    full = _qualify(kind, namespace)
    if full in named:
        return named[full]
    raise SchemaError(f"unknown type {kind!r}")


def short_name(t: AvroType) -> str | None:
    return t.name.rsplit(".", 1)[-1] if t.name else None


# --- Spark types ----------------------------------------------------------------


def spark_type(t: AvroType) -> T.DataType:
    """The Spark type a decoded value of ``t`` takes."""
    if t.kind == "union":
        inner = t.nullable_branch
        if inner is None:
            raise SchemaError("only unions of null and one type are supported")
        return spark_type(inner)
    if t.kind == "long" and t.logical in ("timestamp-millis", "timestamp-micros"):
        return T.TimestampType()
    mapping = {
        "null": T.NullType(),
        "boolean": T.BooleanType(),
        "int": T.IntegerType(),
        "long": T.LongType(),
        "string": T.StringType(),
        "bytes": T.BinaryType(),
        "enum": T.StringType(),
    }
    if t.kind in mapping:
        return mapping[t.kind]
    if t.kind == "record":
        return T.StructType([T.StructField(f.name, spark_type(f.type), True) for f in t.fields])
    raise SchemaError(f"type {t.kind} is not supported by the codecs")


def spark_schema(t: AvroType) -> T.StructType:
    if t.kind != "record":
        raise SchemaError("a top-level record is required")
    return spark_type(t)


# --- Schemas derived from tables -----------------------------------------------------


def _avro_json_for(dt: T.DataType) -> object:
    if isinstance(dt, T.LongType) or (isinstance(dt, T.DecimalType) and dt.scale == 0):
        return "long"  # unsigned 64-bit keys arrive as decimal(20,0)
    if isinstance(dt, (T.IntegerType, T.ShortType, T.ByteType)):
        return "int"
    if isinstance(dt, T.StringType):
        return "string"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, T.BinaryType):
        return "bytes"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return {"type": "long", "logicalType": "timestamp-millis"}
    raise SchemaError(f"column type {dt.simpleString()} has no Avro mapping here")


def record_schema_for(schema: T.StructType, name: str, not_null: set[str] | None = None) -> dict:
    """An Avro record schema for a table, in column order.

    Columns in ``not_null`` (or declared non-nullable) become plain types;
    the others become unions with null first, defaulting to null, as a JDBC
    capture does for nullable columns.
    """
    not_null = set(not_null or ())
    fields = []
    for f in schema.fields:
        base = _avro_json_for(f.dataType)
        if f.name in not_null or not f.nullable:
            fields.append({"name": f.name, "type": base})
        else:
            fields.append({"name": f.name, "type": ["null", base], "default": None})
    return {"type": "record", "name": name, "fields": fields}


# --- Schema resolution -----------------------------------------------------------------

_PROMOTIONS = {
    "int": {"long", "float", "double"},
    "long": {"float", "double"},
    "float": {"double"},
    "string": {"bytes"},
    "bytes": {"string"},
}


def can_read(reader: AvroType, writer: AvroType) -> bool:
    """Whether data written with ``writer`` resolves against ``reader``.

    Follows the schema-resolution rules of the Avro specification: matching
    record names, defaults for reader-only fields, permitted promotions, and
    unions that resolve when some branch does.
    """
    if writer.kind == "union":
        return any(can_read(reader, b) for b in writer.branches)
    if reader.kind == "union":
        return any(can_read(b, writer) for b in reader.branches)
    if reader.kind == writer.kind:
        if reader.kind == "record":
            if short_name(reader) != short_name(writer):
                return False
            for rf in reader.fields:
                wf = writer.field(rf.name)
                if wf is None:
                    if not rf.has_default:
                        return False
                elif not can_read(rf.type, wf.type):
                    return False
            return True
        if reader.kind == "enum":
            return short_name(reader) == short_name(writer) and set(writer.symbols) <= set(reader.symbols)
        if reader.kind == "fixed":
            return short_name(reader) == short_name(writer) and reader.size == writer.size
        if reader.kind in ("array", "map"):
            return can_read(reader.items, writer.items)
        return True
    return reader.kind in _PROMOTIONS.get(writer.kind, set())


