"""Checks and cuts applied to raw feed documents before publishing.

Each operator takes a DataFrame with a ``value`` text column (one document
per row) and works in batch or streaming. A document is parsed once into a
VARIANT column (``doc``); the checks read that column. The outcome of a line
is one of: ``not_json``, ``missing_field``, ``no_match`` (accepted, mentions
no tracked term), ``invalid:<field>`` (a value that does not fit the Avro
schema) or ``published``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedloom.functions import json_doc as J
from feedloom.functions.avro_schema import AvroType
from feedloom.functions.barrier import fenced

DOC = "__doc"


def parse(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``__doc``: the document when it is one JSON object, else null.
    Of a repeated key the last value counts."""
    J.keep_repeated_keys(df.sparkSession)
    return fenced(df.withColumn(DOC, J.single_object(F.col(value))), [DOC])


def missing_keys(doc: Column, fields: list[str]) -> Column:
    """The absent keys, in field order (a key holding null is present)."""
    return F.filter(
        F.array(*[F.when(~J.has_key(doc, k), F.lit(k)) for k in fields]),
        lambda x: x.isNotNull(),
    )


def require_fields(df: DataFrame, fields: list[str], strict: bool = False) -> DataFrame:
    """Marks each line ``ok`` or refused with ``reason`` ``not_json`` /
    ``missing_field``, and lists the ``missing`` keys (null for non-JSON).

    With ``strict``, a refused line fails the job instead (``raise_error``
    naming the reason), for feeds where a bad document must stop ingestion.
    """
    doc = F.col(DOC)
    missing = F.when(doc.isNotNull(), missing_keys(doc, fields))
    reason = F.when(doc.isNull(), F.lit("not_json")).when(F.size(missing) > 0, F.lit("missing_field"))
    if strict:
        reason = F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("refused feed line: "), reason)))
    return df.withColumn("missing", missing).withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


class RefusedLine(ValueError):
    """The line at which a strict ingestion stopped."""

    def __init__(self, seq: int, reason: str, missing: list[str] | None, passed: int):
        super().__init__(f"feed line {seq} was refused: {reason}" + (f" ({', '.join(missing)})" if missing else ""))
        self.seq, self.reason, self.missing, self.passed = seq, reason, missing, passed


def first_refused(df: DataFrame, fields: list[str], order: str = "seq") -> Row | None:
    """The refused line with the smallest ``order`` (with ``reason`` and ``missing``), wherever it is
    stored. Each task reports its own first one only."""
    refused = require_fields(df, fields).where(~F.col("ok"))
    return refused.agg(F.min_by(F.struct(order, "reason", "missing"), order)).first()[0]


def text_of(doc: Column, key: str = "text") -> Column:
    return J.string_member(doc, key)


def mentions(doc: Column, terms: list[str], key: str = "text") -> Column:
    """True when the document's text mentions any tracked term."""
    return J.mentions_any(text_of(doc, key), terms)


def track_terms(df: DataFrame, terms: list[str], key: str = "text") -> DataFrame:
    """Keeps documents whose parsed text mentions any term (case-insensitive,
    on token boundaries); never looks at other keys or the raw line."""
    return df.where(mentions(F.col(DOC), terms, key))


# "Wed Mar 11 08:15:30 +0000 2020"; the day of the week is checked but not parsed.
_WEEKDAY = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (.+)$"
_TIME = "MMM dd HH:mm:ss Z yyyy"


def post_time(doc: Column, key: str = "created_at") -> Column:
    """When a post was made; null when the member is not such a time."""
    rest = F.regexp_extract(text_of(doc, key), _WEEKDAY, 2)
    return F.try_to_timestamp(F.when(rest != "", rest), F.lit(_TIME))


def hour_start(seconds: Column) -> Column:
    """The start of the UTC hour that a time, in seconds since 1970, lies in."""
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def integer_member(obj: Column, key: str) -> Column:
    """The member when it is a 64-bit integer, else null."""
    m = J.member(obj, key)
    return F.when(J.is_integer(m), F.try_variant_get(m, "$", "bigint"))


def term_mentions(df: DataFrame, terms: list[str]) -> DataFrame:
    """What each mention of a term counts for: ``hour`` (the UTC hour of the post), ``term``, ``kind``
    (``post`` or ``account``) and ``value``, its id. Posts without an integer id, a text or
    a time count for nothing, accounts without an integer id are left out."""
    doc = F.col(DOC)
    account = integer_member(J.member(doc, "user"), "id")
    hour = hour_start(F.unix_seconds(post_time(doc)))
    mentioned = F.array_compact(F.array(*[F.when(mentions(doc, [t]), F.lit(t)) for t in terms]))
    posts = df.select(integer_member(doc, "id").alias("id"), account.alias("account"), hour.alias("hour"), mentioned.alias("terms"))
    posts = posts.where("id IS NOT NULL AND hour IS NOT NULL").select("hour", F.explode("terms").alias("term"), "id", "account")
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for kind, c in (("post", "id"), ("account", "account"))])
    return posts.select("hour", "term", F.inline(values)).where("value IS NOT NULL")


def project_fields(doc: Column, text: Column, fields: list[str]) -> Column:
    """JSON text of the document cut down to ``fields`` present, in order. ``text`` is
    the document as it came."""
    return J.object_of_members(doc, text, fields)


def _fits_avro(m: Column, t: AvroType) -> Column:
    """Whether a JSON member value fits Avro type ``t`` (nulls only in unions)."""
    if t.kind == "union":
        inner = t.nullable_branch
        return J.is_null(m) | _fits_avro(m, inner) if inner is not None else F.lit(False)
    if t.kind == "null":
        return J.is_null(m)
    if t.kind == "long":
        return J.is_integer(m, 64)
    if t.kind == "int":
        return J.is_integer(m, 32)
    if t.kind == "boolean":
        return J.is_boolean(m)
    if t.kind in ("string", "bytes", "enum"):
        ok = J.is_string(m)
        if t.kind == "enum":
            ok = ok & F.try_variant_get(m, "$", "string").isin(*t.symbols)
        return ok
    if t.kind in ("double", "float"):
        ty = J.json_type(m)
        return ty.isin("BIGINT", "DOUBLE") | ty.startswith("DECIMAL")
    return F.lit(False)


def first_invalid_field(doc: Column, schema: AvroType) -> Column:
    """Name of the first field (schema order) whose value is absent or does
    not fit the Avro schema; null when the record fits."""
    expr = None
    for f in schema.fields:
        m = J.member(doc, f.name)
        bad = m.isNull() | ~F.coalesce(_fits_avro(m, f.type), F.lit(False))
        expr = F.when(bad, F.lit(f.name)) if expr is None else expr.when(bad, F.lit(f.name))
    return expr


def validate_types(df: DataFrame, schema: AvroType) -> DataFrame:
    """Adds ``reason`` ``invalid:<field>`` (or null) and ``ok``."""
    first = first_invalid_field(F.col(DOC), schema)
    return df.withColumn("reason", F.concat(F.lit("invalid:"), first)).withColumn("ok", F.col("reason").isNull())


def outcome(doc: Column, fields: list[str], terms: list[str], schema: AvroType | None) -> Column:
    """The first check a line fails on the path to publishing, else
    ``published``. Without a schema the type check is skipped (JSON path)."""
    missing = missing_keys(doc, fields)
    expr = (
        F.when(doc.isNull(), F.lit("not_json"))
        .when(F.size(missing) > 0, F.lit("missing_field"))
        .when(~mentions(doc, terms), F.lit("no_match"))
    )
    if schema is not None:
        first = first_invalid_field(doc, schema)
        expr = expr.when(first.isNotNull(), F.concat(F.lit("invalid:"), first))
    return expr.otherwise(F.lit("published"))


def avro_ready(doc: Column, schema: AvroType) -> Column:
    """Struct of the document's values typed for the Avro schema (valid
    documents only; see ``first_invalid_field``)."""
    from feedloom.functions.avro_schema import spark_type

    parts = []
    for f in schema.fields:
        dt = spark_type(f.type)
        parts.append(F.try_variant_get(J.member(doc, f.name), "$", dt.simpleString()).alias(f.name))
    return F.struct(*parts)
