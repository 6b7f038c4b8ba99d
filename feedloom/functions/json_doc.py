"""Column expressions over JSON documents held as text.

Documents are parsed once into Spark's VARIANT type. ``try_parse_json`` alone
tolerates trailing text after the first value, so a document is accepted as
one JSON object only when two wrapped parses also succeed: ``[doc]`` must be
an array of exactly one element, and ``{"k": doc}`` must parse. Any trailing
text breaks at least one of the two (a closing ``]`` breaks the second, a
closing ``}`` or a further value breaks the first).
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Variant type names (as printed by schema_of_variant) that count as a JSON
# integer within 64 bits. Larger integers come back as DECIMAL(n,0).
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# White space JSON allows around a value.
_BLANKS = " \t\n\r"


def path(key: str) -> str:
    """A variant path selecting top-level ``key`` (names match with case)."""
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", key):
        return f"$.{key}"
    return "$[" + json.dumps(key) + "]"


def keep_repeated_keys(spark: SparkSession) -> None:
    """Let a document repeat a key, as JSON does; its last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def single_object(doc: Column) -> Column:
    """The document as a VARIANT object when it is exactly one JSON object
    followed only by white space; null otherwise. For documents that repeat a
    key, see ``keep_repeated_keys``."""
    as_array = F.try_parse_json(F.concat(F.lit("["), doc, F.lit("]")))
    first = F.try_variant_get(as_array, "$[0]", "variant")
    one = F.try_variant_get(as_array, "$[1]", "variant").isNull() & first.isNotNull()
    # One JSON value that starts with a brace is an object.
    is_object = F.substring(F.ltrim(doc, F.lit(_BLANKS)), 1, 1) == F.lit("{")
    closes = F.try_parse_json(F.concat(F.lit('{"k":'), doc, F.lit("}"))).isNotNull()
    return F.when(is_object & one & closes, first)


def single_value(doc: Column) -> Column:
    """The document as a VARIANT when it is one JSON value of any kind."""
    as_array = F.try_parse_json(F.concat(F.lit("["), doc, F.lit("]")))
    first = F.try_variant_get(as_array, "$[0]", "variant")
    one = F.try_variant_get(as_array, "$[1]", "variant").isNull() & first.isNotNull()
    closes = F.try_parse_json(F.concat(F.lit('{"k":'), doc, F.lit("}"))).isNotNull()
    return F.when(one & closes, first)


def member(obj: Column, key: str) -> Column:
    """The member value as VARIANT; SQL null when absent, a variant null when
    the key holds JSON null."""
    return F.try_variant_get(obj, path(key), "variant")


def has_key(obj: Column, key: str) -> Column:
    return member(obj, key).isNotNull()


def json_type(v: Column) -> Column:
    """Type name of a variant scalar: BIGINT, DECIMAL(..), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_integer(v: Column, bits: int = 64) -> Column:
    """JSON integer (no fraction or exponent) within a signed ``bits`` range."""
    typed = json_type(v).isin(*_INTEGER_TYPES)
    if bits >= 64:
        return typed
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    return typed & F.try_variant_get(v, "$", "bigint").between(lo, hi)


def is_string(v: Column) -> Column:
    return json_type(v) == F.lit("STRING")


def is_boolean(v: Column) -> Column:
    return json_type(v) == F.lit("BOOLEAN")


def is_null(v: Column) -> Column:
    return F.is_variant_null(v)


def fits(v: Column, spark_type: str, strings_take_numbers: bool = False) -> Column:
    """Whether a present, non-null JSON value fits a column type."""
    if spark_type == "bigint":
        return is_integer(v, 64)
    if spark_type == "int":
        return is_integer(v, 32)
    if spark_type == "boolean":
        return is_boolean(v)
    if spark_type == "string":
        if strings_take_numbers:
            t = json_type(v)
            return (t == F.lit("STRING")) | t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE")
        return is_string(v)
    raise ValueError(f"no JSON type check for {spark_type}")


def string_member(obj: Column, key: str) -> Column:
    """The member's text when it holds a JSON string, else null."""
    m = member(obj, key)
    return F.when(is_string(m), F.try_variant_get(m, "$", "string"))


def _number_text(text: Column, key: str, number: Column) -> Column:
    """The digits of a member's number as the document spells them (``12.50``,
    ``1e3``), which parsing normalises. A quote inside a JSON string follows a
    backslash, so the pattern finds keys only; nested ones are told apart by value."""
    spelled = F.regexp_extract_all(text, F.lit(rf'"{re.escape(key)}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(spelled, lambda x: x.try_cast("double") == number.try_cast("double"))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), number)


def typed_member(obj: Column, text: Column, key: str, spark_type: str) -> Column:
    """The member as a column of ``spark_type``; null when it is absent, null
    or of another JSON type. A string column takes a number's text, read from
    ``text``, the document itself."""
    m = member(obj, key)
    value = F.try_variant_get(m, "$", spark_type)
    if spark_type != "string":
        return F.when(fits(m, spark_type), value)
    exact = is_string(m) | is_integer(m)
    return F.when(exact, value).when(fits(m, "string", strings_take_numbers=True), _number_text(text, key, value))


def _escape_term(term: str) -> str:
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in term)


def term_pattern(terms: list[str]) -> str:
    """A Java regex matching any term in lower-case text, with no Unicode letter,
    number or underscore directly before or after it."""
    if not terms:
        raise ValueError("at least one term is required")
    alternation = "|".join(_escape_term(t.lower()) for t in terms)
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{alternation})(?![\p{{L}}\p{{N}}_])"


def mentions_any(text: Column, terms: list[str]) -> Column:
    """True when ``text`` mentions a term on token boundaries, whatever its case; false for null.
    Text and terms are lower-cased first: matching without case would also
    take letters for each other that only share an upper case."""
    return F.coalesce(F.lower(text).rlike(term_pattern(terms)), F.lit(False))


def object_of_members(obj: Column, text: Column, keys: list[str]) -> Column:
    """JSON text of an object with those of ``keys`` present in ``obj``, in
    the given order, each value re-serialised unchanged. Numbers beyond 64-bit
    integers are read from ``text``, the document itself."""
    parts = []
    for k in keys:
        m = member(obj, k)
        large = json_type(m).startswith("DECIMAL") | (json_type(m) == "DOUBLE")
        value = F.when(large, _number_text(text, k, F.try_variant_get(m, "$", "string"))).otherwise(F.to_json(m))
        parts.append(F.when(m.isNotNull(), F.concat(F.lit(json.dumps(k) + ":"), value)))
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
