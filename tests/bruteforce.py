"""Brute-force Python versions of the jobs' rules, row by row, used only to
check the Spark jobs on small tables."""

from __future__ import annotations

import json

import regex

POST = ["created_at", "id", "id_str", "text", "retweet_count", "favorite_count", "favorited", "retweeted", "lang"]
TERMS = ["#conovirus", "#COVID-19"]


def one_object(value):
    """(document, ambiguous): the document when the line is one JSON object
    followed only by white space. Of a repeated key the last value counts.
    Nothing is ambiguous at present."""
    if value is None:
        return None, False
    try:
        doc, end = json.JSONDecoder(parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))
                                    ).raw_decode(value.lstrip(" \t\n\r"))
    except ValueError:
        return None, False
    rest = value.lstrip(" \t\n\r")[end:]
    if rest.strip(" \t\n\r"):
        return None, False
    return (doc if isinstance(doc, dict) else None), False


_BOUND = r"[\p{L}\p{N}_]"


def mentions(text, terms=TERMS) -> bool:
    if not isinstance(text, str):
        return False
    alt = "|".join(regex.escape(t.lower()) for t in terms)
    return regex.search(rf"(?<!{_BOUND})(?:{alt})(?!{_BOUND})", text.lower()) is not None


def is_int(v, bits) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)


def first_invalid(doc) -> str | None:
    checks = {
        "created_at": lambda v: isinstance(v, str),
        "id": lambda v: is_int(v, 64),
        "id_str": lambda v: isinstance(v, str),
        "text": lambda v: isinstance(v, str),
        "retweet_count": lambda v: is_int(v, 32),
        "favorite_count": lambda v: is_int(v, 32),
        "favorited": lambda v: isinstance(v, bool),
        "retweeted": lambda v: isinstance(v, bool),
        "lang": lambda v: isinstance(v, str),
    }
    for k in POST:
        if k not in doc or doc[k] is None or not checks[k](doc[k]):
            return k
    return None


def outcome(value, avro: bool):
    doc, ambiguous = one_object(value)
    if ambiguous:
        return None
    if doc is None:
        return "not_json"
    if any(k not in doc for k in POST):
        return "missing_field"
    if not mentions(doc.get("text")):
        return "no_match"
    if avro:
        bad = first_invalid(doc)
        if bad:
            return f"invalid:{bad}"
    return "published"


# --- Avro -----------------------------------------------------------------------------------


class Short(Exception):
    pass


def _varint(b: bytes, p: int) -> tuple[int, int]:
    shift, out = 0, 0
    for i in range(10):
        if p + i >= len(b):
            raise Short()
        byte = b[p + i]
        out |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            raw = out & (2**64 - 1)
            return (raw >> 1) ^ -(raw & 1), p + i + 1
    raise Short()


def decode_body(b: bytes, p: int, schema) -> tuple[dict, int]:
    """Decode a record body (the schema as parsed JSON)."""
    out = {}
    for f in schema["fields"]:
        t = f["type"]
        nullable = isinstance(t, list)
        if nullable:
            idx, p = _varint(b, p)
            if idx not in (0, 1):
                raise Short()
            branch = t[idx]
            if branch == "null":
                out[f["name"]] = None
                continue
            t = branch
        kind = t["type"] if isinstance(t, dict) else t
        if kind == "boolean":
            if p >= len(b):
                raise Short()
            out[f["name"]] = b[p] == 1
            p += 1
        elif kind in ("int", "long"):
            v, p = _varint(b, p)
            if kind == "int" and not -(2**31) <= v < 2**31:
                raise Short()
            out[f["name"]] = v
        elif kind == "string":
            n, p = _varint(b, p)
            if n < 0 or p + n > len(b):
                raise Short()
            out[f["name"]] = b[p:p + n].decode("utf-8", errors="replace")
            p += n
        else:
            raise ValueError(kind)
    return out, p


def framed(value: bytes | None, schemas: dict[int, dict]):
    """(fault, schema_id, record) for a registry-framed value."""
    if value is None:
        return None, None, None
    if len(value) < 5:
        return "too_short", None, None
    if value[0] != 0:
        return "bad_magic", None, None
    sid = int.from_bytes(value[1:5], "big", signed=True)
    if sid not in schemas:
        return "unknown_schema", sid, None
    try:
        rec, _ = decode_body(value, 5, schemas[sid])
    except Short:
        return "bad_body", sid, None
    return None, sid, rec
