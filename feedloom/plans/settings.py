"""Names and schemas the shipped jobs are configured with.

The operators take all of these as parameters; only the jobs in ``plans``
and ``streaming`` bind them.
"""

from __future__ import annotations

from pyspark.sql import types as T

from feedloom.operators.tables import TableRules

# The nine top-level fields of a post, in schema order, with the column
# types a typed post table uses.
POST_FIELDS: list[tuple[str, str]] = [
    ("created_at", "string"),
    ("id", "bigint"),
    ("id_str", "string"),
    ("text", "string"),
    ("retweet_count", "int"),
    ("favorite_count", "int"),
    ("favorited", "boolean"),
    ("retweeted", "boolean"),
    ("lang", "string"),
]
POST_NAMES = [n for n, _ in POST_FIELDS]
_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "boolean": T.BooleanType()}
POST_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in POST_FIELDS])

# Hashtags tracked by default (the first is spelled as the feed filter had it).
DEFAULT_TERMS = ["#conovirus", "#COVID-19"]

FEED_TABLE = "feed_lines"
TOPIC_TABLE = "topic_log"
REGISTRY_TABLE = "schema_registry"
STAFF_TABLE = "staff"
INSERTS_TABLE = "staff_inserts"

JSON_TOPIC = "feed-json"
AVRO_TOPIC = "feed-avro"
CAPTURE_PREFIX = "capture-"
CAPTURE_TOPIC = CAPTURE_PREFIX + STAFF_TABLE

# Registry ids the feed jobs publish with: the post schema version the
# producer writes (subject feed-avro-value, version 1).
POST_WRITER_SCHEMA_ID = 1

# When the relational tables were exported.
TABLES_READ_AT = "2020-06-01 00:00:00+00:00"

STAFF_TYPES = {"id": "bigint", "name": "string", "email": "string", "department": "string", "modified": "timestamp"}
STAFF_COLUMNS = list(STAFF_TYPES)
STAFF_RULES = TableRules(
    key="id",
    max_lengths={"name": 100, "email": 200, "department": 200},
    default_time=("modified", "loaded_at"),
)

# Partitions of a published feed topic; a message goes to pmod(offset, n).
FEED_TOPIC_PARTITIONS = 3
