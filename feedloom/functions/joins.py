"""Broadcasting only what is proven small, and joins that frequent keys don't slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may have to be broadcast; above it the join shuffles.
BROADCAST_ROWS = 1_000_000
# A key is frequent with more than one in so many of the rows.
FREQUENT = 1_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows
    (counted with a limit, so a large side costs only ``max_rows`` rows to
    find out); otherwise unchanged, and the planner picks a shuffle join."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_key_facts(rows: DataFrame, facts: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns that ``facts`` holds for their key, once per
    key; its column ``count`` is the number of rows with that key.

    The facts of frequent keys are broadcast, so their rows are not gathered
    in one task. Fewer than ``FREQUENT`` keys can be frequent, whatever the
    data. The rows of all other keys are shuffled.
    """
    frequent = F.col(count) * FREQUENT > rows.count()
    hot = F.broadcast(facts.where(frequent))
    others = rows.join(hot.select(key), key, "left_anti").join(facts.where(~frequent), key)
    return rows.join(hot, key).unionByName(others)
