"""Keep computed columns from being re-expanded by the optimizer.

Several Catalyst rules substitute a projected column by its defining
expression: filter pushdown below projections, and the lineage tracking of
join keys behind runtime filters. For a column that is costly and used many
times (a parsed JSON document read by every check) this repeats the work per
use, and for chains of columns that each refer to the previous one several
times it grows the expression exponentially.

``fenced(df, columns)`` re-emits those columns through a generator that
yields exactly one row per input row (``inline`` of a one-element array).
Generator output is new to the plan: no rule looks through it, so each
column is computed once, where it is defined, and read as a plain column
above. Other columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fenced(df: DataFrame, columns: list[str]) -> DataFrame:
    cols = set(columns)
    others = [F.col(f"`{c}`") for c in df.columns if c not in cols]
    row = F.struct(*[F.col(f"`{c}`").alias(c) for c in df.columns if c in cols])
    return df.select(*others, F.inline(F.array(row)))
