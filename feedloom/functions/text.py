"""Text rendering helpers shared by sinks and encoders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MS = 86_400_000


def iso_millis_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, independent of the session zone.

    Built from epoch milliseconds (rounded toward the past) so that neither
    the session time zone nor daylight saving can shift the text.
    """
    ms = F.unix_millis(ts)
    day = F.floor(ms / F.lit(_DAY_MS)).cast("int")
    rem = F.pmod(ms, F.lit(_DAY_MS))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    hh = two(F.floor(rem / 3_600_000))
    mi = two(F.floor(F.pmod(rem, F.lit(3_600_000)) / 60_000))
    ss = two(F.floor(F.pmod(rem, F.lit(60_000)) / 1000))
    mmm = F.lpad(F.pmod(rem, F.lit(1000)).cast("string"), 3, "0")
    date = F.date_from_unix_date(day).cast("string")
    return F.when(
        ts.isNotNull(),
        F.concat(date, F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss, F.lit("."), mmm, F.lit("Z")),
    )


def escape_controls(s: Column) -> Column:
    """Backslash, newline, carriage return and tab written as two-character
    escapes, so that the value fits on one line."""
    out = F.regexp_replace(s, r"\\", r"\\\\")
    out = F.regexp_replace(out, "\n", r"\\n")
    out = F.regexp_replace(out, "\r", r"\\r")
    return F.regexp_replace(out, "\t", r"\\t")


def record_line(fields: list[tuple[str, Column]]) -> Column:
    """``Struct{a=1,b=x}`` over the non-null fields, in the given order."""
    parts = [F.when(c.isNotNull(), F.concat(F.lit(f"{name}="), c)) for name, c in fields]
    return F.concat(F.lit("Struct{"), F.concat_ws(",", *parts), F.lit("}"))
