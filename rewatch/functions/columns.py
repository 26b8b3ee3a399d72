"""Column expressions shared by the operators.

Everything here builds JVM-side expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The snapshot instant the jobs use unless told otherwise.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts(value) -> Column:
    """A zone-free timestamp literal (``timestamp_ntz``), exact to the second."""
    return F.lit(as_datetime(value).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def days_before(as_of, days: int) -> Column:
    return ts(as_datetime(as_of) - dt.timedelta(days=days))


def days_after(as_of, days: int) -> Column:
    return ts(as_datetime(as_of) + dt.timedelta(days=days))


def plus_days(col: Column | str, days: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c + F.make_dt_interval(F.lit(days))


def weeks_since(as_of, col: Column | str) -> Column:
    """Weeks from ``as_of`` to a time, as a fraction that is negative before ``as_of``.
    Its floor numbers the week, which begins with its first instant."""
    return F.timestamp_diff("SECOND", ts(as_of), F.col(col) if isinstance(col, str) else col) / F.lit(7 * 86400)


def week_start(as_of, number: Column | str) -> Column:
    """The instant a whole number of weeks after ``as_of``."""
    return F.timestamp_add("DAY", (F.col(number) if isinstance(number, str) else number).cast("int") * 7, ts(as_of))


def title_ref(video: str = "video_id", archive: str = "archive_id") -> Column:
    """A link row's title id: the live reference, else the archived one."""
    return F.coalesce(F.col(video), F.col(archive))


def distinct_viewings(viewings: DataFrame) -> DataFrame:
    """One row per viewing_id. Redelivered copies are identical rows, so any copy
    serves; the shuffle is on viewing_id, which is never skewed."""
    return viewings.dropDuplicates(["viewing_id"])


def key_text(cols: Iterable[str]) -> Column:
    """Key columns as decimal text joined by '|', a null written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def text(*parts) -> Column:
    """Concatenate literals and columns, printing a null as nothing."""
    cols = []
    for p in parts:
        if isinstance(p, str):
            cols.append(F.lit(p))
        else:
            cols.append(F.coalesce(p.cast("string"), F.lit("")))
    return F.concat(*cols)


def missing(col: str, is_text: bool) -> Column:
    """Null, or for a text column the empty string (white space alone is not missing)."""
    c = F.col(col)
    return (c.isNull() | (c == F.lit(""))) if is_text else c.isNull()


def ordered_join(items: Column, sort_fields: list[str], text_field: str) -> Column:
    """Join the ``text_field`` of an array of structs in the order of ``sort_fields``.

    ``array_sort`` orders structs field by field, so the struct is rebuilt with the
    sort fields first."""
    rebuilt = F.transform(
        items,
        lambda x: F.struct(*[x[f].alias(f) for f in sort_fields], x[text_field].alias("_t")),
    )
    return F.array_join(F.transform(F.array_sort(rebuilt), lambda x: x["_t"]), "")
