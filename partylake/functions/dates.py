"""Uncertain dates of the feed: decoding periods and reducing them to simple dates.

A feed period has a Start and an End boundary, each a From..To range of
year/month/day.  Dates are rendered as unpadded ``Y-M-D`` text (``1974-1-5``),
the form downstream consumers already rely on.  Approximation flags and
durations are not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partylake.operators.codes import UNKNOWN

PERIOD_FIELDS = ["start_fixed", "start_from", "start_to", "end_fixed", "end_from", "end_to",
                 "calendar_type_id", "calendar_type_value"]

PERIOD_TYPE = ("struct<start_fixed:string,start_from:string,start_to:string,end_fixed:string,"
               "end_from:string,end_to:string,calendar_type_id:bigint,calendar_type_value:string>")


def point_text(point: Column) -> Column:
    """``Y-M-D`` without zero padding; null for a null point."""
    return F.when(
        point.isNotNull(),
        F.concat_ws("-", point.getField("Year").cast("string"), point.getField("Month").cast("string"),
                    point.getField("Day").cast("string")),
    )


def _point_sql(p: str) -> str:
    return (f"if({p} is null, null, concat_ws('-', cast({p}.Year as string), cast({p}.Month as string), "
            f"cast({p}.Day as string)))")


def _boundary_sql(b: str) -> tuple[str, str, str]:
    f, t = f"{b}.From", f"{b}.To"
    fixed = (f"coalesce({f} is not null and {t} is not null and {f}.Year <=> {t}.Year "
             f"and {f}.Month <=> {t}.Month and {f}.Day <=> {t}.Day, false)")
    return (f"if({fixed}, {_point_sql(f)}, null)",
            f"if({fixed}, null, coalesce({_point_sql(f)}, '{UNKNOWN}'))",
            f"if({fixed}, null, coalesce({_point_sql(t)}, '{UNKNOWN}'))")


def decode_period_sql(p: str) -> str:
    """SQL text that decodes a period expression ``p``: each boundary is a fixed date or a from/to range.

    A boundary is fixed when From and To are both present and equal; otherwise
    it is a range whose missing side reads ``Unknown``.  The calendar is
    decoded through the row's ``CalendarType`` dictionary.  A null period gives
    a struct whose fields are all null.
    """
    s_fixed, s_from, s_to = _boundary_sql(f"{p}.Start")
    e_fixed, e_from, e_to = _boundary_sql(f"{p}.End")
    cal = f"{p}._CalendarTypeID"
    label_sql = f"coalesce(try_element_at(d_CalendarType, cast({cal} as bigint)).value, '{UNKNOWN}')"
    values = [s_fixed, s_from, s_to, e_fixed, e_from, e_to, f"cast({cal} as bigint)", label_sql]
    fields = ", ".join(f"'{n}', if({p} is null, null, {v})" for n, v in zip(PERIOD_FIELDS, values))
    return f"named_struct({fields})"


def decode_period_at(path: str) -> Column:
    """The decoded period at a column path."""
    return F.expr(decode_period_sql(path))


def decode_date(date: Column) -> Column:
    """A single feed date as unpadded ``Y-M-D``; null when the date is null."""
    return point_text(date)


def simplify_period(p: Column) -> Column:
    """Reduce a decoded period to one date, a start/end pair or two known ranges.

    * either boundary a range with both sides unknown: everything null;
    * both fixed and equal: ``date``;
    * both fixed and different: ``start_date`` and ``end_date``;
    * both ranges with all four sides known: ``start_date_range``/``end_date_range``;
    * any other shape: everything null.
    ``calendar_type`` is set whenever another output is.
    """
    s_fixed, e_fixed = p.getField("start_fixed"), p.getField("end_fixed")
    s_from, s_to = p.getField("start_from"), p.getField("start_to")
    e_from, e_to = p.getField("end_from"), p.getField("end_to")
    s_range = s_fixed.isNull() & s_from.isNotNull()
    e_range = e_fixed.isNull() & e_from.isNotNull()
    unknown = (s_range & (s_from == UNKNOWN) & (s_to == UNKNOWN)) | (e_range & (e_from == UNKNOWN) & (e_to == UNKNOWN))
    unknown = F.coalesce(unknown, F.lit(False))
    both_fixed = s_fixed.isNotNull() & e_fixed.isNotNull() & ~unknown
    same_day = both_fixed & (s_fixed == e_fixed)
    two_days = both_fixed & (s_fixed != e_fixed)
    ranges = (s_range & e_range & ~unknown
              & (s_from != UNKNOWN) & (s_to != UNKNOWN) & (e_from != UNKNOWN) & (e_to != UNKNOWN))
    ranges = F.coalesce(ranges, F.lit(False))
    any_set = same_day | two_days | ranges
    return F.struct(
        F.when(same_day, s_fixed).alias("date"),
        F.when(two_days, s_fixed).alias("start_date"),
        F.when(two_days, e_fixed).alias("end_date"),
        F.when(ranges, F.create_map(F.lit("from"), s_from, F.lit("to"), s_to)).alias("start_date_range"),
        F.when(ranges, F.create_map(F.lit("from"), e_from, F.lit("to"), e_to)).alias("end_date_range"),
        F.when(any_set, p.getField("calendar_type_value")).alias("calendar_type"),
    )


def simplify_period_sql(p: str) -> str:
    """SQL text of :func:`simplify_period` for a decoded period at path ``p``."""
    u = f"'{UNKNOWN}'"
    s_range = f"({p}.start_fixed is null and {p}.start_from is not null)"
    e_range = f"({p}.end_fixed is null and {p}.end_from is not null)"
    unknown = (f"coalesce(({s_range} and {p}.start_from = {u} and {p}.start_to = {u}) or "
               f"({e_range} and {p}.end_from = {u} and {p}.end_to = {u}), false)")
    both_fixed = f"({p}.start_fixed is not null and {p}.end_fixed is not null and not {unknown})"
    same_day = f"coalesce({both_fixed} and {p}.start_fixed = {p}.end_fixed, false)"
    two_days = f"coalesce({both_fixed} and {p}.start_fixed != {p}.end_fixed, false)"
    ranges = (f"coalesce({s_range} and {e_range} and not {unknown} and {p}.start_from != {u} and "
              f"{p}.start_to != {u} and {p}.end_from != {u} and {p}.end_to != {u}, false)")
    any_set = f"({same_day} or {two_days} or {ranges})"
    return ("named_struct("
            f"'date', if({same_day}, {p}.start_fixed, null), "
            f"'start_date', if({two_days}, {p}.start_fixed, null), "
            f"'end_date', if({two_days}, {p}.end_fixed, null), "
            f"'start_date_range', if({ranges}, map('from', {p}.start_from, 'to', {p}.start_to), null), "
            f"'end_date_range', if({ranges}, map('from', {p}.end_from, 'to', {p}.end_to), null), "
            f"'calendar_type', if({any_set}, {p}.calendar_type_value, null))")
