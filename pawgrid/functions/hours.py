"""Opening-hours text to weekly open hours, evaluated with array lambdas in the JVM.

Place details store hours as a Python list repr of day items
``'星期X: HH:MM – HH:MM[, HH:MM – HH:MM]'``, ``休息`` (closed) or
``24 小時營業``. Shelter registers hold free text such as
``週二至週日 10:00-12:00 13:30-17:00<br/>週一休館``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSED = "休息"
ALL_DAY = "24 小時營業"
# One span "HH:MM – HH:MM": en dash or hyphen, optional spaces, 24-hour clock.
SPAN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\s*[–-]\s*([01]?[0-9]|2[0-3]):([0-5][0-9])$"
# Quoted items of a Python list repr, with or without commas between them.
QUOTED_ITEM = r"""['"]([^'"]*)['"]"""


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def span_minutes(span: Column) -> Column:
    """Minutes from start to end of one span, wrapping midnight; equal ends give 0."""
    def part(i):
        return F.regexp_extract(span, SPAN, i).cast("int")
    start = part(1) * 60 + part(2)
    end = part(3) * 60 + part(4)
    return F.pmod(end - start, F.lit(1440))


def day_hours(item: Column) -> Column:
    """Hours of one day item; an unreadable item gives 0."""
    parts = F.split(item, ": ")
    value = F.trim(F.try_element_at(parts, F.lit(2)))
    spans = F.transform(F.split(value, ","), lambda s: F.trim(s))
    readable = F.forall(spans, lambda s: s.rlike(SPAN))
    minutes = F.aggregate(spans, F.lit(0).cast("int"), lambda acc, s: acc + span_minutes(s))
    return (F.when(value.isNull(), F.lit(0.0))
            .when(value == CLOSED, F.lit(0.0))
            .when(value == ALL_DAY, F.lit(24.0))
            .when(readable, minutes / F.lit(60.0))
            .otherwise(F.lit(0.0)))


def weekly_hours(col) -> Column:
    """Weekly open hours from a list-repr opening text; null, [] or no items give 0."""
    items = F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(QUOTED_ITEM), 1)
    return F.aggregate(items, F.lit(0.0), lambda acc, it: acc + day_hours(it))


WEEKDAYS = "一二三四五六日"


def open_week_hours(col) -> Column:
    """Hours of the week at whose beginning a place is open: 0 is Monday 0:00, 167 is Sunday 23:00.

    Days are read as in ``weekly_hours``. A span holds its start but not its end;
    past midnight it goes on into the next day, from Sunday into Monday.
    """
    def day(item: Column) -> Column:
        parts = F.split(item, ": ")
        value = F.trim(F.try_element_at(parts, F.lit(2)))
        spans = F.transform(F.split(value, ","), lambda s: F.trim(s))
        midnight = 24 * (F.instr(F.lit(WEEKDAYS), F.regexp_extract(parts[0], rf"星期([{WEEKDAYS}])", 1)) - 1)

        def hours(span: Column) -> Column:
            start = F.regexp_extract(span, SPAN, 1).cast("int") * 60 + F.regexp_extract(span, SPAN, 2).cast("int")
            first = F.ceil(start / 60).cast("int")
            end = F.ceil((start + span_minutes(span)) / 60).cast("int")
            return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<int>"))

        found = (F.when(value == ALL_DAY, F.sequence(F.lit(0), F.lit(23)))
                 .when(F.forall(spans, lambda s: s.rlike(SPAN)), F.flatten(F.transform(spans, hours))))
        known = F.when(midnight >= 0, found)
        return F.transform(F.coalesce(known, F.array().cast("array<int>")), lambda h: F.pmod(midnight + h, F.lit(168)))

    items = F.regexp_extract_all(F.coalesce(_c(col), F.lit("")), F.lit(QUOTED_ITEM), 1)
    return F.array_distinct(F.flatten(F.transform(items, day)))


# ---------------------------------------------------------------- free-text shelter hours

# Words meaning closed for the named days.
CLOSED_WORDS = ["休館", "休息", "公休", "不開放", "未營業", "不營業"]
FREE_SPAN = r"([01]?[0-9]|2[0-3]):([0-5][0-9])\s*[-–~～至]\s*([01]?[0-9]|2[0-3]):([0-5][0-9])"


def _weekday_count(segment: Column) -> Column:
    """Days a segment's day phrase covers: 每日/每天 7, 週X至週Y a range, 週末 2, one 週X 1."""
    rng = r"[週周]([一二三四五六日])\s*[至到~\-–]\s*[週周]?([一二三四五六日])"
    a = F.instr(F.lit(WEEKDAYS), F.regexp_extract(segment, rng, 1))
    b = F.instr(F.lit(WEEKDAYS), F.regexp_extract(segment, rng, 2))
    singles = F.size(F.regexp_extract_all(segment, F.lit(r"[週周]([一二三四五六日])"), 1))
    return (F.when(segment.rlike("每日|每天|全年|天天"), F.lit(7))
            .when(segment.rlike(rng), F.pmod(b - a, F.lit(7)) + 1)
            .when(segment.rlike("週末|周末|假日"), F.lit(2))
            .when(singles > 0, singles)
            .otherwise(F.lit(7)))


def free_text_weekly_hours(col) -> Column:
    """Weekly hours from free-text notes; null when no span can be read.

    Segments are split on ``<br/>``, ``；`` and ``;``. A segment naming a
    closure (休館, 公休, 不開放 ...) adds nothing; otherwise its daily spans
    (``HH:MM-HH:MM``, ``~`` or ``至`` also accepted) are summed and multiplied
    by the number of days its day phrase covers.
    """
    # A day phrase right after a time span begins a segment of its own.
    text = F.regexp_replace(F.coalesce(_c(col), F.lit("")), r"(:[0-9]{2})\s*[、，,]?\s*(?=週|周|星期|假日)", "$1;")
    segments = F.split(text, r"<br\s*/?>|；|;")
    closed = "|".join(CLOSED_WORDS)

    def seg_hours(seg):
        spans = F.regexp_extract_all(seg, F.lit(FREE_SPAN), 0)
        mins = F.aggregate(spans, F.lit(0).cast("int"), lambda acc, s: acc + F.pmod(
            (F.regexp_extract(s, FREE_SPAN, 3).cast("int") * 60 + F.regexp_extract(s, FREE_SPAN, 4).cast("int"))
            - (F.regexp_extract(s, FREE_SPAN, 1).cast("int") * 60 + F.regexp_extract(s, FREE_SPAN, 2).cast("int")),
            F.lit(1440)))
        return F.when(seg.rlike(closed) & (F.size(spans) == 0), F.lit(0.0)).otherwise(
            mins / F.lit(60.0) * _weekday_count(seg))

    readable = F.exists(segments, lambda s: s.rlike(FREE_SPAN))
    total = F.aggregate(segments, F.lit(0.0), lambda acc, s: acc + seg_hours(s))
    return F.when(readable, F.round(total, 2))
