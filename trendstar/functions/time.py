"""Time columns: instants, local publish time, run labels and calendar parts.

Chart run folders are labelled ``yyyy-MM-dd_HH-mm-ss`` in UTC.  Publish
instants arrive as ISO-8601 text (``...Z``, optional fraction) or a bare date.
Local publish time is the instant shifted into one fixed zone, whatever the
chart's region.  All functions return native Spark expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendstar.session import LOCAL_ZONE

RUN_LABEL_FORMAT = "yyyy-MM-dd_HH-mm-ss"
# Sentinel the cleaning step writes for a missing publish instant.
MISSING_PUBLISH = "9999-12-31"
OPEN_END_DATE = "9999-12-31"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 instant or bare date (midnight) read as UTC; junk gives null.

    The date must be complete: a time alone is junk, not that time today.
    """
    c = _col(text)
    return F.when(c.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), c.try_cast("timestamp"))


def to_local_time(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Shift a UTC instant into ``zone`` wall-clock time."""
    return F.from_utc_timestamp(_col(ts), zone)


def local_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def hour_and_minute(ts: Column | str) -> tuple[Column, Column]:
    """Hour and minute of a (local) timestamp; seconds and fractions are dropped."""
    c = _col(ts)
    return F.hour(c), F.minute(c)


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Year, month, ISO week number and day of month of a date."""
    d = _col(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "week": F.weekofyear(d),
        "day": F.dayofmonth(d),
    }


def iso_week_year(date: Column | str) -> Column:
    """ISO-8601 week-numbering year: the year of the week's Thursday."""
    d = _col(date)
    return F.year(F.date_add(d, 3 - ((F.dayofweek(d) + 5) % 7)))


def run_time(label: Column | str) -> Column:
    """The UTC instant named by a run folder label."""
    return F.to_timestamp(_col(label), RUN_LABEL_FORMAT)


def run_day(label: Column | str) -> Column:
    """The UTC date part of a run label."""
    return F.to_date(F.substring(_col(label), 1, 10))


def run_label_of(ts: Column | str) -> Column:
    """The run folder label of a UTC instant."""
    return F.date_format(_col(ts), RUN_LABEL_FORMAT)


def run_labels(ts: Column | str) -> dict[str, Column]:
    """Folder labels of an instant at day, second and microsecond precision."""
    c = _col(ts)
    return {
        "day": F.date_format(c, "yyyy-MM-dd"),
        "second": F.date_format(c, RUN_LABEL_FORMAT),
        "microsecond": F.date_format(c, RUN_LABEL_FORMAT + "-SSSSSS"),
    }


def landing_day(ts: Column | str) -> Column:
    """UTC date of a landing instant."""
    return F.to_date(_col(ts))
