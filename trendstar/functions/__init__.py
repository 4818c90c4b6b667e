"""Column functions: time parsing and shifting, counters, run labels, text."""

from trendstar.functions.counters import parse_counter, strict_int, strict_long
from trendstar.functions.time import (
    calendar_parts,
    hour_and_minute,
    iso_week_year,
    landing_day,
    local_date,
    parse_instant,
    run_day,
    run_label_of,
    run_time,
    to_local_time,
)

__all__ = [
    "calendar_parts", "hour_and_minute", "iso_week_year", "landing_day", "local_date",
    "parse_instant", "run_day", "run_label_of", "run_time", "to_local_time",
    "parse_counter", "strict_int", "strict_long",
]
