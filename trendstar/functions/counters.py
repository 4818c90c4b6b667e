"""Integer columns parsed from text.

Landed counters are integer text.  The cleaning job must fail on a
non-integer, whatever the session's ANSI setting, so the strict parsers raise
explicitly with ``raise_error`` instead of relying on cast behaviour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strict(c: Column, name: str, dtype: str) -> Column:
    parsed = c.try_cast(dtype)
    return F.when(c.isNull(), F.lit(None).cast(dtype)).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"not an integer in {name}: "), c)).cast(dtype),
    ).otherwise(parsed)


def strict_long(name: str) -> Column:
    """Column ``name`` as a 64-bit integer; null stays null, junk fails the job."""
    return _strict(F.col(name).cast("string"), name, "bigint")


def strict_int(name: str) -> Column:
    """Column ``name`` as a 32-bit integer; null stays null, junk fails the job."""
    return _strict(F.col(name).cast("string"), name, "int")


def parse_counter(c: Column | str) -> Column:
    """Integer text (or a bare number) as a 64-bit integer; junk gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string").try_cast("bigint")
