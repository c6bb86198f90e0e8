"""Arithmetic on zone-less times that does not depend on the session time zone.

Spark's ``timestamp_diff`` and ``date_trunc`` read a zone-less time in the session
zone, which moves reports inside a daylight-saving gap by an hour. Subtracting
the times themselves does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, cut towards zero."""
    return (micros_between(start, end) / 1_000_000).cast("bigint")


def minute_of(ts: Column) -> Column:
    """The time with its seconds cut off."""
    zero = F.lit(0)
    return ts - F.make_dt_interval(zero, zero, zero, F.extract(F.lit("SECOND"), ts))


def plus_micros(ts: Column, micros: Column) -> Column:
    """``ts`` moved by some microseconds."""
    zero = F.lit(0)
    return ts + F.make_dt_interval(zero, zero, zero, (micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))
