"""Expressions over the request log of the counter service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_PATH = "/api/count"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def base_path(path: Column | str = "path") -> Column:
    """The request path cut at the first '?', case kept."""
    return F.substring_index(_col(path), "?", 1)


def counted_visit(path: Column | str = "path", status: Column | str = "status",
                  store_ok: Column | str = "store_ok") -> Column:
    """A request that incremented the visit counter: /api/count, 200, store answered."""
    return ((base_path(path) == COUNT_PATH) & (_col(status) == 200)
            & F.coalesce(_col(store_ok), F.lit(False)))


def _bucket(ts: Column | str, width: str) -> Column:
    # Tumbling windows keep TIMESTAMP_NTZ as it is; date_trunc would convert
    # the wall-clock value through the session time zone.
    return F.window(_col(ts), width).start


def minute_of(ts: Column | str = "ts") -> Column:
    """Start of the event-time minute."""
    return _bucket(ts, "1 minute")


def hour_of(ts: Column | str = "ts") -> Column:
    """Start of the event-time hour."""
    return _bucket(ts, "1 hour")


def day_of(ts: Column | str = "ts") -> Column:
    """Start of the event-time day."""
    return _bucket(ts, "1 day")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_instant(ts: Column | str) -> Column:
    """Read a wall-clock TIMESTAMP_NTZ as a UTC instant (TIMESTAMP).

    Event-time watermarks need TIMESTAMP. The conversion goes through
    microseconds since the epoch, so it does not depend on the session time
    zone and keeps the order of the values.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ts)))


def instant_to_ntz(ts: Column | str) -> Column:
    """Inverse of ``ntz_to_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())
