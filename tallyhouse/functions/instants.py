"""UTC arithmetic on timestamps, in microseconds."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def parse_micros(text: str) -> int:
    """Parse an ISO date or timestamp into epoch microseconds, assuming UTC if it has no offset."""
    instant = datetime.fromisoformat(text)
    since_epoch = instant.replace(
        tzinfo=instant.tzinfo or UTC
    ) - datetime.fromtimestamp(0, UTC)
    return since_epoch // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def period_number(instant: Column | str, period_micros: int) -> Column:
    """Return the index of the period containing ``instant``, counted from the Unix epoch and negative before it."""
    micros = unix_micros(instant)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def period_start(instant: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its period."""
    return timestamp_micros(period_number(instant, period_micros) * period_micros)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(instant, DAY).cast("int"))
