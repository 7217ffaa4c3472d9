"""Helpers for billing months in ``YYYY-MM`` format."""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def first_day(month: str) -> date:
    """Return the first day of the month. Raises ``ValueError`` if the format is not ``YYYY-MM``."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"Malformed month {month!r}; expected YYYY-MM.")
    return date.fromisoformat(f"{month}-01")


def last_day(month: str) -> date:
    """Return the last day of the month."""
    month_start = first_day(month)
    return month_start.replace(
        day=calendar.monthrange(month_start.year, month_start.month)[1]
    )


def validate_months(months: Iterable[str]) -> list[str]:
    """Return the months deduplicated and sorted. Raises ``ValueError`` on empty input or a malformed month."""
    sorted_months = sorted(set(months), key=first_day)
    if not sorted_months:
        raise ValueError("Name at least one month.")
    return sorted_months


def month_range(start_month: str, end_month: str) -> tuple[str, ...]:
    """Return all months from ``start_month`` to ``end_month``, inclusive."""
    start, end = (
        day.year * 12 + day.month - 1
        for day in (first_day(start_month), first_day(end_month))
    )
    return tuple(
        f"{index // 12:04d}-{index % 12 + 1:02d}" for index in range(start, end + 1)
    )


def explode_months(months: Iterable[str]) -> Column:
    """Return a generator expression that explodes each row into one row per month.

    Adds the columns (month, month_number, first_day, last_day, days_in_month). ``month_number`` is zero-based.
    """
    rows = ", ".join(
        f"('{month}', {index}, DATE'{first_day(month)}', DATE'{last_day(month)}', {last_day(month).day})"
        for index, month in enumerate(validate_months(months))
    )
    return expr(
        f"inline(array({rows})) AS (month, month_number, first_day, last_day, days_in_month)"
    )
