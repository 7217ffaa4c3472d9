"""Exact arithmetic on integer cents.

The price is split into integer cents per day and a remainder before multiplying, so an intermediate value
overflows only if the result itself does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, signum


def prorated_floor(price: Column, days: Column, days_in_month: Column) -> Column:
    """Return ``|price| * days / days_in_month``, rounded down."""
    daily_cents = call_function("div", F.abs(price), days_in_month)
    remainder = F.abs(price) % days_in_month
    return daily_cents * days + call_function("div", remainder * days, days_in_month)


def prorated_remainder(price: Column, days: Column, days_in_month: Column) -> Column:
    """Return the remainder discarded by ``prorated_floor``, in units of ``1 / days_in_month`` cent."""
    return F.abs(price) % days_in_month * days % days_in_month


def with_sign_of(price: Column, cents: Column) -> Column:
    """Multiply ``cents`` by the sign of ``price``."""
    return signum(price).cast("bigint") * cents


def prorated_cents(price: Column, days: Column, days_in_month: Column) -> Column:
    """Return ``price * days / days_in_month`` to the nearest cent, rounding half away from zero."""
    should_round_up = (
        prorated_remainder(price, days, days_in_month) * 2 >= days_in_month
    )
    return with_sign_of(
        price,
        prorated_floor(price, days, days_in_month) + should_round_up.cast("bigint"),
    )
