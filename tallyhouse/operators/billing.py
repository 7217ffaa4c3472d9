"""Monthly bills for subscriptions that are priced per user and prorated by the day.

A user row is billable from ``activated_on`` to ``deactivated_on``, inclusive; a null end date means
the user is still active. Rows with a null start date or reversed dates are not billed. Duplicate and
overlapping rows are each billed separately.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    when,
)

from tallyhouse.functions import money
from tallyhouse.functions.months import (
    validate_months,
    explode_months,
    first_day,
    last_day,
)
from tallyhouse.operators.skew import attach, with_row_numbers
from tallyhouse.sources.scratch import materialize

PRICE = "monthly_price_in_cents"

# SQL templates that aggregate user rows for the month from {first} to {last}.
_USER_DAYS = """sum(if(activated_on IS NULL, 0,
                       greatest(datediff(least(deactivated_on, {last}), greatest(activated_on, {first})) + 1, 0)))"""
_OPENING_USERS = (
    "count_if(activated_on <= {first} AND coalesce(deactivated_on >= {first}, true))"
)


def find_users_without_activation(users: DataFrame) -> DataFrame:
    """Return rows that cannot be billed because ``activated_on`` is null, with a ``reason`` column."""
    return users.filter("activated_on IS NULL").withColumn(
        "reason", lit("null_activated_on")
    )


def active_spans(users: DataFrame, months: Iterable[str]) -> DataFrame:
    """Clip each row to its billable months, adding (month, start_date, end_date, days, days_in_month)."""
    return (
        users.filter("activated_on IS NOT NULL")
        .select("*", explode_months(months))
        .withColumn("start_date", greatest("activated_on", "first_day"))
        .withColumn("end_date", least("deactivated_on", "last_day"))
        .filter("start_date <= end_date")
        .withColumn("days", expr("datediff(end_date, start_date) + 1"))
        .select(
            *users.columns, "month", "start_date", "end_date", "days", "days_in_month"
        )
    )


def prorated_charges(
    subscriptions: DataFrame, users: DataFrame, months: Iterable[str]
) -> DataFrame:
    """Compute the unrounded prorated charge per user row and month for each of the customer's subscriptions."""
    return active_spans(users.join(subscriptions, "customer_id"), months).selectExpr(
        "subscription_id",
        "user_id",
        "month",
        "days",
        "days / days_in_month AS ratio",
        f"{PRICE} * (days / days_in_month) AS cents",
    )


def _monthly_totals(
    users: DataFrame, keys: list[str], months: list[str], **measures: str
) -> DataFrame:
    """Aggregate each measure by key into an array with one value per month.

    All months are aggregated in one pass, so each task shuffles one row per key regardless of input size.
    """
    bounds = [
        {"first": f"DATE'{first_day(month)}'", "last": f"DATE'{last_day(month)}'"}
        for month in months
    ]
    arrays = {
        name: ", ".join(measure.format(**month) for month in bounds)
        for name, measure in measures.items()
    }
    return users.groupBy(*keys).agg(
        *(expr(f"array({values}) AS {name}") for name, values in arrays.items())
    )


def _explode_monthly_totals(
    totals: DataFrame, months: list[str], *measures: str
) -> DataFrame:
    """Explode the arrays from ``_monthly_totals`` into one row per month, treating null arrays as zeros."""
    values = {name: expr(f"coalesce({name}[month_number], 0)") for name in measures}
    return totals.select("*", explode_months(months)).withColumns(values)


def _subscription_months(
    subscriptions: DataFrame, users: DataFrame, months: Iterable[str], **measures: str
) -> DataFrame:
    """Return customer-level ``measures`` per subscription and month, including customers with no subscription."""
    months = validate_months(months)
    # Filter explicitly: Spark would infer this for only one of the two joins below and then scan users twice.
    totals = _monthly_totals(
        users.filter("customer_id IS NOT NULL"), ["customer_id"], months, **measures
    )
    # Avoid a full outer join, where Spark cannot split the skewed partition of a customer with many subscriptions.
    subscribed = attach(subscriptions, totals, "customer_id", "left")
    unsubscribed = totals.join(
        subscriptions.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return _explode_monthly_totals(
        subscribed.unionByName(unsubscribed, allowMissingColumns=True),
        months,
        *measures,
    )


def charge_cents() -> Column:
    """Return the charge for ``user_days``, rounded once: 0 with no usage or subscription, else null if unpriced."""
    prorated = money.prorated_cents(col(PRICE), col("user_days"), col("days_in_month"))
    return (
        when(expr("user_days = 0 OR subscription_id IS NULL"), 0)
        .otherwise(prorated)
        .alias("charge_cents")
    )


def monthly_charges(
    subscriptions: DataFrame, users: DataFrame, months: Iterable[str]
) -> DataFrame:
    """Compute monthly bills, as (customer_id, subscription_id, month, user_days, charge_cents).

    Each subscription is billed for all of its customer's users. Customers with no subscription are billed 0.
    """
    usage = _subscription_months(subscriptions, users, months, user_days=_USER_DAYS)
    return usage.select(
        "customer_id", "subscription_id", "month", "user_days", charge_cents()
    )


def advance_and_final_bills(
    subscriptions: DataFrame, users: DataFrame, months: Iterable[str]
) -> DataFrame:
    """Compute the advance and final bills for each priced subscription and month.

    ``advance_cents`` is the full price for every row active on the first day; ``final_cents`` is prorated.
    """
    usage = _subscription_months(
        subscriptions, users, months, user_days=_USER_DAYS, opening_users=_OPENING_USERS
    )
    return usage.filter(col(PRICE).isNotNull()).select(
        "subscription_id",
        "month",
        "customer_id",
        expr(f"{PRICE} * opening_users AS advance_cents"),
        charge_cents().alias("final_cents"),
    )


def invoice_lines(
    subscriptions: DataFrame, users: DataFrame, months: Iterable[str]
) -> DataFrame:
    """Allocate each bill to its users by largest remainder, as (subscription_id, month, user_id, days, line_cents).

    Lines with no remainder, such as full months, never receive a leftover cent, so only fractional
    lines are ranked. Ranking is distributed across tasks for large customers.
    """
    months = validate_months(months)
    bill_keys = ["subscription_id", "month"]
    proration = (col(PRICE), col("days"), col("days_in_month"))
    seats = _monthly_totals(users, ["customer_id", "user_id"], months, days=_USER_DAYS)
    lines = (
        _explode_monthly_totals(
            seats.join(subscriptions.filter(col(PRICE).isNotNull()), "customer_id"),
            months,
            "days",
        )
        .filter("days > 0")
        .withColumns(
            {
                "cents": money.prorated_floor(*proration),
                "remainder": money.prorated_remainder(*proration),
            }
        )
    )

    fractional = materialize(lines.filter("remainder > 0"))
    leftover = fractional.groupBy(*bill_keys).agg(
        expr("(2 * sum(remainder) DIV max(days_in_month) + 1) DIV 2 AS spare")
    )
    adjusted = (
        attach(
            with_row_numbers(
                fractional, bill_keys, [desc("remainder"), "user_id"], "place"
            ),
            leftover,
            bill_keys,
        )
        .withColumn("cents", expr("cents + if(place <= spare, 1, 0)"))
        .select(*lines.columns)
    )
    line_cents = money.with_sign_of(col(PRICE), col("cents")).alias("line_cents")
    return (
        lines.filter("remainder = 0")
        .unionByName(adjusted)
        .select(*bill_keys, "user_id", "days", line_cents)
    )


def revenue_movement(bills: DataFrame) -> DataFrame:
    """Aggregate customers and revenue by month and change from the prior billed month: new, lost, up, down or flat."""
    movement = """CASE WHEN previous_cents = 0 THEN 'new' WHEN current_cents = 0 THEN 'lost'
                       WHEN current_cents > previous_cents THEN 'up' WHEN current_cents < previous_cents THEN 'down'
                       ELSE 'flat' END"""
    return (
        bills.groupBy("customer_id", "month")
        .agg(expr("coalesce(sum(charge_cents), 0) AS current_cents"))
        .withColumn(
            "previous_cents",
            lag("current_cents").over(
                Window.partitionBy("customer_id").orderBy("month")
            ),
        )
        .filter(
            "previous_cents IS NOT NULL AND (previous_cents != 0 OR current_cents != 0)"
        )
        .groupBy("month", expr(movement).alias("movement"))
        .agg(
            count("*").alias("n_customers"),
            F.sum("previous_cents").alias("previous_cents"),
            F.sum("current_cents").alias("current_cents"),
        )
    )
