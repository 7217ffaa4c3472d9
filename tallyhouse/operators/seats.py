"""Who is billable when. A seat is one user of one customer, and may have several rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    date_format,
    expr,
    greatest,
    last_day,
    lead,
    least,
    lit,
    struct,
    trunc,
)

from tallyhouse.functions.months import explode_months
from tallyhouse.operators.billing import active_spans
from tallyhouse.operators.skew import attach

SEAT_KEY = ["customer_id", "user_id"]


def filter_billable_periods(users: DataFrame) -> DataFrame:
    """The rows that have a start and do not end before it."""
    return users.filter("activated_on <= coalesce(deactivated_on, activated_on)")


def is_active_on(day: date) -> Column:
    """Whether a row of ``billable_periods`` covers the day."""
    return expr(
        f"activated_on <= DATE'{day}' AND coalesce(deactivated_on >= DATE'{day}', true)"
    )


def count_daily_active_users(users: DataFrame, first: date, last: date) -> DataFrame:
    """Each customer's billable rows and different users per day: (customer_id, day, n_users, n_distinct_users).

    Periods become +1 and -1 changes that are summed per day before any window sees them. Nothing is
    expanded per user and day, and no window holds more than one row per day.
    """
    periods = filter_billable_periods(users).select(
        *SEAT_KEY,
        greatest("activated_on", lit(first)).alias("start"),
        least("deactivated_on", lit(last)).alias("end"),
    )
    rows = periods.selectExpr("*", "1 AS rows", "0 AS seats")
    # A seat counts from the first day that none of its earlier periods covers.
    earlier = (
        Window.partitionBy(*SEAT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seats = (
        periods.groupBy(*SEAT_KEY, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("start", greatest("start", date_add(F.max("end").over(earlier), 1)))
        .selectExpr("*", "0 AS rows", "1 AS seats")
    )
    changes = (
        rows.unionByName(seats)
        .filter("start <= end")
        .selectExpr(
            "*",
            "inline(array((start, 1), (date_add(end, 1) AS start, -1))) AS (day, sign)",
        )
        .groupBy("customer_id", "day")
        .agg(expr("sum(sign * rows) AS rows"), expr("sum(sign * seats) AS seats"))
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    levels = changes.withColumns(
        {
            "n_users": F.sum("rows").over(by_day),
            "n_distinct_users": F.sum("seats").over(by_day),
            "next_change": lead("day").over(by_day),
        }
    )
    return (
        levels.filter("n_users > 0")
        .selectExpr(
            "*", "explode(sequence(0, datediff(next_change, day) - 1)) AS later"
        )
        .selectExpr(
            "customer_id", "date_add(day, later) AS day", "n_users", "n_distinct_users"
        )
    )


def find_double_billed_seats(users: DataFrame, months: Iterable[str]) -> DataFrame:
    """Seats and months in which some day is billed more than once.

    A span is a mask with one bit per day of the month, so overlaps are found by a plain aggregate.
    """
    mask = "shiftleft(shiftleft(1L, days) - 1, dayofmonth(start_date))"
    several = users.groupBy(*SEAT_KEY).count().filter("count > 1")
    return (
        active_spans(attach(users, several, SEAT_KEY, "left_semi"), months)
        # Grouping by the plain columns would reuse the join's partitioning, and keep a hot seat from being split.
        .groupBy(struct(*SEAT_KEY, "month").alias("seat_month"))
        .agg(
            expr("count(*) AS n_spans"),
            expr("sum(days) AS billed_days"),
            expr(f"bigint(bit_count(bit_or({mask}))) AS distinct_days"),
        )
        .withColumn("excess_days", expr("billed_days - distinct_days"))
        .filter("excess_days > 0")
        .select(
            "seat_month.*", "n_spans", "billed_days", "distinct_days", "excess_days"
        )
    )


def compute_cohort_retention(users: DataFrame, months: Iterable[str]) -> DataFrame:
    """The share of the seats that began in a month (``cohort``) that is billable in each of ``months`` since."""
    periods = filter_billable_periods(users)
    cohorts = periods.groupBy(*SEAT_KEY).agg(
        expr("date_format(min(activated_on), 'yyyy-MM') AS cohort")
    )
    sizes = cohorts.groupBy("cohort").agg(count("*").alias("n_seats"))

    # One row per seat and starting month bounds the window. Each then keeps only the months that no
    # earlier row of its seat reaches, so that counting rows counts seats.
    starts = periods.groupBy(
        *SEAT_KEY, trunc("activated_on", "month").alias("start")
    ).agg(expr("max(coalesce(deactivated_on, DATE'9999-12-31')) AS deactivated_on"))
    by_start = Window.partitionBy(*SEAT_KEY).orderBy("start")
    reached = last_day(
        F.max("deactivated_on").over(
            by_start.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    disjoint = starts.select(
        date_format(F.first("start").over(by_start), "yyyy-MM").alias("cohort"),
        greatest("start", date_add(reached, 1)).alias("activated_on"),
        "deactivated_on",
    )
    active = (
        active_spans(disjoint, months)
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_active"))
    )
    return (
        sizes.select("*", explode_months(months))
        .filter("month >= cohort")
        .join(active, ["cohort", "month"], "left")
        .selectExpr("cohort", "month", "n_seats", "coalesce(n_active, 0) AS n_active")
        .withColumn("retention", expr("n_active / n_seats"))
    )
