"""Billing jobs and related reports over ``subscriptions`` and ``subscription_users``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.months import (
    validate_months,
    first_day,
    last_day,
    month_range,
)
from tallyhouse.operators import billing, seats
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import scan_table, scan_tables

DEFAULT_MONTHS = month_range("2023-01", "2024-12")


def _scan_accounts(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return scan_tables(spark, input_dir, "subscriptions", "subscription_users")


def monthly_charges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] = DEFAULT_MONTHS,
) -> DataFrame:
    """Bill every subscription for each month, prorated by its users' active days and rounded once.

    Overwrites only the ``bills`` partitions for ``months`` and returns their rows. User rows without an
    activation date are written to ``rejected_users``.
    """
    months = validate_months(months)
    subscriptions, users = _scan_accounts(spark, input_dir)
    store = TableStore(spark, output_dir)
    with store.transaction() as txn:
        txn.replace("rejected_users", billing.find_users_without_activation(users))
        txn.replace_partitions(
            "bills",
            billing.monthly_charges(subscriptions, users, months),
            "month",
            months,
        )
    return store.read("bills").filter(col("month").isin(months))


def billing_true_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] = DEFAULT_MONTHS,
) -> DataFrame:
    """Bill months in advance, then upsert the prorated bills and issue the differences as credits or extra charges.

    ``issued_bills`` holds the amounts charged so far, and ``adjustments`` records every change to them.
    The job is idempotent: a rerun on unchanged input adds no adjustments.
    """
    months = validate_months(months)
    keys = ["subscription_id", "month"]
    in_months = col("month").isin(months)
    bills = materialize(
        billing.advance_and_final_bills(*_scan_accounts(spark, input_dir), months)
    )
    store = TableStore(spark, output_dir)

    # Force sort-merge joins: bills compress so well that Spark would collect millions on the driver to broadcast.
    with store.transaction() as txn:
        advance = bills.selectExpr(
            *keys, "customer_id", "advance_cents AS cents", "false AS is_final"
        )
        issued = txn.before.read("issued_bills", like=advance).filter(in_months)
        txn.append(
            "issued_bills",
            advance.join(issued.hint("merge"), keys, "left_anti"),
            partition_by="month",
        )

    with store.transaction() as txn:
        issued = txn.before.read("issued_bills").filter(in_months)
        final = bills.selectExpr(
            *keys, "customer_id", "final_cents AS cents", "true AS is_final"
        )
        merged = final.unionByName(issued.join(final.hint("merge"), keys, "left_anti"))
        txn.replace_partitions("issued_bills", merged, "month", months)
        differences = issued.join(
            bills.select(*keys, "final_cents").hint("merge"), keys
        ).filter("final_cents != cents")
        adjustments = differences.selectExpr(
            *keys,
            "customer_id",
            "cents AS advance_cents",
            "final_cents",
            "final_cents - cents AS adjustment_cents",
        )
        txn.append("adjustments", adjustments, partition_by="month")
    return store.read("adjustments").filter(in_months)


def active_spans(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] = DEFAULT_MONTHS,
) -> DataFrame:
    """Clip users' active periods to each billed month. Rows without an activation date go to ``rejected_users``."""
    users = scan_table(spark, input_dir, "subscription_users")
    spans = billing.active_spans(users, months).drop(
        "name", "activated_on", "deactivated_on"
    )
    with TableStore(spark, output_dir).transaction() as txn:
        txn.replace("rejected_users", billing.find_users_without_activation(users))
    return spans


def prorated_charges(
    spark: SparkSession, input_dir: str, months: Sequence[str] = DEFAULT_MONTHS
) -> DataFrame:
    """Compute each user's unrounded, prorated monthly charge for each of their customer's subscriptions."""
    return billing.prorated_charges(*_scan_accounts(spark, input_dir), months)


def invoice_lines(
    spark: SparkSession, input_dir: str, months: Sequence[str] = DEFAULT_MONTHS
) -> DataFrame:
    """Split each monthly bill into whole-cent line items per user that sum exactly to the bill."""
    return billing.invoice_lines(*_scan_accounts(spark, input_dir), months)


def revenue_movement(
    spark: SparkSession, input_dir: str, months: Sequence[str] = DEFAULT_MONTHS
) -> DataFrame:
    """Break down each month's revenue change by new, churned, expanding, contracting and unchanged customers."""
    return billing.revenue_movement(
        billing.monthly_charges(*_scan_accounts(spark, input_dir), months)
    )


def daily_active_users(
    spark: SparkSession, input_dir: str, months: Sequence[str] = DEFAULT_MONTHS
) -> DataFrame:
    """Count billable users per customer per day, from the start of the first month to the end of the last."""
    months = validate_months(months)
    users = scan_table(spark, input_dir, "subscription_users")
    return seats.count_daily_active_users(
        users, first_day(months[0]), last_day(months[-1])
    )


def double_billed_seats(
    spark: SparkSession, input_dir: str, months: Sequence[str] = DEFAULT_MONTHS
) -> DataFrame:
    """Find users billed more than once for the same day because of duplicate or overlapping rows."""
    return seats.find_double_billed_seats(
        scan_table(spark, input_dir, "subscription_users"), months
    )


def seat_cohort_retention(
    spark: SparkSession, input_dir: str, months: Sequence[str] = DEFAULT_MONTHS
) -> DataFrame:
    """Compute the fraction of each monthly activation cohort that is still billable in each later month."""
    return seats.compute_cohort_retention(
        scan_table(spark, input_dir, "subscription_users"), months
    )
