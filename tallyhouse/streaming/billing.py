"""Update monthly bills incrementally from the stream of subscription users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators import billing
from tallyhouse.plans.billing import DEFAULT_MONTHS
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.sources.tables import scan_table, stream_table
from tallyhouse.streaming.sink import process_available_batches


def stream_monthly_charges(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    months: Sequence[str] = DEFAULT_MONTHS,
) -> DataFrame:
    """Upsert bills into ``live_bills`` as user rows arrive, correcting past months for late-arriving rows.

    The streaming state holds total user-days per customer and month. Each charge is recomputed from that
    total, so it is rounded only once regardless of how the rows were batched.
    """
    subscriptions_df = scan_table(spark, input_dir, "subscriptions")
    merge_keys = ["subscription_id", "month"]

    def upsert_bills(txn: Transaction, totals_df: DataFrame) -> None:
        affected_months = [
            row.month for row in totals_df.select("month").distinct().collect()
        ]
        priced_df = totals_df.join(subscriptions_df, "customer_id")
        bills_df = priced_df.select(
            *merge_keys, "customer_id", "user_days", billing.charge_cents()
        )
        existing_df = txn.before.read("live_bills", like=bills_df).filter(
            col("month").isin(affected_months)
        )
        merged_df = bills_df.unionByName(
            existing_df.join(bills_df, merge_keys, "left_anti")
        )
        txn.replace_partitions("live_bills", merged_df, "month", affected_months)

    spans_df = billing.active_spans(
        stream_table(spark, landing_dir, "subscription_users"), months
    )
    totals_df = spans_df.groupBy("customer_id", "month", "days_in_month").agg(
        F.sum("days").alias("user_days")
    )
    store = TableStore(spark, output_dir)
    process_available_batches(
        totals_df, store, "live_bills", upsert_bills, output_mode="update"
    )
    return store.read("live_bills")
