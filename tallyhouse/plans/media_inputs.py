"""Shared input steps for media jobs: read the logs, authorize requests and join them to deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.events import join_deliveries
from tallyhouse.operators.requests import AccessRules, route_requests
from tallyhouse.sources.tables import get_bucket_count, scan_table, scan_tables

RULE_TABLES = ("media_grants", "media_tokens", "media_objects")


def scan_rules(spark: SparkSession, input_dir: str) -> AccessRules:
    """Build access rules from the input grants, initial token balances and media objects."""
    return AccessRules(*scan_tables(spark, input_dir, *RULE_TABLES))


def scan_routed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and route the request log without deduplicating it."""
    return route_requests(scan_table(spark, input_dir, "media_requests"))


def scan_authorized(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return deduplicated requests with their authorization outcome."""
    n_buckets = get_bucket_count(spark, input_dir, "media_deliveries")
    return scan_rules(spark, input_dir).authorize(
        scan_routed(spark, input_dir), n_buckets
    )


def scan_accepted(spark: SparkSession, input_dir: str, *routes: str) -> DataFrame:
    """Return accepted requests on the given routes (all routes by default)."""
    n_buckets = get_bucket_count(spark, input_dir, "media_deliveries")
    return scan_rules(spark, input_dir).accepted(
        scan_routed(spark, input_dir), *routes, n_buckets=n_buckets
    )


def scan_transfers(spark: SparkSession, input_dir: str, *routes: str) -> DataFrame:
    """Left join accepted requests on the given routes (all routes by default) to their deliveries."""
    return join_deliveries(
        scan_accepted(spark, input_dir, *routes),
        scan_table(spark, input_dir, "media_deliveries"),
    )


def scan_all_transfers(
    spark: SparkSession, input_dir: str, how: str = "left"
) -> DataFrame:
    """Join both accepted and rejected requests to deliveries using join type ``how``."""
    return join_deliveries(
        scan_authorized(spark, input_dir),
        scan_table(spark, input_dir, "media_deliveries"),
        how,
    )
