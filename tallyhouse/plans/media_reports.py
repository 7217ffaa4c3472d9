"""Reports on the media logs, for operations, royalties and promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import audience, events, previews, traffic
from tallyhouse.operators.events import AUDIO_ROUTES
from tallyhouse.plans import media_inputs as inputs
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import scan_table, scan_tables


def request_outcome_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report requests, sessions and declared bytes by day, route and outcome, with all subtotals."""
    return traffic.build_outcome_report(inputs.scan_authorized(spark, input_dir))


def log_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the request log with the delivery log before royalties are paid."""
    return traffic.reconcile_logs(inputs.scan_all_transfers(spark, input_dir, "full"))


def shared_grant_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find personal stream and download tokens used by multiple sessions."""
    return traffic.find_shared_grants(inputs.scan_authorized(spark, input_dir))


def peak_concurrent_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute peak concurrent transfers per hour for capacity planning."""
    return traffic.compute_peak_concurrency(inputs.scan_transfers(spark, input_dir))


def bytes_served_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report daily bytes served by route and mode, split into initial bursts, rate-limited audio and whole files."""
    return traffic.compute_bytes_served(
        inputs.scan_transfers(spark, input_dir),
        scan_table(spark, input_dir, "media_objects"),
    )


def approx_heavy_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find heavy-hitter addresses that send at least 0.2% of requests, without counting every address."""
    return traffic.find_frequent_addresses(
        scan_table(spark, input_dir, "media_requests")
    )


def media_catalog_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find media objects that cannot be delivered as declared, and count the affected grants for each."""
    return previews.catalog_audit(
        *scan_tables(spark, input_dir, "media_objects", "media_grants")
    )


def top_tracks_daily(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    """Rank the ``n`` most played tracks for each day."""
    transfers = inputs.scan_transfers(spark, input_dir, *AUDIO_ROUTES)
    return audience.top_tracks_daily(
        transfers, scan_table(spark, input_dir, "media_objects"), n
    )


def preview_to_download(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each completed download to the session's last preview of that track in the preceding 24 hours."""
    return audience.preview_to_download(
        inputs.scan_transfers(spark, input_dir, *AUDIO_ROUTES, "download")
    )


def viral_campaign_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each promoted track's downloads, reach and newly acquired email contacts."""
    return audience.campaign_report(
        events.viral_downloads(inputs.scan_transfers(spark, input_dir, "viral"))
    )


def viral_visitor_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster promotional downloads into likely individuals or households, linked by shared emails and cookies."""
    return audience.visitor_clusters(
        events.viral_downloads(inputs.scan_transfers(spark, input_dir, "viral"))
    )


def approx_track_listeners(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate weekly distinct listeners per track from daily sketches, stored as ``listener_sketches``."""
    sketches = audience.daily_listener_sketches(
        inputs.scan_transfers(spark, input_dir, *AUDIO_ROUTES)
    )
    store = TableStore(spark, output_dir)
    with store.transaction() as txn:
        txn.replace("listener_sketches", sketches.sortWithinPartitions("day"))
    return audience.weekly_listeners(store.read("listener_sketches"))


def approx_audience_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of listeners shared by each pair of playback modes."""
    return audience.audience_overlap(
        inputs.scan_transfers(spark, input_dir, *AUDIO_ROUTES)
    )


def approx_listening_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate play duration quantiles per mode, for comparison with the 30-second threshold."""
    return audience.listening_quantiles(
        inputs.scan_transfers(spark, input_dir, *AUDIO_ROUTES)
    )
