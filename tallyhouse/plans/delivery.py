"""Jobs that derive the outcome of each logged media request and maintain the resulting logs, allowances and clips."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.instants import parse_micros
from tallyhouse.operators import allowances, events, previews, requests
from tallyhouse.operators.events import AUDIO_ROUTES, PacingRatios
from tallyhouse.plans import loading, media_tables
from tallyhouse.plans import media_inputs as inputs
from tallyhouse.plans.media_loads import run_incremental_load
from tallyhouse.plans.media_tables import (
    open_allowances,
    spend_allowances,
    write_event_log,
)
from tallyhouse.sources.progress import LogFolders
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import (
    LOG_TABLES,
    get_bucket_count,
    scan_table,
    scan_tables,
)

DEFAULT_LOAD_CUTS = ("2024-02-26", "2024-03-04", "2024-03-11")
STANDARD_RATIOS = PacingRatios()
# Presets for ``compare_delivery_settings``: the three pacing ratios, preview seconds and buffer bytes.
COMPARED_SETTINGS = {
    "standard": (*STANDARD_RATIOS, requests.PREVIEW_SECONDS, previews.BUFFER_BYTES),
    "lean": (Decimal("1"), Decimal("1.25"), Decimal("1.75"), 20, 1024),
}


def route_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each request as a stream, download, promotional download or sample, and extract its token."""
    return (
        inputs.scan_routed(spark, input_dir)
        .select("request_id", "route", "token")
        .distinct()
    )


def authorize_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each request's grant and media, and report its first failed authorization check."""
    return inputs.scan_authorized(spark, input_dir).select(
        "request_id", "route", "media_id", "mode", "outcome"
    )


def delivery_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the content type, declared size and file name of every accepted request."""
    return requests.build_delivery_manifest(
        inputs.scan_accepted(spark, input_dir)
    ).drop("media_id")


def playback_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive start, complete, incomplete and preview events from accepted audio requests and their deliveries."""
    events_df = events.playback_events(
        inputs.scan_transfers(spark, input_dir, *AUDIO_ROUTES)
    )
    return events_df.select("request_id", "event_tag", "event_at", "media_id", "mode")


def payable_radio_plays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each track's radio plays above and below the 30-second royalty threshold."""
    plays = events.closed_plays(inputs.scan_transfers(spark, input_dir, *AUDIO_ROUTES))
    return events.payable_radio_plays(plays, "media_id", "mode")


def download_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive start and completion events for accepted downloads."""
    events_df = events.download_events(
        inputs.scan_transfers(spark, input_dir, "download")
    )
    return events_df.select("request_id", "event_tag", "event_at", "media_id")


def bucketed_delivery_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both logs into bucketed tables in ``output_dir``; derive playback and download events from all stored rows."""
    logs_dir = output_dir or new_scratch_path(spark, "logs")
    deliveries = loading.load_logs_into_buckets(spark, input_dir, logs_dir)
    rules = inputs.scan_rules(spark, input_dir)
    n_buckets = get_bucket_count(spark, logs_dir, "media_deliveries")
    accepted = rules.accepted(
        inputs.scan_routed(spark, logs_dir),
        *AUDIO_ROUTES,
        "download",
        n_buckets=n_buckets,
    )
    request_columns = [
        "request_id",
        "requested_at",
        "route",
        "media_id",
        "mode",
        "outcome",
    ]
    transfers = events.join_deliveries(
        accepted.select(request_columns), deliveries.drop("paced_bytes")
    )
    return events.delivery_events(materialize(transfers)).select(
        "request_id", "event_tag", "event_at", "media_id"
    )


def viral_downloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each completed promotional download to an email, a visitor and a network address."""
    return events.viral_downloads(inputs.scan_transfers(spark, input_dir, "viral"))


def delivery_rate_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how far each audio delivery exceeded the rate limit for its mode."""
    return events.delivery_rate_audit(
        inputs.scan_transfers(spark, input_dir, *AUDIO_ROUTES)
    ).drop("media_id")


def request_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the error log from invalid requests and failed deliveries."""
    errors = events.request_errors(inputs.scan_all_transfers(spark, input_dir))
    return errors.select("request_id", "session_id", "reason", "error_at")


def media_event_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Authorize requests, join their deliveries, and append to ``event_log``, ``viral_log`` and ``error_log``.

    The three logs are updated atomically and without duplicates. Returns all their rows, tagged with ``log_name``.
    """
    delivery_columns = ["started_at", "ended_at", "end_reason"]
    transfers = materialize(
        inputs.scan_all_transfers(spark, input_dir).select(
            *media_tables.LOGGED_REQUEST_COLUMNS, *delivery_columns
        )
    )
    store = TableStore(spark, output_dir)
    with store.transaction() as txn:
        for name, entries in events.log_entries(transfers).items():
            write_event_log(
                txn,
                f"{name}_log",
                entries.select(media_tables.LOG_ENTRY_COLUMNS),
                ["request_id", "entry"],
            )
    return media_tables.read_logs(store.snapshot())


def delivery_job_from_landed_files(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    file_format: str = "json",
) -> DataFrame:
    """Load newly landed files into the three logs and the download allowances atomically. Intended for scheduled runs.

    Reads 'json' lines or 'parquet' files recursively from ``media_requests`` and ``media_deliveries`` in
    ``landing_dir``; grants, allowances and media come from ``input_dir``. Each call is one run and reads only new or
    modified files. Records are processed exactly once, even if a log lags or a file arrives late or is redelivered
    under another name. Malformed lines are quarantined in ``landed_unreadable``.

    Returns all log rows with the ``load_run`` that added them and, for completed downloads, the resulting ``uses_left``.
    """
    store = TableStore(spark, output_dir)
    logs = LogFolders.of_landing(spark, landing_dir, file_format, *LOG_TABLES)
    run_incremental_load(
        store,
        input_dir,
        "landed",
        None,
        media_tables.log_and_redeem,
        logs,
        counts_if_idle=True,
    )

    snapshot = store.snapshot()
    entries = media_tables.read_logs(snapshot)
    redemptions = snapshot.read("redemptions").join(
        snapshot.read("allowances").filter("redeemed > 0"), ["token_id", "load_run"]
    )
    # Only completions can have a balance, so avoid shuffling the other rows.
    is_completion = "(log_name = 'event' AND endswith(entry, '_complete'))"
    completions = entries.filter(is_completion).join(
        redemptions.select("request_id", "uses_left"), "request_id", "left"
    )
    return entries.filter(f"{is_completion} IS NOT TRUE").unionByName(
        completions, allowMissingColumns=True
    )


def media_event_log_incremental(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[str] = DEFAULT_LOAD_CUTS,
) -> DataFrame:
    """Incrementally update the event log. Requests and deliveries may be late, duplicated or split across loads.

    Runs one load up to each UTC date or timestamp in ``cuts`` and a final load for the remainder. Loads already
    recorded in ``output_dir`` are skipped, so a scheduler can call this with empty ``cuts`` as the logs grow. Progress
    is tracked per file, so the next load picks up late-arriving rows, even those older than a cutoff.
    """
    store = TableStore(spark, output_dir)
    for until in (*sorted(map(parse_micros, cuts)), None):
        run_incremental_load(store, input_dir, "events", until, media_tables.add_events)
    return store.read("events")


def promotional_download_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[str] = DEFAULT_LOAD_CUTS,
) -> DataFrame:
    """Update ``promotional_log`` with downloads from links and grants, including their email, visitor and address.

    Uses the same load schedule as ``media_event_log_incremental``. Reruns are idempotent.
    """
    store = TableStore(spark, output_dir)
    for until in (*sorted(map(parse_micros, cuts)), None):
        run_incremental_load(
            store, input_dir, "promotions", until, media_tables.add_promotions
        )
    return store.read("promotional_log")


def weekly_download_allowances(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    until: str | None = None,
    top_ups: str | None = None,
) -> DataFrame:
    """Authorize new downloads against the stored balances, accounting for earlier redemptions and top-ups.

    Each call is one run over the unprocessed rows logged before the UTC time ``until``. ``top_ups`` is the path of
    a Parquet table (token_id, added_uses) that is applied first, once per path. Allowances added to the input
    since the last run are initialized from their ``uses_left``. A run writes only new or changed balances.

    Returns every download evaluated so far, with the balance at evaluation time, the run that counted its redemption,
    and the current balance.
    """
    store = TableStore(spark, output_dir)
    if top_ups:
        media_tables.apply_top_ups(
            store, input_dir, spark.read.parquet(top_ups), top_ups
        )
    run_incremental_load(
        store,
        input_dir,
        "downloads",
        parse_micros(until) if until else None,
        media_tables.judge_downloads,
    )

    snapshot = store.snapshot()
    outcomes = snapshot.read("download_outcomes").join(
        snapshot.read("counted_redemptions"), "request_id", "left"
    )
    return outcomes.join(
        media_tables.read_current_balances(snapshot), "token_id", "left"
    ).select(*outcomes.columns, "uses_left")


def redeem_tokens(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently deduct one use from the stored ``allowances`` for each completed non-promotional download."""
    store = TableStore(spark, output_dir)
    rules = open_allowances(store, inputs.scan_rules(spark, input_dir))
    downloads = rules.accepted(inputs.scan_routed(spark, input_dir), "download")
    with store.transaction() as txn:
        spend_allowances(
            txn,
            events.join_deliveries(
                downloads, scan_table(spark, input_dir, "media_deliveries")
            ),
        )
    return allowances.get_latest_balances(store.read("allowances")).select(
        "token_id", "redeemed", "uses_left"
    )


def token_ledger_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay downloads chronologically to find those that exceeded the purchased allowance."""
    return allowances.replay_ledger(inputs.scan_transfers(spark, input_dir, "download"))


def read_token_clips(store: TableStore) -> DataFrame:
    """Return each token joined to the clip that ``extract_previews`` stored for it."""
    snapshot = store.snapshot()
    return snapshot.read("clip_tokens").join(
        snapshot.read("clips"), ["media_id", "offset_fraction"]
    )


def extract_previews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract a 30-second preview from the stored audio for every sample grant.

    Deduplicated clips are stored in ``clips``, and ``clip_tokens`` maps each token to its clip.
    """
    grants, media = scan_tables(spark, input_dir, "media_grants", "media_objects")
    offsets = previews.preview_offsets(grants)
    store = TableStore(spark, output_dir)
    with store.transaction() as txn:
        txn.replace("clip_tokens", offsets)
        txn.replace("clips", previews.extract_previews(offsets, media))
    return read_token_clips(store).select(
        "token", "media_id", "start_byte", "n_bytes", "clip_md5"
    )


def delivery_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    radio_ratio: Decimal = STANDARD_RATIOS.radio,
    sample_ratio: Decimal = STANDARD_RATIOS.sample,
    library_ratio: Decimal = STANDARD_RATIOS.library,
    preview_seconds: int = requests.PREVIEW_SECONDS,
    buffer_bytes: int = previews.BUFFER_BYTES,
) -> DataFrame:
    """Write the ``manifest``, preview clips and ``pacing_audit`` for the given settings, and return per-track totals.

    An invalid setting raises ``ValueError`` before anything is written.
    """
    ratios = PacingRatios.checked(radio_ratio, sample_ratio, library_ratio)
    if not all(
        type(size) is int and 0 < size < 1 << 24
        for size in (preview_seconds, buffer_bytes)
    ):
        raise ValueError(
            "Preview seconds and buffer bytes must be whole numbers above 0 and below 2 ** 24."
        )

    grants, media = scan_tables(spark, input_dir, "media_grants", "media_objects")
    request_columns = [
        "request_id",
        "route",
        "outcome",
        "mode",
        "media_id",
        "bit_rate",
        "media_tag",
        "file_name",
        "length",
    ]
    transfers = inputs.scan_transfers(spark, input_dir).select(
        *request_columns, "started_at", "ended_at", "paced_bytes"
    )
    transfers = materialize(transfers)
    offsets = previews.preview_offsets(grants)
    store = TableStore(spark, output_dir)
    with store.transaction() as txn:
        txn.replace(
            "manifest", requests.build_delivery_manifest(transfers, preview_seconds)
        )
        txn.replace("pacing_audit", events.delivery_rate_audit(transfers, ratios))
        txn.replace("clip_tokens", offsets)
        txn.replace(
            "clips",
            previews.extract_previews(offsets, media, preview_seconds, buffer_bytes),
        )

    totals = media.select("media_id")
    for df, *agg_exprs in (
        (
            store.read("manifest"),
            "count(*) AS n_accepted",
            "sum(content_length) AS declared_bytes",
        ),
        (read_token_clips(store), "count(*) AS n_clips", "sum(n_bytes) AS clip_bytes"),
        (
            store.read("pacing_audit"),
            "count_if(ahead_bits > 0) AS n_ahead",
            "sum(ahead_ms) AS total_ahead_ms",
        ),
    ):
        totals = totals.join(
            df.groupBy("media_id").agg(*map(expr, agg_exprs)), "media_id", "left"
        )
    return totals.fillna(0)


def compare_delivery_settings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``delivery_job`` with the standard and lean presets, in separate directories, to compare per-track totals."""
    runs = (
        delivery_job(
            spark, input_dir, output_dir and f"{output_dir}/{name}", *settings
        ).select(lit(name).alias("settings"), "*")
        for name, settings in COMPARED_SETTINGS.items()
    )
    return reduce(DataFrame.unionByName, runs)
