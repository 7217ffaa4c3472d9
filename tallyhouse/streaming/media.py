"""Streaming jobs over the request and delivery logs.

Files may arrive in any order. A row's lateness is determined by its own event time and log time, so counts do not
depend on micro-batch boundaries. Joins with grants and other large static tables run per micro-batch in the
sink, where Spark can split partitions skewed by a hot token.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_micros, unix_micros, window

from tallyhouse.functions.instants import (
    DAY,
    HOUR,
    micros_between,
    period_start,
    utc_date,
)
from tallyhouse.operators import allowances, events, visits
from tallyhouse.operators.events import AUDIO_ROUTES, union_logs
from tallyhouse.operators.requests import with_authorization_outcome, route_requests
from tallyhouse.operators.skew import build_id_range_filter
from tallyhouse.plans.media_inputs import (
    RULE_TABLES,
    scan_accepted,
    scan_routed,
    scan_rules,
)
from tallyhouse.plans.media_tables import open_allowances, spend_allowances
from tallyhouse.plans.stored_rules import look_up_targets
from tallyhouse.sources.journal import LogTimes, read_journal
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore, Transaction
from tallyhouse.sources.tables import stream_table, get_tables_version
from tallyhouse.streaming.logs import LogBatch, join_new_log_pairs, join_logs
from tallyhouse.streaming.sink import add_counts, process_available_batches

MAX_PAIRING_GAP = DAY
MAX_REPORT_DELAY = 2 * HOUR
MAX_VISIT_DELAY = DAY
STALL_AFTER = HOUR
# Grace period between a deadline and its alert, in case the delivery log lags behind the request log.
ALERT_GRACE = HOUR

_TO_JUDGE = ["request_id", "requested_at", "logged_at", "route", "token", "track_ref"]


def _stream_routed_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    return route_requests(stream_table(spark, landing_dir, "media_requests"))


def _stream_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    return stream_table(spark, landing_dir, "media_deliveries").drop("paced_bytes")


def _authorize_batch(txn: Transaction, input_dir: str, batch: DataFrame) -> DataFrame:
    """Add authorization outcomes to a materialized batch of routed requests, reading only the grants it references."""
    return with_authorization_outcome(batch, look_up_targets(txn, input_dir, batch))


def _join_accepted_requests(
    txn: Transaction,
    table: str,
    input_dir: str,
    load_accepted: Callable[[], DataFrame],
    deliveries_df: DataFrame,
) -> DataFrame:
    """Join a batch of deliveries to the accepted static requests returned by ``load_accepted``.

    The requests are authorized once and recomputed only if the input files change. They are cached in ``table``,
    range-partitioned by ``request_id``, so each batch reads only the ranges it overlaps.
    """
    snapshot = txn.before
    input_version = get_tables_version(
        snapshot.spark, input_dir, "media_requests", *RULE_TABLES
    )
    if snapshot.marks.get(table) != input_version:
        accepted_df = materialize(
            load_accepted().select(
                "request_id", "route", "outcome", "media_id", "mode", "token_id"
            )
        )
        txn.replace(
            table,
            accepted_df.repartitionByRange("request_id").sortWithinPartitions(
                "request_id"
            ),
        )
        txn.mark(**{table: input_version})
        snapshot = txn.staged()
    return events.join_deliveries(
        snapshot.read(table).filter(build_id_range_filter(deliveries_df, "request_id")),
        deliveries_df,
        "inner",
    )


def stream_playback_events(
    spark: SparkSession, input_dir: str, landing_dir: str, output_dir: str
) -> DataFrame:
    """Append playback events to ``live_events`` as requests are matched to deliveries logged within 24 hours."""
    store = TableStore(spark, output_dir)
    requests_df = (
        _stream_routed_requests(spark, landing_dir)
        .filter(col("route").isin(*AUDIO_ROUTES))
        .select(_TO_JUDGE)
    )
    deliveries_df = _stream_deliveries(spark, landing_dir)

    def append_events(txn: Transaction, batch_df: DataFrame) -> None:
        request_batch = LogBatch.record(
            txn,
            "playback_requests",
            batch_df.filter("is_request").select(requests_df.columns),
        )
        delivery_batch = LogBatch.record(
            txn,
            "playback_deliveries",
            batch_df.filter("NOT is_request").select(deliveries_df.columns),
        )
        transfers_df = _authorize_batch(
            txn,
            input_dir,
            materialize(
                join_new_log_pairs(request_batch, delivery_batch, MAX_PAIRING_GAP)
            ),
        )
        events_df = events.playback_events(transfers_df).select(
            "request_id",
            "event_tag",
            "event_at",
            "media_id",
            "mode",
            utc_date("event_at").alias("event_date"),
        )
        txn.append("live_events", events_df, partition_by="event_date")

    process_available_batches(
        union_logs(requests_df, deliveries_df), store, "live_events", append_events
    )
    return store.read("live_events").drop("event_date")


def stream_stalled_deliveries(
    spark: SparkSession,
    input_dir: str,
    landing_dir: str,
    output_dir: str,
    logs_ended: bool = False,
) -> DataFrame:
    """Emit an alert for each accepted request whose transfer is not reported closed within an hour.

    An alert is written to ``stall_alerts`` once any row in either log is an hour past the request's deadline, so it
    fires even if no transfer closes or the delivery log is idle. An on-time close record that arrives afterwards does
    not retract the alert and is written to ``late_closings``. Set ``logs_ended`` to flush all pending alerts.
    """
    store = TableStore(spark, output_dir)

    def emit_alerts(
        txn: Transaction, cutoff: int, overdue_df: DataFrame | None = None
    ) -> None:
        """Check unevaluated requests logged up to ``cutoff`` for stalls, including late arrivals in ``overdue_df``."""
        snapshot = txn.staged()
        pending_range = LogTimes.between(
            snapshot.marks["stalls_judged_through"] + 1, cutoff
        )
        pending_df = read_journal(snapshot, "watched_requests", pending_range)
        pending_df = materialize(
            pending_df if overdue_df is None else pending_df.unionByName(overdue_df)
        )
        closed_df = read_journal(
            snapshot, "watched_closings", LogTimes.of(pending_df).widened(STALL_AFTER)
        )
        stalled_df = _authorize_batch(
            txn,
            input_dir,
            materialize(join_logs(pending_df, closed_df, STALL_AFTER, "left_anti")),
        )
        deadline = timestamp_micros(unix_micros("logged_at") + STALL_AFTER).alias(
            "deadline"
        )
        txn.append(
            "stall_alerts",
            stalled_df.filter("outcome = 'accepted'").select(
                "request_id", "route", deadline
            ),
        )
        txn.mark(stalls_judged_through=cutoff)

    def detect_stalls(txn: Transaction, batch_df: DataFrame) -> None:
        request_batch = LogBatch.record(
            txn,
            "watched_requests",
            batch_df.filter("route != 'unrouted'").select(_TO_JUDGE),
        )
        closed_df = batch_df.filter("ended_at IS NOT NULL").select(
            "request_id", "logged_at"
        )
        closed_batch = LogBatch.record(txn, "watched_closings", closed_df)
        max_logged_at = batch_df.agg(unix_micros(F.max("logged_at"))).first()[0] or 0
        stream_time = max(
            max_logged_at, txn.before.marks.get("stalls_clock", max_logged_at)
        )
        previous_cutoff = txn.before.marks.get(
            "stalls_judged_through", request_batch.times.first - 1
        )
        txn.mark(stalls_clock=stream_time, stalls_judged_through=previous_cutoff)

        in_evaluated_range = unix_micros("logged_at") <= previous_cutoff
        late_closings_df = join_logs(
            request_batch.earlier_near(closed_batch, STALL_AFTER).filter(
                in_evaluated_range
            ),
            closed_batch.new,
            STALL_AFTER,
        )
        txn.append(
            "late_closings", late_closings_df.select("request_id", "delivery_logged_at")
        )
        emit_alerts(
            txn,
            max(previous_cutoff, stream_time - STALL_AFTER - ALERT_GRACE),
            request_batch.new.filter(in_evaluated_range),
        )

    logs_df = union_logs(
        _stream_routed_requests(spark, landing_dir),
        _stream_deliveries(spark, landing_dir),
    )
    process_available_batches(
        logs_df.select(*_TO_JUDGE, "ended_at"), store, "stall_alerts", detect_stalls
    )
    if logs_ended:
        with store.transaction() as txn:
            emit_alerts(txn, txn.before.marks["stalls_clock"])
    return store.read("stall_alerts")


def stream_payable_radio_hourly(
    spark: SparkSession, input_dir: str, landing_dir: str, output_dir: str
) -> DataFrame:
    """Maintain hourly counts of payable and unpaid radio plays in ``radio_hours`` as deliveries arrive.

    Plays logged more than two hours after they ended are excluded from the counts and written to ``late_radio_plays``.
    """
    store = TableStore(spark, output_dir)
    group_keys = ["hour_start", "mode"]

    def load_accepted() -> DataFrame:
        return scan_accepted(spark, input_dir, *AUDIO_ROUTES).filter(events.IS_RADIO)

    def update_counts(txn: Transaction, deliveries_df: DataFrame) -> None:
        new_deliveries_df = LogBatch.record(txn, "radio_deliveries", deliveries_df).new
        transfers_df = _join_accepted_requests(
            txn, "radio_requests", input_dir, load_accepted, new_deliveries_df
        )
        columns = [
            "request_id",
            "media_id",
            "mode",
            "complete",
            "ended_at",
            "delivery_logged_at",
        ]
        plays_df = materialize(events.closed_plays(transfers_df).select(columns))
        is_late = micros_between("ended_at", "delivery_logged_at") > MAX_REPORT_DELAY
        on_time_df = plays_df.filter(~is_late).withColumn(
            "hour_start", period_start("ended_at", HOUR)
        )
        txn.append("late_radio_plays", plays_df.filter(is_late))
        add_counts(
            txn,
            "radio_hours",
            events.payable_radio_plays(on_time_df, *group_keys),
            group_keys,
        )

    process_available_batches(
        _stream_deliveries(spark, landing_dir), store, "radio_hours", update_counts
    )
    return store.read("radio_hours")


def stream_token_redemption(
    spark: SparkSession, input_dir: str, landing_dir: str, output_dir: str
) -> DataFrame:
    """Deduct from download allowances once per download as completed deliveries arrive, in any order.

    Shares its tables with ``redeem_tokens``, whose ledger detects duplicates no matter how late they
    arrive. Returns the latest balances of the allowances that have been used.
    """
    store = TableStore(spark, output_dir)
    rules = open_allowances(store, scan_rules(spark, input_dir))

    def load_accepted() -> DataFrame:
        return rules.accepted(scan_routed(spark, input_dir), "download")

    def redeem_batch(txn: Transaction, deliveries_df: DataFrame) -> None:
        spend_allowances(
            txn,
            _join_accepted_requests(
                txn, "download_requests", input_dir, load_accepted, deliveries_df
            ),
        )

    process_available_batches(
        _stream_deliveries(spark, landing_dir).filter(events.IS_FULLY_SENT),
        store,
        "allowances",
        redeem_batch,
    )
    return allowances.get_latest_balances(
        store.read("allowances").filter("redeemed > 0")
    ).drop("opening_uses")


def stream_refusal_rates(
    spark: SparkSession, input_dir: str, landing_dir: str, output_dir: str
) -> DataFrame:
    """Track each route's refusal rate in ``refusal_windows``, using one-hour windows that slide every 15 minutes.

    Requests logged more than two hours after they were made are excluded and written to ``late_requests``.
    """
    store = TableStore(spark, output_dir)

    def update_counts(txn: Transaction, requests_df: DataFrame) -> None:
        new_requests_df = LogBatch.record(txn, "rated_requests", requests_df).new
        is_late = micros_between("requested_at", "logged_at") > MAX_REPORT_DELAY
        txn.append("late_requests", new_requests_df.filter(is_late))
        window_counts_df = (
            _authorize_batch(txn, input_dir, new_requests_df.filter(~is_late))
            .groupBy(
                window("requested_at", "1 hour", "15 minutes").start.alias(
                    "window_start"
                ),
                "route",
            )
            .agg(
                expr("count(*) AS n_requests"),
                expr("count_if(outcome != 'accepted') AS n_refused"),
            )
        )
        add_counts(txn, "refusal_windows", window_counts_df, ["window_start", "route"])

    process_available_batches(
        _stream_routed_requests(spark, landing_dir)
        .filter("route != 'unrouted'")
        .select(_TO_JUDGE),
        store,
        "refusal_windows",
        update_counts,
    )
    return store.read("refusal_windows").withColumn(
        "refused_share", expr("n_refused / n_requests")
    )


def stream_listening_visits(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Sessionize incoming requests into ``visits`` by session ID; over 30 minutes of inactivity starts a new visit.

    Requests logged more than 24 hours after they were made are written to ``late_visit_requests``. Any other request
    can extend or merge visits, and each batch rewrites only the end-date partitions that may contain affected visits.
    """
    store = TableStore(spark, output_dir)

    def update_visits(txn: Transaction, requests_df: DataFrame) -> None:
        new_requests_df = LogBatch.record(txn, "visit_requests", requests_df).new
        is_late = micros_between("requested_at", "logged_at") > MAX_VISIT_DELAY
        txn.append("late_visit_requests", new_requests_df.filter(is_late))

        fragments_df = materialize(
            visits.to_visit_fragments(new_requests_df.filter(~is_late))
        )
        lookback_start = timestamp_micros(
            unix_micros(F.min("first_at")) - visits.MAX_INACTIVITY_GAP
        )
        start_date = fragments_df.select(
            utc_date(lookback_start).cast("string")
        ).first()[0]
        affected_dates = {
            date
            for date in txn.before.partitions("visits")
            if start_date and date >= start_date
        }
        existing_df = txn.before.read(
            "visits", like=fragments_df, partitions=affected_dates
        ).drop("last_date")
        merged_df = visits.merge_visits(
            fragments_df.unionByName(existing_df)
        ).withColumn("last_date", utc_date("last_at"))
        txn.replace_partitions("visits", merged_df, "last_date", affected_dates)

    requests_df = _stream_routed_requests(spark, landing_dir).filter(
        "session_id IS NOT NULL"
    )
    process_available_batches(
        requests_df.select(
            "request_id", "logged_at", "session_id", "requested_at", "route"
        ),
        store,
        "visits",
        update_visits,
    )
    return store.read("visits").drop("last_date")
