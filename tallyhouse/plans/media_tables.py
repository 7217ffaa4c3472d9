"""Idempotent updates to the stored event logs and download allowances."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.instants import utc_date
from tallyhouse.operators import allowances, events
from tallyhouse.operators.requests import AccessRules
from tallyhouse.operators.skew import build_id_range_filter
from tallyhouse.plans.media_loads import IncrementalLoad
from tallyhouse.plans.stored_rules import StoredAllowances
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.scratch import (
    materialize,
    materialize_measured,
    temporary_tables,
)
from tallyhouse.sources.store import Snapshot, TableStore, Transaction

# Input and output columns for the event, viral and error logs.
LOGGED_REQUEST_COLUMNS = [
    "request_id",
    "session_id",
    "requested_at",
    "route",
    "media_id",
    "mode",
    "outcome",
    "email",
]
LOG_ENTRY_COLUMNS = ["request_id", "entry", "session_id", "media_id", "event_at"]

ALLOWANCES = KeyedTable("allowances", "token_id", filtered=True)
BALANCES = KeyedTable("balances", "token_id", filtered=True)


def write_event_log(
    txn: Transaction, table: str, df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Append rows with new keys to a log partitioned by ``event_date``, scanning only the date range of ``df``."""
    df = df.withColumn("event_date", utc_date("event_at"))
    if table in txn.before:
        df, date_range = materialize_measured(
            df, first="min(event_date)", last="max(event_date)"
        )
        existing = txn.before.read(table).filter(
            col("event_date").between(date_range["first"], date_range["last"])
        )
        df = df.join(existing, list(key_columns), "left_anti").select(*df.columns)
    txn.append(table, df, partition_by="event_date")


def read_logs(state: Snapshot) -> DataFrame:
    """Return the union of the event, viral and error logs, with a ``log_name`` column."""
    logs = (
        state.read(f"{name}_log").selectExpr(f"'{name}' AS log_name", "*")
        for name in ("event", "viral", "error")
    )
    return reduce(DataFrame.unionByName, logs)


def add_events(load: IncrementalLoad) -> None:
    """Append a load's playback and download events to the ``events`` table."""
    requests = load.authorize(load.requests).select(
        "request_id", "requested_at", "route", "mode", "outcome"
    )
    # Download start events don't require a delivery, so requests carried over from earlier loads already logged theirs.
    new_events = (
        events.delivery_events(
            load.pair(
                requests, "waiting", matters="outcome = 'accepted' AND route != 'viral'"
            )
        )
        .filter(
            f"came_in = {load.run} OR route != 'download' OR event_tag != concat(mode, '_start')"
        )
        .select("request_id", "event_tag", "event_at")
        .withColumns({"event_date": utc_date("event_at"), "load_run": lit(load.run)})
    )
    load.change.append("events", new_events, partition_by="event_date")


def add_promotions(load: IncrementalLoad) -> None:
    """Append a load's completed promotional downloads to the ``promotional_log`` table."""
    request_columns = [
        "request_id",
        "route",
        "media_id",
        "mode",
        "outcome",
        "email",
        "visitor_cookie",
        "address",
    ]
    # Materialize the few requests on promotional routes, since grant lookup and authorization scan them three times.
    is_promo_route = expr("route IN ('viral', 'download')")
    promo_requests = load.authorize(
        materialize(load.requests.filter(is_promo_route))
    ).select(request_columns)
    # Include the other request IDs so their deliveries are matched and don't stay pending.
    other_request_ids = load.requests.filter(~is_promo_route).select("request_id")
    requests = promo_requests.unionByName(other_request_ids, allowMissingColumns=True)
    transfers = load.pair(requests, "waiting_promotion", events.IS_PROMOTION)
    metadata = {"event_date": utc_date("downloaded_at"), "load_run": lit(load.run)}
    load.change.append(
        "promotional_log",
        events.promotional_downloads(transfers).withColumns(metadata),
        "event_date",
    )


def log_and_redeem(load: IncrementalLoad) -> None:
    """Append a load's entries to ``event_log``, ``viral_log`` and ``error_log``, and redeem its download tokens.

    Requests are authorized against each allowance's opening balance. ``allowances`` gets a row for every new
    allowance and every changed balance, and ``redemptions`` gets one for every download that consumed a use.
    """
    txn, load_run = load.change, lit(load.run)

    def build_opening_balances(tokens: DataFrame) -> DataFrame:
        return allowances.opening_balances(tokens).withColumn("load_run", load_run)

    stored = StoredAllowances.open(
        txn, ALLOWANCES, load.input_dir, build_opening_balances
    )

    def look_up_opening_balances(grants: DataFrame) -> DataFrame:
        return (
            stored.rows_of(grants)
            .filter("redeemed = 0")
            .select("token_id", "uses_left")
        )

    requests = load.authorize(load.requests, look_up_opening_balances).select(
        *LOGGED_REQUEST_COLUMNS, "token_id"
    )
    transfers = load.pair(
        requests,
        "waiting_logged",
        "outcome = 'accepted'",
        also_listed=events.IS_INVALID_REQUEST,
    )
    # Download start events don't require a delivery, so requests carried over from earlier loads already logged theirs.
    is_new = f"came_in = {load.run} OR route != 'download' OR entry != concat(mode, '_start')"
    metadata = {"event_date": utc_date("event_at"), "load_run": load_run}
    # Most transfers are plays, which only go to the event log. Materialize the rest once for all logs and redemptions.
    is_play = f"outcome = 'accepted' AND route IN {events.AUDIO_ROUTES} AND end_reason IS DISTINCT FROM 'error'"
    plays = transfers.filter(is_play)
    rest = materialize(transfers.filter(f"NOT ({is_play})"))
    entries = events.log_entries(rest)
    playback = events.playback_events(plays).withColumnRenamed("event_tag", "entry")
    entries["event"] = entries["event"].unionByName(playback)
    for name, df in entries.items():
        txn.append(
            f"{name}_log",
            df.filter(is_new).select(LOG_ENTRY_COLUMNS).withColumns(metadata),
            "event_date",
        )

    # Materialize the few redemptions, since the allowance lookup, deduction and ledger append each scan them.
    redeemed = materialize(
        events.redemptions(rest).select("request_id", "token_id", "ended_at")
    )
    updated_balances = allowances.redeem_tokens(stored.rows_of(redeemed), redeemed)
    txn.append("redemptions", redeemed.withColumn("load_run", load_run))
    stored.store(updated_balances.withColumn("load_run", load_run))


def judge_downloads(load: IncrementalLoad) -> None:
    """Authorize a load's downloads against the stored ``balances``, then deduct one use per completed download."""
    stored = _open_balances(load.change, load.input_dir)
    downloads = load.authorize(
        load.requests.filter("route = 'download'"), partial(_look_up_balances, stored)
    )
    downloads = materialize(
        downloads.select(
            "request_id", "route", "mode", "token_id", "uses_left", "outcome"
        )
    )
    outcome_exprs = [
        "request_id",
        f"{load.run} AS load_run",
        "token_id",
        "uses_left AS uses_seen",
        "outcome",
    ]
    load.change.append("download_outcomes", downloads.selectExpr(outcome_exprs))

    # Include the other request IDs so their deliveries are matched and don't stay pending.
    other_request_ids = (
        load.requests.filter("route != 'download'").select("request_id").distinct()
    )
    requests = downloads.unionByName(other_request_ids, allowMissingColumns=True)
    redeemed = events.redemptions(
        load.pair(requests, "waiting_download", events.IS_DOWNLOAD)
    )
    load.change.append(
        "counted_redemptions",
        redeemed.selectExpr("request_id", f"{load.run} AS redeemed_run"),
    )
    _store_balances(
        stored, allowances.deduct_uses(_look_up_balances(stored, redeemed), redeemed)
    )


def apply_top_ups(
    store: TableStore, input_dir: str, top_ups: DataFrame, idempotency_key: str
) -> None:
    """Add ``top_ups`` (token_id, added_uses) to the stored ``balances``, at most once per ``idempotency_key``."""
    with temporary_tables(), store.transaction() as txn:
        applied_keys = txn.before.marks.get("top_ups", [])
        if idempotency_key not in applied_keys:
            stored = _open_balances(txn, input_dir)
            # Cast the key, since bucket assignment depends on its data type.
            increments = top_ups.selectExpr(
                "bigint(token_id) AS token_id", "added_uses"
            )
            _store_balances(
                stored,
                allowances.add_uses(_look_up_balances(stored, increments), increments),
            )
            txn.mark(top_ups=[*applied_keys, idempotency_key])


def read_current_balances(state: Snapshot) -> DataFrame:
    """Return (token_id, uses_left) after all redemptions and top-ups. The ``balances`` table also retains history."""
    return allowances.get_latest_uses_left(BALANCES.read(state))


def _open_balances(txn: Transaction, input_dir: str) -> StoredAllowances:
    return StoredAllowances.open(
        txn, BALANCES, input_dir, lambda tokens: tokens.withColumn("version", lit(0))
    )


def _look_up_balances(stored: StoredAllowances, naming: DataFrame) -> DataFrame:
    return allowances.get_latest_uses_left(stored.rows_of(naming))


def _store_balances(stored: StoredAllowances, updated_balances: DataFrame) -> None:
    stored.store(
        updated_balances.withColumn("version", lit(stored.change.before.version + 1))
    )


def open_allowances(store: TableStore, rules: AccessRules) -> AccessRules:
    """Insert new allowances and return rules that authorize against the stored opening balances.

    Redemptions only append to the ``allowances`` table; use ``get_latest_balances`` to read current values.
    """
    with store.transaction() as txn:
        opening = allowances.opening_balances(rules.tokens)
        new_allowances = opening.join(
            txn.before.read("allowances", like=opening), "token_id", "left_anti"
        )
        if "allowances" not in txn.before or not new_allowances.isEmpty():
            txn.append("allowances", new_allowances)
    return replace(
        rules,
        tokens=store.read("allowances")
        .filter("redeemed = 0")
        .select("token_id", "uses_left"),
    )


def spend_allowances(txn: Transaction, transfers: DataFrame) -> None:
    """Record completed downloads not yet in the ``redemptions`` ledger, and deduct one use for each."""
    redeemed = events.redemptions(transfers).select(
        "request_id", "token_id", "ended_at"
    )
    if "redemptions" in txn.before:
        redeemed = materialize(redeemed)
        existing = txn.before.read("redemptions").filter(
            build_id_range_filter(redeemed, "request_id")
        )
        redeemed = redeemed.join(existing, "request_id", "left_anti")
    new_redemptions, metrics = materialize_measured(redeemed, n_rows="count(*)")
    if metrics["n_rows"]:
        txn.append("redemptions", new_redemptions.sortWithinPartitions("request_id"))
        txn.append(
            "allowances",
            allowances.redeem_tokens(txn.before.read("allowances"), new_redemptions),
        )
