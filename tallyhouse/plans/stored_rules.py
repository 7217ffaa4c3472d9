"""Grants and allowances in keyed tables, so a batch load or micro-batch reads only those its requests reference.

The tables are updated incrementally by tracking input files. Grants and allowances grow with traffic, so new files are
appended to the stored data and previously processed files are not resolved again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.operators.requests import AccessRules, requested_targets
from tallyhouse.plans.media_inputs import RULE_TABLES
from tallyhouse.sources.input_files import InputFiles
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Snapshot, Transaction
from tallyhouse.sources.tables import stored_bytes

TARGETS = KeyedTable("access_targets", "target", filtered=True)

# Allowances that a stored grant references but that were missing from the input when the grant was resolved.
_PENDING_TARGETS = "access_targets_awaited"


def look_up_targets(
    txn: Transaction, input_dir: str, routed_requests: DataFrame
) -> DataFrame:
    """Return a superset of the ``AccessRules.targets`` rows referenced by the materialized ``routed_requests``.

    The stored targets are refreshed first if the input files have changed.
    """
    files = InputFiles.take(txn, f"{TARGETS.name}_files", input_dir, *RULE_TABLES)
    snapshot = _resolve_grants(txn, files) if files.have_changed else txn.before
    return TARGETS.candidates(snapshot, requested_targets(routed_requests))


def _resolve_grants(txn: Transaction, files: InputFiles) -> Snapshot:
    """Join grants with their allowances and media.

    Only new grants are processed, unless an input change may affect a stored grant.
    """
    is_incremental = (
        files.only_added_to("media_grants", "media_tokens")
        and txn.before.read(_PENDING_TARGETS)
        .join(files.new_rows("media_tokens"), "token_id", "left_semi")
        .isEmpty()
    )
    grants = (
        files.new_rows("media_grants")
        if is_incremental
        else files.all_rows("media_grants")
    )
    rules = AccessRules(
        grants, files.all_rows("media_tokens"), files.all_rows("media_objects")
    )
    missing_token_ids = (
        grants.select("token_id")
        .dropna()
        .distinct()
        .join(rules.tokens, "token_id", "left_anti")
    )
    if is_incremental:
        TARGETS.add(txn, rules.targets().filter("NOT is_track"))
        txn.append(_PENDING_TARGETS, missing_token_ids)
    else:
        TARGETS.replace(txn, rules.targets(), stored_bytes(grants))
        txn.replace(_PENDING_TARGETS, missing_token_ids)
    return txn.staged()


@dataclass(frozen=True)
class StoredAllowances:
    """A keyed ``table`` with one row per version of each allowance, plus the rows of newly ``opened`` allowances."""

    change: Transaction
    table: KeyedTable
    opened: DataFrame
    n_bytes: int

    @classmethod
    def open(
        cls,
        txn: Transaction,
        table: KeyedTable,
        input_dir: str,
        build_initial_rows: Callable[[DataFrame], DataFrame],
    ) -> StoredAllowances:
        """Load new allowances (token_id, uses_left) from the input and initialize them with ``build_initial_rows``.

        An allowance that is already stored keeps its balance, regardless of its current value in the input.
        """
        files = InputFiles.take(txn, f"{table.name}_files", input_dir, "media_tokens")
        new_tokens = incoming_tokens = files.new_rows("media_tokens")
        if files.have_changed and table.name in txn.before:
            new_tokens = materialize(
                incoming_tokens.join(
                    table.look_up(txn.before, incoming_tokens), "token_id", "left_anti"
                )
            )
        return cls(
            txn, table, build_initial_rows(new_tokens), stored_bytes(incoming_tokens)
        )

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return all rows of the allowances whose ``token_id`` appears in the materialized ``keys``."""
        snapshot = self.change.before
        token_ids = keys.select("token_id").dropna().distinct()
        new_allowances = self.opened.join(token_ids, "token_id", "left_semi")
        return (
            new_allowances.unionByName(self.table.look_up(snapshot, token_ids))
            if self.table.name in snapshot
            else new_allowances
        )

    def store(self, updates: DataFrame) -> None:
        """Append the new allowances and ``updates`` to the table. Every call to ``open`` must be followed by this."""
        self.table.add(self.change, self.opened.unionByName(updates), self.n_bytes)
