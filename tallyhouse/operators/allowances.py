"""Track download allowance balances and audit them for overdrafts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from tallyhouse.operators.events import IS_DOWNLOAD, IS_REDEMPTION
from tallyhouse.operators.skew import attach, running_sum
from tallyhouse.sources.scratch import materialize


def opening_balances(tokens: DataFrame) -> DataFrame:
    """Return the initial balances, as (token_id, opening_uses, redeemed, uses_left, last_redeemed_at)."""
    return tokens.selectExpr(
        "token_id",
        "uses_left AS opening_uses",
        "0L AS redeemed",
        "uses_left",
        "timestamp(NULL) AS last_redeemed_at",
    )


def get_latest_balances(balances: DataFrame) -> DataFrame:
    """Return the latest row per token from opening balances and ``redeem_tokens`` results."""
    return balances.groupBy("token_id").agg(
        *(max_by(name, "redeemed").alias(name) for name in balances.columns[1:])
    )


def redeem_tokens(balances: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Return updated balances for redeemed tokens only, deducting one use per redemption with a floor of 0."""
    usage = redemptions.groupBy("token_id").agg(
        count("*").alias("n_spent"), F.max("ended_at").alias("spent_at")
    )
    affected_balances = get_latest_balances(
        balances.join(usage, "token_id", "left_semi")
    )
    return affected_balances.join(usage, "token_id").selectExpr(
        "token_id",
        "opening_uses",
        "redeemed + n_spent AS redeemed",
        "int(greatest(uses_left - n_spent, 0)) AS uses_left",
        "greatest(last_redeemed_at, spent_at) AS last_redeemed_at",
    )


def get_latest_uses_left(versions: DataFrame) -> DataFrame:
    """Return (token_id, uses_left) from the row with the highest ``version`` for each token."""
    return versions.groupBy("token_id").agg(
        max_by("uses_left", "version").alias("uses_left")
    )


def deduct_uses(balances: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Deduct one use per redemption down to 0, as (token_id, uses_left). Null and negative balances are unchanged."""
    usage = redemptions.groupBy("token_id").agg(count("*").alias("n_spent"))
    uses_left = "if(uses_left > 0 AND n_spent > 0, int(greatest(uses_left - n_spent, 0)), uses_left) AS uses_left"
    return balances.join(usage, "token_id", "left").selectExpr("token_id", uses_left)


def add_uses(balances: DataFrame, top_ups: DataFrame) -> DataFrame:
    """Apply ``top_ups`` (token_id, added_uses) and return (token_id, uses_left). Null or missing balances start at 0."""
    entries = balances.select("token_id", "uses_left").union(
        top_ups.select("token_id", "added_uses").dropna()
    )
    return entries.groupBy("token_id").agg(expr("int(sum(uses_left)) AS uses_left"))


def replay_ledger(transfers: DataFrame) -> DataFrame:
    """Replay download balance checks in event-time order, as (request_id, token_id, balance, admitted).

    A balance is checked when a download starts and debited when it ends; rejected downloads are not
    debited. No sequential processing is needed: balances never increase, so the admitted downloads are
    exactly those before the first rejection. One running sum finds that point by assuming every download
    is admitted, and a second computes the balances without the rejected downloads' debits.
    """
    # On timestamp ties, debits sort before checks, except that a debit never precedes its own check.
    check = "struct(requested_at AS at, 1 AS phase, 0 AS spends)"
    debit = "struct(greatest(ended_at, requested_at) AS at, int(ended_at <= requested_at) AS phase, 1 AS spends)"
    entries = f"inline(array({check}, if({IS_REDEMPTION}, {debit}, NULL)))"
    order_cols = ["at", "phase", "request_id", "spends"]
    downloads = transfers.filter(IS_DOWNLOAD).selectExpr(
        "token_id", "uses_left", "requested_at", "request_id", entries
    )
    ledger = materialize(downloads.filter("spends IS NOT NULL"))

    first_rejections = (
        running_sum(ledger, ["token_id"], order_cols, col("spends"), "spent")
        .filter("spends = 0 AND spent >= uses_left")
        .groupBy("token_id")
        .agg(expr("min(struct(requested_at, request_id)) AS first_refusal"))
    )
    effective_ledger = (
        attach(ledger, first_rejections, "token_id", "left")
        .selectExpr(
            *ledger.columns,
            "coalesce(struct(requested_at, request_id) < first_refusal, true) AS admitted",
        )
        .filter("admitted OR spends = 0")
    )
    checks = running_sum(
        effective_ledger, ["token_id"], order_cols, col("spends"), "spent"
    ).filter("spends = 0")
    return checks.selectExpr(
        "request_id", "token_id", "uses_left - spent AS balance", "admitted"
    )
