"""Predict seat churn: the probability that a seat stops being billable.

Uses a survival model in which the daily churn rate depends on user tenure and is scaled by a
per-customer factor (a piecewise-constant hazard with gamma frailty). The model is fitted on every day
of every billable period, including right-censored periods that have not ended.
"""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.operators.seats import SEAT_KEY, filter_billable_periods, is_active_on
from tallyhouse.operators.skew import attach

# Band boundaries, in days since activation. The hazard rate is constant within each band.
TENURE_BANDS = (0, 30, 90, 180, 365, 10**7)
# Pseudocount added to each customer's observed and expected departures, shrinking its factor toward 1.
PRIOR_DEPARTURES = 2


def _days_per_band(start: str, end: str) -> list[str]:
    return [
        f"greatest(least({end}, {high}) - greatest({start}, {low}), 0)"
        for low, high in pairwise(TENURE_BANDS)
    ]


def predict_churn(users: DataFrame, as_of: date, horizon: date) -> DataFrame:
    """Predict churn by ``horizon`` for seats active on ``as_of``, as (customer_id, user_id, p_churn).

    To avoid data leakage, activations after ``as_of`` are ignored and periods ending after it are treated as open.
    """
    periods = (
        filter_billable_periods(users)
        .filter(col("activated_on") <= as_of)
        .selectExpr(
            *SEAT_KEY,
            f"datediff(least(deactivated_on, DATE'{as_of}'), activated_on) + 1 AS tenure",
            f"coalesce(deactivated_on <= DATE'{as_of}', false) AS ended",
            f"coalesce(deactivated_on >= DATE'{as_of}', true) AS active",
        )
    )
    at_risk = _days_per_band("0", "tenure")
    last_day = _days_per_band("tenure - 1", "tenure")
    hazard_rates = periods.selectExpr(
        *(
            f"coalesce(try_divide(sum(int(ended) * {last}), sum({days})), 0)"
            for last, days in zip(last_day, at_risk)
        )
    ).first()

    def build_cumulative_hazard(days_per_band: list[str]) -> str:
        return " + ".join(
            f"{rate!r}D * {days}" for rate, days in zip(hazard_rates, days_per_band)
        )

    expected_departures = build_cumulative_hazard([f"sum({days})" for days in at_risk])
    frailty = f"(count_if(ended) + {PRIOR_DEPARTURES}) / ({expected_departures} + {PRIOR_DEPARTURES})"
    customer_factors = periods.groupBy("customer_id").agg(expr(f"{frailty} AS factor"))
    exposure = build_cumulative_hazard(
        _days_per_band("tenure", f"tenure + {(horizon - as_of).days - 1}")
    )
    # A seat with several active periods takes the lowest risk among them. A period ending on as_of always churns.
    seats = (
        periods.filter("active")
        .groupBy(*SEAT_KEY)
        .agg(expr(f"min(if(ended, NULL, {exposure})) AS exposure"))
    )
    seats = attach(seats, customer_factors, "customer_id")
    return seats.selectExpr(
        *SEAT_KEY, "coalesce(1 - exp(-factor * exposure), 1) AS p_churn"
    )


def backtest_churn(users: DataFrame, as_of: date, horizon: date) -> DataFrame:
    """Join ``predict_churn`` results to actual outcomes, as (customer_id, user_id, churned, p_churn)."""
    retained = (
        filter_billable_periods(users)
        .filter(is_active_on(horizon))
        .selectExpr(*SEAT_KEY, "true AS stayed")
        .distinct()
    )
    joined = predict_churn(users, as_of, horizon).join(retained, SEAT_KEY, "left")
    return joined.selectExpr(*SEAT_KEY, "stayed IS NULL AS churned", "p_churn")
