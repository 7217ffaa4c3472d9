"""Predict the probability that a radio play ends before it becomes payable."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.sources.scratch import materialize

# Categorical features available when a play starts, ordered from coarsest to finest.
FACTORS = ("mode", "media_id", "session_id")
# L2 regularization strength (prior precision). Shrinks the effects of rare values toward zero.
RIDGE = 1.5
_MAX_LOG_ODDS = 10


@dataclass(frozen=True)
class SkipModel:
    """Logistic regression with one effect per mode, track and session.

    There are too many effects for one coefficient vector, so each factor has a (<factor>, effect) DataFrame.
    """

    intercept: float
    effects: tuple[tuple[str, DataFrame], ...] = ()

    @classmethod
    def train(cls, plays: DataFrame) -> SkipModel:
        """Fit on plays labeled with ``unpaid``, taking one Newton step per factor on the current residuals."""
        n_unpaid, n_paid = plays.selectExpr(
            "count_if(unpaid)", "count_if(NOT unpaid)"
        ).first()
        model = cls(math.log((n_unpaid + 1) / (n_paid + 1)))
        newton_step = f"sum(int(unpaid) - p_unpaid) / (sum(p_unpaid * (1 - p_unpaid)) + {RIDGE}) AS effect"
        for factor in FACTORS:
            effects = materialize(
                model.predict(plays.dropna(subset=factor))
                .groupBy(factor)
                .agg(expr(newton_step))
            )
            model = cls(model.intercept, (*model.effects, (factor, effects)))
        return model

    def predict(self, plays: DataFrame) -> DataFrame:
        """Add ``p_unpaid``, strictly between 0 and 1. Null and unseen feature values have no effect."""
        scored = plays.withColumn("log_odds", lit(self.intercept))
        for factor, effects in self.effects:
            joined = scored.join(effects, factor, "left")
            scored = joined.selectExpr(
                *plays.columns, "log_odds + coalesce(effect, 0) AS log_odds"
            )
        clipped_log_odds = (
            f"least(greatest(log_odds, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})"
        )
        return scored.selectExpr(
            *plays.columns, f"1 / (1 + exp(-{clipped_log_odds})) AS p_unpaid"
        )
