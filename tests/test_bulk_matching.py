"""Bulk matching of short texts must not scale as O(queries * blocks) or exhaust driver memory."""

from __future__ import annotations

import random
import re
from tallyhouse.plans import search, search_sql
from tests.support import assert_matches_sql, recorded_plans, to_sorted_tuples


def assert_no_candidate_lists_in_plans(plans: list[str]) -> None:
    assert any("FlatMapCoGroupsInArrow" in plan for plan in plans)
    assert not any(re.search(r"\b(tile|combination)#", plan) for plan in plans)


def test_search_evaluation_does_not_broadcast_queries_or_hits(spark, medium_dir):
    with recorded_plans(spark) as plans:
        quality_df = search.evaluate_search_quality(spark, medium_dir)
        assert_matches_sql(quality_df, medium_dir, search_sql.EVALUATE_SEARCH_QUALITY)
    assert not any(
        re.search(r"\) BroadcastExchange\nInput .*\b(query|doc)#", plan)
        for plan in plans
    )
