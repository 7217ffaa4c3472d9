"""Test physical plan properties that cannot be verified from results on small datasets."""

from __future__ import annotations

import re

import pytest

from tallyhouse.operators import billing
from tallyhouse.plans import delivery, media_reports
from tallyhouse.plans.billing import DEFAULT_MONTHS
from tallyhouse.sources.tables import scan_tables
from tests.support import get_executed_plan, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


def compute_monthly_charges(spark, input_dir: str):
    return billing.monthly_charges(
        *scan_tables(spark, input_dir, "subscriptions", "subscription_users"),
        DEFAULT_MONTHS,
    )


def shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"[-:] Exchange hashpartitioning\((\w+)#", plan))


def test_playback_prunes_audio_content_and_shuffles_requests_twice(spark, odd_dir):
    plan = get_executed_plan(delivery.playback_events(spark, odd_dir))
    assert not re.search(
        "content:binary|user_agent|remote_addr|Python|CartesianProduct|NestedLoop", plan
    )
    assert [key for key in shuffle_keys(plan) if key in ("target", "request_id")] == [
        "request_id"
    ] * 2 + ["target"] * 2


def test_promotional_downloads_do_not_scan_grants(spark, odd_dir):
    assert "media_grants" not in get_executed_plan(
        delivery.viral_downloads(spark, odd_dir)
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, odd_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        charges_df = compute_monthly_charges(spark, odd_dir)
        for df in (
            delivery.playback_events(spark, odd_dir),
            media_reports.shared_grant_audit(spark, odd_dir),
            charges_df,
        ):
            codegen_output = spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "codegen"
            )
            assert (
                max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
                < 8000
            )


def test_billing_scans_users_once_and_partially_aggregates_before_shuffle(
    spark, odd_dir
):
    plan = get_executed_plan(compute_monthly_charges(spark, odd_dir))
    assert plan.count("subscription_users.parquet") == 1
    assert re.search(r"Exchange hashpartitioning\(customer_id.*\n.*partial_sum", plan)
    assert "name:string" not in plan
