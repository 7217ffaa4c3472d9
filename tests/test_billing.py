from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.plans import billing
from tallyhouse.sources.store import TableStore
from tests.support import recorded_plans, stop_at_commit, to_sorted_tuples, write_tables

ACCOUNTS = {
    "subscriptions": [(1, 1, 3000)],
    "subscription_users": [
        (1, "A", 1, date(2024, 4, 16), None),
        (2, "B", 1, None, None),
    ],
}
LATE_USER = {"subscription_users": [(3, "C", 1, date(2024, 1, 1), None)]}


def april_date(day: int) -> date:
    return date(2022, 4, day)


def test_monthly_charges_match_expected_amounts(spark, tmp_path):
    cases = [
        (
            "one leaves, one stays",
            359,
            [(date(2021, 11, 4), april_date(10)), (date(2021, 12, 4), None)],
            479,
        ),
        ("no users", 359, [], 0),
        ("a half goes up", 5, [(april_date(16), None)], 3),
        ("a negative half goes down", -5, [(april_date(16), None)], -3),
        ("a tie that floats miss", 45, [(april_date(10), None)], 32),
        ("rounded once, not per user", 10, [(april_date(1), april_date(1))] * 3, 1),
        ("reversed dates", 359, [(april_date(20), april_date(10))], 0),
        ("no start", 359, [(None, april_date(10))], 0),
        ("no price", None, [(april_date(1), None)], None),
        ("no price and no days", None, [], 0),
    ]
    tables = {
        "subscriptions": [(n, n, price) for n, (_, price, _, _) in enumerate(cases)],
        "subscription_users": [
            (1, None, n, *period) for n, case in enumerate(cases) for period in case[2]
        ],
    }
    bills_df = billing.monthly_charges(
        spark, write_tables(tmp_path, tables), months=["2022-04"]
    )
    assert {cases[bill[0]][0]: bill[-1] for bill in to_sorted_tuples(bills_df)} == {
        name: cents for name, _, _, cents in cases
    }


def test_malformed_month_is_rejected_before_any_write(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="2024-4"):
        billing.monthly_charges(spark, odd_dir, str(tmp_path), ["2024-03", "2024-4"])
    assert list(tmp_path.iterdir()) == []


def test_rerun_after_crash_overwrites_only_requested_month(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", ACCOUNTS)
    store = TableStore(spark, str(tmp_path / "out"))

    def read_bills() -> list[tuple]:
        return to_sorted_tuples(store.read("bills").select("month", "charge_cents"))

    billing.monthly_charges(spark, input_dir, store.root, ["2024-04", "2024-06"])
    assert to_sorted_tuples(store.read("rejected_users")) == [
        (2, "B", 1, None, None, "null_activated_on")
    ]

    write_tables(input_dir, LATE_USER)
    with stop_at_commit(1):
        billing.monthly_charges(spark, input_dir, store.root, ["2024-06"])
    assert read_bills() == [("2024-04", 1500), ("2024-06", 3000)]
    billing.monthly_charges(spark, input_dir, store.root, ["2024-06"])
    assert read_bills() == [("2024-04", 1500), ("2024-06", 6000)]


def test_true_up_issues_each_adjustment_exactly_once(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", ACCOUNTS)
    store = TableStore(spark, str(tmp_path / "out"))

    def run_true_up() -> list[tuple]:
        return [
            row[3:]
            for row in to_sorted_tuples(
                billing.billing_true_up(spark, input_dir, store.root, ["2024-04"])
            )
        ]

    with stop_at_commit(2):
        run_true_up()
    assert to_sorted_tuples(store.read("issued_bills")) == [(1, "2024-04", 1, 0, False)]
    assert run_true_up() == run_true_up() == [(0, 1500, 1500)]

    write_tables(input_dir, LATE_USER)
    assert run_true_up() == [(0, 1500, 1500), (1500, 4500, 3000)]
    assert to_sorted_tuples(store.read("issued_bills")) == [
        (1, "2024-04", 1, 4500, True)
    ]


def test_invoice_lines_sum_to_bill_totals(spark, odd_dir):
    key_columns = ["subscription_id", "month"]
    bills_df = (
        billing.monthly_charges(spark, odd_dir)
        .dropna()
        .filter("user_days > 0")
        .select(*key_columns, "charge_cents")
    )
    assert to_sorted_tuples(
        billing.invoice_lines(spark, odd_dir).groupBy(*key_columns).sum("line_cents")
    ) == to_sorted_tuples(bills_df)


def test_true_up_does_not_broadcast_bills(spark, small_dir):
    with recorded_plans(spark) as plans:
        billing.billing_true_up(spark, small_dir, months=["2024-04"])
    bill_plans = [
        plan for plan in plans if "issued_bills" in plan or "adjustments" in plan
    ]
    assert len(bill_plans) == 3 and not any(
        "BroadcastExchange" in plan for plan in bill_plans
    )
