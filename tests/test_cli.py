from __future__ import annotations

import pytest

from tallyhouse import cli
from tallyhouse.sources.store import TableStore
from tests.support import to_sorted_tuples


def test_runs_job_with_options(spark, odd_dir, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    save_dir = str(tmp_path / "saved")
    options = [
        "--input-dir",
        odd_dir,
        "--output-dir",
        output_dir,
        "--months",
        "2024-02",
        "--save",
        save_dir,
        "--show",
        "1",
    ]
    cli.main(["monthly_charges", *options])
    bills = to_sorted_tuples(TableStore(spark, output_dir).read("bills"))
    assert {bill[2] for bill in bills} == {"2024-02"}
    assert to_sorted_tuples(spark.read.parquet(save_dir)) == bills
    assert "charge_cents" in capsys.readouterr().out


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert {
        "weekly_description_refresh",
        "load_queue_files",
        "stream_listening_visits",
    } <= cli.discover_jobs().keys()
    assert all(name in help_text for name in cli.discover_jobs())


@pytest.mark.parametrize("job", ["monthly_charges", "closure_count"])
def test_rejects_run_without_output_destination(job):
    with pytest.raises(SystemExit):
        cli.main([job, "--input-dir", "anywhere"])
