"""Files written outside Spark must round-trip exactly. The malformed records are synthetic."""

from __future__ import annotations

import csv
import gzip
import json
from collections import Counter
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tallyhouse.plans import loading
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import SCHEMAS, scan_table
from tests.support import to_sorted_tuples


def to_json_lines(table: str, rows: list[tuple]) -> str:
    columns = StructType.fromDDL(SCHEMAS[table]).names
    return "".join(
        json.dumps(dict(zip(columns, row)), default=datetime.isoformat) + "\n"
        for row in rows
    )


def write_queue_files(
    landing_dir: Path, records: list[tuple], file_format: str, line_end: str = "\n"
) -> str:
    landing_dir.mkdir()
    with open(
        landing_dir / f"queue.{file_format}", "w", encoding="utf-8", newline=""
    ) as file:
        if file_format == "csv":
            writer = csv.writer(
                file, quoting=csv.QUOTE_STRINGS, lineterminator=line_end
            )
            writer.writerows([("id", "code_id", "description"), *records])
        else:
            file.write(to_json_lines("description_queue", records))
    return str(landing_dir)


@pytest.mark.parametrize(
    ("file_format", "line_end"), [("csv", "\n"), ("csv", "\r\n"), ("json", "\n")]
)
def test_descriptions_round_trip(
    spark, odd_rows, odd_dir, tmp_path, file_format, line_end
):
    edge_cases = ['"', '""', "\\", "\n", "\r", ",", "﻿a", "a b\x85", "\\\\N", "'"]
    queue = odd_rows["description_queue"] + [
        (300 + n, 1, text) for n, text in enumerate(edge_cases)
    ]
    landing_dir = write_queue_files(
        tmp_path / "landing",
        [*queue, ("x", 1, "bad id"), (None, 1, "no id")],
        file_format,
        line_end,
    )

    store = TableStore(spark, str(tmp_path / "out"))
    loaded_rows = to_sorted_tuples(
        loading.load_queue_files(
            spark, odd_dir, landing_dir, store.root, file_format, line_end == "\r\n"
        )
    )
    assert {row[:3]: row[3] for row in loaded_rows} == Counter(queue)
    assert {row[4] for row in loaded_rows} == {
        "valid",
        "null_code",
        "unknown_code",
        "too_long",
    }
    malformed = sorted(
        text for _, text in to_sorted_tuples(store.read("unreadable_descriptions"))
    )
    assert len(malformed) == 2 and all(
        any(marker in text for text in malformed) for marker in ("bad id", "no id")
    )


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_nul_quote_and_delimiter_combinations_round_trip(
    spark, odd_dir, tmp_path, file_format
):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('a"\0,\n', repeat=length)
    ]
    landing_dir = write_queue_files(
        tmp_path / "landing",
        [(n, 1, text) for n, text in enumerate(texts)],
        file_format,
    )
    loaded_rows = to_sorted_tuples(
        loading.load_queue_files(spark, odd_dir, landing_dir, file_format=file_format)
    )
    assert [row[2] for row in loaded_rows] == texts


def test_request_logs_round_trip(spark, odd_rows, odd_dir, tmp_path):
    lines = to_json_lines("media_requests", odd_rows["media_requests"])
    date_dir = tmp_path / "landing" / "2024-03-09"
    date_dir.mkdir(parents=True)
    (date_dir / "log.json.gz").write_bytes(
        gzip.compress(f"{lines[:50]}\n{lines}".encode())
    )

    store = TableStore(spark, str(tmp_path / "out"))
    expected_df = scan_table(spark, odd_dir, "media_requests")
    loaded_df = loading.load_request_logs(spark, str(date_dir.parent), store.root)
    assert to_sorted_tuples(loaded_df.select(*expected_df.columns)) == to_sorted_tuples(
        expected_df.dropDuplicates(["request_id"])
    )
    assert all(
        timestamp.date() == day
        for timestamp, day in to_sorted_tuples(
            loaded_df.select("requested_at", "request_date")
        )
    )
    assert to_sorted_tuples(store.read("unreadable_requests").select("raw_text")) == [
        (lines[:50],)
    ]


def test_loads_only_media_files_and_preserves_binary_content(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "more").mkdir(parents=True)
    media_files = {
        "7.mp3": bytes(range(256)),
        "more/8.xml": b"<wave/>",
        "-9.wav": b"\x1f\x8b\x00",
    }
    ignored_files = dict.fromkeys(
        ["notes.txt", "intro.mp3", "7.mp3.bak", f"{10**30}.mp3"], b"x"
    )
    for name, content in (media_files | ignored_files).items():
        (landing_dir / name).write_bytes(content)
    assert to_sorted_tuples(loading.load_media_files(spark, str(landing_dir))) == [
        (-9, "wav", 3, media_files["-9.wav"]),
        (7, "mp3", 256, media_files["7.mp3"]),
        (8, "xml", 7, media_files["more/8.xml"]),
    ]
