from __future__ import annotations

import io
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm import reports
from tallyhouse.llm.seekable_zstd import CorruptFileError, FrameReader, FrameWriter
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import to_sorted_tuples

FRAMES = [b"first " * 50, b"", random.Random(0).randbytes(300)]


def reference_token_rows(
    rows: list[tuple], tokenizer_name: str, end_id: int
) -> list[tuple]:
    tokenizer, rows = Tokenizer.from_file(
        reports.tokenizer_path(tokenizer_name)
    ), sorted(rows, key=lambda row: row[0])
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, starts, token_ids)
    ]


@pytest.fixture
def content() -> bytes:
    writer = FrameWriter(stream := io.BytesIO())
    for frame in FRAMES:
        writer.append(frame)
    writer.finish()
    return stream.getvalue()


def test_frames_support_random_access_and_standard_decompression(content):
    assert [
        FrameReader(io.BytesIO(content)).read(index) for index in (2, 1, 0)
    ] == FRAMES[::-1]
    assert zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    ).read() == b"".join(FRAMES)


def test_detects_corrupt_and_truncated_files(content):
    # Simulate corruption by flipping one bit in a frame stored uncompressed, then by truncating the file.
    offset = content.index(FRAMES[2])
    reader = FrameReader(
        io.BytesIO(
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )
    )
    assert reader.read(0) == FRAMES[0]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(2)
    for truncated in (content[:-1], content[1:], content[-9:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(truncated))


@pytest.mark.parametrize(
    ("name", "end_id"), [(reports.WORD_TOKENIZER, 2), (reports.BYTE_TOKENIZER, 70_000)]
)
def test_round_trip_matches_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, name, end_id
):
    rng = random.Random(2)
    parts = [
        *" \n.,!'sAéÉßµªÿİΣ7-\xa0\x1c",
        "\N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        " word",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "long text " * 50_000,
        *("".join(rng.choices(parts, k=40)) for _ in range(600)),
    ]
    rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    rows += rows[:7]

    docs_df = documents(spark, [*rows, (None, "no id")])
    write_token_files(
        docs_df,
        str(tmp_path),
        reports.tokenizer_path(name),
        end_id,
        text_bytes_per_file=150_000,
    )
    assert len(list(tmp_path.glob("*.zst"))) > 2
    assert to_sorted_tuples(
        read_token_files(spark, str(tmp_path))
    ) == reference_token_rows(rows, name, end_id)


def test_reads_only_requested_documents_and_listed_files(spark, tmp_path):
    rows = [(n, f"document {n}") for n in range(10)]
    path = reports.tokenizer_path(reports.WORD_TOKENIZER)
    write_token_files(documents(spark, rows), str(tmp_path), path, 2)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(tmp_path), path, 2)
    # Corrupt the first document's frame and simulate a partially written file left by a lost executor.
    [file] = tmp_path.glob("*.zst")
    file.write_bytes(b"junk" + file.read_bytes()[4:])
    (tmp_path / "lost.tokens.zst").write_bytes(b"junk")

    expected = reference_token_rows(rows, reports.WORD_TOKENIZER, 2)
    assert to_sorted_tuples(read_token_files(spark, str(tmp_path), [7, 3, 3, 99])) == [
        expected[3],
        expected[7],
    ]
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_files(spark, str(tmp_path)).collect()


def test_lookup_launches_tasks_only_for_matching_files(spark, tmp_path):
    rows = [(n, f"document {n}") for n in range(40)]
    path = reports.tokenizer_path(reports.WORD_TOKENIZER)
    write_token_files(
        documents(spark, rows), str(tmp_path), path, 2, text_bytes_per_file=600
    )
    assert len(list(tmp_path.glob("*.zst"))) == 5

    expected = reference_token_rows(rows, reports.WORD_TOKENIZER, 2)
    actual_df = read_token_files(spark, str(tmp_path), [39, 0, -1])
    assert to_sorted_tuples(actual_df) == [expected[0], expected[39]]
    assert to_sorted_tuples(actual_df.selectExpr("spark_partition_id()")) == [
        (0,),
        (1,),
    ]
    assert read_token_files(spark, str(tmp_path), []).collect() == []


def test_empty_input_produces_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        reports.tokenizer_path(reports.WORD_TOKENIZER),
        2,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_report_checksums_match_reference_tokenizer(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(small_dir)]
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in reference_token_rows(rows, reports.WORD_TOKENIZER, 2)
    ]
    assert to_sorted_tuples(reports.stored_tokens(spark, small_dir)) == expected
