"""Per-batch operations for substring deduplication: find anchors, slice passages and remove duplicate spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, islice

import numpy as np
import pyarrow as pa

SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
# A passage is a slice of a document starting at word offset ``origin``. ``edition`` distinguishes texts sharing an id.
PASSAGE_FIELDS = {
    "doc_id": pa.int64(),
    "edition": pa.int64(),
    "origin": pa.int32(),
    "text": pa.binary(),
}
ANCHORS_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "origin": pa.int32(),
        "start": pa.int32(),
        "n_windows": pa.int32(),
    }
)
ROUTED_SCHEMA = pa.schema(
    PASSAGE_FIELDS | {"route": pa.int64(), "is_reference": pa.bool_()}
)
_COUNT_FIELDS = {"n_words": pa.int64(), "n_removed": pa.int64()}
CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        **_COUNT_FIELDS,
        "spans": pa.list_(SPAN_TYPE),
    }
)


class _Words:
    """Byte offsets of all words in a batch. Text i has word indices ``first[i]`` to ``first[i + 1]`` (exclusive)."""

    def __init__(self, batch: pa.RecordBatch):
        texts = batch["text"].to_numpy(zero_copy_only=False).tolist()
        self.content = b" ".join([*texts, b" " * 8])
        data = np.frombuffer(self.content, np.uint8)
        is_word_byte = (data != 0x20) & (data - 0x09 > 4)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte blocks."""
        n_blocks = (self.ends - self.starts + 7) // 8
        word_idx = np.repeat(np.arange(len(n_blocks)), n_blocks)
        first_block = np.cumsum(n_blocks) - n_blocks
        offset = self.starts[word_idx] + 8 * (
            np.arange(len(word_idx)) - first_block[word_idx]
        )
        bytes_left = (self.ends[word_idx] - offset).view(np.uint64)
        blocks = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=1)[
            offset
        ]
        return np.add.reduceat(
            _mix_hashes(
                _mix_hashes(blocks << (64 - 8 * np.minimum(bytes_left, 8))) + bytes_left
            ),
            first_block,
        )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 31)) * np.uint64(0x9E3779B97F4A7C15)


def find_anchors(
    passages: pa.RecordBatch, window_size: int, kgram_size: int
) -> pa.RecordBatch:
    """Return one row per run of consecutive windows that share an anchor (minimizer), their lowest-hash k-gram."""
    words = _Words(passages)
    n_words = len(words.starts)
    word_hashes = np.pad(words.hashes(), (0, 2 * window_size))
    kgram_hashes = np.zeros(n_words + window_size, np.uint64)
    for offset in range(kgram_size):
        kgram_hashes = (
            _mix_hashes(kgram_hashes) + word_hashes[offset : offset + len(kgram_hashes)]
        )
    anchors = kgram_hashes[:n_words].copy()
    for offset in range(1, window_size - kgram_size + 1):
        np.minimum(anchors, kgram_hashes[offset : offset + n_words], out=anchors)

    passage_idx = np.repeat(np.arange(len(passages)), np.diff(words.first))
    start = np.arange(n_words) - words.first[passage_idx]
    windows = np.flatnonzero(start + window_size <= np.diff(words.first)[passage_idx])
    is_run_start = (
        (start == 0)
        | (anchors != np.roll(anchors, 1))
        | (anchors == np.roll(kgram_hashes[:n_words], 1))
    )
    run_starts = np.flatnonzero(is_run_start[windows])
    word_idx = windows[run_starts]
    keys = passages.select(["doc_id", "origin"]).take(passage_idx[word_idx])
    columns = [
        anchors[word_idx].view(np.int64),
        *keys.columns,
        start[word_idx],
        np.diff(run_starts, append=len(windows)),
    ]
    return pa.record_batch(columns, ANCHORS_SCHEMA)


def slice_passages(passages: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Extract the windows in each passage's ``cuts``, merging overlaps with the same ``route`` and ``is_reference``."""
    words = _Words(passages)
    row_idx = np.repeat(
        np.arange(len(passages)), passages["cuts"].value_lengths().to_numpy()
    )
    start, n_windows, route, is_reference = (
        field.to_numpy(False) for field in passages["cuts"].flatten().flatten()
    )
    end = start + n_windows + window_size - 1
    order = np.lexsort((start, is_reference, route, row_idx))
    # Drop out-of-range slices, which belong to another text with the same doc_id.
    order = order[end[order] <= np.diff(words.first)[row_idx[order]]]
    row_idx, start, end, route, is_reference = (
        values[order] for values in (row_idx, start, end, route, is_reference)
    )

    group_offset = (
        np.cumsum(np.diff([row_idx, route, is_reference], prepend=-1).any(axis=0)) << 32
    )
    max_ends = np.maximum.accumulate(group_offset + end)
    is_start = group_offset + start > np.r_[0, max_ends][:-1]
    first_word = words.first[row_idx[is_start]]
    bounds = np.c_[
        words.starts[first_word + start[is_start]],
        words.ends[first_word + (max_ends - group_offset)[np.roll(is_start, -1)] - 1],
    ]
    doc_id, edition, origin = (
        passages.select(["doc_id", "edition", "origin"]).take(row_idx[is_start]).columns
    )
    origins = origin.to_numpy() + start[is_start]
    texts = [words.content[lo:hi] for lo, hi in bounds.tolist()]
    return pa.record_batch(
        [doc_id, edition, origins, texts, route[is_start], is_reference[is_start]],
        ROUTED_SCHEMA,
    )


def remove_spans(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Remove the words covered by each text's ``spans``, which may overlap or be null."""
    words, results = _Words(texts), []
    span_iter = as_tuples(pa.RecordBatch.from_struct_array(texts["spans"].flatten()))
    for i, n_spans in enumerate(texts["spans"].value_lengths().fill_null(0).to_numpy()):
        spans = merge_spans(islice(span_iter, n_spans))
        # Each word is removed together with its trailing whitespace.
        starts = np.append(
            words.starts[words.first[i] : words.first[i + 1]],
            words.text_starts[i + 1] - 1,
        )
        bounds = [
            words.text_starts[i],
            *(starts[word_idx] for span in spans for word_idx in span),
            starts[-1],
        ]
        cleaned_text = b"".join(words.content[lo:hi] for lo, hi in batched(bounds, 2))
        results.append(
            (
                cleaned_text,
                len(starts) - 1,
                sum(end - start for start, end in spans),
                spans,
            )
        )
    return pa.record_batch([texts["doc_id"], *map(list, zip(*results))], CLEANED_SCHEMA)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort (start, end) spans and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def as_tuples(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over rows as tuples. Columns must be flat and contain no nulls."""
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in table.columns)
    )
