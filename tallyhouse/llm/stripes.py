"""N-gram counting with stripes. A stripe holds the next-word counts for one (language, prefix) pair.

The stripes pattern (Lin and Dyer, "Data-Intensive Text Processing with MapReduce", 2010) shuffles one row per prefix
and chunk of text instead of one per phrase. An occurrence with no eligible next word is counted under the empty
string, so a stripe always sums to the frequency of its prefix.

To limit skew, the stripe of a hot prefix is hash-partitioned by next word. A word maps to the same ``part`` in every
task, and each part covers a bounded fraction of the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Segment delimiters. Phrases never cross a segment boundary.
BREAKS = ".,;:!?\n\v\f\r"
# Maximum size of the prefix Bloom filter in bits (32 MB).
MAX_FILTER_BITS = 1 << 28

# Stripes are shuffled as space-joined words and packed 32-bit counts. A map column would be twice the size.
_NAME = {"lang": pa.string(), "prefix": pa.string()}
PARTIAL_STRIPES = pa.schema(
    {**_NAME, "part": pa.int32(), "words": pa.string(), "counts": pa.binary()}
)
MERGED_STRIPES = pa.schema(
    {**_NAME, "total": pa.int64(), "next": pa.map_(pa.string(), pa.int64())}
)

_NORMALIZED = bytes.maketrans(
    f"{string.ascii_uppercase}\t{BREAKS}".encode(),
    f"{string.ascii_lowercase} {'.' * len(BREAKS)}".encode(),
)
_FILTER_BITS_PER_PREFIX = 16
_MERGED_AT_ONCE = 1 << 19
_KEYED = ["key", *_NAME, "next"]

# A phrase hash starts from the language hash and is rotated before each word is XORed in. Identical in Spark and NumPy.
_SEED, _ROTATION = 42, 23
_PHRASE_HASH = f"""aggregate(split(phrase, ' '), xxhash64(lang),
    (hash, word) -> (hash << {_ROTATION} | hash >>> {64 - _ROTATION}) ^ xxhash64(word))"""


def _hash_values(values: pa.Array) -> np.ndarray:
    raw_values = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh64_intdigest(value, _SEED) for value in raw_values),
        np.uint64,
        len(raw_values),
    )


def _extend_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (
        hashes << np.uint64(_ROTATION) | hashes >> np.uint64(64 - _ROTATION)
    ) ^ words


@dataclass(frozen=True)
class PrefixFilter:
    """Bounded-size filter that determines which ``n_words``-word prefixes get a stripe and how many parts each has.

    ``bits`` is a single-hash Bloom filter. False positives add work but do not affect the counts.
    ``hot`` holds the sorted hashes of the prefixes that are split, and ``n_parts`` the number of parts for each.
    """

    n_words: int
    n_shares: int
    bits: np.ndarray
    hot: np.ndarray
    n_parts: np.ndarray

    @classmethod
    def of_empty_prefix(cls, n_shares: int) -> PrefixFilter:
        """Build the filter for the empty prefix, used to count unigrams."""
        return cls(
            0,
            n_shares,
            np.array([-1]).view(np.uint64),
            np.empty(0, np.uint64),
            np.empty(0, np.int64),
        )

    @classmethod
    def of_phrases(
        cls,
        phrases: DataFrame,
        n_words: int,
        n_phrases: int,
        total_words: int,
        n_shares: int,
    ) -> PrefixFilter:
        """Build a filter from ``n_phrases`` rows (lang, phrase, frequency) for a corpus of ``total_words`` words.

        Parts are sized to cover at most ``1 / n_shares`` of the corpus, so fewer than ``n_shares`` prefixes are hot.
        """
        n_bits = min(
            1 << max(_FILTER_BITS_PER_PREFIX * n_phrases, 32).bit_length(),
            MAX_FILTER_BITS,
        )
        hashed = phrases.selectExpr(
            f"{_PHRASE_HASH} AS hash",
            f"ceil(frequency / {total_words} * {n_shares}) AS n_parts",
        )
        cells = hashed.groupBy(expr(f"(hash & {n_bits - 1}) >> 6 AS cell"))
        cells = cells.agg(expr("bit_or(1L << int(hash & 63)) AS bits")).toArrow()
        bits = np.zeros(n_bits // 64, np.int64)
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()

        hot_keys = hashed.filter("n_parts > 1").toArrow()
        hot_hashes = hot_keys["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hot_hashes)
        return cls(
            n_words,
            n_shares,
            bits.view(np.uint64),
            hot_hashes[order],
            hot_keys["n_parts"].to_numpy()[order],
        )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Test each prefix hash against the Bloom filter. False positives are possible."""
        cells = hashes >> np.uint64(6) & np.uint64(len(self.bits) - 1)
        return (self.bits[cells] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(
            bool
        )

    def parts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the number of parts that each prefix's stripe is split into."""
        n_parts = np.full(len(hashes), 1 if self.n_words else self.n_shares)
        if len(self.hot):
            hot_idx = np.searchsorted(self.hot, hashes) % len(self.hot)
            n_parts = np.where(
                self.hot[hot_idx] == hashes, self.n_parts[hot_idx], n_parts
            )
        return n_parts


class _Words(NamedTuple):
    """Tokenized, dictionary-encoded texts.

    ``forms`` is the vocabulary, with the empty string at index 0. ``form``, ``piece`` and ``text`` hold each word's
    vocabulary index, segment index and text index.
    """

    forms: pa.StringArray
    form: np.ndarray
    piece: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> _Words:
        raw_texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        # Prepend an empty text so that the empty string gets vocabulary index 0.
        segments = pc.split_pattern(
            pa.array([b"", *(text.translate(_NORMALIZED) for text in raw_texts)]), "."
        )
        tokenized = pc.ascii_split_whitespace(segments.values.view(pa.string()))
        words = tokenized.values.dictionary_encode()
        ids = words.indices.to_numpy()
        segment = pc.list_parent_indices(tokenized).to_numpy()[ids > 0]
        return cls(
            words.dictionary,
            ids[ids > 0],
            segment,
            pc.list_parent_indices(segments).to_numpy()[segment] - 1,
        )


def _factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize rows of non-negative integer columns. Return zero-based codes and one row index for each code."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        encoded = pa.array(
            codes * (int(column.max(initial=0)) + 1) + column
        ).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def build_stripes(
    texts: pa.StringArray, langs: pa.StringArray, prefixes: PrefixFilter
) -> pa.RecordBatch:
    """Build ``PARTIAL_STRIPES`` from a batch of complete texts, for the prefixes that pass the filter."""
    words = _Words.of(texts)
    langs = langs.dictionary_encode()
    prefix_len = prefixes.n_words
    word_ids = words.form
    n_starts = max(len(words.form) - max(prefix_len - 1, 0), 0)
    lang_ids = langs.indices.to_numpy()[words.text[:n_starts]]
    vocab_hashes = _hash_values(words.forms)
    hashes = _hash_values(langs.dictionary)[lang_ids]
    for i in range(prefix_len):
        hashes = _extend_hashes(hashes, vocab_hashes[word_ids[i : i + n_starts]])

    if prefix_len:
        is_candidate = (
            words.piece[:n_starts] == words.piece[prefix_len - 1 :]
        ) & prefixes.passes(hashes)
        # Apriori pruning: a phrase is no more frequent than its suffix, so the suffix must also pass the filter.
        has_next = is_candidate[1:] & (
            words.piece[:-prefix_len] == words.piece[prefix_len:]
        )
        starts = np.flatnonzero(is_candidate)
        next_ids = np.r_[np.where(has_next, word_ids[prefix_len:], 0), 0][starts]
    else:
        starts, next_ids = np.arange(n_starts), word_ids

    prefix_ids, unique_idx = _factorize_rows(
        lang_ids[starts], *(word_ids[starts + i] for i in range(prefix_len))
    )
    unique_idx = starts[unique_idx]
    n_parts = prefixes.parts(hashes[unique_idx])
    part_offsets = np.cumsum(n_parts) - n_parts
    part_ids = (
        part_offsets[prefix_ids]
        + (vocab_hashes >> np.uint64(1)).view(np.int64)[next_ids] % n_parts[prefix_ids]
    )

    entry_keys, counts = np.unique(
        part_ids * len(words.forms) + next_ids, return_counts=True
    )
    part_ids, next_ids = np.divmod(entry_keys, len(words.forms))
    part_starts = np.flatnonzero(np.diff(part_ids, prepend=-1))
    part_ids = part_ids[part_starts]
    prefix_ids = np.searchsorted(part_offsets, part_ids, "right") - 1
    start = unique_idx[prefix_ids]
    prefix_words = [
        words.forms.take(word_ids[start + i]) for i in range(prefix_len)
    ] or [pa.repeat("", len(start))]
    offsets = np.r_[part_starts, len(entry_keys)].astype(np.int32)
    packed_counts = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(counts.astype("<u4")),
    ]
    columns = [
        langs.dictionary.take(lang_ids[start]),
        pc.binary_join_element_wise(*prefix_words, " "),
        (part_ids - part_offsets[prefix_ids]).astype(np.int32),
        pc.binary_join(
            pa.ListArray.from_arrays(offsets, words.forms.take(next_ids)), " "
        ),
        pa.Array.from_buffers(pa.binary(), len(start), packed_counts),
    ]
    return pa.record_batch(columns, PARTIAL_STRIPES)


def merge_stripes(
    batches: Iterable[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Sum ``PARTIAL_STRIPES`` by word into ``MERGED_STRIPES``. Input must be sorted by ``key``, a hash of the part.

    ``total`` is the sum of all counts in a part, and ``next`` keeps the words with a count of at least ``min_count``.
    Only one buffer of batches and one part's running aggregate are held in memory, however many rows that part has.
    """
    pending, n_carried, n_added = [], 0, 0
    for batch in batches:
        pending.append(_unpack_stripes(batch))
        n_added += len(pending[-1]["next"].keys)
        if n_added > max(_MERGED_AT_ONCE, n_carried):
            merged = _sum_stripes(pa.concat_batches(pending))
            is_last_key = pc.equal(merged["key"], batch["key"][-1])
            yield _finalize_stripes(merged.filter(pc.invert(is_last_key)), min_count)
            pending = [merged.filter(is_last_key)]
            n_carried = len(pending[0]["next"].keys)
            n_added = 0
    if pending:
        yield _finalize_stripes(_sum_stripes(pa.concat_batches(pending)), min_count)


def _unpack_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    words = pc.split_pattern(stripes["words"].cast(pa.string()), " ")
    counts = np.frombuffer(
        pa.concat_arrays([stripes["counts"]]).buffers()[2], "<u4", len(words.values)
    )
    count_maps = pa.MapArray.from_arrays(
        words.offsets, words.values, counts.astype(np.int64)
    )
    return pa.record_batch([*stripes.select(_KEYED[:-1]).columns, count_maps], _KEYED)


def _build_count_maps(
    stripe_ids: np.ndarray, n_stripes: int, words: pa.Array, counts: np.ndarray
) -> pa.MapArray:
    """Build one word-to-count map per stripe. Entries must be sorted by stripe id."""
    offsets = np.r_[0, np.cumsum(np.bincount(stripe_ids, minlength=n_stripes))]
    return pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), words, counts)


def _parent_indices(count_maps: pa.MapArray) -> np.ndarray:
    return np.repeat(np.arange(len(count_maps)), np.diff(count_maps.offsets.to_numpy()))


def _sum_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    # Group by language and prefix as well as the hash key, so hash collisions cannot merge different prefixes.
    group_keys = stripes.drop_columns("next")
    stripe_ids, unique_idx = _factorize_rows(
        *(col.dictionary_encode().indices.to_numpy() for col in group_keys.columns)
    )
    words = stripes["next"].keys.dictionary_encode()
    vocab_size = len(words.dictionary)
    entry_keys = (
        stripe_ids[_parent_indices(stripes["next"])] * vocab_size
        + words.indices.to_numpy()
    )
    order = np.argsort(entry_keys)
    group_starts = np.flatnonzero(np.diff(entry_keys[order], prepend=-1))
    counts = np.add.reduceat(stripes["next"].items.to_numpy()[order], group_starts)
    stripe_ids, word_ids = np.divmod(entry_keys[order[group_starts]], vocab_size)
    count_maps = _build_count_maps(
        stripe_ids, len(unique_idx), words.dictionary.take(word_ids), counts
    )
    return pa.record_batch([*group_keys.take(unique_idx).columns, count_maps], _KEYED)


def _finalize_stripes(stripes: pa.RecordBatch, min_count: int) -> pa.RecordBatch:
    words = stripes["next"].keys
    counts = stripes["next"].items.to_numpy()
    totals = np.diff(np.r_[0, np.cumsum(counts)][stripes["next"].offsets.to_numpy()])
    frequent = np.flatnonzero(
        (counts >= min_count) & (pc.binary_length(words).to_numpy() > 0)
    )
    count_maps = _build_count_maps(
        _parent_indices(stripes["next"])[frequent],
        len(stripes),
        words.take(frequent),
        counts[frequent],
    )
    return pa.record_batch(
        [stripes["lang"], stripes["prefix"], totals, count_maps], MERGED_STRIPES
    )
