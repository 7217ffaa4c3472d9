from __future__ import annotations

import hashlib
import random
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import reports
from tallyhouse.llm.bpe import BytePairCodec, TokenAutomaton
from tallyhouse.llm.word_cache import WordCache
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, per_text, read_sample_rows
from tests.support import create_dataframe, to_sorted_tuples


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(reports.tokenizer_path(reports.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(reports.tokenizer_path(reports.BYTE_TOKENIZER))
    return lambda text: np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def apply_merges_sequentially(
    word: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        for pos in range(len(word)):
            if tuple(tokens[pos : pos + 2]) == pair:
                tokens[pos : pos + 2] = [b"".join(pair)]
    return tokens


def test_automaton_matches_sequential_application_of_random_merges():
    rng = random.Random(0)
    words = [
        bytes(letters) for size in range(9) for letters in product(b"ab", repeat=size)
    ]
    for _ in range(60):
        tokens, merges = [b"a", b"b"], []
        for _ in range(25):
            left, right = (
                rng.choice(tokens[: rng.randint(2, len(tokens))]) for _ in range(2)
            )
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        automaton = TokenAutomaton(merges)
        assert all(
            automaton.path(word) == apply_merges_sequentially(word, merges)
            for word in words
        ), merges


def test_token_ids_match_reference_tokenizer_and_round_trip(spark, codec, library_ids):
    rng = random.Random(1)
    fragments = [
        *" \n\t'sstrevlld.=-0aAé",
        "  ",
        "<|endoftext|>",
        "<|",
        "\xa0",
        "\x1f",
        "\x85",
        "部",
        "the",
        "ing",
    ]
    code_points = [
        code_point for code_point in range(0x33500) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200_001,
        "=" * 999 + "-" * 777,
        "".join(rng.choices("abcdefghij", k=100_000)),
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    texts += [
        "".join(f"{chr(code_point)}'s" for code_point in rng.sample(code_points, 8))
        for _ in range(1000)
    ]

    assert per_text(spark, texts, codec.encode("text")) == list(map(library_ids, texts))
    assert per_text(spark, texts, codec.decode(codec.encode("text"))) == [
        text or "" for text in texts
    ]
    assert documents(spark, []).select(codec.encode("text")).collect() == []


def test_decode_skips_unknown_ids_and_replaces_truncated_characters(
    spark, codec, library_ids
):
    rows = [
        (1, None),
        (2, library_ids("a") + b"\xff" * 4),
        (3, library_ids("\N{GRINNING FACE}")[:4]),
    ]
    decoded = create_dataframe(spark, rows, "n int, ids binary").select(
        "n", codec.decode("ids")
    )
    assert to_sorted_tuples(decoded) == [
        (1, ""),
        (2, "a"),
        (3, "\N{REPLACEMENT CHARACTER}"),
    ]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(reports.tokenizer_path(reports.WORD_TOKENIZER))
    with pytest.raises(ValueError, match="earlier ones"):
        TokenAutomaton([(b"ab", b"c"), (b"a", b"b")])


def test_word_cache_size_is_bounded():
    cache = WordCache(str.encode, max_bytes=1000)
    assert cache.joined(map(str, range(100))) == "".join(map(str, range(100))).encode()
    assert len(cache) < 10


def test_report_digests_match_reference_tokenizer(spark, small_dir, library_ids):
    expected = []
    for row in read_sample_rows(small_dir):
        ids = library_ids(row["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids) // 4, *digests))
    assert to_sorted_tuples(reports.byte_pair_round_trip(spark, small_dir)) == sorted(
        expected
    )
