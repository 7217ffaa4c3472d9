"""All keys and passwords in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re
import string
from importlib import import_module
from itertools import takewhile

import numpy as np
import pytest

from tallyhouse.llm import reports
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.secret_scan import KINDS, build_training_samples, train_scanner
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, per_text, read_sample_rows
from tests.support import create_dataframe, to_sorted_tuples, write_tables

HEX = hashlib.sha1(b"made up").hexdigest()
FAKE_KEY = "q7ZkP2xVw9RfB4nLc8TjY3hD"


@pytest.fixture(scope="module")
def scanner(spark, small_dir):
    return train_scanner(
        build_training_samples(read_table(spark, small_dir, "documents"))
    )


def detect_secrets(spark, scanner, texts: list) -> list[list[tuple]]:
    results = per_text(spark, texts, scanner.scan("text"))
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in zip(texts, results)
    ]


def reference_secret_spans(scanner, text: str) -> list[tuple]:
    """Return all secret spans using a character-by-character scan instead of regular expressions."""
    alphanumeric = string.ascii_letters + string.digits
    token_chars = alphanumeric + "+/_-"

    def skip(pos: int, allowed: str, max_chars: int | None = None) -> int:
        return pos + len(list(takewhile(allowed.__contains__, text[pos:][:max_chars])))

    def match_assignment(pos: int) -> tuple[int, int]:
        keywords = ("password", "passwd", "secret", "token", "apikey", "api_key")
        keyword = next(
            (keyword for keyword in keywords if text.lower().startswith(keyword, pos)),
            "",
        )
        operator_pos = skip(skip(pos + len(keyword), "\"'", 1), " ")
        start = skip(skip(operator_pos + 1, " "), "\"'", 1)
        return start, (
            skip(start, token_chars + ".=")
            if keyword and skip(operator_pos, ":=", 1) > operator_pos
            else start
        )

    def match_access_key(pos: int) -> tuple[int, int]:
        return pos, (
            skip(pos, string.ascii_uppercase + string.digits)
            if text.startswith("AKIA", pos)
            else pos
        )

    def find_matches(matcher, min_length: int) -> list[tuple[int, int]]:
        matches, pos = [], 0
        while pos < len(text):
            start, end = matcher(pos)
            matches += [(start, end)] * (end - start >= min_length)
            pos = end if end > start else pos + 1
        return matches

    rules = (
        (match_assignment, 8),
        (match_access_key, 16),
        (lambda pos: (pos, skip(pos, "0123456789abcdef")), 32),
    )
    spans = [
        (start, rank, end)
        for rank, rule in enumerate(rules)
        for start, end in find_matches(*rule)
    ]
    for start, end in find_matches(
        lambda pos: (pos, skip(pos, token_chars)), scanner.min_length
    ):
        is_random = scanner.ratio(
            text[start:end]
        ) >= scanner.min_ratio + scanner.min_ratio_per_char * (end - start)
        end = max(
            pad_end
            for pad_end in range(end, skip(end, "=", 2) + 1)
            if skip(pad_end, token_chars) == pad_end
        )
        if is_random and not any(
            low <= start and end <= high
            for low, rank, high in spans
            if rank < len(rules)
        ):
            spans.append((start, len(rules), end))
    return [(KINDS[rank], start, end) for start, rank, end in sorted(spans)]


def test_spans_match_reference_scanner(spark, scanner):
    rng = random.Random(8)
    parts = [
        HEX,
        HEX[:20],
        FAKE_KEY,
        "AKIA" + "Z7" * 6,
        "Token=",
        "api_key",
        "PASSWD:",
        "user_name",
        *"== :'\"é.\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(400)]
    actual = [
        [tuple(span.values()) for span in spans]
        for spans in per_text(spark, texts, scanner.scan("text"))
    ]
    assert actual == [reference_secret_spans(scanner, text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(KINDS)


def test_detects_expected_secrets_in_known_cases(spark, scanner):
    cases = {
        '\N{GRINNING FACE} PassWord\' :  "hunter2!" api_key=open.sesame': [
            ("assign", "open.sesame")
        ],
        f'token = "{HEX}"': [("assign", HEX), ("hex", HEX)],
        "secret=token=ab": [("assign", "token=ab")],
        "secret=token =long-enough": [],
        "to\N{KELVIN SIGN}en=long-enough token\t=long-enough": [],
        "AKIA" + "A" * 11 + " éAKIA" + "A" * 12 + "é": [("access", "AKIA" + "A" * 12)],
        "1" * 31 + " " + "1" * 32: [("hex", "1" * 32)],
        f"Bearer {FAKE_KEY}== follows": [("random", f"{FAKE_KEY}==")],
        "filler " * 300_000 + FAKE_KEY: [("random", FAKE_KEY)],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    assert detect_secrets(spark, scanner, list(cases)) == list(cases.values())


def test_detects_unseen_keys_with_few_false_positives_on_identifiers_and_prose(
    spark, scanner, medium_dir
):
    rng = random.Random(7)
    base62 = string.ascii_letters + string.digits
    alphabets = (
        base62,
        base62 + "+/",
        base62[:26] + string.digits,
        base62[26:],
        "0123456789ABCDEF",
    )
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 50)))
        for alphabet in alphabets * 200
    ]
    modules = map(
        import_module,
        "ast asyncio builtins decimal inspect os socket ssl sqlite3 typing".split(),
    )
    identifiers = sorted(
        {name for module in modules for name in dir(module) if len(name) >= 16}
    )
    assert np.mean(list(map(bool, detect_secrets(spark, scanner, keys)))) > 0.95
    assert (
        len(identifiers) > 200
        and np.mean(list(map(bool, detect_secrets(spark, scanner, identifiers)))) < 0.03
    )
    prose_spans = detect_secrets(
        spark, scanner, [row["text"] for row in read_sample_rows(medium_dir)]
    )
    assert [
        span for spans in prose_spans for span in spans if span[0] == "random"
    ] == []


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark, scanner):
    texts = [f'é token = "{HEX}", {FAKE_KEY}.', *EDGE_CASE_TEXTS]
    assert per_text(spark, texts, scanner.redact("text", "#")) == [
        'é token = "#", #.',
        *EDGE_CASE_TEXTS,
    ]
    assert documents(spark, []).select(scanner.redact("text")).collect() == []


def test_untrained_scanner_reports_only_rule_matches(spark):
    untrained = train_scanner(
        create_dataframe(
            spark, [(None, True), ("word", None)], "token string, is_random boolean"
        )
    )
    assert detect_secrets(spark, untrained, [f"{FAKE_KEY} {HEX}"]) == [[("hex", HEX)]]


def test_report_hashes_only_rule_based_spans(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"documents": [(1, f"{FAKE_KEY} token={HEX}"), (2, None)]}
    )
    rule_spans = "assign:25:71,hex:31:71"
    assert to_sorted_tuples(reports.secret_spans(spark, data_dir)) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(rule_spans.encode()).hexdigest(),
            f"random:0:24,{rule_spans}",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_report_counts_and_hashes_full_match_spans(spark, tmp_path):
    rules = (
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )

    def summarize_matches(text: str) -> tuple:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        counts = (sum(span[1] == rank for span in spans) for rank in range(len(rules)))
        return (
            *counts,
            hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
        )

    rng = random.Random(9)
    special_chars = "== :'\"é.\n\t\0\N{GRINNING FACE}"
    parts = [
        HEX,
        HEX[:31],
        "1234567",
        "AKIA" + "Z" * 11,
        "Token=",
        "apikey",
        "PASSWD :",
        "secret",
        *special_chars,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(2000)),
    ]
    actual = to_sorted_tuples(
        reports.secret_spans(
            spark, write_tables(tmp_path, {"documents": enumerate(texts)})
        )
    )
    assert [row[1:5] for row in actual] == [
        summarize_matches(text or "") for text in texts
    ]
