"""Detect credentials in text using regex rules and a statistical randomness score.

Two character-level Markov models are trained on labelled samples: one on random strings and one on ordinary words
and identifiers. A long token is flagged as a secret if it is much more likely under the random model.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    substring,
    translate,
    unhex,
    upper,
)

from tallyhouse.llm.columns import map_values, sanitize_text
from tallyhouse.llm.corpus import sample_truncated_texts

# Secret kind -> (regex, minimum secret length). The last capture group is the secret.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*RULES, "random")

# Words common in source code identifiers, so that training on a prose-only corpus does not make all code look random.
_IDENTIFIER_WORDS = """
    abstract access account add adapter application array async attribute auth background batch block buffer build
    cache callback category change check child class click client column command component config connection content
    context controller count create current customer database date default delete description directory display
    document download element enable error event exception execute export factory field file filter format function
    get global group handler header height helper http image index input instance interface item java job json key
    layout length library limit link list load local lookup manager map max message method model module name network
    next node number object offset option order output package page parameter path payment pixel policy process
    product project property provider query queue quick read remove request resource response result row schema search
    server service session set size source start state stream string system table task test text thread time type
    update url user util valid value vector version view width window work wrapper write xml year zero zone
"""

# Token characters grouped by class. Any other character is a token boundary and is mapped to a space.
_CHAR_CLASSES = (
    " ",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    string.digits,
    "/_-",
    "+",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_BYTE_TO_INDEX = np.array([max(_ALPHABET.find(chr(byte)), 0) for byte in range(256)])
_TOKEN = "[A-Za-z0-9+/_-]"


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets in text columns.

    ``log_ratio[a, b, c]`` is the log-likelihood ratio (random vs. ordinary, in nats) of character c following a and b.
    A token is flagged if it has at least ``min_length`` characters, contains a letter, and has a log-likelihood
    ratio of at least ``min_ratio + min_ratio_per_char * len(token)``.
    """

    log_ratio: np.ndarray
    min_length: int = 16
    min_ratio: float = 6.0
    min_ratio_per_char: float = 0.3

    def scan(self, text: Column | str, whole_matches: bool = False) -> Column:
        """Return each text's secret spans (kind, start, end) in code points, sorted by start, then ``KINDS`` order.

        Each rule reports its leftmost non-overlapping matches. The models add spans of kind ``random`` for tokens
        that no rule covers. Null and empty texts have no spans. An ``assign`` span covers the assigned value, or the
        full match including the key name if ``whole_matches`` is set.
        Texts are scanned in full, and the result depends only on the text, not on its row or DataFrame. Empty
        DataFrames are supported.
        """
        return_type = "array<struct<kind: string, start: int, end: int>>"
        return map_values(
            sanitize_text(text),
            lambda texts: [self._spans(t, whole_matches) for t in texts],
            return_type,
        )

    def redact(self, text: Column | str, placeholder: str = "[REDACTED]") -> Column:
        """Replace each secret with ``placeholder``, merging overlapping spans. Nulls are preserved."""

        def redact_text(text: str) -> str | None:
            parts, cursor = [], 0
            for _, start, end in self._spans(text):
                if start >= cursor:
                    parts += [text[cursor:start], placeholder]
                cursor = max(cursor, end)
            return "".join([*parts, text[cursor:]]) if parts else None

        # Unchanged texts are returned as null to avoid serializing them back from the Python worker.
        return coalesce(
            map_values(
                sanitize_text(text),
                lambda texts: list(map(redact_text, texts)),
                "string",
            ),
            text,
        )

    def ratio(self, token: str) -> float:
        """Return the token's log-likelihood ratio. Positive values favour the random model."""
        char_ids = _BYTE_TO_INDEX[np.frombuffer(f"  {token}".encode(), np.uint8)]
        return float(self.log_ratio[char_ids[:-2], char_ids[1:-1], char_ids[2:]].sum())

    def _spans(
        self, text: str, whole_matches: bool = False
    ) -> list[tuple[str, int, int]]:
        rule_spans = sorted(
            (match.start(0 if whole_matches else 1), kind_idx, match.end(1))
            for kind_idx, (pattern, min_length) in enumerate(RULES.values())
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        )
        max_ends = [0, *accumulate((end for _, _, end in rule_spans), max)]
        model_spans = [
            (start, len(RULES), end)
            for start, end in self._random_tokens(text)
            if max_ends[bisect_left(rule_spans, (start + 1,))] < end
        ]
        return [
            (KINDS[kind_idx], start, end)
            for start, kind_idx, end in sorted(rule_spans + model_spans)
        ]

    def _random_tokens(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(
            f"(?<!{_TOKEN})({_TOKEN}{{{self.min_length},}})(?:==?(?!{_TOKEN}))?", text
        ):
            token = match[1]
            has_letter = token.lower() != token.upper()
            if has_letter and self.ratio(
                token
            ) >= self.min_ratio + self.min_ratio_per_char * len(token):
                yield match.span()


def train_scanner(samples: DataFrame) -> SecretScanner:
    """Train both Markov models on all ``samples`` (token, is_random), ignoring rows with nulls.

    Only character trigram counts are collected to the driver. With no samples the two models are identical, so only
    the regex rules produce matches.
    """
    padded = concat(lit("  "), regexp_replace("token", f"[^{_TOKEN[1:]}", " "))
    trigrams = (
        samples.filter("token != '' AND is_random IS NOT NULL")
        .select(col("is_random").cast("int"), padded.alias("token"))
        .selectExpr(
            "is_random", "explode(regexp_extract_all(token, '(?=(...))', 1)) AS triple"
        )
        .groupBy("is_random", "triple")
        .count()
        .toArrow()
    )
    char_ids = _BYTE_TO_INDEX[
        np.frombuffer("".join(trigrams["triple"].to_pylist()).encode(), np.uint8)
    ].reshape(-1, 3)
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    counts[trigrams["is_random"].to_numpy(), *char_ids.T] = trigrams["count"].to_numpy()
    ordinary_probs, random_probs = map(_fit_markov_model, counts)
    return SecretScanner(np.log(random_probs / ordinary_probs).astype(np.float32))


def _fit_markov_model(triples: np.ndarray) -> np.ndarray:
    """Estimate P(c | a, b), smoothed towards P(c | b), which is in turn smoothed towards a character-class model."""

    def smooth(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
        return (counts + 200 * prior) / (counts.sum(axis=-1, keepdims=True) + 200)

    one_hot = np.array(
        [[char in char_class for char_class in _CHAR_CLASSES] for char in _ALPHABET],
        float,
    )
    sizes = one_hot.sum(axis=0)
    bigrams = triples.sum(axis=0)
    class_probs = (
        one_hot
        @ (smooth(one_hot.T @ bigrams @ one_hot, sizes / sizes.sum()) / sizes)
        @ one_hot.T
    )
    # Interpolate with the class model at a fixed weight so unseen but pronounceable words avoid near-zero probability.
    return 0.7 * smooth(triples, smooth(bigrams, class_probs)) + 0.3 * class_probs


def build_training_samples(
    docs: DataFrame,
    max_texts: int = 400,
    max_length: int = 2000,
    n_synthetic: int = 12_000,
) -> DataFrame:
    """Build labelled samples (token, is_random) from an unlabelled corpus.

    Negative samples are the words of up to ``max_texts`` texts truncated to ``max_length`` characters, excluding rule
    matches, plus ``n_synthetic`` generated identifiers in common naming styles. Positive samples are ``n_synthetic``
    hash digests in encodings commonly used for keys.
    """
    texts = sample_truncated_texts(
        docs.select(lit(0).alias("label"), "text"), max_texts, max_length
    )
    redacted_text = regexp_replace(
        "text", "|".join(pattern for pattern, _ in RULES.values()), " "
    )
    words = texts.select(
        explode(regexp_extract_all(redacted_text, lit(f"{_TOKEN}{{4,}}"), 0)).alias(
            "token"
        )
    )

    def choose_by_hash(choices: Column, salt: int) -> Column:
        return choices[pmod(F.hash("id", lit(salt)), size(choices))]

    vocab = split(lit(" ".join(_IDENTIFIER_WORDS.split())), " ")
    number = choose_by_hash(
        array(col("id") % 10, col("id") % 100, 2000 + col("id") % 30, *[lit(None)] * 9),
        3,
    )
    phrase = concat_ws(
        " ",
        choose_by_hash(vocab, 0),
        choose_by_hash(vocab, 1),
        number,
        choose_by_hash(vocab, 2),
    )
    styles = [
        (initcap(phrase), ""),
        (upper(phrase), "_"),
        *((phrase, sep) for sep in ("", "_", "-", "/")),
    ]
    identifier = choose_by_hash(
        array(*(translate(cased, " ", sep) for cased, sep in styles)), 4
    )

    digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(digest))
    url_safe = translate(base64, "+/", "-_")
    base62 = translate(base64, "+/", "")
    encodings = (
        digest,
        upper(digest),
        base64,
        url_safe,
        base62,
        lower(base62),
        upper(base62),
    )
    key = substring(choose_by_hash(array(*encodings), 5), 1, 32)

    ids = docs.sparkSession.range(n_synthetic, numPartitions=2)
    negatives = (
        words.distinct()
        .union(ids.select(identifier))
        .withColumn("is_random", lit(False))
    )
    return negatives.union(ids.select(key, lit(True)))
