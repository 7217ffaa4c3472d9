"""Small test corpora and helpers for the training-data operators. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.llm.crf import ChainCrf
from tallyhouse.llm.words import Features, Words
from tests.support import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "12 34",
    "a",
    "Two words",
    "Ünïcode \N{NO-BREAK SPACE}ǅ ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} 部品 \N{GRINNING FACE} nul\0byte\x1c\x85end ",
]

# Column names that the operators use internally.
_COLLIDING_NAMES = """
    anchor bucket component_id count doc draw edition fingerprint found ids item_id label mask node origin route row
    score shard span spans start token width window words
"""


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words. Repeated n-grams are rare at the default vocabulary size."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text, lang) DataFrame with extra columns to expose name collisions."""
    docs = create_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    ).repartition(3)
    return docs.withColumns(dict.fromkeys(_COLLIDING_NAMES.split(), lit("extra")))


def per_text(spark: SparkSession, texts: Iterable[str | None], expr: Column) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    table = (
        documents(spark, enumerate(texts))
        .select("doc_id", expr.alias("result"))
        .toArrow()
        .sort_by("doc_id")
    )
    return table["result"].to_pylist()


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def runs(positions: Iterable[int]) -> list[dict]:
    """Merge consecutive word positions into half-open spans."""
    spans: list[dict] = []
    for pos in sorted(positions):
        if spans and spans[-1]["end"] == pos:
            spans[-1]["end"] += 1
        else:
            spans.append({"start": pos, "end": pos + 1})
    return spans


def brute_force_marginals(
    crf: ChainCrf, text: str, featurize: Callable[[Words], Features]
) -> tuple[Words, np.ndarray]:
    """Return a short text's words and their label marginals, computed by enumerating all label sequences."""
    words = Words([text])
    scores = crf.form_scores(featurize(words), words.n_forms)[:, words.form]
    marginals = np.zeros_like(scores)
    for path in product(range(len(scores)), repeat=len(words.form)):
        indices = list(path), range(len(path))
        marginals[indices] += np.exp(
            scores[indices].sum()
            + sum(crf.transitions[pair] for pair in pairwise(path))
        )
    return words, marginals / marginals.sum(axis=0)


def canonicalize_rows(rows: DataFrame | Iterable[tuple]) -> list[str]:
    """Return sorted row reprs for order-independent comparison that handles nulls and nested values."""
    row_tuples = (
        [tuple(row.values()) for row in rows.toArrow().to_pylist()]
        if isinstance(rows, DataFrame)
        else rows
    )
    return sorted(map(repr, row_tuples))
