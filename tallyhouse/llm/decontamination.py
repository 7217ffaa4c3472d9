"""Find benchmark passages in a training corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by its minimum k-gram hash, and adjacent windows usually share that
k-gram. Equal windows have equal fingerprints, so joining the corpus to the benchmark on fingerprint produces
no false negatives. Each hit is expanded to its surrounding windows, which are verified against the benchmark
by exact match. Everything runs in Spark SQL with a single scan of the corpus. As long as the benchmark's
fingerprints are small enough to broadcast, only hits are shuffled.

Items shorter than a window cannot be winnowed. They are matched in the same pass by an *anchor*, a hash of their
first words, and then verified like any other window.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from tallyhouse.llm.corpus import materialize_distinct_keys
from tallyhouse.operators.skew import attach
from tallyhouse.sources.scratch import materialize

# A word is a run of characters other than ASCII control characters, spaces and punctuation.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ANCHOR_WORDS = 3


def _tokenize(text: str) -> Column:
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD), 0)


def _winnow(texts: DataFrame, width: int, gram_words: int) -> DataFrame:
    """Explode ``words`` to one row per position ``start`` and fingerprint the ``width``-word window starting there.

    A text with no words still produces one row. ``is_new`` is true if the previous window did not select the same
    k-gram as its ``fingerprint``. In that case, ``context`` holds the words of all windows that could have selected it.
    """
    k = min(width, gram_words)
    grams_per_window = width - k + 1
    hashes = f"transform(sequence(1, size(words) - {k - 1}), i -> xxhash64(slice(words, i, {k})))"
    # The selection changes when the selected k-gram leaves the window or one with a smaller hash enters it.
    is_new = f"""CASE WHEN start + {width} > size(words) THEN false WHEN start = 0 THEN true
        ELSE grams[start - 1] <= fingerprint OR fingerprint < array_min(slice(grams, start, {grams_per_window})) END"""
    return (
        texts.withColumn("grams", F.expr(f"if(size(words) >= {width}, {hashes}, NULL)"))
        .withColumn(
            "start", F.expr("explode_outer(sequence(0, greatest(size(words) - 1, 0)))")
        )
        .withColumn(
            "fingerprint",
            F.expr(f"array_min(slice(grams, start + 1, {grams_per_window}))"),
        )
        .selectExpr(
            "*",
            f"{is_new} AS is_new",
            f"slice(words, start + 1, {width + grams_per_window - 1}) AS context",
        )
    )


def _anchor_hash_sql(n_words: int) -> str:
    return f"xxhash64({', '.join(f'get(words, start + {offset})' for offset in range(n_words))})"


def _with_short_item_candidates(
    positions: DataFrame, short_items: DataFrame
) -> DataFrame:
    """Add ``widths`` to the ``_winnow`` output: the lengths of short items that may start at each position, or null."""
    anchored = short_items.selectExpr(
        "words", "0 AS start", f"least(size(words), {_ANCHOR_WORDS}) AS n_words"
    )
    anchor_sizes = [
        row.n_words for row in anchored.select("n_words").distinct().collect()
    ]
    positions = positions.selectExpr(
        "*", *(f"{_anchor_hash_sql(size)} AS anchor_{size}" for size in anchor_sizes)
    )
    for size in anchor_sizes:
        anchors = anchored.filter(col("n_words") == size).groupBy(
            F.expr(f"{_anchor_hash_sql(size)} AS anchor_{size}")
        )
        widths = materialize_distinct_keys(
            anchors.agg(F.expr(f"collect_set(size(words)) AS widths_{size}"))
        )
        positions = positions.join(widths, f"anchor_{size}", "left")
    width_exprs = [
        *(f"widths_{size}" for size in anchor_sizes),
        "cast(NULL AS array<int>)",
    ]
    concat_sql = " || ".join(f"coalesce({expr}, array())" for expr in width_exprs)
    return positions.selectExpr(
        "*",
        f"if(coalesce({', '.join(width_exprs)}) IS NULL, NULL, {concat_sql}) AS widths",
    )


def _explode_windows(texts: DataFrame, words: str) -> DataFrame:
    """Explode ``words`` into sliding windows of ``width`` words, adding each one's ``offset`` and ``window`` text."""
    return (
        texts.filter(f"size({words}) >= width")
        .withColumn("offset", F.expr(f"explode(sequence(0, size({words}) - width))"))
        .withColumn(
            "window", F.expr(f"array_join(slice({words}, offset + 1, width), ' ')")
        )
    )


def _document_key() -> Column:
    """Build a join key that distinguishes different texts with the same id. Using a struct makes it null-safe."""
    return struct("doc_id", xxhash64("text").alias("edition"))


def _find_candidates(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Join the corpus and benchmark fingerprints in a single pass over ``docs``.

    Returns each row's length (doc, n_words), the candidate windows around its hits (doc, start, offset, width, window),
    and the benchmark windows (window, item_id).
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and k-grams need at least one word.")
    items = materialize(
        benchmark.select("item_id", _tokenize("text").alias("words"))
        .withColumn("width", least(F.size("words"), lit(window_words)))
        .filter("width > 0")
    )
    winnowed = _winnow(items, window_words, gram_words).filter("is_new")
    benchmark_fingerprints = materialize_distinct_keys(
        winnowed.select(col("fingerprint").alias("known"))
    )

    texts = docs.select(_document_key().alias("doc"), _tokenize("text").alias("words"))
    positions = _winnow(
        texts.withColumn("n_words", F.size("words").cast("long")),
        window_words,
        gram_words,
    )
    # Keep each text's first row as well as its hits, so that every text's word count reaches the result.
    is_hit = "known IS NOT NULL OR widths IS NOT NULL"
    candidates = materialize(
        _with_short_item_candidates(
            positions, items.filter(col("width") < window_words)
        )
        .filter("start = 0 OR widths IS NOT NULL OR is_new")
        .join(benchmark_fingerprints, F.expr("fingerprint = known"), "left")
        .filter(f"start = 0 OR {is_hit}")
        .selectExpr(
            "doc",
            "n_words",
            "start",
            "known",
            "widths",
            f"if({is_hit}, context, NULL) AS context",
        )
    )
    fingerprint_hits = candidates.filter("known IS NOT NULL").withColumn(
        "width", lit(window_words)
    )
    anchor_hits = candidates.withColumn("width", explode("widths")).withColumn(
        "context", F.expr("slice(context, 1, width)")
    )
    return (
        candidates.filter("start = 0").select("doc", "n_words"),
        _explode_windows(fingerprint_hits.unionByName(anchor_hits), "context"),
        _explode_windows(items, "words").select("window", "item_id"),
    )


def _verify_candidates(
    candidates: DataFrame, benchmark_windows: DataFrame
) -> DataFrame:
    return attach(
        candidates, benchmark_windows.select("window").distinct(), "window", "left_semi"
    )


def _collect_matched_items(hits: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Return (finding, item_ids) for each distinct set of matched windows.

    Documents that match the same windows, such as a prefix common to many items, share a single lookup.
    """
    hit_digests = hits.dropDuplicates(["finding"]).selectExpr(
        "finding", "explode(digests) AS digest"
    )
    item_digests = benchmark_windows.selectExpr(
        "sha1(window) AS digest", "item_id"
    ).distinct()
    item_ids = F.expr("sort_array(collect_set(item_id)) AS item_ids")
    return attach(hit_digests, item_digests, "digest").groupBy("finding").agg(item_ids)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, spans) for each row of ``docs``.

    A word is contaminated if it lies in a run of ``window_words`` words that also appears in a ``benchmark`` item
    (item_id, text), or in a complete occurrence of a shorter item. Matching ignores ASCII case and ASCII punctuation.
    ``spans`` holds the maximal runs (start, end) of contaminated words as end-exclusive word offsets, and
    ``item_ids`` holds the sorted ids of the matched items.

    Null and empty texts have no words. Each row is evaluated on its own text, including duplicate rows and rows
    with a null id. Duplicate items count once, and items with a null id match but are omitted from ``item_ids``.
    Texts are never truncated, and other columns are ignored. Empty ``docs`` produce no rows, and an empty
    benchmark produces no hits.
    """
    lengths, candidates, benchmark_windows = _find_candidates(
        docs, benchmark, window_words, gram_words
    )
    hits = materialize(
        _verify_candidates(candidates, benchmark_windows)
        .groupBy("doc")
        .agg(
            F.expr("collect_set(struct(start + offset AS start, width)) AS windows"),
            F.expr("sort_array(collect_set(sha1(window))) AS digests"),
        )
        .withColumn("finding", F.expr("sha1(array_join(digests, ''))"))
    )
    hits = attach(
        hits.drop("digests"), _collect_matched_items(hits, benchmark_windows), "finding"
    )
    hit_positions = (
        "flatten(transform(windows, w -> sequence(w.start, w.start + w.width - 1)))"
    )
    return (
        attach(lengths, hits, "doc", "left")
        .withColumn(
            "hit",
            F.expr(f"coalesce(sort_array(array_distinct({hit_positions})), array())"),
        )
        .selectExpr(
            "doc.doc_id",
            "n_words",
            "bigint(size(hit)) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            """zip_with(
                filter(hit, (word, i) -> get(hit, i - 1) IS DISTINCT FROM word - 1),
                filter(hit, (word, i) -> get(hit, i + 1) IS DISTINCT FROM word + 1),
                (head, tail) -> struct(head AS start, tail + 1 AS end)
            ) AS spans""",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_contamination`` would find no contaminated words.

    Each row is filtered on its own text, even if its id is null or duplicated.
    """
    _, candidates, benchmark_windows = _find_candidates(
        docs, benchmark, window_words, gram_words
    )
    contaminated_keys = materialize_distinct_keys(
        _verify_candidates(candidates, benchmark_windows).select("doc")
    )
    return docs.join(
        contaminated_keys, _document_key() == contaminated_keys["doc"], "left_anti"
    )
