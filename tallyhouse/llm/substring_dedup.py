"""Exact substring deduplication using suffix automata built over shards of a reference corpus.

The reference is sharded, each shard is compiled into a suffix automaton, and the automata are sent to the tasks
that stream text through them. Matching statistics then give the maximal repeated spans.

The corpus is matched against itself, so streaming all text through every shard would be quadratic. Instead, text is
routed by *anchor*, the minimum hash of a window's k-grams; identical windows have the same anchor. All windows with
the same anchor go to one shard, chosen by the anchor's first occurrence so that long passages stay contiguous.
A window whose anchor occurs only once has no duplicate and is skipped. Routing does not otherwise affect the result.

Windows with a high-frequency anchor are rerouted by their full hash. Only their first document is added to the
reference, and the rest are spread over as many tasks as needed, so no shard grows with the number of duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import substring_chunks as chunks
from tallyhouse.llm.columns import chunk_slices, sanitize_text
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.operators.skew import attach
from tallyhouse.sources.scratch import materialize, release, shuffle_cleanup

# Anchors that occur more often than this are treated as high-frequency.
MAX_COPIES = 32
# Bytes of reference text per automaton, and of streamed text per automaton replica (a lane).
SHARD_BYTES, LANE_BYTES = 128 << 10, 1 << 20
# Broadcast the automata when the reference text is at most this size; automaton size is linear in the text size.
# Above the threshold, each automaton is sent only to the tasks that hold text for its shard.
MAX_BROADCAST_BYTES = 4 << 20

_ANCHOR_WORDS = 8
# Sentinel route for passages that must be rerouted with longer anchors.
_COMMON = 0
_REPEATS = pa.schema(
    {"doc_id": pa.int64(), "edition": pa.int64(), "span": chunks.SPAN_TYPE}
)


def remove_repeated_spans(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove repeated spans and return (doc_id, text, n_words, n_removed, spans) for each row of ``docs``.

    A word is removed if it lies in a window of ``window_words`` consecutive words that also occurs earlier, either
    in a document with a smaller id or in the same document, so first occurrences are kept. Words are split on
    ASCII whitespace and compared exactly. ``spans`` holds the maximal (start, end) ranges of removed words,
    end exclusive, and ``text`` is the remaining text with its original whitespace.

    Null text is treated as empty. Rows that share an id are treated as copies of one document: each gets an output
    row, and none precedes another. Rows with a null id cannot be ordered and are passed through. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("edition"),
        lit(0).alias("origin"),
        sanitize_text("text").cast("binary").alias("text"),
    )
    with shuffle_cleanup(docs.sparkSession):
        routed = _route_passages(
            texts.where("doc_id IS NOT NULL"),
            window_words,
            min(_ANCHOR_WORDS, window_words),
        )
        rerouted = _route_passages(
            routed.where(col("route") == _COMMON).select(*chunks.PASSAGE_FIELDS),
            window_words,
            window_words,
        )
        repeats = _find_repeated_spans(
            routed.where(col("route") != _COMMON).union(rerouted), window_words
        )
        spans = materialize(
            repeats.groupBy("doc_id", "edition").agg(collect_set("span").alias("spans"))
        )
    release(routed, rerouted)

    texts_with_spans = texts.join(spans, ["doc_id", "edition"], "left").select(
        "doc_id", "text", "spans"
    )
    return _map_chunks(texts_with_spans, chunks.remove_spans, chunks.CLEANED_SCHEMA)


def _route_passages(passages: DataFrame, width: int, ngram_size: int) -> DataFrame:
    """Return the slices of ``passages`` whose anchors occur more than once, each with its ``route`` key."""
    anchors = materialize(
        _map_chunks(
            passages,
            lambda chunk: chunks.find_anchors(chunk, width, ngram_size),
            chunks.ANCHORS_SCHEMA,
        )
    )
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(
            expr("count(*) AS n"),
            expr("min(doc_id) AS first_doc"),
            expr("min(start div 4096) AS first_block"),
        )
        .where("n > 1")
    )
    route = "xxhash64(first_doc, first_block)"
    is_reference = "doc_id = first_doc"
    if ngram_size < width:
        # Any occurrence of a short anchor except the last may contain the first occurrence of a window.
        route = f"if(n > {MAX_COPIES}, {_COMMON}, {route})"
        is_reference = f"n > 2 OR {is_reference}"
    slices = materialize(
        attach(anchors, repeated_anchors, "anchor")
        .selectExpr(
            "doc_id",
            "origin",
            "start",
            "n_windows",
            f"{route} AS route",
            f"{is_reference} AS is_reference",
        )
        # A passage's anchors are scattered across tasks, so map-side aggregation would not reduce this shuffle.
        .repartition("doc_id", "origin")
        .groupBy("doc_id", "origin")
        .agg(expr("collect_set(struct(start, n_windows, route, is_reference)) AS cuts"))
    )
    release(anchors)
    joined = passages.join(slices.hint("merge"), ["doc_id", "origin"])
    routed = materialize(
        _map_chunks(
            joined,
            lambda chunk: chunks.slice_passages(chunk, width),
            chunks.ROUTED_SCHEMA,
        )
    )
    release(slices)
    return routed


def _find_repeated_spans(passages: DataFrame, width: int) -> DataFrame:
    """Build each shard's automaton, stream the shard's passages through it, and return the repeated spans."""
    reference_bytes = (
        passages.where("is_reference").selectExpr("sum(octet_length(text))").first()[0]
        or 1
    )
    passages = passages.withColumn(
        "shard", pmod("route", lit(-(-reference_bytes // SHARD_BYTES)))
    )

    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton()
        for doc_id, origin, text in sorted(
            set(chunks.as_tuples(shard.drop_columns("shard")))
        ):
            words = text.split()
            position = (doc_id << 32) + origin
            for start, end in _flags_to_spans(
                automaton.seen_earlier(words, position, width), 0, width
            ):
                automaton.add(words[start:end], position + start)
        return pa.table(
            {"shard": shard["shard"][:1], "automaton": [automaton.to_bytes()]}
        )

    def match_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for serialized, lane in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            automaton = SuffixAutomaton.from_bytes(serialized.as_py())
            repeats = []
            for doc_id, text_hash, origin, text in chunks.as_tuples(
                pa.RecordBatch.from_struct_array(lane.values)
            ):
                is_duplicate = automaton.seen_earlier(
                    text.split(), (doc_id << 32) + origin, width
                )
                for start, end in _flags_to_spans(is_duplicate, 1, width):
                    repeats.append((doc_id, text_hash, (origin + start, origin + end)))
            yield pa.RecordBatch.from_struct_array(
                pa.array(repeats, pa.struct(_REPEATS))
            )

    reference = passages.where("is_reference").select(
        "shard", "doc_id", "origin", "text"
    )
    automata = reference.groupBy("shard").applyInArrow(
        build_automaton, "shard bigint, automaton binary"
    )
    n_lanes = expr(f"sum(octet_length(text)) div {LANE_BYTES} + 1 AS n_lanes")
    skewed_shards = materialize(
        passages.groupBy("shard").agg(n_lanes).where("n_lanes > 1")
    )
    # Grouping by the bare shard column would reuse the join's partitioning and leave a skewed shard in one task.
    salted_key = expr(
        "struct(shard, coalesce(pmod(xxhash64(doc_id, origin), n_lanes), 0) AS number) AS lane"
    )
    passage_list = collect_list(struct(*chunks.PASSAGE_FIELDS)).alias("passages")
    lanes = (
        passages.join(skewed_shards, "shard", "left")
        .groupBy(salted_key)
        .agg(passage_list)
    )
    if reference_bytes <= MAX_BROADCAST_BYTES:
        joined = lanes.join(broadcast(automata), expr("lane.shard = shard"))
    else:
        salts = expr("explode(sequence(0L, coalesce(n_lanes, 1) - 1))")
        replicas = automata.join(skewed_shards, "shard", "left").withColumn(
            "number", salts
        )
        joined = lanes.join(
            replicas.selectExpr("struct(shard, number) AS lane", "automaton"), "lane"
        )
    return joined.select("automaton", "passages").mapInArrow(
        match_passages, from_arrow_schema(_REPEATS)
    )


def _flags_to_spans(flags: bytearray, value: int, width: int) -> list[tuple[int, int]]:
    """Return the merged word spans covered by windows whose flag equals ``value``."""
    return chunks.merge_spans(
        (run.start(), run.end() + width - 1)
        for run in re.finditer(b"%c+" % value, flags)
    )


def _map_chunks(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            transform(batch[chunk])
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        )

    return rows.mapInArrow(transform_batches, from_arrow_schema(schema))
