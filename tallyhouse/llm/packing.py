"""Pack documents into fixed-size training sequences with little padding and no unnecessary splits.

``tokenize_and_split`` encodes the texts and splits only those that exceed the context window. ``place_pieces`` packs
the pieces of the whole corpus using best-fit decreasing: Spark counts and numbers them by length, ``best_fit`` turns
the counts into an allocation plan, and a join assigns each piece its position. ``assemble_sequences`` then concatenates
the token ids of each sequence. Token ids are little-endian unsigned 32-bit integers throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.best_fit import WindowAllocation, plan_allocations
from tallyhouse.llm.columns import chunk_slices, sanitize_text
from tallyhouse.llm.text_encoder import TextEncoder
from tallyhouse.operators.skew import assign_consecutive_ids
from tallyhouse.sources.scratch import materialize

WINDOW = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODE_CHUNK_BYTES = 12 << 20
_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64())
    | {"ids": pa.binary()}
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and return its pieces as (doc_id, start, length, doc_tokens, ids).

    A document that fits in a window is one piece. Longer documents are split into full windows plus any remainder.
    ``start`` is the piece's token offset in the document, and ``doc_tokens`` is the document's token count. Null and
    empty texts yield only ``end_id``. Rows with null or duplicate ids are kept, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json, end_id)
            for rows in chunk_slices(batch["text"], _ENCODE_CHUNK_BYTES):
                encoded = pc.binary_join_element_wise(
                    encoder.encode(batch["text"][rows]), encoder.pack([end_id]), b""
                )
                yield _pieces(batch["doc_id"][rows], encoded, encoder.id_bytes, window)
        pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(tokenize_partition, from_arrow_schema(_PIECES_SCHEMA))


def _pieces(
    doc_ids: pa.Array, encoded: pa.BinaryArray, id_bytes: int, window: int
) -> pa.RecordBatch:
    doc_tokens = pc.binary_length(encoded).to_numpy().astype(np.int64) // id_bytes
    n_pieces = -(-doc_tokens // window)
    doc_idx = np.repeat(np.arange(len(doc_ids)), n_pieces)
    start = (
        np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
    ) * window
    length = np.minimum(doc_tokens[doc_idx] - start, window)
    # The documents' token ids are contiguous in the buffer, so splitting them only requires new offsets.
    token_ids = np.frombuffer(
        encoded.buffers()[2], f"<u{id_bytes}", doc_tokens.sum()
    ).astype(_TOKEN_ID_DTYPE)
    offsets = np.r_[0, np.cumsum(length)] * _TOKEN_ID_DTYPE.itemsize
    ids = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_idx),
        [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)],
    )
    return pa.record_batch(
        [
            doc_ids.take(doc_idx),
            start,
            length,
            doc_tokens[doc_idx],
            ids.cast(pa.binary()),
        ],
        _PIECES_SCHEMA,
    )


def place_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign each piece (doc_id, start, length, ...) a ``sequence_id`` and an ``offset`` in it, both gapless from 0.

    Existing columns with those two names are replaced, and all others are preserved. Pieces of equal length are ordered
    by ``doc_id``, ``start`` and a hash of the whole row, so the result is independent of row order and partitioning.
    Duplicate rows are all placed, and empty input gives empty output. Raises ``ValueError`` if a piece's length is null
    or outside the range 1 to ``window``.
    """
    payload = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        payload.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("row")
        )
    )
    sort_keys = materialized.select(
        "piece.length",
        "piece.doc_id",
        "piece.start",
        xxhash64("piece").alias("tie"),
        "row",
    )
    counts = dict(
        sort_keys.groupBy(coalesce("length", lit(0))).count().take(window + 1)
    )
    allocations = np.array(list(plan_allocations(counts, window)), np.int64).reshape(
        -1, len(WindowAllocation._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(allocations.T), WindowAllocation._fields)
    )

    # Sort only the key columns. Range partitioning on them avoids skew even when most pieces have the same length.
    sort_order = [desc("length"), "doc_id", "start", "tie", "row"]
    numbered, _ = assign_consecutive_ids(
        materialize(sort_keys), sort_order, "number", after=-1
    )
    placements = (
        numbered.join(broadcast(plan), "length")
        .withColumn("turn", expr("number - first_piece"))
        .where("turn >= 0 AND turn < n_pieces")
        .selectExpr(
            "row",
            "first_window + turn div per_window AS sequence_id",
            "first_offset + turn % per_window * length AS offset",
        )
    )
    return materialized.join(placements, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Split documents with ``tokenize_and_split`` and assign the pieces to sequences with ``place_pieces``."""
    return place_pieces(
        tokenize_and_split(docs, tokenizer_path, end_id, window), window
    )


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into (sequence_id, n_tokens, ids, pieces) rows.

    ``ids`` is padded to ``window`` with ``pad_id``, unless ``n_tokens`` is a power of two: such sequences stack into
    full batches without padding. ``pieces`` lists (offset, length, doc_id, start) in order, for attention masks.
    """
    pad_hex = np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()
    n_padding = f"if(bit_count(n_tokens) = 1, 0, int({window} - n_tokens))"
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(
            expr("sum(length) AS n_tokens"),
            expr(
                "sort_array(collect_list(struct(offset, length, doc_id, start, ids))) AS parts"
            ),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"aggregate(parts.ids, X'', (head, ids) -> head || ids) || unhex(repeat('{pad_hex}', {n_padding})) AS ids",
            "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.start)) AS pieces",
        )
    )
