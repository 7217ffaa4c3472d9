"""Store a tokenized corpus as compressed binary files with random access to individual documents.

Each file holds a range of ``doc_id`` in ascending order, in the Zstandard seekable format: one frame of token ids
per document, then a frame with all of the file's ``doc_id`` values as little-endian 64-bit integers, then the seek
table. ``manifest.parquet`` lists the files, their ``doc_id`` ranges and their token id width.

Every task attempt writes to a unique file name, and Spark commits the manifest rows of only one attempt per task.
Files orphaned by a lost executor are therefore never listed or read. The folder must be accessible to PyArrow from
all executors, for example on HDFS, an object store or a shared mount.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.columns import chunk_slices, sanitize_text
from tallyhouse.llm.seekable_zstd import FrameReader, FrameWriter
from tallyhouse.llm.text_encoder import TextEncoder
from tallyhouse.operators.skew import running_sum
from tallyhouse.sources import folders
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import table_path

_ENCODE_CHUNK_BYTES = 12 << 20
_FILES_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(
        ("first_doc_id", "last_doc_id", "n_docs", "n_tokens", "id_bytes"), pa.int64()
    )
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    text_bytes_per_file: int = 40 << 20,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the ids to ``folder``, which must not contain a manifest.

    Null and empty texts are stored as just the EOS token. Rows with a duplicate ``doc_id`` are all stored, ordered
    by text hash. Rows with a null id are dropped because they could never be looked up. Empty input produces
    an empty manifest. Each text is stored as one frame regardless of length, and other columns are ignored.
    """
    spark = docs.sparkSession
    if any(
        name.endswith(".parquet")
        for name in folders.list_names(spark, table_path(folder, "manifest"))
    ):
        raise FileExistsError(f"{folder} already holds token files.")
    folders.make_folder(spark, folder)
    folder_uri = folders.to_qualified_uri(spark, folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = TextEncoder(tokenizer_json, eos_id)
        doc_ids = []
        n_bytes = 0
        name = f"{first_batch['doc_id'][0].as_py():020d}-{uuid4().hex}.tokens.zst"
        eos_bytes = encoder.pack([eos_id])
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        with filesystem.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            writer = FrameWriter(stream)
            for batch in chain([first_batch], batches):
                doc_ids += batch["doc_id"].to_pylist()
                for chunk in chunk_slices(batch["text"], _ENCODE_CHUNK_BYTES):
                    for ids in encoder.encode(batch["text"][chunk]).to_numpy(
                        zero_copy_only=False
                    ):
                        writer.append(ids + eos_bytes)
                        n_bytes += len(ids + eos_bytes)
            writer.append(np.array(doc_ids, "<i8").tobytes())
            writer.finish()
        pa.default_memory_pool().release_unused()
        entry = (
            name,
            doc_ids[0],
            doc_ids[-1],
            len(doc_ids),
            n_bytes // encoder.id_bytes,
            encoder.id_bytes,
        )
        yield pa.record_batch([[value] for value in entry], _FILES_SCHEMA)

    valid_docs = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), "text"
    )
    text_bytes = (
        valid_docs.selectExpr("sum(coalesce(octet_length(text), 0) + 64)").first()[0]
        or 1
    )
    sort_keys = ("doc_id", xxhash64("text"))
    partitioned = valid_docs.repartitionByRange(
        -(-text_bytes // text_bytes_per_file), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    texts = partitioned.withColumn("text", sanitize_text("text"))
    written_files = materialize(
        texts.mapInArrow(write_partition, from_arrow_schema(_FILES_SCHEMA))
    )
    manifest = running_sum(
        written_files,
        [],
        ["first_doc_id", "last_doc_id", "file"],
        col("n_tokens"),
        "start",
    )
    manifest.withColumn("start", expr("start - n_tokens")).write.mode("append").parquet(
        table_path(folder, "manifest")
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for all stored documents, or only for those in ``doc_ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned 32-bit
    integers. Only the files and frames of the requested documents are read. A corrupt frame fails the job.
    """
    folder_uri = folders.to_qualified_uri(spark, folder)
    requested_ids = None if doc_ids is None else np.unique(np.array(doc_ids, np.int64))

    def prune_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch["first_doc_id"].to_numpy()
            last = batch["last_doc_id"].to_numpy()
            yield batch.filter(
                np.searchsorted(requested_ids, first)
                < np.searchsorted(requested_ids, last, "right")
            )

    def read_file(entry: dict) -> Iterator[tuple]:
        filesystem, root = fs.FileSystem.from_uri(folder_uri)
        with filesystem.open_input_file(f"{root}/{entry['file']}") as stream:
            reader = FrameReader(stream)
            stored_ids = np.frombuffer(reader.read(entry["n_docs"]), "<i8")
            n_tokens = reader.sizes[:-1] // entry["id_bytes"]
            starts = entry["start"] + np.cumsum(n_tokens) - n_tokens
            for frame in (
                range(len(stored_ids))
                if requested_ids is None
                else np.flatnonzero(np.isin(stored_ids, requested_ids))
            ):
                token_ids = np.frombuffer(reader.read(frame), f"<u{entry['id_bytes']}")
                yield stored_ids[frame], starts[frame], n_tokens[
                    frame
                ], token_ids.astype("<u4").tobytes()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for documents in batched(read_file(entry), 256):
                yield pa.record_batch(
                    list(map(list, zip(*documents))), _DOCUMENTS_SCHEMA
                )

    manifest = spark.read.parquet(table_path(folder, "manifest"))
    if requested_ids is not None:
        # Each file in the manifest gets a task, so prune unneeded files first.
        manifest = materialize(manifest.mapInArrow(prune_files, manifest.schema))
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_files, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )
