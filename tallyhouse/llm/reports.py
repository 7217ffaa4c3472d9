"""One report per operator over a directory of corpus tables. Most reports return one row per document.

The directory contains ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding). Long results are reported as digests, so that two runs or two corpora can be
compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.collocations import rank_collocations, find_collocations
from tallyhouse.llm.columns import limit_arrow_batch_size
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language_id import train_language_model
from tallyhouse.llm.license_scan import scan_licenses
from tallyhouse.llm.order_minhash import signature_to_hex, signature
from tallyhouse.llm.packing import WINDOW, tokenize_and_split, place_pieces
from tallyhouse.llm.secret_scan import RULES, build_training_samples, train_scanner
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.substring_dedup import remove_repeated_spans
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.toxicity import sample_labelled_texts, train_on_documents
from tallyhouse.llm.whitening import fit_whitener, identity_error, is_finite
from tallyhouse.sources.scratch import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many of each document's words are in a 10-gram shared with a benchmark item, and which items match."""
    contamination = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Report each document's toxicity score and toxic spans. A third of the labels are ``held_out`` from training."""
    limit_arrow_batch_size(spark)
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(1, 3)
    model = train_on_documents(
        sample_labelled_texts(
            docs, read_table(spark, input_dir, "labels").filter(~held_out)
        )
    )
    return docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        "found.score",
        (col("found.score") >= threshold).cast("int").alias("predicted"),
        expr(
            "array_join(transform(found.spans, span -> concat(span.start, ':', span.end)), ',') AS spans"
        ),
    )


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode each text to packed ids and decode it, returning (doc_id, n_tokens, ids_sha256, decoded_sha256, ids)."""
    round_tripped = docs.select(
        "doc_id", codec.round_trip("text").alias("coded")
    ).select("doc_id", "coded.*")
    return round_tripped.select(
        "doc_id",
        expr("octet_length(ids) div 4 AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def byte_pair_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and the decoded text."""
    limit_arrow_batch_size(spark)
    codec = BytePairCodec.from_file(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return encode_and_decode(read_table(spark, input_dir, "documents"), codec).drop(
        "ids"
    )


def repeated_substrings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words 20-gram deduplication removes from each document, with a digest of the remaining text."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_spans(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's Order MinHash signature in hexadecimal."""
    return read_table(spark, input_dir, "documents").select(
        "doc_id", signature_to_hex(signature("text")).alias("fingerprint")
    )


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end, with counts and a digest of the fixed rules' full matches."""
    limit_arrow_batch_size(spark)
    docs = read_table(spark, input_dir, "documents")
    scanner = train_scanner(build_training_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select(
        "doc_id", scanner.scan("text", whole_matches=True).alias("spans")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's language and switch count. A quarter of the documents are ``held_out`` from training."""
    limit_arrow_batch_size(spark)
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_language_model(docs.filter(~held_out))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        expr("greatest(size(found.spans) - 1, 0) AS n_switches"),
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's licences, their most restrictive category, and the matched licence sentences."""
    scanned = read_table(spark, input_dir, "documents").select(
        "doc_id", inline(array(scan_licenses("text")))
    )
    return scanned.withColumns(
        {name: array_join(name, ",") for name in ("licenses", "sentences")}
    )


def stored_tokens(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's offset, length and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    docs = read_table(spark, input_dir, "documents")
    write_token_files(
        docs, token_dir, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    limit_arrow_batch_size(spark)
    groups = near_duplicate_groups(
        read_table(spark, input_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
    window: int = WINDOW,
) -> DataFrame:
    """Pack the corpus into sequences of up to ``window`` tokens, and report each piece's position and checksum."""
    docs = read_table(spark, input_dir, "documents")
    pieces = tokenize_and_split(
        docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id, window
    )
    return place_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        ),
        window,
    )


def top_collocations(
    spark: SparkSession, input_dir: str, min_count: int = 30, top_n: int = 2000
) -> DataFrame:
    """Report each language's highest-scoring collocations of two to four words.

    ``a`` is the phrase count, ``n`` the language's word count, and ``l`` and ``r`` count its weakest split's two parts.
    """
    collocations = find_collocations(
        read_table(spark, input_dir, "documents"), min_count=min_count
    )
    counts = [
        "frequency AS a",
        "left_frequency AS l",
        "right_frequency AS r",
        "lang_words AS n",
    ]
    return rank_collocations(collocations, top_n).selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *counts, "score"
    )


def whitened_embeddings(
    spark: SparkSession, input_dir: str, n_components: int = 8
) -> DataFrame:
    """Report the leading whitened components of each finite embedding, after quantizing it in steps of 1/1024.

    Each entry c becomes the integer x = floor(1024 * c) + 100000, and vectors for which this overflows 64 bits are
    dropped. For n vectors that sum to S, ``deviation`` is the exact sum of (n * x - S) ** 2, or null if it overflows
    64 bits. ``identity_error`` is measured on the whitened vectors themselves.
    """
    quantize_expr = "transform(embedding, c -> floor(1024 * double(c)) + 100000) AS x"
    embeddings = read_table(spark, input_dir, "embeddings").filter(
        is_finite("embedding")
    )
    in_range = (
        f"greatest(array_max(embedding), -array_min(embedding)) < {2.0**53 - 128}D"
    )
    vectors = materialize(
        embeddings.filter(in_range).selectExpr("vec_id", quantize_expr)
    )
    whitener = fit_whitener(vectors, "x", n_components)

    # With S = n * q + r, n * x - S = n * (x - q) - r overflows only if the deviation itself does.
    n = whitener.moments.n_vectors
    sums = whitener.moments.sums
    means = ", ".join(
        f"struct({total // n}L AS q, {total % n}L AS r)" for total in sums
    )
    diffs = f"""zip_with(x, cast(array({means}) AS array<struct<q: bigint, r: bigint>>),
                        (entry, mean) -> try_subtract(try_multiply({n}L, try_subtract(entry, mean.q)), mean.r))"""
    deviation = expr(
        f"aggregate({diffs}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap))) AS deviation"
    )
    whitened = materialize(
        vectors.select("vec_id", deviation, whitener.whiten("x").alias("components"))
    )
    return whitened.selectExpr(
        "*", "posexplode(components) AS (place, whitened)"
    ).select(
        "vec_id",
        expr("place + 1 AS component"),
        expr(f"{n}L AS n"),
        "deviation",
        "whitened",
        lit(whitener.explained)[col("place")].alias("explained"),
        lit(identity_error(whitened, "components")).alias("identity_error"),
    )
