"""Order MinHash signatures (Marçais, DeBlasio, Pandey and Kingsford, 2019), in Spark SQL.

A text is treated as a sequence of word k-mers, with repeated k-mers numbered by occurrence to make them unique.
For each of several hash permutations, the lowest-ranked k-mers are restored to text order and hashed as a tuple.
Two texts match on a tuple only if they share those k-mers *and* their order, so the fraction of matching tuples
decreases with edit distance even where plain MinHash would see identical sets.

The permutations are rotations of one hash: permutation j ranks k-mers by their distance past the j-th of evenly spaced
origins on the hash ring. Each permutation is uniformly random, and a single sort covers all of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import let

# Split words on ASCII whitespace. Chinese and Japanese are written without spaces, so each character is a word.
_WORD = r"[^\s\x{2E80}-\x{9FFF}]+|\S"

# Each sortable entry is one long: a hash in the high 32 bits, then a 1-based text position. Position 0 marks an origin.
_POSITION_MASK = (1 << 32) - 1


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_POSITION_MASK) + position


def _place(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK).cast("int")


def _kmers(words: Column, size: int) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - size + 1, lit(1)))
    return transform(starts, lambda start: xxhash64(F.slice(words, start, size)))


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Return a packed entry for each k-mer, rehashing repeats with their number of prior occurrences."""

    def rehash_repeat(ordered: Column, entry: Column, index: Column) -> Column:
        def is_repeat(distance: Column | int) -> Column:
            return get(ordered, index - distance) >= entry.bitwiseAND(~_POSITION_MASK)

        # Equal k-mers are adjacent and in text order, so a binary search counts the prior occurrences.
        strides = transform(
            sequence(floor(log2(index)), lit(0)), lambda bit: F.pow(2, bit).cast("int")
        )
        n_prior = aggregate(
            strides,
            lit(0),
            lambda n, stride: when(is_repeat(n + stride), n + stride).otherwise(n),
        )
        return when(
            is_repeat(1),
            _pack_hash_and_position(
                xxhash64(shiftright(entry, 32), n_prior), _place(entry)
            ),
        ).otherwise(entry)

    entries = sort_array(
        transform(kmers, lambda kmer, index: _pack_hash_and_position(kmer, index + 1))
    )
    return let(
        entries,
        lambda ordered: transform(
            ordered, lambda entry, index: rehash_repeat(ordered, entry, index)
        ),
    )


def _minhash_tuples(kmers: Column, n_tuples: int, tuple_size: int) -> Column:
    origins = transform(
        sequence(lit(0), lit(n_tuples - 1)),
        lambda rotation: shiftleft(
            rotation.cast("long") * ((1 << 32) // n_tuples) - (1 << 31), 32
        ),
    )

    def build_signature(ring: Column) -> Column:
        origin_indices = F.filter(
            sequence(lit(0), F.size(ring) - 1), lambda index: ring[index] == 0
        )
        steps = sequence(lit(0), least(F.size(kmers), lit(tuple_size)) - 1)

        def hash_tuple(positions: Column, start: Column) -> Column:
            selected = sort_array(
                transform(
                    steps, lambda step: positions[(start + step) % F.size(positions)]
                )
            )
            return F.hash(transform(selected, lambda position: kmers[position - 1]))

        return let(
            array_remove(ring, 0),
            lambda positions: transform(
                origin_indices,
                lambda index, rotation: hash_tuple(positions, index - rotation),
            ),
        )

    return let(
        transform(sort_array(concat(_hash_kmer_occurrences(kmers), origins)), _place),
        build_signature,
    )


def signature(
    text: Column | str, kmer_words: int = 3, n_tuples: int = 64, tuple_size: int = 2
) -> Column:
    """Compute each text's Order MinHash signature as an array of ``n_tuples`` integers.

    A text with fewer than ``kmer_words`` words is a single k-mer; null, empty and blank texts share one signature.
    Hash ties are broken by text position. A text of n words takes O(n log n) time and needs no shuffle.
    The result depends only on the full text, regardless of its length, row or table. Empty tables are supported.
    """
    if min(kmer_words, n_tuples, tuple_size) < 1:
        raise ValueError("K-mers, tuples and signatures need a size of at least 1.")
    words = regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)
    kmers = let(words, lambda bound_words: _kmers(bound_words, kmer_words))
    return let(
        kmers, lambda bound_kmers: _minhash_tuples(bound_kmers, n_tuples, tuple_size)
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching tuples in two signatures, from 0 to 1, or null if either is null."""
    n_matches = aggregate(
        zip_with(left, right, lambda a, b: (a == b).cast("int")),
        lit(0),
        lambda acc, x: acc + x,
    )
    return n_matches / F.size(left)


def signature_to_hex(tuple_hashes: Column | str) -> Column:
    """Format a signature as a string with eight lowercase hexadecimal digits per tuple."""
    digits = transform(
        tuple_hashes,
        lambda x: lpad(F.hex(x.cast("long").bitwiseAND(_POSITION_MASK)), 8, "0"),
    )
    return lower(array_join(digits, ""))
