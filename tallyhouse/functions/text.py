"""Text normalization and tokenization shared by document indexing and search queries."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    trim,
    when,
)

# English stop words, excluded from both the index and queries.
STOP_WORDS = "a an and are as at be by for from in is it of on or other than that the this to with".split()

# Listing a-z first avoids the much slower Unicode category lookup for most letters.
_WORD_CHARACTER = r"[a-z\p{L}\p{N}]"
_WORD = rf"(?<!{_WORD_CHARACTER})(?!(?:{'|'.join(STOP_WORDS)})(?!{_WORD_CHARACTER})){_WORD_CHARACTER}+"


@cache
def _accent_table() -> tuple[str, str]:
    """Return the accented lowercase Latin letters and their NFD base letters, as arguments for ``translate``."""
    latin = (
        chr(code)
        for code in range(0xC0, 0x1F00)
        if unicodedata.name(chr(code), "").startswith("LATIN SMALL")
    )
    base_letters = {letter: unicodedata.normalize("NFD", letter)[0] for letter in latin}
    accented = [letter for letter, base in base_letters.items() if base != letter]
    return "".join(accented), "".join(base_letters[letter] for letter in accented)


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase the text and strip precomposed and combining accents from Latin letters."""
    lowered = lower(text)
    unaccented = regexp_replace(
        translate(lowered, *_accent_table()), r"(?=\p{M})(?<=\p{IsLatin})\p{M}+", ""
    )
    return when(octet_length(text) == length(text), lowered).otherwise(unaccented)


def words(text: Column) -> Column:
    """Extract case- and accent-folded alphanumeric tokens in order, excluding stop words."""
    return regexp_extract_all(fold_case_and_accents(text), lit(_WORD), 0)


def singular(word: Column) -> Column:
    """Singularize an English word longer than three characters: "berries" and "ropes", but not "glass" or "cactus"."""
    stripped = regexp_replace(
        regexp_replace(word, "(?<![ae])ies$", "y"), "(?<![us])s$", ""
    )
    return when(word.endswith("s") & (length(word) > 3), stripped).otherwise(word)


def terms(text: Column) -> Column:
    """Extract search terms from the text, preserving order and duplicates."""
    return transform(words(text), singular)


def wording(text: Column) -> Column:
    """Lowercase the text and collapse whitespace, for comparing full descriptions."""
    return trim(regexp_replace(lower(text), r"[ \t\n\r]+", " "))


def xml_escape(text: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` as XML entities."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(character), lit(entity))
    return text
