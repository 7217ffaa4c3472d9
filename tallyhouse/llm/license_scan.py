"""Sentence-based licence detection (German, Manabe and Inoue, 2010), in Spark SQL and without a shuffle.

Each text is split into sentences, each sentence is normalised and mapped to the ids of the known licence sentences it
contains, and the id sequence is matched against ordered rules. A notice with an added, missing or reordered clause
matches no rule and is reported as unknown, not as the licence it resembles.

Misclassifying restricted text as free is the costly error, so a sentence that names a licence must match word for word,
and any legal wording not covered by a rule makes the category unknown. Full licence texts are the exception: they are
matched by their title and last sentence, and the body is checked only for explicit restrictions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from tallyhouse.llm import license_rules
from tallyhouse.llm.columns import let
from tallyhouse.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    LEGAL_WORD,
    NEGATION,
    ALL_RIGHTS_RESERVED,
    RULES,
    SENTENCES,
)

# Sentence ids for unrecognised legal wording, licence restrictions, and all other sentences.
UNKNOWN = "Unknown"
RESTRICTION = "Restriction"
_PROSE = "Prose"

# Sentence boundaries: terminal punctuation (except in abbreviations), a line of only comment markers, the colon before
# a list of conditions, or a capitalised grant after a line break or any full stop. Other line breaks are just wrapping.
_COMMENT_MARKERS = r"[ \t\r#*/;%-]*"
_SENTENCE_END = (
    rf"[.!?](?<!\b(?i:v|ver|inc|ltd|co|corp|\p{{L}})\.)\s|\n{_COMMENT_MARKERS}\n|:(?<=(?i:that|met|conditions|restrictions):)"
    rf"|[.\n](?<!\p{{Lu}}\s{{1,2}}){_COMMENT_MARKERS}(?=(?:R(?i:eleased)|L(?i:icensed)) (?i:under))"
)
_NORMALIZATION_RULES = (
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (NEGATION, "not"),
)


def _has_license_keyword(lowered: Column) -> Column:
    return reduce(or_, map(lowered.contains, LICENSE_KEYWORDS))


def _normalize_sentence(sentence: Column) -> Column:
    return trim(
        reduce(
            lambda text, rule: regexp_replace(text, *rule),
            _NORMALIZATION_RULES,
            lower(sentence),
        )
    )


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the ids of the known sentences found in a normalised sentence, ordered by match position."""
    positions = array(
        *(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b"))
            for pattern in SENTENCES.values()
        )
    )
    names = split(lit(" ".join(SENTENCES)), " ")
    matches = zip_with(
        positions,
        names,
        lambda position, name: struct(position.alias("place"), name.alias("id")),
    )
    matched_ids = sort_array(F.filter(matches, lambda match: match.place > 0))["id"]
    fallback = array(when(sentence.rlike(LEGAL_WORD), UNKNOWN).otherwise(_PROSE))

    def append_flags(ids: Column) -> Column:
        is_grant = exists(
            ids, lambda name: name.startswith("Under:") | (name == "PublicDomain")
        )
        has_extra_words = regexp_replace(
            sentence, rf"\b(?:{license_rules.GRANT_PART})\b", ""
        ).rlike(r"\p{L}")
        flags = when(is_grant & has_extra_words, UNKNOWN), when(
            sentence.rlike(license_rules.RESTRICTION), RESTRICTION
        )
        return concat(
            when(size(ids) > 0, ids).otherwise(fallback), array_compact(array(*flags))
        )

    return let(when(_has_license_keyword(sentence), matched_ids), append_flags)


def _map_literal(entries: Mapping[str, object]) -> Column:
    return str_to_map(
        lit(",".join(f"{key}={value}" for key, value in entries.items())),
        lit(","),
        lit("="),
    )


def _classify_licenses(sequence: Column) -> Column:
    license_by_rule = _map_literal({sentences: spdx for spdx, _, sentences in RULES})
    categories = {spdx: category for spdx, category, _ in RULES} | {
        ALL_RIGHTS_RESERVED: CATEGORIES[-1]
    }
    strictness_by_license = _map_literal(
        {spdx: CATEGORIES.index(category) for spdx, category in categories.items()}
    )
    legal_ids = array_remove(sequence, _PROSE)

    joined_ids = regexp_replace(
        array_join(sequence, " "), r"@(\S++)[^@]* TextEnd", "Text:$1"
    )
    # "All rights reserved" customarily precedes an open licence. Anywhere else, it makes the licence uncertain.
    rule_pattern = "|".join(re.escape(sentences) for _, _, sentences in RULES)
    notice_pattern = rf"(?<!\S)(?:(?:Copyright|AllRightsReserved|Heading) ){{0,99}}({rule_pattern})(?!\S)"
    granted = transform(
        regexp_extract_all(joined_ids, lit(notice_pattern), 1),
        lambda rule: license_by_rule[rule],
    )
    unmatched_ids = array_distinct(
        split(regexp_replace(joined_ids, notice_pattern, _PROSE), " ")
    )

    def build_result(licenses: Column, unmatched: Column) -> Column:
        strictest = array_max(
            transform(licenses, lambda spdx: strictness_by_license[spdx].cast("int"))
        )
        unexpected_ids = array_except(
            unmatched, lit([*license_rules.BOILERPLATE_SENTENCES, _PROSE, ""])
        )
        is_certain = (size(unexpected_ids) == 0) & ~array_contains(
            sequence, RESTRICTION
        )
        is_classified = (size(licenses) > 0) & (
            is_certain | (strictest >= CATEGORIES.index("restricted"))
        )
        category = when(is_classified, lit(list(CATEGORIES))[strictest]).when(
            size(legal_ids) > 0, "unknown"
        )
        fields = {
            "licenses": licenses,
            "category": category.otherwise("none"),
            "sentences": legal_ids,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def resolve_licenses(unmatched: Column) -> Column:
        fallback = array_compact(
            array(
                when(
                    array_contains(unmatched, "AllRightsReserved"), ALL_RIGHTS_RESERVED
                )
            )
        )
        resolved = let(
            array_distinct(granted),
            lambda names: when(size(names) > 0, names).otherwise(fallback),
        )
        return let(
            sort_array(resolved), lambda licenses: build_result(licenses, unmatched)
        )

    return let(unmatched_ids, resolve_licenses)


def scan_licenses(text: Column | str) -> Column:
    """Scan each text for licences and return a struct of ``licenses``, ``category`` and ``sentences``.

    ``licenses`` holds sorted, distinct SPDX identifiers, unversioned if the text gives no version. ``category`` is
    their most restrictive category. It is ``unknown`` for legal wording that matches no rule, unless the text is
    already restricted, and ``none`` for texts without legal wording, including null and empty ones. Filter on the
    category, because an ``unknown`` text may still name a free licence. ``sentences`` lists the sentence ids found.
    The result depends only on the full text, regardless of its length, row or table. Empty tables are supported.
    """
    full_text = coalesce(text, lit(""))
    segments = split(
        regexp_replace(full_text, "(?i)SPDX-License-Identifier.*", "\n\n$0\n\n"),
        _SENTENCE_END,
    )
    sentences = F.filter(
        transform(segments, _normalize_sentence),
        lambda sentence: sentence.rlike(r"\p{L}"),
    )
    sequence = when(
        let(lower(full_text), _has_license_keyword),
        flatten(transform(sentences, _match_sentence_ids)),
    )
    return let(sequence.otherwise(lit([_PROSE])), _classify_licenses)
