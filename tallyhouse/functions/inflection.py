"""Stemming that maps all inflected forms of an English noun or verb to the same key.

The suffix rules follow steps 1b and 5 of Porter, "An algorithm for suffix stripping", 1980. They
apply to index terms, whose regular plural "s" has already been stripped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, str_to_map, when

from tallyhouse.functions.text import singular

# Irregular English forms not covered by the suffix rules. Each entry lists the base form, then its inflections.
IRREGULAR_FORMS = """
    bend bent, bind bound, blow blew blown, break broke broken, breed bred, bring brought, build built,
    burn burnt, bus buses, buy bought, cactus cacti, calf calves, catch caught, child children,
    choose chose chosen, dig dug, draw drew drawn, drink drank drunk, drive drove driven, eat ate eaten,
    feed fed, fly flew flown, foot feet, freeze froze frozen, fungus fungi, gas gases, give gave given,
    goose geese, grind ground, grow grew grown, half halves, hang hung, hew hewn, hold held, hoof hooves,
    index indices, keep kept, knife knives, leaf leaves, lens lenses, loaf loaves, make made, man men,
    matrix matrices, melt molten, mouse mice, mow mown, ox oxen, pay paid, person people, ride rode ridden,
    run ran, saw sawn, scarf scarves, sell sold, send sent, sew sewn, shear shorn, shelf shelves,
    shrink shrank shrunk, sow sown, spin spun, stick stuck, take took taken, tear tore torn,
    tooth teeth, wear wore worn, weave wove woven, wind wound, wolf wolves, woman women, write wrote written
"""

_VOWEL = "[aeiouy]"
_SHORT_SYLLABLE = "[^aeiou]*[aeiou][^aeiouwxy]"


def _base_form(term: Column) -> Column:
    lemmas = {
        form: lemma
        for lemma, *forms in map(str.split, IRREGULAR_FORMS.split(","))
        for form in forms
    }
    # Also match forms without the trailing "s": "knives" is indexed as "knive".
    lemmas |= {form.removesuffix("s"): lemma for form, lemma in lemmas.items()}
    lemma_map = str_to_map(
        lit(",".join(f"{form}:{lemma}" for form, lemma in lemmas.items()))
    )
    return when(
        term.rlike(f"^({'|'.join(lemmas)})$"), singular(lemma_map[term])
    ).otherwise(term)


def inflection_key(term: Column) -> Column:
    """Return the stem shared by a term's inflections, e.g. glaze/glazed/glazing, dry/dried or weave/woven."""
    rules = (
        # "ties" is indexed as "ty" and "cookies" as "cooky", so normalize their other forms to match.
        ("(?<=.)ied?$", "y"),
        (f"^({_SHORT_SYLLABLE})(?:ed|ing)$|^([^aeiou]+y)ed$", "$1$2e"),
        # A consonant is doubled only after a single vowel that follows a consonant: "stirring", but not "earring".
        (
            f"^(?![^aeiou]*err)(.*(?:[^aeiou]|qu){_VOWEL})([bdgmnprt])\\2(?:ed|ing)$",
            "$1$2ing",
        ),
        (f"^(.*{_VOWEL}.*?)(?:(?<!e)ed|ing)$", "$1"),
        (f"({_VOWEL}[^aeiou]+|^fr)eed$", "$1ee"),
        (f"^(?!(?:{_SHORT_SYLLABLE}|[^aeiou]+y)e$)(..+)e$", "$1"),
        ("([aeiou].*[aeiou]l)l$", "$1"),
        # Indexing treats "canvas" as plural and "menus" as singular, so strip the "s" from all such words.
        (f"({_VOWEL}[^aeiou]+[aeiou]*[aiu]|ia)s$", "$1"),
        ("^([aeiou][^aeiousy])s$", "$1"),
    )
    stem = _base_form(term)
    for pattern, replacement in rules:
        stem = regexp_replace(stem, pattern, replacement)
    # Make the key non-nullable; otherwise a join on it re-evaluates every rule just to filter out nulls.
    return coalesce(stem, lit(""))
