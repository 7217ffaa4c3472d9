from __future__ import annotations

import math
import re
import unicodedata
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_distinct, col, transform

from tallyhouse.functions import instants, money, months, text, web
from tallyhouse.functions.inflection import inflection_key
from tests.support import create_dataframe

batch_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def batch_of(strategy: st.SearchStrategy) -> st.SearchStrategy:
    """Generate a batch of values per example, because each example triggers a Spark job."""
    return st.lists(strategy, min_size=100, max_size=100)


def apply(spark, function, values, schema="value string"):
    df = create_dataframe(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in values],
        schema,
    )
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


def test_terms_ignore_case_accents_plurals_and_stop_words(spark):
    cases = {
        "The Berries of CAFÉ, café!": ["berry", "cafe", "cafe"],
        "Größe søm Ǿ İzmir": ["große", "søm", "ø", "izmir"],
        "glass cactus gas ropes pies zombaies": [
            "glass",
            "cactus",
            "gas",
            "rope",
            "py",
            "zombaie",
        ],
        "others thes tô theatre": ["other", "the", "theatre"],
        "й ά 部品 m8_x½ 📦": ["й", "ά", "部品", "m8", "x½"],
        "of the": [],
        "": [],
        None: None,
    }
    assert apply(spark, text.terms, cases) == list(cases.values())


def reference_terms(value: str) -> list[str]:
    decomposed = unicodedata.normalize("NFD", value.lower())
    terms = []
    for word in re.findall(r"[^\W_]+", re.sub("(?<=[a-zßø])[̀-ͯ]+", "", decomposed)):
        if len(word) > 3 and word.endswith("ies") and word[-4] not in "ae":
            terms.append(word[:-3] + "y")
        elif word not in text.STOP_WORDS:
            terms.append(
                word[:-1]
                if len(word) > 3 and word[-1] == "s" and word[-2] not in "us"
                else word
            )
    return terms


@batch_settings
@given(batch_of(st.text("aeiustnhoTHISÉñßøǻя7́̈  ,\n_", max_size=25)))
def test_terms_match_reference_implementation(spark, values):
    assert apply(spark, text.terms, values) == [
        reference_terms(value) for value in values
    ]


def test_inflection_key_groups_only_forms_of_same_word(spark):
    word_families = [
        *(
            "glaze glazes glazed glazing",
            "dry dries dried drying",
            "dye dyed dyes",
            "knit knits knitted knitting",
        ),
        *(
            "brush brushes brushed",
            "lens lenses",
            "cactus cactuses cacti",
            "knife knives",
            "weave wove woven weaving",
        ),
        *(
            "press presses pressed",
            "tube tubes tubing",
            "tub tubs",
            "seed seeds seeded",
            "see",
            "spring springs",
        ),
        *(
            "man men",
            "red",
            "box boxes boxed",
            "chill chilled",
            "pin pinned",
            "pine pines",
            "gas gases",
        ),
    ]
    keys = apply(
        spark,
        lambda value: array_distinct(transform(text.terms(value), inflection_key)),
        word_families,
    )
    assert [
        family
        for family, family_keys in zip(word_families, keys)
        if len(family_keys) != 1
    ] == []
    assert len({family_keys[0] for family_keys in keys}) == len(word_families)


def test_xml_escape_escapes_each_character_once(spark):
    assert apply(spark, text.xml_escape, ['a<b>&amp;"c"']) == ['a&lt;b&gt;&amp;amp;"c"']


def test_ip_number_parses_only_plain_ipv4_addresses(spark):
    cases = {"192.0.2.1": 3221225985, "000.0.01.255": 511, "": 0, None: 0}
    cases |= dict.fromkeys(
        ["192.0.2.256", "192.0.2", "192.0.2.1\n", "192.0.2.1, 192.0.2.2", "0192.0.2.1"]
    )
    cases |= dict.fromkeys(["::1", "١.٢.٣.٤"])
    assert apply(spark, web.ip_number, cases) == list(cases.values())


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2024, 3, 11, tzinfo=UTC),
    ]
    assert apply(spark, instants.utc_date, timestamps, "value timestamp") == [
        date(1969, 12, 31),
        date(2024, 3, 11),
    ]


@batch_settings
@given(
    batch_of(
        st.tuples(
            st.integers(-(2**58), 2**58), st.integers(0, 800), st.integers(28, 31)
        )
    )
)
def test_proration_is_exact_when_product_would_overflow(spark, bills):
    def compute_exact_charge(price: int, days: int, days_in_month: int) -> int:
        return math.floor(
            Fraction(abs(price) * days, days_in_month) + Fraction(1, 2)
        ) * (-1 if price < 0 else 1)

    charges = apply(
        spark,
        money.prorated_cents,
        bills,
        "price bigint, days bigint, days_in_month int",
    )
    assert charges == [compute_exact_charge(*bill) for bill in bills]


@pytest.mark.parametrize(
    "names",
    [["2024-1"], ["2024-13"], ["2024-01-01"], ["2024-01\n"], ["24-01"], "2024-01", []],
)
def test_malformed_months_are_rejected(names):
    with pytest.raises(ValueError):
        months.validate_months(names)


def test_month_bounds_and_ranges():
    assert (months.first_day("2022-03"), months.last_day("2024-02")) == (
        date(2022, 3, 1),
        date(2024, 2, 29),
    )
    assert months.month_range("2023-11", "2024-02") == (
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
    )
