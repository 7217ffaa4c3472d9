from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.inflection import inflection_key
from tallyhouse.functions.text import singular
from tallyhouse.operators import expanded_search, spelling
from tallyhouse.operators.text_index import TextIndex
from tallyhouse.plans import search
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tests.support import create_dataframe, to_sorted_tuples, write_tables


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def test_spelling_suggestions_match_brute_force_search(spark):
    rng = random.Random(2)

    def generate_word() -> str:
        return "".join(rng.choices("abßя部𠀀", k=rng.randint(1, 9)))

    vocabulary = {generate_word(): rng.randint(1, 3) for _ in range(250)}
    query_terms = {generate_word() for _ in range(250)}
    expected = []
    for term in sorted(query_terms - vocabulary.keys()):
        distance, neg_doc_freq, closest = min(
            (edit_distance(term, word), -doc_freq, word)
            for word, doc_freq in vocabulary.items()
        )
        expected.append(
            (term, closest, distance, -neg_doc_freq)
            if distance <= 2
            else (term, None, None, None)
        )

    vocabulary_df = create_dataframe(
        spark, vocabulary.items(), "term string, df bigint"
    )
    assert (
        to_sorted_tuples(
            spelling.suggest_terms(
                create_dataframe(spark, zip(query_terms), "term string"), vocabulary_df
            )
        )
        == expected
    )


def test_expanded_search_matches_inflections_and_synonyms(spark):
    documents = list(
        enumerate(
            [
                "woven fibres",
                "weaving looms",
                "kitchen knives",
                "moulded tubes",
                "tin tubs",
                None,
            ],
            1,
        )
    )
    index = TextIndex.of_documents(
        create_dataframe(spark, documents, "code_documents"), "code_id", "description"
    )
    query_texts = ["weave fiber", "knife", "molding", "tubing", "of the", None]
    queries_df = create_dataframe(
        spark,
        [(query_id, text, None, 5) for query_id, text in enumerate(query_texts)],
        "search_queries",
    )
    master_df = create_dataframe(
        spark, [(code,) for code, _ in documents], "code_master"
    )

    thesaurus = expanded_search.spelling_thesaurus(spark)
    hits = to_sorted_tuples(
        expanded_search.search_inflected_forms(index, queries_df, master_df, thesaurus)
    )
    assert [hit[:3] for hit in hits] == [
        (0, 1, 1),
        (0, 2, 2),
        (1, 3, 1),
        (2, 4, 1),
        (3, 4, 1),
    ]
    # One occurrence in an average-length document scores 1 / 2.2 of the term's maximum BM25 score.
    # Two of five documents contain a form of "weave", so its IDF is log(5.5 / 2.5), versus log(5.5 / 1.5) for "fiber".
    assert [hit[3] for hit in hits] == [454, 171, 454, 454, 454]


def test_inflection_key_is_shared_only_by_forms_of_same_word(spark):
    word_families = """
        tie ties tied tying, cookie cookies, pie pies, die dies died, dye dyes dyed dyeing, hoodie hoodies, menu menus,
        canvas canvases, virus viruses, add adds added adding, label labelled labeled, enamel enamelled, roll rolled,
        agree agrees agreed agreeing, free freed, seed seeded, see, ear ears, earring earrings, her, herring herrings,
        stir stirred, equip equipped, tan tanned, tape taped, tap tapped, dry dries dried drying, box boxes boxed,
        tea teas, tease teased, diver, diverse, ad ads, release releases released
    """
    rows = [
        (family_id, word)
        for family_id, family in enumerate(word_families.split(","))
        for word in family.split()
    ]
    keys_df = create_dataframe(spark, rows, "family int, word string").select(
        "family", inflection_key(singular(col("word")))
    )
    family_keys = sorted(set(to_sorted_tuples(keys_df)))
    assert [family_id for family_id, _ in family_keys] == list(
        range(len({key for _, key in family_keys}))
    ), family_keys


def test_custom_thesaurus_is_one_way_and_typo_does_not_outrank_correct_term(
    spark, tmp_path
):
    documents = list(
        enumerate(["copper wire", "copper wire", "plain cloth coppr", "plain cloth"], 1)
    )
    queries = [(1, "copper", None, 5), (2, "coppr", None, 5)]
    tables = {
        "code_documents": documents,
        "code_master": [(code,) for code, _ in documents],
        "search_queries": queries,
    }
    thesaurus_path = str(tmp_path / "thesaurus")
    entries = [("Coppr", "COPPERS"), (None, "x"), ("of", "")]
    create_dataframe(spark, entries, "term string, synonym string").write.parquet(
        thesaurus_path
    )
    hits = search.search_inflected_forms(
        spark, write_tables(tmp_path, tables), thesaurus_path
    )
    assert [hit[:3] for hit in to_sorted_tuples(hits)] == [
        (1, 1, 1),
        (1, 2, 2),
        (2, 1, 1),
        (2, 2, 2),
        (2, 3, 3),
    ]


def test_bm25_scores_and_system_filters_match_hand_computed_results(spark, tmp_path):
    tables = {
        "code_documents": [
            (1, "beef beef"),
            (2, "beef of cows and oxen, fresh"),
            (3, "wool yarn, dyed"),
            (4, "of"),
        ],
        "code_master": [
            (code, 0, None, True, system) for code, system in ((1, 2), (2, 1), (3, 1))
        ],
        "search_queries": [(1, "beef", 1, 1), (2, "Beef cow", None, None)],
    }
    # Three documents have indexed terms, with an average length of 3. Document frequency is 2 for "beef" and 1 for "cow".
    beef_idf = math.log(1 + 1.5 / 2.5)
    cow_idf = math.log(1 + 2.5 / 1.5)
    doc1_tf_weight = 4.4 / (2 + 1.2 * 0.75)
    doc2_tf_weight = 2.2 / (1 + 1.2 * 1.25)
    expected_hits = [
        (2, 1, pytest.approx((beef_idf + cow_idf) * doc2_tf_weight)),
        (1, 2, pytest.approx(beef_idf * doc1_tf_weight)),
    ]

    input_dir = write_tables(tmp_path / "in", tables)
    store = TableStore(spark, str(tmp_path / "out"))
    assert [
        hit[1:4]
        for hit in to_sorted_tuples(search.search_codes(spark, input_dir, store.root))
    ] == expected_hits[::-1]
    system_hits = to_sorted_tuples(search.search_within_system(spark, input_dir))
    assert (
        system_hits[0] == (1, 2, 1, pytest.approx(beef_idf * doc2_tf_weight), True)
        and len(system_hits) == 3
    )

    indexed_snapshot = store.snapshot()
    assert [
        hit[:3]
        for hit in search.search_text(
            spark, input_dir, store.root, "'cows' & \"BEEF"
        ).collect()
    ] == expected_hits
    assert search.search_text(
        spark, input_dir, store.root, "beef", top_n=1, system_id=1
    ).isEmpty()
    assert search.search_text(spark, input_dir, store.root, "of the").isEmpty()
    assert store.snapshot() == indexed_snapshot
