"""Jobs that index the search documents and run the saved searches in ``search_queries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators import (
    bulk_search,
    descriptions,
    expanded_search,
    hierarchy,
    search,
    spelling,
    text_index,
)
from tallyhouse.operators.skew import attach
from tallyhouse.operators.text_index import TextIndex
from tallyhouse.plans.catalog import CodeCatalog
from tallyhouse.plans.catalog_inputs import (
    open_catalog,
    scan_valid_queue,
    build_scratch_index,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import scan_table, scan_tables


def document_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize the documents into one row per term occurrence, to inspect how text is indexed."""
    return text_index.explode_terms(
        scan_table(spark, input_dir, "code_documents"), ["code_id"], "description"
    )


def build_text_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the stored full-text index from scratch, ignoring case, accents, plurals and English stop words.

    A rerun first applies changes from ``code_documents``, preserving customer text appended between runs.
    """
    catalog = open_catalog(spark, input_dir, output_dir)
    catalog.index_source(
        scan_table(spark, input_dir, "code_documents"), from_scratch=True
    )
    return catalog.index().postings


def refresh_text_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge queued descriptions, add and delete documents to match ``code_master``, and reindex incrementally.

    A rerun also applies edits made to ``code_documents`` between runs. Returns the postings, with ``reindexed``
    set to true for documents that this run inserted or changed.
    """
    master = scan_table(spark, input_dir, "code_master")
    catalog = open_catalog(
        spark, input_dir, output_dir, "documents", "history", "queue"
    )
    catalog.refresh_index()
    catalog.follow_source(scan_table(spark, input_dir, "code_documents"))
    catalog.fold_queue(
        master, descriptions.get_max_id(catalog.store.read("queue")) or 0
    )
    catalog.follow_master(master)
    stale = catalog.stale_codes().withColumn("reindexed", lit(True))
    catalog.refresh_index()
    postings = catalog.index().postings
    return attach(postings, stale, "code_id", "left").selectExpr(
        *postings.columns, "reindexed IS TRUE AS reindexed"
    )


def track_document_changes(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Sync the stored index with ``code_documents``, which other writers may modify between runs.

    Use the same arguments for every run. Inserted, changed and deleted documents are detected by content hash,
    and only those are reindexed. Returns the change log for all runs so far: the ``change`` type, the number of
    distinct terms added and removed, and the new document length.
    """
    catalog = open_catalog(spark, input_dir, output_dir)
    catalog.track_source(scan_table(spark, input_dir, "code_documents"))
    return catalog.store.read("tracked_changes")


def term_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the vocabulary with frequencies and weights, for tuning stop words and explaining rankings."""
    return text_index.compute_term_statistics(build_scratch_index(spark, input_dir))


def _run_searches(
    catalog: CodeCatalog, queries: DataFrame, master: DataFrame
) -> DataFrame:
    hits = materialize(search.search_codes(catalog.index(), queries, master))
    results = attach(hits, catalog.documents(only=hits), "code_id")
    return results.select(
        "query_id", "code_id", "rank", "score", "description", "system_id"
    )


def search_codes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all saved searches on the stored index and return the top codes with their documents and tariff systems."""
    catalog = open_catalog(spark, input_dir, output_dir)
    catalog.index_source(scan_table(spark, input_dir, "code_documents"))
    return _run_searches(
        catalog, *scan_tables(spark, input_dir, "search_queries", "code_master")
    )


def search_text(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    text: str,
    top_n: int | None = None,
    system_id: int | None = None,
) -> DataFrame:
    """Run a single read-only query against the index in ``output_dir`` and return the hits in rank order.

    ``text`` is treated as plain terms; quotes and operators are ignored. As with saved searches, ``top_n``
    defaults to 2 and is applied before the ``system_id`` filter.
    """
    query = spark.sql(
        "SELECT 0L AS query_id, string(:text) AS query_text, bigint(:system_id) AS system_id, int(:top_n) AS top_n",
        {"text": text, "system_id": system_id, "top_n": top_n},
    )
    hits = _run_searches(
        open_catalog(spark, input_dir, output_dir),
        query,
        scan_table(spark, input_dir, "code_master"),
    )
    return hits.drop("query_id").orderBy("rank")


def taxonomy_search_end_to_end(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed and index the documents, merge queued descriptions, refresh the index and run the saved searches.

    Results are written to the ``hits`` table. Seeding happens once per ``output_dir``, so a rerun
    preserves previously appended customer text.
    """
    master, queries = scan_tables(spark, input_dir, "code_master", "search_queries")
    catalog = open_catalog(
        spark, input_dir, output_dir, "documents", "history", "queue"
    )
    if not catalog.is_seeded:
        catalog.seed(hierarchy.path_descriptions(master, hierarchy.MAX_DEPTH))
    catalog.refresh_index()
    catalog.refresh_cycle(master)

    hits = attach(
        search.search_codes(catalog.index(), queries, master),
        catalog.document_lengths(),
        "code_id",
    )
    with catalog.store.transaction() as txn:
        txn.replace(
            "hits",
            hits.select("query_id", "code_id", "rank", "score", "system_id", "n_chars"),
        )
    return catalog.store.read("hits")


def freetext_top_n(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    """Query the general ``documents`` corpus with each full ``benchmark`` passage and return its top ``n`` hits."""
    return bulk_search.freetext_top_n(
        *scan_tables(spark, input_dir, "documents", "benchmark"), n
    )


def search_within_system(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search with the system filter applied before the top-N limit, flagging hits that post-filtering would miss."""
    queries, master = scan_tables(spark, input_dir, "search_queries", "code_master")
    return search.search_within_system(
        build_scratch_index(spark, input_dir), queries, master
    )


def search_rank_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure index staleness by comparing each query's hits before and after the next refresh."""
    documents, queries = scan_tables(
        spark, input_dir, "code_documents", "search_queries"
    )
    current_index = build_scratch_index(spark, input_dir)
    queued = scan_valid_queue(spark, input_dir).join(documents, "code_id", "left_semi")
    postings = text_index.index_document_parts(
        queued, "code_id", "description", counted=current_index.postings
    )
    return search.rank_shift(
        current_index, TextIndex.measure(materialize(postings), "code_id"), queries
    )


def search_branch_facets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Facet each query's matches by code tree and return the top five trees by match count for drill-down."""
    queries, master = scan_tables(spark, input_dir, "search_queries", "code_master")
    codes = (
        hierarchy.code_paths(master)
        .join(master, "code_id")
        .select("code_id", "root_id", "system_id")
    )
    return search.branch_facets(build_scratch_index(spark, input_dir), queries, codes)


def search_unknown_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find out-of-vocabulary query terms and suggest the closest indexed term within an edit distance of 2."""
    documents, queries = scan_tables(
        spark, input_dir, "code_documents", "search_queries"
    )
    indexed_terms = text_index.explode_distinct_terms(
        documents.repartition("code_id"), [], "description"
    )
    vocabulary = indexed_terms.groupBy("term").count().withColumnRenamed("count", "df")
    return spelling.suggest_terms(
        text_index.explode_distinct_terms(queries, ["query_id"], "query_text"),
        vocabulary,
    )


def search_inflected_forms(
    spark: SparkSession, input_dir: str, thesaurus: str | None = None
) -> DataFrame:
    """Run the saved searches expanded with all English inflections and synonyms, with rank values from 0 to 1000.

    ``thesaurus`` is the path to a Parquet table (term, synonym); a query for a term also matches its synonym.
    British and American spellings are always treated as equivalent.
    """
    queries, master = scan_tables(spark, input_dir, "search_queries", "code_master")
    synonyms = expanded_search.spelling_thesaurus(spark)
    if thesaurus:
        synonyms = synonyms.union(spark.read.schema(synonyms.schema).parquet(thesaurus))
    return expanded_search.search_inflected_forms(
        build_scratch_index(spark, input_dir), queries, master, synonyms
    )


def evaluate_search_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay queued descriptions as queries to measure recall of the assigned code, with and without history.

    The 'official' corpus contains each taxable code's inherited description; 'enriched' adds its history.
    """
    master, history = scan_tables(
        spark, input_dir, "code_master", "description_history"
    )
    official = materialize(
        hierarchy.path_descriptions(master)
        .filter("is_taxable")
        .select("code_id", "description")
    )
    codes = official.select("code_id").hint("merge")
    archived = history.join(codes, "code_id", "left_semi")
    queued = scan_valid_queue(spark, input_dir).join(codes, "code_id", "left_semi")
    base = TextIndex.of_documents(official, "code_id", "description")
    enriched = materialize(
        text_index.index_document_parts(
            archived, "code_id", "description", counted=base.postings
        )
    )
    return bulk_search.search_quality(
        queued, official=base, enriched=TextIndex.measure(enriched, "code_id")
    )


def match_descriptions(spark: SparkSession, input_dir: str, n: int = 2) -> DataFrame:
    """Run all queued descriptions as a batch of queries and return the top ``n`` codes for each."""
    documents, queue = scan_tables(
        spark, input_dir, "code_documents", "description_queue"
    )
    queued = descriptions.pending_batch(queue).select("id", "description")
    return bulk_search.freetext_top_n(documents, queued, n).select(
        "id", "rank", "code_id", "score"
    )
