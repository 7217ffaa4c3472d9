"""Input tables and their explicit schemas. Schema inference is never used."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import folders

SCHEMAS = {
    # Tariff codes and search.
    "code_master": "code_id bigint, parent_id bigint, description string, is_taxable boolean, system_id bigint",
    "code_documents": "code_id bigint, description string",
    "description_queue": "id bigint, code_id bigint, description string",
    "description_history": "id bigint, code_id bigint, description string",
    "search_queries": "query_id bigint, query_text string, system_id bigint, top_n int",
    # General text corpus and benchmark query passages.
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    # Seat billing.
    "subscriptions": "subscription_id bigint, customer_id bigint, monthly_price_in_cents bigint",
    "subscription_users": "user_id bigint, name string, customer_id bigint, activated_on date, deactivated_on date",
    # Media delivery.
    "media_requests": (
        "request_id bigint, session_id bigint, requested_at timestamp, query_params map<string, string>, "
        "cookies map<string, string>, forwarded_for string, remote_addr string, user_agent string, "
        "logged_at timestamp"
    ),
    "media_deliveries": (
        "request_id bigint, started_at timestamp, ended_at timestamp, end_reason string, paced_bytes bigint, "
        "logged_at timestamp"
    ),
    "media_grants": (
        "token string, media_id bigint, mode string, expires_at timestamp, offset_fraction decimal(9, 8), "
        "token_id bigint"
    ),
    "media_tokens": "token_id bigint, uses_left int",
    "media_objects": (
        "media_id bigint, track_ref string, bit_rate int, media_tag string, file_name string, length bigint, "
        "content binary"
    ),
}
# A log record that is missing any of these columns is treated as malformed.
REQUIRED_COLUMNS = {
    "media_requests": ["request_id", "requested_at", "logged_at"],
    "media_deliveries": ["request_id", "started_at", "logged_at"],
}
LOG_TABLES = tuple(REQUIRED_COLUMNS)


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{base_dir}/{name}.parquet"


def scan_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Bucketed log tables retain their bucket partitioning."""
    if name in LOG_TABLES and get_bucket_count(spark, base_dir, name):
        return spark.table(_register_bucketed_table(spark, base_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def get_bucket_count(spark: SparkSession, base_dir: str, name: str) -> int | None:
    """Return the bucket count of a log table written by ``append_bucketed``, or None for any other table."""
    marker_path = f"{table_path(base_dir, name)}/_buckets"
    return (
        int(folders.read_text(spark, marker_path))
        if folders.exists(spark, marker_path)
        else None
    )


def append_bucketed(df: DataFrame, base_dir: str, name: str, n_buckets: int) -> None:
    """Append to a log table bucketed by ``request_id``, so that downstream jobs avoid a shuffle on that key.

    The first call fixes the bucket count. Raises ``FileExistsError`` if the directory holds an unbucketed table.
    """
    spark = df.sparkSession
    path = table_path(base_dir, name)
    if not (n_existing_buckets := get_bucket_count(spark, base_dir, name)):
        if any(
            not file_name.startswith(("_", "."))
            for file_name in folders.list_names(spark, path)
        ):
            raise FileExistsError(f"{path} holds files that are not in buckets.")
        folders.create_text_atomically(spark, f"{path}/_buckets", str(n_buckets))
    df.repartition(n_existing_buckets or n_buckets, "request_id").write.insertInto(
        _register_bucketed_table(spark, base_dir, name)
    )


def _register_bucketed_table(spark: SparkSession, base_dir: str, name: str) -> str:
    """Register a log as an external table and return its name. Spark reads bucketing metadata only from the catalog."""
    location = folders.to_qualified_path(spark, table_path(base_dir, name))
    n_buckets = get_bucket_count(spark, base_dir, name)
    catalog_table = f"{name}_{n_buckets}_{sha256(location.encode()).hexdigest()[:16]}"
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {catalog_table} ({SCHEMAS[name]}) USING parquet
            CLUSTERED BY (request_id) SORTED BY (request_id) INTO {n_buckets} BUCKETS LOCATION '{escaped_location}'"""
    )
    spark.catalog.refreshTable(catalog_table)
    return catalog_table


def stored_bytes(scan: DataFrame) -> int:
    """Estimate the size in bytes of a scan's input files from plan statistics, without reading any data."""
    return int(
        scan._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .computeStats()
        .sizeInBytes()
    )


def scan_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the same directory."""
    return [scan_table(spark, base_dir, name) for name in names]


def get_tables_version(
    spark: SparkSession, base_dir: str, *names: str
) -> list[list[int]]:
    """Return a JSON-serializable fingerprint that changes when the tables' files are added, removed or replaced."""
    return [
        folders.get_path_signature(spark, table_path(base_dir, name)) for name in names
    ]


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table's directory as a file stream with its declared schema."""
    # By default, Spark ignores files modified over a week before the newest one, which could drop late-arriving files.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFileAge", "36500d")
        .parquet(table_path(base_dir, name))
    )
