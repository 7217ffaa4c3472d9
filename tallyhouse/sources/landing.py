"""Readers for landing zone files delivered by upstream systems: CSV, JSON Lines and raw media."""

from __future__ import annotations

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    regexp_extract,
    struct,
    to_json,
    when,
)

from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import SCHEMAS

# RFC 4180 quoting with a header line. An empty field is null, and "" is the empty string.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MEDIA_EXTENSIONS = ("mp3", "wav", "xml")


class ParseResult(NamedTuple):
    """The valid records in ``rows``, and the malformed records (source_file, raw_text) in ``unreadable``."""

    rows: DataFrame
    unreadable: DataFrame


def parse_records(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str,
    table: str,
    required_columns: list[str],
    crlf: bool = False,
    with_source: bool = False,
) -> ParseResult:
    """Recursively parse the ``csv`` or ``json`` files in ``paths``, compressed or not, using a table's schema.

    A record is malformed if it violates the format or schema, or has a null in any of ``required_columns``.
    Set ``crlf`` for CSV files with Windows line endings. A CSV header that does not match the schema raises an error.
    The files are parsed once for both outputs. ``with_source`` adds ``source_file`` to the valid records too.
    """
    if file_format not in ("csv", "json"):
        raise ValueError(
            f"Unknown file format {file_format!r}; expected 'csv' or 'json'."
        )
    reader = spark.read.format(file_format).schema(f"{SCHEMAS[table]}, raw_text string")
    reader = reader.options(
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="raw_text",
        recursiveFileLookup="true",
        timeZone="UTC",
    )
    if file_format == "csv":
        # Spark reads both empty fields and fields equal to nullValue as null, so use a sentinel that matches no data.
        reader = reader.options(
            **CSV_DIALECT, nullValue=uuid4().hex, enforceSchema="false"
        )
        reader = reader.option("lineSep", "\r\n" if crlf else "\n")
        # This option defaults to NUL, which the parser would then drop from quoted text.
        reader = reader.option("charToEscapeQuoteEscaping", '"')
    records = reader.load(paths)
    columns = records.columns[:-1]

    is_missing_required = expr(
        " OR ".join(f"{column} IS NULL" for column in required_columns)
    )
    raw_text = coalesce(
        "raw_text", when(is_missing_required, to_json(struct(*columns)))
    )
    source_file = col("_metadata.file_path")
    records = materialize(
        records.select(
            *columns, raw_text.alias("raw_text"), source_file.alias("source_file")
        )
    )
    valid_records = records.filter("raw_text IS NULL").drop("raw_text")
    return ParseResult(
        rows=valid_records if with_source else valid_records.drop("source_file"),
        unreadable=records.filter("raw_text IS NOT NULL").select(
            "source_file", "raw_text"
        ),
    )


def scan_media(spark: SparkSession, media_dir: str) -> DataFrame:
    """Read files named ``<media id>.<extension>`` under ``media_dir`` as (media_id, extension, length, content).

    Other files are filtered out by name without being read.
    """
    pattern = rf"^(-?[0-9]+)\.({'|'.join(MEDIA_EXTENSIONS)})\z"
    file_name = col("_metadata.file_name")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(media_dir)
    )
    media = files.filter(file_name.rlike(pattern)).select(
        regexp_extract(file_name, pattern, 1).try_cast("bigint").alias("media_id"),
        regexp_extract(file_name, pattern, 2).alias("extension"),
        "length",
        "content",
    )
    return media.filter("media_id IS NOT NULL")
