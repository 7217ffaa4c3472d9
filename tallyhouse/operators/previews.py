"""Preview clips cut from stored audio, and checks on the media catalogue. Bytes are never decoded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, floor, lit, pmod

from tallyhouse.operators.constraints import explode_findings
from tallyhouse.operators.requests import PREVIEW_SECONDS, preview_bytes

# The server sends whole buffers, so a clip's size is rounded up to a multiple of this.
BUFFER_BYTES = 512
# Cuts that start in the same one of this many zones of a file are made by one task.
_ZONES = 1024


def max_clip_bytes(
    preview_seconds: int = PREVIEW_SECONDS, buffer_bytes: int = BUFFER_BYTES
) -> Column:
    """The most bytes in a clip at the row's ``bit_rate``: a preview's worth, in whole buffers."""
    wanted = preview_bytes(preview_seconds)
    return wanted + pmod(-wanted, lit(buffer_bytes))


def preview_offsets(grants: DataFrame) -> DataFrame:
    """Where each sample grant's clip starts, as (token, media_id, offset_fraction). Only links have an offset."""
    fraction = "CAST(if(mode = 'sample', 0, offset_fraction) AS DECIMAL(9, 8)) AS offset_fraction"
    samples = grants.filter("mode IN ('sample', 'sample_link')")
    return samples.selectExpr("token", "media_id", fraction).filter(
        "offset_fraction >= 0"
    )


def extract_previews(
    cuts: DataFrame,
    media: DataFrame,
    preview_seconds: int = PREVIEW_SECONDS,
    buffer_bytes: int = BUFFER_BYTES,
) -> DataFrame:
    """Each different cut once, as (media_id, offset_fraction, start_byte, n_bytes, clip_md5, clip).

    The audio is read once. A file is first cut into one excerpt per zone in which clips start, and the
    excerpts are spread over the cluster, so a track with most of the links does not hold up one task.
    """
    zones = cuts.groupBy(
        "media_id", floor(col("offset_fraction") * _ZONES).alias("zone")
    ).agg(collect_set("offset_fraction").alias("fractions"))
    audio = (
        media.filter("content IS NOT NULL AND bit_rate > 0")
        .withColumn("budget", max_clip_bytes(preview_seconds, buffer_bytes))
        .selectExpr("media_id", "content", "length(content) AS size", "budget")
    )
    # Audio can be many times larger in memory than its files suggest; the hint rules out broadcasting it.
    excerpts = (
        audio.join(zones.hint("shuffle_hash"), "media_id")
        .selectExpr(
            "*",
            "bigint(floor(array_min(fractions) * size)) AS first_byte",
            "least(bigint(floor(array_max(fractions) * size)) + budget, size) AS end_byte",
        )
        .selectExpr(
            "*",
            "substring(content, least(first_byte, size) + 1, greatest(end_byte - first_byte, 0)) excerpt",
        )
        .repartition("media_id", "zone")
    )
    return (
        excerpts.selectExpr("*", "explode(fractions) AS offset_fraction")
        .selectExpr("*", "bigint(floor(offset_fraction * size)) AS start_byte")
        .selectExpr("*", "greatest(least(budget, size - start_byte), 0) AS n_bytes")
        .selectExpr(
            "*", "substring(excerpt, start_byte - first_byte + 1, n_bytes) AS clip"
        )
        .selectExpr(
            "media_id",
            "offset_fraction",
            "start_byte",
            "n_bytes",
            "md5(clip) AS clip_md5",
            "clip",
        )
    )


def catalog_audit(
    media: DataFrame, grants: DataFrame, preview_seconds: int = PREVIEW_SECONDS
) -> DataFrame:
    """Media that cannot be delivered as declared, with the grants affected: (media_id, finding, n_grants)."""
    stored = media.withColumn("wanted", preview_bytes(preview_seconds)).selectExpr(
        "media_id",
        "bit_rate",
        "length",
        "wanted",
        "length(content) AS size",
        "NOT media_tag <=> 'xml' AS is_audio",
    )
    granted = (
        grants.filter("media_id IS NOT NULL")
        .groupBy("media_id")
        .agg(count("*").alias("n_grants"))
    )
    return explode_findings(
        stored.join(granted, "media_id", "full"),
        missing_media="is_audio IS NULL",
        no_content="is_audio IS NOT NULL AND coalesce(size, 0) = 0",
        length_mismatch="size IS NOT NULL AND NOT length <=> size",
        bad_bit_rate="is_audio AND coalesce(bit_rate, 0) < 1",
        shorter_than_preview="is_audio AND size > 0 AND size < wanted",
    ).selectExpr("media_id", "finding", "coalesce(n_grants, 0) AS n_grants")
