"""Deduplication and upserts of review versions, handling late, duplicate and out-of-order edits.

Versions are rows with `review_id`, `posted_at` and `event_id`. They are ordered by `posted_at` (nulls first),
then by `event_id`. Both are null in a review's initial version, so any edit supersedes it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.runtime.sizing import fits_broadcast

VERSION_SCHEMA = "review_id bigint, posted_at timestamp_ntz, event_id bigint"
VERSION_COLUMNS = ("review_id", "posted_at", "event_id")


def mark_as_initial_versions(reviews: DataFrame) -> DataFrame:
    """Mark rows as the oldest possible version of their review."""
    return reviews.withColumns(
        {
            "posted_at": F.lit(None).cast("timestamp_ntz"),
            "event_id": F.lit(None).cast("bigint"),
        }
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each review. Partial aggregation avoids skew from frequently edited reviews."""
    latest = F.max_by(F.struct(*versions.columns), _version_sort_key())
    return (
        versions.groupBy("review_id")
        .agg(latest.alias("latest"))
        .select("review_id", *_latest_non_key_columns(versions))
    )


def filter_newer_versions(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep versions that are newer than the stored row or have no stored row. Expects one version per review."""
    existing = get_stored_versions(stored, versions).select(
        "review_id", _version_sort_key().alias("stored_recency")
    )
    is_newer = F.col("stored_recency").isNull() | (
        _version_sort_key() > F.col("stored_recency")
    )
    return (
        versions.join(existing, "review_id", "left")
        .filter(is_newer)
        .drop("stored_recency")
    )


def get_stored_versions(stored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the stored rows for the given reviews."""
    return stored.join(_select_review_ids(reviews), "review_id", "left_semi")


def replace_versions(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """Return `stored` with the latest version of each review in `newer` upserted by `review_id`."""
    unchanged = stored.join(_select_review_ids(newer), "review_id", "left_anti")
    return unchanged.unionByName(get_latest_versions(newer))


def build_changelog(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """Return the newer rows with `sign` 1, and retractions of the stored rows they supersede with `sign` -1."""
    retractions = get_stored_versions(stored, newer).withColumn("sign", F.lit(-1))
    return newer.withColumn("sign", F.lit(1)).unionByName(retractions)


def _select_review_ids(versions: DataFrame) -> DataFrame:
    """Select the review ids, broadcasting them when small enough to avoid shuffling the large stored table."""
    ids = versions.select("review_id")
    return F.broadcast(ids) if fits_broadcast(ids) else ids


def _version_sort_key() -> Column:
    return F.struct("posted_at", "event_id")


def _latest_non_key_columns(versions: DataFrame) -> list[Column]:
    return [
        F.col("latest")[name].alias(name)
        for name in versions.columns
        if name != "review_id"
    ]
