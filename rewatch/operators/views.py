"""The catalogue's standing views: the title union and the viewing counts per
title and per show.

Counting always aggregates viewings first and joins the (much smaller) per-title
counts afterwards, so the hot titles are collapsed by map-side partial
aggregation before any shuffle on the title key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.functions.columns import distinct_viewings, title_ref
from rewatch.sources.catalogue import Catalogue
from rewatch.sources.schema import AVAILABLE, UNAVAILABLE

TITLE_ATTRIBUTES = [
    "name",
    "description",
    "duration_min",
    "released_at",
    "expires_at",
    "origin_country",
    "multi_language",
    "video_type",
]


def all_titles(t: Catalogue) -> DataFrame:
    """Every title row, live then archived, with its availability status.

    No deduplication: an id stored in both tables gives two rows."""
    live = t.videos.select(F.col("video_id").alias("id"), *TITLE_ATTRIBUTES, F.lit(AVAILABLE).alias("status"))
    archived = t.archived_titles.select(
        F.col("archive_id").alias("id"), *TITLE_ATTRIBUTES, F.lit(UNAVAILABLE).alias("status")
    )
    return live.unionByName(archived)


def views_by_reference(viewings: DataFrame) -> DataFrame:
    """Distinct viewings counted per (video_id, archive_id) reference pair.

    The pair space is bounded by the catalogue, not by the number of viewings."""
    return distinct_viewings(viewings).groupBy("video_id", "archive_id").agg(F.count(F.lit(1)).alias("n"))


def resolve_references(refs: DataFrame, t: Catalogue) -> DataFrame:
    """Add ``title_id``: the video_id when it exists in videos, else the archive_id
    when it exists in archived_titles, else null."""
    live = t.videos.select(F.col("video_id").alias("_vid")).distinct().withColumn("_live", F.lit(True))
    arch = t.archived_titles.select(F.col("archive_id").alias("_aid")).distinct().withColumn("_arch", F.lit(True))
    out = refs.join(live, refs["video_id"] == live["_vid"], "left").join(
        arch, refs["archive_id"] == arch["_aid"], "left"
    )
    return out.withColumn(
        "title_id",
        F.when(F.col("_live"), F.col("video_id")).when(F.col("_arch"), F.col("archive_id")),
    ).drop("_vid", "_live", "_aid", "_arch")


def views_per_title(t: Catalogue) -> DataFrame:
    """All-time distinct viewings per resolved title; unresolvable viewings form one
    null row and unviewed titles are absent."""
    refs = resolve_references(views_by_reference(t.viewings), t)
    return refs.groupBy("title_id").agg(F.sum("n").cast("bigint").alias("views"))


def _show_link_views(t: Catalogue) -> DataFrame:
    """Episode link rows with the per-title count of the title they reference."""
    per_title = views_per_title(t).filter(F.col("title_id").isNotNull())
    links = t.show_episodes.select("show_id", title_ref().alias("ref"))
    return links.join(per_title, links["ref"] == per_title["title_id"], "left").select(
        "show_id", "ref", "views"
    )


def show_totals(t: Catalogue) -> DataFrame:
    """Per show_id of show_episodes: ``episodes`` (link rows with a title set) and
    ``views`` (sum of the linked titles' counts, null when none was viewed)."""
    return _show_link_views(t).groupBy("show_id").agg(
        F.count("ref").alias("episodes"), F.sum("views").cast("bigint").alias("views")
    )


def views_per_show(t: Catalogue) -> DataFrame:
    return show_totals(t).select("show_id", "views")


def episodes_per_show(t: Catalogue) -> DataFrame:
    return t.show_episodes.groupBy("show_id").agg(F.count(title_ref()).alias("episodes"))


def mean_views_per_show(t: Catalogue) -> DataFrame:
    """views / episodes per show, 0 without episodes; a null total stays null."""
    s = show_totals(t)
    return s.select(
        "show_id",
        F.when(F.col("episodes") > 0, F.col("views") / F.col("episodes"))
        .otherwise(F.lit(0.0))
        .cast("double")
        .alias("mean_views"),
    )
