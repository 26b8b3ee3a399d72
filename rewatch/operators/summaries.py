"""Dashboard summaries: one row per title, per show and per category.

Each measure is aggregated on its own table first and the results are joined on
the entity key, so no fan-out between viewings, favourites and links ever forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.functions.columns import DEFAULT_AS_OF, days_before, distinct_viewings, title_ref, ts
from rewatch.sources.catalogue import Catalogue
from rewatch.sources.schema import AVAILABLE, UNAVAILABLE


def _zero(cols):
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]


def title_performance_summary(t: Catalogue, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Per distinct title id: availability, all-time and recent viewings, distinct
    viewers, favourite marks and distinct categories."""
    rows = t.videos.select(F.col("video_id").alias("title_id"), F.lit(0).alias("_p"), "name", F.lit(AVAILABLE).alias("status")).unionByName(
        t.archived_titles.select(F.col("archive_id").alias("title_id"), F.lit(1).alias("_p"), "name", F.lit(UNAVAILABLE).alias("status"))
    )
    base = rows.groupBy("title_id").agg(F.min(F.struct("_p", "name", "status")).alias("_r")).select(
        "title_id", F.col("_r.name").alias("name"), F.col("_r.status").alias("status")
    )
    recent = (F.col("viewed_at") >= days_before(as_of, days)) & (F.col("viewed_at") <= ts(as_of))
    views = (
        distinct_viewings(t.viewings)
        .groupBy(title_ref().alias("title_id"))
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_if(recent).alias("recent_views"),
            F.count_distinct("user_id").alias("viewers"),
        )
    )
    favs = t.favourites.groupBy(title_ref().alias("title_id")).agg(F.count(F.lit(1)).alias("favourites"))
    cats = t.video_categories.groupBy(title_ref().alias("title_id")).agg(F.count_distinct("category_id").alias("categories"))
    out = base
    for part in (views, favs, cats):
        out = out.join(part, "title_id", "left")
    return out.select("title_id", "name", "status", *_zero(["views", "recent_views", "viewers", "favourites", "categories"]))


def show_performance_summary(t: Catalogue) -> DataFrame:
    """Per show: distinct episodes, distinct viewings of them, mean viewings per
    episode (null without episodes) and distinct subscribers."""
    episodes = t.show_episodes.select("show_id", title_ref().alias("T")).filter(F.col("T").isNotNull()).distinct()
    per_title = distinct_viewings(t.viewings).groupBy(title_ref().alias("T")).agg(F.count(F.lit(1)).alias("n"))
    per_show = (
        episodes.join(per_title, "T", "left")
        .groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("episodes"), F.coalesce(F.sum("n"), F.lit(0)).alias("views"))
    )
    subs = t.subscriptions.groupBy("show_id").agg(F.count_distinct("user_id").alias("subscribers"))
    out = t.shows.select("show_id", "name", "status").join(per_show, "show_id", "left").join(subs, "show_id", "left")
    return out.select(
        "show_id",
        "name",
        "status",
        *_zero(["episodes", "views"]),
        F.when(F.col("episodes") > 0, F.col("views") / F.col("episodes")).cast("double").alias("mean_views"),
        *_zero(["subscribers"]),
    ).select("show_id", "name", "status", "episodes", "views", "mean_views", "subscribers")


def category_summary(t: Catalogue, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Per category row: followers, distinct titles, live titles, and distinct
    recent viewings of its titles (a viewing counts once per category)."""
    followers = t.user_categories.groupBy("category_id").agg(F.count_distinct("user_id").alias("followers"))
    members = t.video_categories.select("category_id", title_ref().alias("T")).filter(F.col("T").isNotNull()).distinct()
    live = t.videos.select(F.col("video_id").alias("T")).distinct().withColumn("_live", F.lit(1))
    recent = distinct_viewings(
        t.viewings.filter((F.col("viewed_at") >= days_before(as_of, days)) & (F.col("viewed_at") <= ts(as_of)))
    )
    per_title = recent.groupBy(title_ref().alias("T")).agg(F.count(F.lit(1)).alias("n"))
    titles = (
        members.join(live, "T", "left")
        .join(per_title, "T", "left")
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.count("_live").alias("live_titles"),
            F.sum("n").alias("recent_views"),
        )
    )
    out = t.categories.select("category_id", "name").join(followers, "category_id", "left").join(titles, "category_id", "left")
    return out.select("category_id", "name", *_zero(["followers", "titles", "live_titles", "recent_views"]))
