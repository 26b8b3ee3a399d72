"""What accounts really watched: watch time per title, and the episode to go on with.

Both follow an order within a group (an account's viewings, a show's episodes). The
order is taken over range partitions, so an automated account or a very long show is
never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.functions.columns import distinct_viewings, title_ref
from rewatch.functions.ranking import next_value
from rewatch.sources.catalogue import Catalogue


def titles_by_id(t: Catalogue, columns: list[str]) -> DataFrame:
    """``title_id``, ``live`` and ``columns`` of every title, once per id; of an id that
    both title tables hold, the live row."""
    live = t.videos.select(F.col("video_id").alias("title_id"), F.lit(True).alias("live"), *columns)
    archived = t.archived_titles.select(F.col("archive_id").alias("title_id"), F.lit(False).alias("live"), *columns)
    return live.unionByName(archived.join(live, "title_id", "left_anti"))


def title_watch_time(t: Catalogue) -> DataFrame:
    """Per title: viewings, minutes watched, viewings that ran to the end, and the watched
    share of the time it would take to see every viewing through.

    A viewing lasts until its account's next one, at most the title's length; the last one
    of an account lasts the title's length. Copies count once. Viewings without an account
    or a time, and titles without a length above 0, are left out."""
    timed = distinct_viewings(t.viewings.filter(F.col("user_id").isNotNull() & F.col("viewed_at").isNotNull()))
    timed = timed.select("user_id", "viewed_at", "viewing_id", title_ref().alias("title_id"))
    followed = next_value(timed, "user_id", ["viewed_at", "viewing_id"], F.col("viewed_at"), "next_at")
    gap = F.timestamp_diff("SECOND", F.col("viewed_at"), F.col("next_at"))
    # Equal gaps are counted first: a hot title then meets its length in few rows.
    gaps = followed.groupBy("title_id", gap.alias("gap")).agg(F.count(F.lit(1)).alias("n"))
    lengths = titles_by_id(t, ["name", "duration_min"]).filter(F.col("duration_min") > 0)
    full = F.col("duration_min").cast("long") * 60
    lasted = F.least(F.coalesce("gap", full), full)
    totals = (
        gaps.join(lengths, "title_id")
        .groupBy("title_id", "name", "duration_min")
        .agg(
            F.sum("n").alias("views"),
            F.sum(lasted * F.col("n")).alias("seconds"),
            F.sum(F.when(lasted == full, F.col("n")).otherwise(0)).alias("completed"),
        )
    )
    return totals.select(
        "title_id",
        "name",
        "views",
        (F.col("seconds") / 60).alias("minutes"),
        "completed",
        (F.col("seconds") / (F.col("views") * full)).alias("completion"),
    )


def continue_watching(t: Catalogue) -> DataFrame:
    """For each account and show it has started, the first live episode after the latest
    one it viewed. Episodes are ordered by release, then id; shows that have no live
    episode left for the account give no row. Viewings without an account are ignored, and
    repeated viewings and links change nothing."""
    links = t.show_episodes.select("show_id", title_ref().alias("title_id")).distinct()
    episodes = links.join(titles_by_id(t, ["name", "released_at", "expires_at"]), "title_id")
    card = F.struct(F.col("title_id").alias("next_episode_id"), "name", "expires_at")
    ordered = next_value(episodes, "show_id", ["released_at", "title_id"], F.when(F.col("live"), card), "next")
    viewed = (
        t.viewings.filter(F.col("user_id").isNotNull())
        .select("user_id", title_ref().alias("title_id"))
        .distinct()
        .join(episodes.select("title_id", "show_id", "released_at"), "title_id")
    )
    last = viewed.groupBy("user_id", "show_id").agg(F.max(F.struct("released_at", "title_id"))["title_id"].alias("title_id"))
    return (
        last.join(ordered.filter(F.col("next").isNotNull()).select("show_id", "title_id", "next"), ["show_id", "title_id"])
        .select("user_id", "show_id", F.col("title_id").alias("last_episode_id"), "next.*")
    )
