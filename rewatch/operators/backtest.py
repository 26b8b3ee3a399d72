"""How good past suggestions were: each category's popular titles, week by week, held
against what the accounts that follow it watched in the week after.

Suggestions are not written out per account. Accounts that follow the same categories
get the same titles, so they are counted per set of followed categories; a watched title
is a hit when the account's set meets the categories that suggested it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.functions.columns import (
    DEFAULT_AS_OF,
    as_datetime,
    days_before,
    distinct_viewings,
    title_ref,
    week_start,
    weeks_since,
)
from rewatch.functions.joins import bounded_broadcast
from rewatch.functions.ranking import top_k_per_group
from rewatch.functions.workspace import ensure_checkpoint_dir
from rewatch.sources.catalogue import Catalogue


def past_suggestions(t: Catalogue, as_of=DEFAULT_AS_OF, days: int = 14, k: int = 5) -> DataFrame:
    """``(week, category_id, title_id)``: the ``k`` most viewed titles of each category in
    the ``days`` days before each past week, among those available when it began. Weeks
    count from ``as_of``, the one just before it being -1."""
    # A viewing counts for the weeks that begin after it and at most ``days`` later.
    first = F.floor(weeks_since(as_of, "viewed_at")) + 1
    last = F.floor(weeks_since(as_datetime(as_of) - dt.timedelta(days=days), "viewed_at"))
    seen = distinct_viewings(t.viewings.filter(F.col("viewed_at") < days_before(as_of, 7)))
    spans = seen.groupBy(title_ref().alias("title_id"), first.alias("first"), F.least(last, F.lit(-1)).alias("last"))
    spans = spans.agg(F.count(F.lit(1)).alias("n")).filter(F.col("first") <= F.col("last"))
    views = (
        spans.select("title_id", "n", F.explode(F.sequence("first", "last")).alias("week"))
        .groupBy("title_id", "week")
        .agg(F.sum("n").alias("views"))
    )
    dates = ["released_at", "expires_at"]
    titles = t.videos.select(F.col("video_id").alias("title_id"), *dates).unionByName(
        t.archived_titles.select(F.col("archive_id").alias("title_id"), *dates)
    )
    start = week_start(as_of, "week")
    open_then = (views["title_id"] == titles["title_id"]) & (titles["released_at"] <= start) & (start < titles["expires_at"])
    links = t.video_categories.select(title_ref().alias("title_id"), "category_id").distinct()
    linked = views.join(titles, open_then, "left_semi").join(links, "title_id").join(t.categories, "category_id", "left_semi")
    order = [F.col("views").desc(), F.col("title_id")]
    return top_k_per_group(linked, ["week", "category_id"], order, k, spread="title_id").select("week", "category_id", "title_id")


def recommendation_backtest(t: Catalogue, as_of=DEFAULT_AS_OF, days: int = 14, k: int = 5) -> DataFrame:
    """Per past week with suggestions: accounts that had one, suggested (account, title)
    pairs, and how many of those the account watched within the week."""
    ensure_checkpoint_dir(t.categories.sparkSession)
    # At most k titles per category and week, however large the tables are.
    suggested = past_suggestions(t, as_of, days, k).checkpoint()
    follows = t.user_categories.join(t.categories, "category_id", "left_semi")
    sets = follows.groupBy("user_id").agg(F.array_sort(F.collect_set("category_id")).alias("followed"))
    # Categories are few and may have most accounts as followers, so the suggestions go to the
    # sets of categories, which are dealt to all tasks.
    tasks = int(t.categories.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = sets.repartition(tasks, "followed").groupBy("followed").agg(F.count(F.lit(1)).alias("n"))
    given = (
        sizes.select("followed", "n", F.explode("followed").alias("category_id"))
        .join(bounded_broadcast(suggested), "category_id")
        .groupBy("week", "followed", "n")
        .agg(F.count_distinct("title_id").alias("titles"))
        .groupBy("week")
        .agg(F.sum("n").alias("accounts"), F.sum(F.col("n") * F.col("titles")).alias("suggestions"))
    )
    by_title = suggested.groupBy("week", "title_id").agg(F.collect_set("category_id").alias("categories"))
    watched = t.viewings.filter(F.col("user_id").isNotNull()).select(
        "user_id", title_ref().alias("title_id"), F.floor(weeks_since(as_of, "viewed_at")).alias("week")
    )
    hits = (
        watched.join(by_title, ["week", "title_id"])
        .groupBy("week", "title_id", "user_id")
        .agg(F.first("categories").alias("categories"))
        .join(sets, "user_id")
        .filter(F.arrays_overlap("categories", "followed"))
        .groupBy("week")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    counted = given.join(hits, "week", "left").withColumn("hits", F.coalesce("hits", F.lit(0)))
    return counted.select(
        week_start(as_of, "week").alias("cutoff"), "accounts", "suggestions", "hits", (F.col("hits") / F.col("suggestions")).alias("hit_rate")
    )
