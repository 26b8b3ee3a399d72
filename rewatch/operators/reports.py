"""Audience reports over the viewing history.

Each report aggregates viewings down to per-title (or per title and account)
counts before joining dimensions, so a title or account holding a large share of
the viewings is collapsed by partial aggregation instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewatch.functions.columns import (
    DEFAULT_AS_OF,
    days_after,
    days_before,
    distinct_viewings,
    title_ref,
    ts,
)
from rewatch.functions.ranking import ordered_position
from rewatch.operators.views import all_titles, show_totals, views_per_title
from rewatch.sources.catalogue import Catalogue

CARD = ["name", "description", "duration_min", "origin_country", "multi_language"]


def referenced_ids(viewings: DataFrame) -> Column:
    """The set of ids a viewing points at through either title column."""
    return F.explode(F.array_distinct(F.filter(F.array("video_id", "archive_id"), lambda x: x.isNotNull())))


def title_row_counts(t: Catalogue) -> DataFrame:
    """Number of title rows (live plus archived) carrying each id."""
    ids = t.videos.select(F.col("video_id").alias("T")).unionByName(
        t.archived_titles.select(F.col("archive_id").alias("T"))
    )
    return ids.filter(F.col("T").isNotNull()).groupBy("T").agg(F.count(F.lit(1)).alias("rows"))


def recent_viewings(t: Catalogue, as_of, days: int, upper: bool = False) -> DataFrame:
    """Distinct viewings at or after ``as_of - days`` (and at or before ``as_of``
    when ``upper``)."""
    cond = F.col("viewed_at") >= days_before(as_of, days)
    if upper:
        cond = cond & (F.col("viewed_at") <= ts(as_of))
    return distinct_viewings(t.viewings.filter(cond))


# -- category popularity -----------------------------------------------------


def _category_views(t: Catalogue, as_of, days: int, include_archived: bool) -> DataFrame:
    recent = recent_viewings(t, as_of, days)
    per_id = recent.select(referenced_ids(recent).alias("T")).groupBy("T").agg(F.count(F.lit(1)).alias("r"))
    weight = per_id.join(title_row_counts(t), "T").select("T", (F.col("r") * F.col("rows")).alias("w"))
    link_id = title_ref() if include_archived else F.col("video_id")
    links = t.video_categories.select("category_id", link_id.alias("T")).filter(F.col("T").isNotNull())
    per_category = links.join(weight, "T").groupBy("category_id").agg(F.sum("w").alias("w"))
    categories = t.categories.select("category_id", "name")
    return (
        categories.join(per_category, "category_id", "left")
        .groupBy(F.col("name").alias("category"))
        .agg(F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("views"))
        .orderBy(F.col("views").desc(), F.col("category"))
    )


def category_views(t: Catalogue, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Recent viewings per category name, reaching titles through live links only.

    Every category name appears (0 when nothing counts); names are exact text and
    categories sharing a name merge; repeated link rows count again."""
    return _category_views(t, as_of, days, include_archived=False)


def category_views_with_archive(t: Catalogue, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """As :func:`category_views`, also following links to archived titles."""
    return _category_views(t, as_of, days, include_archived=True)


# -- accounts ------------------------------------------------------------------


def user_activity(t: Catalogue) -> DataFrame:
    """Per account: distinct followed shows, distinct favourites (live and archived
    references counted apart), viewings and distinct titles viewed."""
    shows = t.subscriptions.groupBy("user_id").agg(F.count_distinct("show_id").alias("shows"))
    favs = t.favourites.groupBy("user_id").agg(
        (F.count_distinct("video_id") + F.count_distinct("archive_id")).alias("favourites")
    )
    views = (
        distinct_viewings(t.viewings.filter(F.col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("viewings"), F.count_distinct(title_ref()).alias("distinct_titles"))
    )
    out = t.users.select("user_id", "login")
    for part in (shows, favs, views):
        out = out.join(part, "user_id", "left")
    return out.select(
        "user_id",
        "login",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("shows", "favourites", "viewings", "distinct_titles")],
    )


def country_gap(t: Catalogue, a: str = "France", b: str = "Germany") -> DataFrame:
    """Per title name: viewings by accounts of country ``a`` and of ``b`` (exact
    text) and the absolute gap, largest first. Homonyms merge."""
    v = distinct_viewings(t.viewings.filter(F.col("user_id").isNotNull()))
    per_user = v.select("user_id", referenced_ids(v).alias("T")).groupBy("T", "user_id").agg(F.count(F.lit(1)).alias("n"))
    people = t.users.filter(F.col("country").isin(a, b)).select("user_id", "country")
    per_title = (
        per_user.join(people, "user_id")
        .groupBy("T")
        .agg(
            F.sum(F.when(F.col("country") == a, F.col("n")).otherwise(0)).alias("a_n"),
            F.sum(F.when(F.col("country") == b, F.col("n")).otherwise(0)).alias("b_n"),
        )
    )
    titles = all_titles(t).select("id", "name")
    return (
        titles.join(per_title, titles["id"] == per_title["T"], "left")
        .groupBy("name")
        .agg(
            F.coalesce(F.sum("a_n"), F.lit(0)).cast("bigint").alias("a_views"),
            F.coalesce(F.sum("b_n"), F.lit(0)).cast("bigint").alias("b_views"),
        )
        .withColumn("gap", F.abs(F.col("a_views") - F.col("b_views")))
        .orderBy(F.col("gap").desc(), F.col("name"))
    )


# -- shows ----------------------------------------------------------------------


def _breakouts(t: Catalogue, factor: int, exclude_self: bool) -> DataFrame:
    per_title = views_per_title(t).filter(F.col("title_id").isNotNull()).withColumnRenamed("views", "v")
    totals = show_totals(t).withColumnRenamed("views", "total").withColumnRenamed("episodes", "n")
    links = t.show_episodes.select("show_id", title_ref().alias("T")).join(
        t.shows.select("show_id", F.col("name").alias("show_name")), "show_id"
    )
    scored = links.join(per_title, links["T"] == per_title["title_id"]).join(totals, "show_id")
    if exclude_self:
        cond = (F.col("n") > 1) & (F.col("v") * (F.col("n") - 1) >= F.lit(factor) * (F.col("total") - F.col("v")))
    else:
        cond = F.col("v") * F.col("n") >= F.lit(factor) * F.col("total")
    chosen = scored.filter((F.col("v") > 0) & cond)
    titles = all_titles(t).select(
        F.col("id"), F.col("name").alias("episode_name"), F.col("description").alias("episode_description")
    )
    return chosen.join(titles, chosen["T"] == titles["id"]).select(
        "show_id", "show_name", F.col("T").alias("episode_id"), "episode_name", "episode_description"
    )


def breakout_episodes(t: Catalogue, factor: int = 2) -> DataFrame:
    """Viewed episodes with at least ``factor`` times their show's mean viewings per
    episode link, the episode itself included in the mean (compared in integers)."""
    return _breakouts(t, factor, exclude_self=False)


def breakout_episodes_vs_others(t: Catalogue, factor: int = 2) -> DataFrame:
    """Viewed episodes with at least ``factor`` times the mean of the show's other
    episode links; single-link shows drop out."""
    return _breakouts(t, factor, exclude_self=True)


# -- availability ---------------------------------------------------------------


def expiring_soon(t: Catalogue, as_of=DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """Live titles whose availability ends in ``(as_of, as_of + days]``."""
    return (
        t.videos.filter((F.col("expires_at") > ts(as_of)) & (F.col("expires_at") <= days_after(as_of, days)))
        .select("video_id", *CARD, "expires_at")
        .orderBy("expires_at", "video_id")
    )


def user_favourites(t: Catalogue) -> DataFrame:
    """Each account's distinct favourite titles with their card and availability.

    Favourites are reduced to distinct (account, title id) before the join, so an
    account's repeated marks never multiply the join."""
    favs = t.favourites.select("user_id", title_ref().alias("T")).filter(F.col("T").isNotNull()).distinct()
    titles = all_titles(t).select(F.col("id").alias("T"), "status", *CARD)
    return favs.join(titles, "T").select("user_id", F.col("T").alias("title_id"), "status", *CARD)


def viewing_history(t: Catalogue) -> DataFrame:
    """Each account's viewings with the title name, numbered newest first.

    Names resolve through videos, then archived_titles. The numbering uses a
    range-partitioned position so one very active account is spread over tasks."""
    v = distinct_viewings(t.viewings.filter(F.col("user_id").isNotNull())).select(
        "user_id", "viewing_id", "viewed_at", title_ref().alias("title_id")
    )
    live = t.videos.select(
        F.col("video_id").alias("title_id"), F.col("name").alias("_ln"), F.lit(True).alias("_live")
    ).dropDuplicates(["title_id"])
    arch = t.archived_titles.select(F.col("archive_id").alias("title_id"), F.col("name").alias("_an")).dropDuplicates(
        ["title_id"]
    )
    names = live.join(arch, "title_id", "full").select(
        "title_id", F.when(F.col("_live"), F.col("_ln")).otherwise(F.col("_an")).alias("name")
    )
    named = v.join(names, "title_id", "left")
    ranked = ordered_position(
        named,
        [F.col("viewed_at").desc_nulls_last(), F.col("viewing_id").desc()],
        group="user_id",
    )
    return ranked.select("user_id", "viewing_id", "viewed_at", "title_id", "name", "position")


def title_views_by_country(t: Catalogue) -> DataFrame:
    """Viewings per title and viewer country, as stored; anonymous, unknown and
    country-less accounts fall together under a null country."""
    v = distinct_viewings(t.viewings).select("user_id", title_ref().alias("title_id")).filter(
        F.col("title_id").isNotNull()
    )
    per_user = v.groupBy("title_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    people = t.users.select("user_id", "country").dropDuplicates(["user_id"])
    return (
        per_user.join(people, "user_id", "left")
        .groupBy("title_id", "country")
        .agg(F.sum("n").cast("bigint").alias("views"))
    )


def daily_category_views(t: Catalogue) -> DataFrame:
    """Daily viewings per category with a trailing fourteen-day total.

    A viewing counts once per category however many links match. The trailing
    window runs over one row per (category, day), a set bounded by the calendar."""
    v = distinct_viewings(t.viewings.filter(F.col("viewed_at").isNotNull()))
    per_title_day = v.groupBy(title_ref().alias("T"), F.to_date("viewed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    members = t.video_categories.select("category_id", title_ref().alias("T")).filter(F.col("T").isNotNull()).distinct()
    daily = per_title_day.join(members, "T").groupBy("category_id", "day").agg(F.sum("n").cast("bigint").alias("views"))
    w = Window.partitionBy("category_id").orderBy(F.unix_date("day")).rangeBetween(-13, 0)
    return daily.withColumn("views_14d", F.sum("views").over(w).cast("bigint"))


def _watched_pairs(t: Catalogue, titles: DataFrame | None = None) -> DataFrame:
    """Distinct (account, id) pairs a viewing points at through either column, of all ids
    or of ``titles`` (column ``T``) alone."""
    v = t.viewings.filter(F.col("user_id").isNotNull())
    pairs = v.select("user_id", referenced_ids(v).alias("T"))
    return (pairs if titles is None else pairs.join(titles, "T", "left_semi")).distinct()


def favourites_not_watched(t: Catalogue) -> DataFrame:
    """Live favourite titles an account has never viewed: its watch-later list."""
    favs = t.favourites.select("user_id", title_ref().alias("T")).filter(F.col("T").isNotNull()).distinct()
    live = t.videos.select(F.col("video_id").alias("T"), "name", "expires_at").dropDuplicates(["T"])
    return (
        favs.join(live, "T")
        .join(_watched_pairs(t), ["user_id", "T"], "left_anti")
        .select("user_id", F.col("T").alias("video_id"), "name", "expires_at")
    )


def expiring_favourites_alerts(t: Catalogue, as_of=DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """Accounts with a live favourite that stops being available within ``days``."""
    favs = t.favourites.select("user_id", F.col("video_id").alias("T")).filter(F.col("T").isNotNull()).distinct()
    soon = (
        t.videos.filter((F.col("expires_at") > ts(as_of)) & (F.col("expires_at") <= days_after(as_of, days)))
        .select(F.col("video_id").alias("T"), "name", "expires_at")
        .dropDuplicates(["T"])
    )
    watched = _watched_pairs(t, soon).withColumn("watched", F.lit(True))
    return (
        favs.join(soon, "T")
        .join(watched, ["user_id", "T"], "left")
        .select(
            "user_id", F.col("T").alias("video_id"), "name", "expires_at",
            F.coalesce(F.col("watched"), F.lit(False)).alias("watched"),
        )
    )
