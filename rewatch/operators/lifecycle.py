"""Moving titles between the live catalogue and the archive, and bulk deletes.

A move takes a set of title ids from one title table to the other with all nine
columns, and repoints every link row that referenced the id on the old side to
the new side, so link row counts never change. The id set is checked for size
before it is broadcast; a larger set is joined with an ordinary shuffle join, and
the skewed side (viewings of a hot title) is split by adaptive execution.

Every decision (which titles move, which are refused and why) is made in bulk
with joins and aggregations on ids and names; nothing is looped over per title.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.functions.columns import DEFAULT_AS_OF, plus_days, ts
from rewatch.functions.joins import bounded_broadcast
from rewatch.functions.ranking import ordered_position
from rewatch.functions.workspace import ensure_checkpoint_dir
from rewatch.sources.catalogue import Catalogue
from rewatch.sources.schema import COLUMNS, ERR_NOT_EXPIRED, ERR_NOT_RELEASABLE, TITLE_LINK_TABLES

MIN_AVAILABILITY_DAYS = 7

LOG_SCHEMA = "table_name string, title_id long, action string, error_code int, row_count long"


def _sides(to_archive: bool):
    if to_archive:
        return "videos", "archived_titles", "video_id", "archive_id"
    return "archived_titles", "videos", "archive_id", "video_id"


def move_title_rows(t: Catalogue, ids: DataFrame, to_archive: bool) -> dict[str, DataFrame]:
    """The two title tables after moving the titles in ``ids``; links untouched."""
    src_table, dst_table, src_key, dst_key = _sides(to_archive)
    keyed = ids.select(F.col("title_id").alias(src_key))
    source = t.table(src_table)
    moving = source.join(keyed, src_key, "left_semi").withColumnRenamed(src_key, dst_key)
    return {
        src_table: source.join(keyed, src_key, "left_anti"),
        dst_table: t.table(dst_table).unionByName(moving),
    }


def move_titles(t: Catalogue, ids: DataFrame, to_archive: bool) -> tuple[Catalogue, DataFrame]:
    """Move the titles whose id is in ``ids`` (one column ``title_id``).

    Returns the changed catalogue and ``(table_name, title_id, row_count)``: the
    link rows repointed per table and title (only counts above zero)."""
    src_table, dst_table, src_key, dst_key = _sides(to_archive)
    ids = bounded_broadcast(ids.select("title_id").distinct())
    keyed = ids.select(F.col("title_id").alias(src_key))
    changes = move_title_rows(t, ids, to_archive)
    counts = []
    hits = ids.select(F.col("title_id").alias(src_key), F.lit(True).alias("_hit"))
    for name in TITLE_LINK_TABLES:
        link = t.table(name)
        marked = link.join(hits, src_key, "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))
        cols = []
        for c, _ in COLUMNS[name]:
            if c == src_key:
                cols.append(F.when(hit, F.lit(None).cast("long")).otherwise(F.col(c)).alias(c))
            elif c == dst_key:
                cols.append(F.when(hit, F.col(src_key)).otherwise(F.col(c)).alias(c))
            else:
                cols.append(F.col(c))
        changes[name] = marked.select(*cols)
        counts.append(
            link.select(src_key)
            .join(keyed, src_key, "left_semi")
            .groupBy(src_key)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), F.col(src_key).alias("title_id"), "row_count")
        )
    return t.replace(**changes), reduce(DataFrame.unionByName, counts)


def _flag(df: DataFrame, key: str, values: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``key`` is among ``values`` (one column, any name)."""
    present = values.toDF(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(present, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def archive_rules(t: Catalogue, candidates: DataFrame, as_of=DEFAULT_AS_OF, moved: str = "archived") -> DataFrame:
    """Decide live titles to archive: ``(title_id, action, error_code)``.

    In order: 'refused_unexpired' (-20105) while expires_at > as_of;
    'refused_id_clash' when the id is already archived; 'refused_name_clash' when
    the name equals an archived name or the name of a lower remaining candidate;
    else ``moved``."""
    c = candidates.select(F.col("video_id").alias("title_id"), "name", "expires_at")
    c = _flag(c, "title_id", t.archived_titles.select("archive_id"), "_id_clash")
    c = _flag(c, "name", t.archived_titles.select("name"), "_name_archived")
    unexpired = F.coalesce(F.col("expires_at") > ts(as_of), F.lit(False))
    remaining = ~unexpired & ~F.col("_id_clash")
    lowest = c.filter(remaining).groupBy("name").agg(F.min("title_id").alias("_lowest"))
    c = c.join(lowest, "name", "left")
    name_clash = F.col("_name_archived") | (F.col("title_id") != F.col("_lowest"))
    action = (
        F.when(unexpired, "refused_unexpired")
        .when(F.col("_id_clash"), "refused_id_clash")
        .when(F.coalesce(name_clash, F.lit(False)), "refused_name_clash")
        .otherwise(moved)
    )
    return c.select(
        "title_id",
        action.alias("action"),
        F.when(unexpired, F.lit(ERR_NOT_EXPIRED)).cast("int").alias("error_code"),
    )


def restore_rules(t: Catalogue, candidates: DataFrame, as_of=DEFAULT_AS_OF, moved: str = "restored") -> DataFrame:
    """Decide archived titles to bring back: ``(title_id, action, error_code)``.

    'refused' (-20107) unless released_at <= as_of < expires_at and the window is
    longer than seven days; then 'refused_id_clash' when the id is live; else
    ``moved``."""
    at = ts(as_of)
    c = candidates.select(F.col("archive_id").alias("title_id"), "released_at", "expires_at")
    c = _flag(c, "title_id", t.videos.select("video_id"), "_id_clash")
    releasable = (
        (F.col("released_at") <= at)
        & (at < F.col("expires_at"))
        & (F.col("expires_at") > plus_days("released_at", MIN_AVAILABILITY_DAYS))
    )
    refused = ~F.coalesce(releasable, F.lit(False))
    action = F.when(refused, "refused").when(F.col("_id_clash"), "refused_id_clash").otherwise(moved)
    return c.select(
        "title_id",
        action.alias("action"),
        F.when(refused, F.lit(ERR_NOT_RELEASABLE)).cast("int").alias("error_code"),
    )


def _apply(t: Catalogue, decisions: DataFrame, moved: str, to_archive: bool):
    ensure_checkpoint_dir(t.videos.sparkSession)
    decisions = decisions.checkpoint()
    ids = decisions.filter(F.col("action") == moved).select("title_id")
    changed, counts = move_titles(t, ids, to_archive)
    return changed, decisions, counts.checkpoint()


def _by_id_report(decisions: DataFrame, counts: DataFrame) -> DataFrame:
    per_title = counts.groupBy("title_id").agg(F.sum("row_count").alias("links"))
    return decisions.join(per_title, "title_id", "left").select(
        "title_id", "action", "error_code", F.coalesce(F.col("links"), F.lit(0)).cast("long").alias("links_repointed")
    )


def archive_titles_by_id(t: Catalogue, ids: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[Catalogue, DataFrame]:
    """Archive the live titles listed in ``ids`` (column ``title_id``)."""
    chosen = t.videos.join(ids.select(F.col("title_id").alias("video_id")).distinct(), "video_id", "left_semi")
    changed, decisions, counts = _apply(t, archive_rules(t, chosen, as_of), "archived", True)
    return changed, _by_id_report(decisions, counts)


def restore_titles_by_id(t: Catalogue, ids: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[Catalogue, DataFrame]:
    """Bring back the archived titles listed in ``ids`` (column ``title_id``)."""
    chosen = t.archived_titles.join(
        ids.select(F.col("title_id").alias("archive_id")).distinct(), "archive_id", "left_semi"
    )
    changed, decisions, counts = _apply(t, restore_rules(t, chosen, as_of), "restored", False)
    return changed, _by_id_report(decisions, counts)


def _change_log(decisions: DataFrame, counts: DataFrame, moved: str, src: str, dst: str) -> DataFrame:
    refusals = decisions.filter(F.col("action") != moved).select(
        F.lit(src).alias("table_name"), "title_id", "action", "error_code", F.lit(0).cast("long").alias("row_count")
    )
    done = decisions.filter(F.col("action") == moved)
    moves = done.select(
        F.explode(
            F.array(
                F.struct(F.lit(src).alias("table_name"), F.lit("deleted").alias("action")),
                F.struct(F.lit(dst).alias("table_name"), F.lit("inserted").alias("action")),
            )
        ).alias("m"),
        "title_id",
    ).select(
        F.col("m.table_name").alias("table_name"),
        "title_id",
        F.col("m.action").alias("action"),
        F.lit(None).cast("int").alias("error_code"),
        F.lit(1).cast("long").alias("row_count"),
    )
    repointed = counts.select(
        "table_name", "title_id", F.lit("repointed").alias("action"), F.lit(None).cast("int").alias("error_code"),
        "row_count",
    )
    return refusals.unionByName(moves).unionByName(repointed)


def purge_expired(t: Catalogue, as_of=DEFAULT_AS_OF) -> tuple[Catalogue, DataFrame]:
    """The nightly purge: every live title with expires_at <= as_of moves to the
    archive unless its id or name clashes. Returns the catalogue and change log."""
    candidates = t.videos.filter(F.col("expires_at") <= ts(as_of))
    changed, decisions, counts = _apply(t, archive_rules(t, candidates, as_of, "moved"), "moved", True)
    return changed, _change_log(decisions, counts, "moved", "videos", "archived_titles")


def release_due(t: Catalogue, as_of=DEFAULT_AS_OF) -> tuple[Catalogue, DataFrame]:
    """The nightly release: archived titles with released_at <= as_of < expires_at
    go live unless their window is too short or their id is live."""
    at = ts(as_of)
    candidates = t.archived_titles.filter((F.col("released_at") <= at) & (at < F.col("expires_at")))
    changed, decisions, counts = _apply(t, restore_rules(t, candidates, as_of, "moved"), "moved", False)
    return changed, _change_log(decisions, counts, "moved", "archived_titles", "videos")


def nightly(t: Catalogue, as_of=DEFAULT_AS_OF) -> tuple[Catalogue, DataFrame]:
    """Purge, then release on the purged catalogue; the union of both logs."""
    purged, purge_log = purge_expired(t, as_of)
    released, release_log = release_due(purged, as_of)
    return released, purge_log.unionByName(release_log)


# -- shows -------------------------------------------------------------------------


def show_status_changes(t: Catalogue, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``(show_id, new_status)``: active shows that expired go to the archive,
    archived shows inside their window become active."""
    at = ts(as_of)
    to_archive = (F.col("status") == "ACTIVE") & (F.col("expires_at") <= at)
    to_active = (F.col("status") == "ARCHIVE") & (F.col("released_at") <= at) & (at < F.col("expires_at"))
    return t.shows.select(
        "show_id", F.when(to_archive, "ARCHIVE").when(to_active, "ACTIVE").alias("new_status")
    ).filter(F.col("new_status").isNotNull())


def set_show_status(t: Catalogue, as_of=DEFAULT_AS_OF) -> tuple[Catalogue, DataFrame]:
    """Apply the status changes, archiving the live episodes of shows going to the
    archive and restoring the archived episodes of shows becoming active.

    Returns the catalogue and ``(show_id, title_id, new_status, action,
    error_code)`` per distinct (show, episode) handled."""
    ensure_checkpoint_dir(t.shows.sparkSession)
    changes = show_status_changes(t, as_of).checkpoint()
    links = t.show_episodes.join(changes, "show_id")
    live = (
        links.filter(F.col("new_status") == "ARCHIVE")
        .select("show_id", F.col("video_id").alias("title_id"), "new_status")
        .join(t.videos.select(F.col("video_id").alias("title_id")), "title_id", "left_semi")
        .distinct()
    )
    archived = (
        links.filter(F.col("new_status") == "ACTIVE")
        .select("show_id", F.col("archive_id").alias("title_id"), "new_status")
        .join(t.archived_titles.select(F.col("archive_id").alias("title_id")), "title_id", "left_semi")
        .distinct()
    )
    to_archive = t.videos.join(live.select(F.col("title_id").alias("video_id")).distinct(), "video_id", "left_semi")
    archive_decided = archive_rules(t, to_archive, as_of).checkpoint()
    to_restore = t.archived_titles.join(
        archived.select(F.col("title_id").alias("archive_id")).distinct(), "archive_id", "left_semi"
    )
    restore_decided = restore_rules(t, to_restore, as_of).checkpoint()
    step, _ = move_titles(t, archive_decided.filter(F.col("action") == "archived").select("title_id"), True)
    step, _ = move_titles(step, restore_decided.filter(F.col("action") == "restored").select("title_id"), False)
    status = F.coalesce(F.col("new_status"), F.col("status"))
    shows = (
        step.shows.join(changes, "show_id", "left")
        .select(*[status.alias(c) if c == "status" else F.col(c) for c, _ in COLUMNS["shows"]])
    )
    report = live.join(archive_decided, "title_id").unionByName(archived.join(restore_decided, "title_id"))
    return step.replace(shows=shows), report.select("show_id", "title_id", "new_status", "action", "error_code")


# -- deletes -----------------------------------------------------------------------


def _delete_report(rows: list[tuple[str, DataFrame | None, DataFrame | None]]) -> DataFrame:
    """``(table_name, removed, anonymised)`` counted over the affected rows."""
    parts = []
    for name, removed, anonymised in rows:
        for frame, is_removed in ((removed, True), (anonymised, False)):
            if frame is not None:
                parts.append(
                    frame.select(
                        F.lit(name).alias("table_name"),
                        F.lit(1 if is_removed else 0).alias("r"),
                        F.lit(0 if is_removed else 1).alias("a"),
                    )
                )
    names = [(name,) for name, _, _ in rows]
    spark = rows[0][1].sparkSession if rows[0][1] is not None else rows[0][2].sparkSession
    every = spark.createDataFrame(names, "table_name string")
    sums = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.sum("r").alias("removed"), F.sum("a").alias("anonymised")
    )
    return every.join(sums, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("removed"), F.lit(0)).cast("long").alias("removed"),
        F.coalesce(F.col("anonymised"), F.lit(0)).cast("long").alias("anonymised"),
    )


def duplicate_accounts(t: Catalogue) -> DataFrame:
    """Accounts whose email, trimmed and lower-cased, equals that of an account
    with a lower user_id (null emails never match): one column ``user_id``."""
    key = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    keyed = t.users.select("user_id", key.alias("_email")).filter(F.col("_email").isNotNull())
    lowest = keyed.groupBy("_email").agg(F.min("user_id").alias("_lowest"))
    return keyed.join(lowest, "_email").filter(F.col("user_id") > F.col("_lowest")).select("user_id").distinct()


def delete_users(t: Catalogue, ids: DataFrame) -> tuple[Catalogue, DataFrame]:
    """Delete the accounts in ``ids`` (column ``user_id``) with their follows,
    favourites and subscriptions; their viewings stay with user_id null."""
    ids = bounded_broadcast(ids.select("user_id").distinct())
    changes, rows = {}, []
    for name in ["users", "user_categories", "favourites", "subscriptions"]:
        table = t.table(name)
        changes[name] = table.join(ids, "user_id", "left_anti").select(*[c for c, _ in COLUMNS[name]])
        rows.append((name, table.join(ids, "user_id", "left_semi"), None))
    hit = ids.withColumn("_hit", F.lit(True))
    marked = t.viewings.join(hit, "user_id", "left")
    changes["viewings"] = marked.select(
        *[
            F.when(F.col("_hit"), F.lit(None).cast("long")).otherwise(F.col(c)).alias(c) if c == "user_id" else F.col(c)
            for c, _ in COLUMNS["viewings"]
        ]
    )
    rows.append(("viewings", None, t.viewings.join(ids, "user_id", "left_semi")))
    return t.replace(**changes), _delete_report(rows)


def delete_shows(t: Catalogue, ids: DataFrame) -> tuple[Catalogue, DataFrame]:
    """Delete the shows in ``ids`` (column ``show_id``) with their episode links
    and subscriptions, refusing any show still linked to a category."""
    listed = ids.select("show_id").distinct()
    listed = _flag(listed, "show_id", t.show_categories.select("show_id"), "_linked")
    gone = bounded_broadcast(listed.filter(~F.col("_linked")).select("show_id"))
    episodes = t.show_episodes.join(gone, "show_id").groupBy("show_id").agg(F.count(F.lit(1)).alias("e"))
    subs = t.subscriptions.join(gone, "show_id").groupBy("show_id").agg(F.count(F.lit(1)).alias("s"))
    report = (
        listed.join(episodes, "show_id", "left")
        .join(subs, "show_id", "left")
        .select(
            "show_id",
            (~F.col("_linked")).alias("deleted"),
            F.coalesce(F.col("e"), F.lit(0)).cast("long").alias("episodes_removed"),
            F.coalesce(F.col("s"), F.lit(0)).cast("long").alias("subscriptions_removed"),
        )
    )
    changed = t.replace(
        shows=t.shows.join(gone, "show_id", "left_anti"),
        show_episodes=t.show_episodes.join(gone, "show_id", "left_anti"),
        subscriptions=t.subscriptions.join(gone, "show_id", "left_anti"),
    )
    return changed, report


def delete_categories(t: Catalogue, ids: DataFrame) -> tuple[Catalogue, DataFrame]:
    """Delete the categories in ``ids`` (column ``category_id``) with their
    followers, refusing any category still used by a title or show."""
    listed = ids.select("category_id").distinct()
    used = t.video_categories.select("category_id").unionByName(t.show_categories.select("category_id"))
    listed = _flag(listed, "category_id", used, "_used")
    gone = bounded_broadcast(listed.filter(~F.col("_used")).select("category_id"))
    followers = t.user_categories.join(gone, "category_id").groupBy("category_id").agg(F.count(F.lit(1)).alias("f"))
    report = listed.join(followers, "category_id", "left").select(
        "category_id",
        (~F.col("_used")).alias("deleted"),
        F.coalesce(F.col("f"), F.lit(0)).cast("long").alias("followers_removed"),
    )
    changed = t.replace(
        categories=t.categories.join(gone, "category_id", "left_anti"),
        user_categories=t.user_categories.join(gone, "category_id", "left_anti"),
    )
    return changed, report


# -- ids ---------------------------------------------------------------------------


def assign_title_ids(t: Catalogue) -> DataFrame:
    """``(old_id, new_id)`` for live titles whose id is also an archive id: new ids
    follow the largest id of both tables, in (released_at, name, video_id) order."""
    top = (
        t.videos.select(F.col("video_id").alias("m"))
        .unionByName(t.archived_titles.select(F.col("archive_id").alias("m")))
        .agg(F.coalesce(F.max("m"), F.lit(0)))
        .first()[0]
    )
    clashing = t.videos.join(t.archived_titles.select(F.col("archive_id").alias("video_id")).distinct(), "video_id", "left_semi")
    numbered = ordered_position(
        clashing.select("video_id", "released_at", "name"),
        order=[F.col("released_at").asc_nulls_first(), F.col("name").asc_nulls_first(), F.col("video_id")],
        out="_n",
        dtype="long",
    )
    return numbered.select(F.col("video_id").alias("old_id"), (F.lit(top) + F.col("_n")).alias("new_id"))


# -- catching up missed nights -----------------------------------------------------


def nightly_titles(t: Catalogue, as_of) -> tuple[Catalogue, DataFrame]:
    """One midnight run over the two title tables only.

    Which titles move depends on the title tables alone, so missed nights can be
    replayed on them without touching the link tables. Returns the catalogue with
    the new title tables and ``(title_id, moved_at, to_archive)`` per move."""
    at = ts(as_of)
    purge = archive_rules(t, t.videos.filter(F.col("expires_at") <= at), as_of, "moved").filter(
        F.col("action") == "moved"
    )
    purge = bounded_broadcast(purge.select("title_id"))
    purged = t.replace(**move_title_rows(t, purge, True))
    due = purged.archived_titles.filter((F.col("released_at") <= at) & (at < F.col("expires_at")))
    release = restore_rules(purged, due, as_of, "moved").filter(F.col("action") == "moved")
    release = bounded_broadcast(release.select("title_id"))
    released = purged.replace(**move_title_rows(purged, release, False))
    moves = purge.select("title_id", F.lit(True).alias("to_archive")).unionByName(
        release.select("title_id", F.lit(False).alias("to_archive"))
    ).select("title_id", ts(as_of).alias("moved_at"), "to_archive")
    return released, moves


def title_history(moves: DataFrame) -> DataFrame:
    """Per moved title: ``(title_id, moves, first_purge, first_release,
    final_archived, last_moved_at)``. A title moves at most once a night, and its
    moves alternate between the two directions."""
    last = F.max_by(F.col("to_archive"), F.col("moved_at"))
    return moves.groupBy("title_id").agg(
        F.count(F.lit(1)).cast("int").alias("moves"),
        F.min(F.when(F.col("to_archive"), F.col("moved_at"))).alias("first_purge"),
        F.min(F.when(~F.col("to_archive"), F.col("moved_at"))).alias("first_release"),
        last.alias("final_archived"),
        F.max("moved_at").alias("last_moved_at"),
    )


def repoint_after(t: Catalogue, history: DataFrame) -> Catalogue:
    """The link tables as a night-by-night replay would leave them.

    A link row is first touched by the earlier of: the purge of its live title,
    the release of its archived title (the purge runs first on a shared night).
    From then on it refers to that one title and follows it, so it ends on the
    side where that title ends."""
    h = bounded_broadcast(history.select("title_id", "first_purge", "first_release", "final_archived"))
    by_live = h.select(F.col("title_id").alias("video_id"), F.col("first_purge").alias("_vp"))
    by_archive = h.select(F.col("title_id").alias("archive_id"), F.col("first_release").alias("_ar"))
    finals = h.select(F.col("title_id").alias("_x"), F.col("final_archived").alias("_fa"))
    out = {}
    for name in TITLE_LINK_TABLES:
        marked = t.table(name).join(by_live, "video_id", "left").join(by_archive, "archive_id", "left")
        x = F.when(
            F.col("_vp").isNotNull() & (F.col("_ar").isNull() | (F.col("_vp") <= F.col("_ar"))), F.col("video_id")
        ).when(F.col("_ar").isNotNull(), F.col("archive_id"))
        marked = marked.withColumn("_x", x).join(finals, "_x", "left")
        touched = F.col("_x").isNotNull()
        cols = []
        for c, _ in COLUMNS[name]:
            if c == "video_id":
                cols.append(F.when(touched, F.when(~F.col("_fa"), F.col("_x"))).otherwise(F.col(c)).alias(c))
            elif c == "archive_id":
                cols.append(F.when(touched, F.when(F.col("_fa"), F.col("_x"))).otherwise(F.col(c)).alias(c))
            else:
                cols.append(F.col(c))
        out[name] = marked.select(*cols)
    return t.replace(**out)
