"""Catalogue maintenance jobs over a snapshot store.

Each job opens the store at ``store`` (by default a fresh folder under the
session's checkpoint root, which first registers the catalogue folder ``path`` as
its first version without copying it), computes the changed tables, publishes
them as one new snapshot, and returns its report read back from storage.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewatch.functions.columns import DEFAULT_AS_OF, as_datetime, ts
from rewatch.functions.workspace import job_folder
from rewatch.operators import accounts, lifecycle
from rewatch.sources.catalogue import load_catalogue
from rewatch.sources.schema import TABLES, TITLE_LINK_TABLES
from rewatch.sources.sinks import read_if_present, write_table
from rewatch.sources.snapshots import SnapshotStore, open_store, table_counts

MOVE_TABLES = ["videos", "archived_titles", *TITLE_LINK_TABLES]
# Titles released before this instant form the default list of archive_titles_by_id.
ARCHIVE_LIST_BEFORE = dt.datetime(2025, 1, 1)
# Categories listed for deletion by default.
DELETE_CATEGORY_IDS = [37, 41, 42, 43]
CATCH_UP_FROM = dt.datetime(2025, 6, 1)


def _store(spark: SparkSession, path: str, store: str | None, job: str) -> tuple[SnapshotStore, str]:
    root = store or job_folder(spark, job)
    return open_store(spark, root, path), root


def _publish_with_report(store: SnapshotStore, root: str, changed, tables, report: DataFrame, last_run=None):
    """Store the report first (it reads the previous version), then publish."""
    stored = write_table(report, os.path.join(root, "reports", uuid.uuid4().hex))
    store.publish(changed, tables, last_run)
    return stored


def load_catalogue_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read every table with its declared schema (failing on a missing or
    differently typed column) and count its rows as stored."""
    t = load_catalogue(spark, path, validate=True)
    rows = [(name, df.count()) for name, df in t.items()]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def publish_snapshot(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Write all twelve tables to a fresh snapshot folder and switch to it."""
    s, _ = _store(spark, path, store, "publish_snapshot")
    locations = s.publish(s.read(), list(TABLES))
    return table_counts(spark, locations)


def nightly_purge_expired(spark: SparkSession, path: str, store: str | None = None, as_of=DEFAULT_AS_OF):
    s, root = _store(spark, path, store, "nightly_purge_expired")
    changed, log = lifecycle.purge_expired(s.read(), as_of)
    return _publish_with_report(s, root, changed, MOVE_TABLES, log)


def nightly_release_due(spark: SparkSession, path: str, store: str | None = None, as_of=DEFAULT_AS_OF):
    s, root = _store(spark, path, store, "nightly_release_due")
    changed, log = lifecycle.release_due(s.read(), as_of)
    return _publish_with_report(s, root, changed, MOVE_TABLES, log)


def nightly_maintenance(spark: SparkSession, path: str, store: str | None = None, as_of=DEFAULT_AS_OF):
    """Purge then release at ``as_of`` and publish one snapshot recording ``as_of``
    as the last completed run. A run at or before the last completed one changes
    nothing and reports nothing."""
    s, root = _store(spark, path, store, "nightly_maintenance")
    last = s.last_run()
    if last is not None and last >= as_datetime(as_of):
        return spark.createDataFrame([], lifecycle.LOG_SCHEMA)
    changed, log = lifecycle.nightly(s.read(), as_of)
    return _publish_with_report(s, root, changed, MOVE_TABLES, log, last_run=as_datetime(as_of))


def _ids(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("title_id"))


def archive_titles_by_id(spark: SparkSession, path: str, store: str | None = None, as_of=DEFAULT_AS_OF):
    """Archive the live titles released before 2025-01-01."""
    s, root = _store(spark, path, store, "archive_titles_by_id")
    t = s.read()
    ids = _ids(t.videos.filter(F.col("released_at") < ts(ARCHIVE_LIST_BEFORE)), "video_id")
    changed, report = lifecycle.archive_titles_by_id(t, ids, as_of)
    return _publish_with_report(s, root, changed, MOVE_TABLES, report)


def restore_titles_by_id(spark: SparkSession, path: str, store: str | None = None, as_of=DEFAULT_AS_OF):
    """Bring back the archived titles released by ``as_of``."""
    s, root = _store(spark, path, store, "restore_titles_by_id")
    t = s.read()
    ids = _ids(t.archived_titles.filter(F.col("released_at") <= ts(as_of)), "archive_id")
    changed, report = lifecycle.restore_titles_by_id(t, ids, as_of)
    return _publish_with_report(s, root, changed, MOVE_TABLES, report)


def set_show_status(spark: SparkSession, path: str, store: str | None = None, as_of=DEFAULT_AS_OF):
    s, root = _store(spark, path, store, "set_show_status")
    changed, report = lifecycle.set_show_status(s.read(), as_of)
    return _publish_with_report(s, root, changed, ["shows", *MOVE_TABLES], report)


def delete_users(spark: SparkSession, path: str, store: str | None = None):
    """Delete accounts that repeat a lower account's email."""
    s, root = _store(spark, path, store, "delete_users")
    t = s.read()
    changed, report = lifecycle.delete_users(t, lifecycle.duplicate_accounts(t))
    tables = ["users", "user_categories", "favourites", "subscriptions", "viewings"]
    return _publish_with_report(s, root, changed, tables, report)


def merge_duplicate_accounts(spark: SparkSession, path: str, store: str | None = None):
    """Merge accounts that share an email and publish the result. The merged accounts are
    listed, with the account that took each over, under ``merged_accounts`` in the store."""
    s, root = _store(spark, path, store, "merge_duplicate_accounts")
    changed, merged, report = accounts.merge_accounts(s.read())
    write_table(merged, os.path.join(root, "merged_accounts", uuid.uuid4().hex))
    tables = ["users", "viewings", "favourites", "user_categories", "subscriptions"]
    return _publish_with_report(s, root, changed, tables, report)


def delete_shows(spark: SparkSession, path: str, store: str | None = None):
    """Delete the shows whose status is exactly 'ARCHIVE'."""
    s, root = _store(spark, path, store, "delete_shows")
    t = s.read()
    changed, report = lifecycle.delete_shows(t, t.shows.filter(F.col("status") == "ARCHIVE").select("show_id"))
    return _publish_with_report(s, root, changed, ["shows", "show_episodes", "subscriptions"], report)


def delete_categories(spark: SparkSession, path: str, store: str | None = None, ids=tuple(DELETE_CATEGORY_IDS)):
    s, root = _store(spark, path, store, "delete_categories")
    listed = spark.createDataFrame([(int(i),) for i in ids], "category_id long")
    changed, report = lifecycle.delete_categories(s.read(), listed)
    return _publish_with_report(s, root, changed, ["categories", "user_categories"], report)


def assign_title_ids(spark: SparkSession, path: str) -> DataFrame:
    return lifecycle.assign_title_ids(load_catalogue(spark, path))


def catch_up_daily_jobs(
    spark: SparkSession, path: str, store: str | None = None, last_run=CATCH_UP_FROM, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Replay every missed midnight up to ``as_of``, from the day after the store's last
    completed run, or after ``last_run`` if the store has none.

    Each night is replayed on the two title tables and recorded (its title tables
    and its moves) before the next starts. The records belong to the snapshot that the
    catch-up began from: a rerun on the same snapshot resumes after the last recorded
    night, and one on a newer snapshot starts from that. When every night is done, the
    link tables are repointed once, as the nightly runs would have left them, and
    one snapshot is published with ``as_of`` as the last completed run.

    Returns ``(title_id, moves, final_table, last_moved_at)`` per title that moved; no
    rows if no midnight was missed."""
    s, root = _store(spark, path, store, "catch_up_daily_jobs")
    t, state = s.read(), s.current()
    night = as_datetime(state["last_run"] or last_run) + dt.timedelta(days=1)
    end = as_datetime(as_of)
    if night > end:
        return spark.createDataFrame([], "title_id long, moves int, final_table string, last_moved_at timestamp_ntz")
    work = os.path.join(root, "catch_up", f"v{state['version']}")
    night_folder = lambda night: os.path.join(work, "nights", night.strftime("%Y%m%d"))
    recorded = lambda night: {name: spark.read.parquet(os.path.join(night_folder(night), name)) for name in ("videos", "archived_titles")}
    progress_path = os.path.join(work, "progress")
    progress = read_if_present(spark, progress_path, _progress_schema())
    done = None if progress is None else progress.agg(F.max("night")).first()[0]
    if done is not None:
        t, night = t.replace(**recorded(done)), done + dt.timedelta(days=1)
    while night <= end:
        t, moves = lifecycle.nightly_titles(t, night)
        moves.write.mode("overwrite").parquet(os.path.join(night_folder(night), "moves"))
        for name in ("videos", "archived_titles"):
            t.table(name).write.mode("overwrite").parquet(os.path.join(night_folder(night), name))
        t = t.replace(**recorded(night))
        spark.createDataFrame([(night,)], _progress_schema()).coalesce(1).write.mode("append").parquet(progress_path)
        night += dt.timedelta(days=1)
    moves = spark.read.parquet(os.path.join(work, "nights", "*", "moves"))
    history = write_table(lifecycle.title_history(moves), os.path.join(work, "history"))
    s.publish(lifecycle.repoint_after(t, history), MOVE_TABLES, last_run=end)
    return history.select(
        "title_id",
        "moves",
        F.when(F.col("final_archived"), "archived_titles").otherwise("videos").alias("final_table"),
        "last_moved_at",
    )


def _progress_schema():
    from pyspark.sql.types import StructField, StructType, TimestampNTZType

    return StructType([StructField("night", TimestampNTZType(), False)])
