"""Maintenance jobs agree with reference SQL; moves keep link row counts; a
catch-up replay equals running the full nightly job night by night."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rewatch.operators import lifecycle as ops
from rewatch.plans import lifecycle
from rewatch.sources.catalogue import SchemaMismatch, load_catalogue
from rewatch.sources.schema import TABLES, TITLE_LINK_TABLES
from rewatch.sources.snapshots import SnapshotStore, StaleSnapshot, open_store
from tests.oracle import assert_same_rows, duck, reference_sql

STORE_JOBS = [
    "publish_snapshot",
    "nightly_purge_expired",
    "nightly_release_due",
    "nightly_maintenance",
    "set_show_status",
    "archive_titles_by_id",
    "restore_titles_by_id",
    "delete_users",
    "delete_shows",
    "delete_categories",
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["load_catalogue_snapshot", "assign_title_ids"])
def test_read_job_matches_sql(spark, data_dir, dataset, name):
    path = os.path.join(data_dir, dataset)
    got = getattr(lifecycle, name)(spark, path).collect()
    want = duck(path).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, want)


def test_load_names_the_mistyped_column(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    for name in TABLES:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "shows":
            df = df.withColumn("show_id", F.col("show_id").cast("string"))
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match="shows.*show_id"):
        lifecycle.load_catalogue_snapshot(spark, scratch)


def test_purge_keeps_link_counts_and_rerun_moves_nothing(spark, data_dir, scratch):
    path = os.path.join(data_dir, "sf0.001")
    root = os.path.join(scratch, "store")
    log = lifecycle.nightly_maintenance(spark, path, store=root)
    assert log.filter("action = 'deleted'").count() > 0
    after = SnapshotStore(spark, root).read()
    before = load_catalogue(spark, path)
    for name in TITLE_LINK_TABLES:
        assert after.table(name).count() == before.table(name).count()
    moved = {r.title_id for r in log.filter("table_name = 'videos' AND action = 'deleted'").collect()}
    live = {r.video_id for r in after.videos.select("video_id").collect()}
    assert not moved & live
    assert lifecycle.nightly_maintenance(spark, path, store=root).count() == 0
    _, again = ops.nightly(after)
    assert again.filter("action IN ('deleted', 'inserted', 'repointed')").count() == 0


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_catch_up_equals_nightly_replay_and_resumes(spark, data_dir, scratch, monkeypatch):
    path = os.path.join(data_dir, "sf0.001")
    start, end = dt.datetime(2025, 6, 20), dt.datetime(2025, 7, 1)
    t = load_catalogue(spark, path)
    history = {}
    night = start + dt.timedelta(days=1)
    while night <= end:
        t, log = ops.nightly(t, night)
        t = t.replace(**{n: t.table(n).checkpoint() for n in ["videos", "archived_titles", *TITLE_LINK_TABLES]})
        for r in log.filter("action = 'deleted'").collect():
            moves, _, _ = history.get(r.title_id, (0, None, None))
            final = "archived_titles" if r.table_name == "videos" else "videos"
            history[r.title_id] = (moves + 1, final, night)
        night += dt.timedelta(days=1)

    root = os.path.join(scratch, "store")
    replay, stop = ops.nightly_titles, start + dt.timedelta(days=5)

    def fails_on_the_fifth_night(tables, night):
        if night == stop:
            raise ConnectionError("made up for the test")
        return replay(tables, night)

    with monkeypatch.context() as patch:
        patch.setattr(ops, "nightly_titles", fails_on_the_fifth_night)
        with pytest.raises(ConnectionError):
            lifecycle.catch_up_daily_jobs(spark, path, store=root, last_run=start, as_of=end)
    got = lifecycle.catch_up_daily_jobs(spark, path, store=root, last_run=start, as_of=end)
    assert {r.title_id: (r.moves, r.final_table, r.last_moved_at) for r in got.collect()} == history
    published = SnapshotStore(spark, root).read()
    for name in ["videos", "archived_titles", *TITLE_LINK_TABLES]:
        assert _rows(published.table(name)) == _rows(t.table(name)), name


    # A title that is published between two catch-ups stays.
    store = SnapshotStore(spark, root)
    now = store.read()
    long_after = F.lit(dt.datetime(2040, 1, 1)).cast("timestamp_ntz")
    added = now.videos.limit(1).withColumn("video_id", F.lit(10**12)).withColumn("expires_at", long_after)
    store.publish(now.replace(videos=now.videos.unionByName(added)), ["videos"])
    next_day = end + dt.timedelta(days=1)
    lifecycle.catch_up_daily_jobs(spark, path, store=root, as_of=next_day)
    after = SnapshotStore(spark, root)
    assert after.read().videos.filter(F.col("video_id") == 10**12).count() == 1
    assert after.last_run() == next_day
    assert lifecycle.catch_up_daily_jobs(spark, path, store=root, as_of=next_day).count() == 0


def test_second_publisher_from_one_version_is_refused(spark, data_dir, scratch):
    root = os.path.join(scratch, "store")
    one = open_store(spark, root, os.path.join(data_dir, "sf0.001"))
    other = SnapshotStore(spark, root)
    mine, theirs = one.read(), other.read()
    one.publish(mine, ["categories"])
    published = SnapshotStore(spark, root).current()
    with pytest.raises(StaleSnapshot):
        other.publish(theirs, ["shows"])
    assert SnapshotStore(spark, root).current() == published
