"""Watch time, shows to go on with, merged accounts and newsletters, against reference SQL
and for hot groups that span many parts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rewatch.functions.ranking import next_value
from rewatch.plans import lifecycle, reports
from rewatch.sources.catalogue import load_catalogue
from rewatch.sources.snapshots import SnapshotStore
from tests.oracle import assert_same_rows, duck, reference_sql

REPORTS = ["title_watch_time", "continue_watching", "recommendation_backtest", "newsletter_edition_report"]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, data_dir, dataset, name):
    path = os.path.join(data_dir, dataset)
    df = getattr(reports, name)(spark, path)
    result = duck(path).execute(reference_sql(name))
    want = result.fetchall()
    assert want and df.columns == [c[0] for c in result.description]
    assert_same_rows(df.collect(), want)


def test_next_value_of_a_hot_group(spark):
    """One group holds nearly all rows, and its values are far apart."""
    rows = [(1, i, i if i % 701 == 0 else None) for i in range(3000)] + [(2, 5, None), (2, 9, 9), (3, 1, 1)]
    df = spark.createDataFrame(rows, "g int, i int, v int")
    got = {(r.g, r.i): r.next for r in next_value(df, "g", ["i"], F.col("v"), "next").collect()}
    want = {(g, i): min((v for h, j, v in rows if h == g and j > i and v is not None), default=None) for g, i, _ in rows}
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_accounts_are_merged_once(spark, data_dir, dataset, scratch):
    path, store = os.path.join(data_dir, dataset), os.path.join(scratch, "store")
    got = lifecycle.merge_duplicate_accounts(spark, path, store).collect()
    assert_same_rows(got, duck(path).execute(reference_sql("merge_duplicate_accounts")).fetchall())
    before, after = load_catalogue(spark, path), SnapshotStore(spark, store).read()
    merged = spark.read.parquet(os.path.join(store, "merged_accounts", "*")).collect()
    assert len(merged) == sum(r.merged for r in got) == before.users.count() - after.users.count()
    for name in ("viewings", "favourites"):
        assert before.table(name).count() == after.table(name).count()
    gone, kept = [r.user_id for r in merged], [r.kept_id for r in merged]
    for name in ("users", "viewings", "favourites", "user_categories", "subscriptions"):
        assert after.table(name).filter(F.col("user_id").isin(gone)).isEmpty()
        others = lambda t: t.table(name).filter(F.col("user_id").isNull() | ~F.col("user_id").isin(gone + kept)).collect()
        assert_same_rows(others(after), others(before))
    assert lifecycle.merge_duplicate_accounts(spark, path, store).isEmpty()
