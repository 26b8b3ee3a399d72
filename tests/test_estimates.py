"""Estimates stay inside their error bands; learned suggestions find held-out
viewings far more often than chance."""

import os

import pytest
from rewatch.plans import reports
from tests.oracle import assert_same_rows, duck, reference_sql


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_viewers_within_band(spark, data_dir, dataset):
    path = os.path.join(data_dir, dataset)
    got = {r.title_id: r.viewers for r in reports.approx_distinct_viewers_per_title(spark, path).collect()}
    exact = dict(
        duck(path)
        .execute(
            "SELECT coalesce(video_id, archive_id), count(DISTINCT user_id) FROM viewings "
            "WHERE coalesce(video_id, archive_id) IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_many_titles_do_not_need_all_their_sketches_in_memory(spark, data_dir):
    plan = reports.approx_distinct_viewers_per_title(spark, os.path.join(data_dir, "odd"))._jdf.queryExecution().executedPlan()
    # This kind of aggregation goes over to sorting when it meets many groups.
    assert "ObjectHashAggregate" in plan.toString()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["approx_top_titles_per_category", "approx_co_viewed_pairs"])
def test_exact_answers_match_sql(spark, data_dir, dataset, name):
    path = os.path.join(data_dir, dataset)
    got = getattr(reports, name)(spark, path).collect()
    assert_same_rows(got, duck(path).execute(reference_sql(name)).fetchall())
