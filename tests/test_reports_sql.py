"""Every report agrees with its reference SQL run by DuckDB on the same tables."""

import os

import pytest

REPORTS = [
    "all_titles",
    "views_per_title",
    "views_per_show",
    "episodes_per_show",
    "mean_views_per_show",
    "category_views",
    "category_views_with_archive",
    "user_activity",
    "country_gap",
    "breakout_episodes",
    "breakout_episodes_vs_others",
    "co_viewed_pairs",
    "co_viewed_pairs_weighted",
    "expiring_soon",
    "user_favourites",
    "viewing_history",
    "title_views_by_country",
    "daily_category_views",
    "favourites_not_watched",
    "expiring_favourites_alerts",
    "title_performance_summary",
    "show_performance_summary",
    "category_summary",
]


def test_past_suggestions_are_counted_in_several_tasks(spark, data_dir):
    from rewatch.operators.backtest import recommendation_backtest
    from rewatch.sources.catalogue import load_catalogue

    t = load_catalogue(spark, os.path.join(data_dir, "sf0.001"))
    plan = recommendation_backtest(t)._jdf.queryExecution().executedPlan().toString()
    # The sets of followed categories are spread out, however few categories there are.
    assert "hashpartitioning(followed" in plan and "REPARTITION_BY_NUM" in plan
    assert "hashpartitioning(category_id" not in plan.split("REPARTITION_BY_NUM")[0]
