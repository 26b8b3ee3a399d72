"""Report and view jobs over a stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewatch.operators import backtest, estimates, learned, newsletters, pairs, reports, summaries, views, watching
from rewatch.sources.catalogue import load_catalogue, table_path
from rewatch.sources.schema import NEWSLETTER_CHANGES


def all_titles(spark: SparkSession, path: str) -> DataFrame:
    return views.all_titles(load_catalogue(spark, path))


def views_per_title(spark: SparkSession, path: str) -> DataFrame:
    return views.views_per_title(load_catalogue(spark, path))


def views_per_show(spark: SparkSession, path: str) -> DataFrame:
    return views.views_per_show(load_catalogue(spark, path))


def episodes_per_show(spark: SparkSession, path: str) -> DataFrame:
    return views.episodes_per_show(load_catalogue(spark, path))


def mean_views_per_show(spark: SparkSession, path: str) -> DataFrame:
    return views.mean_views_per_show(load_catalogue(spark, path))


def category_views(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_views(load_catalogue(spark, path))


def category_views_with_archive(spark: SparkSession, path: str) -> DataFrame:
    return reports.category_views_with_archive(load_catalogue(spark, path))


def user_activity(spark: SparkSession, path: str) -> DataFrame:
    return reports.user_activity(load_catalogue(spark, path))


def country_gap(spark: SparkSession, path: str) -> DataFrame:
    return reports.country_gap(load_catalogue(spark, path))


def breakout_episodes(spark: SparkSession, path: str) -> DataFrame:
    return reports.breakout_episodes(load_catalogue(spark, path))


def breakout_episodes_vs_others(spark: SparkSession, path: str) -> DataFrame:
    return reports.breakout_episodes_vs_others(load_catalogue(spark, path))


def expiring_soon(spark: SparkSession, path: str) -> DataFrame:
    return reports.expiring_soon(load_catalogue(spark, path))


def user_favourites(spark: SparkSession, path: str) -> DataFrame:
    return reports.user_favourites(load_catalogue(spark, path))


def viewing_history(spark: SparkSession, path: str) -> DataFrame:
    return reports.viewing_history(load_catalogue(spark, path))


def title_views_by_country(spark: SparkSession, path: str) -> DataFrame:
    return reports.title_views_by_country(load_catalogue(spark, path))


def daily_category_views(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_category_views(load_catalogue(spark, path))


def favourites_not_watched(spark: SparkSession, path: str) -> DataFrame:
    return reports.favourites_not_watched(load_catalogue(spark, path))


def expiring_favourites_alerts(spark: SparkSession, path: str) -> DataFrame:
    return reports.expiring_favourites_alerts(load_catalogue(spark, path))


def title_performance_summary(spark: SparkSession, path: str) -> DataFrame:
    return summaries.title_performance_summary(load_catalogue(spark, path))


def show_performance_summary(spark: SparkSession, path: str) -> DataFrame:
    return summaries.show_performance_summary(load_catalogue(spark, path))


def category_summary(spark: SparkSession, path: str) -> DataFrame:
    return summaries.category_summary(load_catalogue(spark, path))


def co_viewed_pairs(spark: SparkSession, path: str) -> DataFrame:
    return pairs.co_viewed_pairs(load_catalogue(spark, path))


def co_viewed_pairs_weighted(spark: SparkSession, path: str) -> DataFrame:
    return pairs.co_viewed_pairs_weighted(load_catalogue(spark, path))


def co_viewing_components(spark: SparkSession, path: str) -> DataFrame:
    return pairs.co_viewing_components(load_catalogue(spark, path))


def approx_distinct_viewers_per_title(spark: SparkSession, path: str) -> DataFrame:
    return estimates.approx_distinct_viewers_per_title(load_catalogue(spark, path))


def approx_top_titles_per_category(spark: SparkSession, path: str) -> DataFrame:
    return estimates.approx_top_titles_per_category(load_catalogue(spark, path))


def approx_co_viewed_pairs(spark: SparkSession, path: str) -> DataFrame:
    return estimates.approx_co_viewed_pairs(load_catalogue(spark, path))


def learned_title_suggestions(spark: SparkSession, path: str) -> DataFrame:
    return learned.learned_title_suggestions(load_catalogue(spark, path))


def title_watch_time(spark: SparkSession, path: str) -> DataFrame:
    return watching.title_watch_time(load_catalogue(spark, path))


def continue_watching(spark: SparkSession, path: str) -> DataFrame:
    return watching.continue_watching(load_catalogue(spark, path))


def recommendation_backtest(spark: SparkSession, path: str) -> DataFrame:
    return backtest.recommendation_backtest(load_catalogue(spark, path))


def newsletter_edition_report(spark: SparkSession, path: str) -> DataFrame:
    changes = spark.read.schema(NEWSLETTER_CHANGES).parquet(table_path(path, "newsletter_changes"))
    return newsletters.edition_report(load_catalogue(spark, path), changes)
