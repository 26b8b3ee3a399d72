"""Typed loading of the twelve catalogue tables.

A :class:`Catalogue` bundles one DataFrame per table. Operators take a catalogue and
return DataFrames or a new catalogue (``t.replace(videos=...)``); nothing is read
until an action runs, so an operator that touches three tables scans three.
"""

from __future__ import annotations

import dataclasses
import os

from pyspark.sql import DataFrame, SparkSession

from rewatch.sources.schema import SCHEMAS, TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


@dataclasses.dataclass(frozen=True)
class Catalogue:
    categories: DataFrame
    users: DataFrame
    videos: DataFrame
    archived_titles: DataFrame
    shows: DataFrame
    show_episodes: DataFrame
    viewings: DataFrame
    user_categories: DataFrame
    favourites: DataFrame
    subscriptions: DataFrame
    video_categories: DataFrame
    show_categories: DataFrame

    def replace(self, **tables: DataFrame) -> "Catalogue":
        return dataclasses.replace(self, **tables)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(name, getattr(self, name)) for name in TABLES]


def table_path(path: str, table: str) -> str:
    """Location of one table inside a catalogue folder (``<path>/<table>.parquet``)."""
    return os.path.join(path, f"{table}.parquet")


def read_table(spark: SparkSession, path: str, table: str, validate: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``validate=True`` the stored schema (from the Parquet footers) is checked
    first and a missing column or a different type raises :class:`SchemaMismatch`
    naming the table and column.
    """
    location = table_path(path, table)
    declared = SCHEMAS[table]
    if validate:
        stored = {f.name: f.dataType for f in spark.read.parquet(location).schema.fields}
        for field in declared.fields:
            if field.name not in stored:
                raise SchemaMismatch(f"table {table}: column {field.name} is missing")
            if stored[field.name] != field.dataType:
                raise SchemaMismatch(
                    f"table {table}: column {field.name} is stored as "
                    f"{stored[field.name].simpleString()}, declared "
                    f"{field.dataType.simpleString()}"
                )
    return spark.read.schema(declared).parquet(location)


def load_catalogue(spark: SparkSession, path: str, validate: bool = False) -> Catalogue:
    """All twelve tables of the catalogue stored under ``path``."""
    return Catalogue(**{t: read_table(spark, path, t, validate) for t in TABLES})
