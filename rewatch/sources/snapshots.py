"""Versioned catalogue snapshots with an atomic switch.

A store is a folder holding ``snapshots/<version>/<table>.parquet`` and a small
``manifest`` table with one row per version: where its tables live, and the last
completed nightly run it reflects. Publishing writes the changed tables into a
fresh version folder first; only when every write has succeeded is the version's
manifest row appended, so a reader sees either the previous version or the new one
whole. A publisher whose base has been replaced meanwhile is refused. Tables that did
not change keep pointing at the folder of an earlier version, so a job that
changes six tables writes six. No snapshot folder is ever overwritten.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewatch.sources.catalogue import Catalogue, read_table, table_path
from rewatch.sources.schema import SCHEMAS, TABLES
from rewatch.sources.sinks import read_if_present

MANIFEST_SCHEMA = (
    "version long, publication string, locations map<string,string>, last_run timestamp_ntz, published_at timestamp_ntz"
)


class StaleSnapshot(RuntimeError):
    """Another version was published after the one that the changes start from."""


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.manifest_path = os.path.join(root, "manifest")
        self._base: int | None = None  # the version last read or published here

    def _manifest(self) -> DataFrame | None:
        from pyspark.sql.types import _parse_datatype_string

        return read_if_present(self.spark, self.manifest_path, _parse_datatype_string(MANIFEST_SCHEMA))

    def current(self) -> dict | None:
        """``{"version", "publication", "last_run", "locations": {table: folder}}`` of
        the newest published version, or None for an empty store. If two publishers
        took one version number at the same moment, the earlier publication counts."""
        manifest = self._manifest()
        if manifest is None:
            return None
        newest = manifest.orderBy(F.desc("version"), "published_at", "publication").first()
        return None if newest is None else newest.asDict()

    def read(self) -> Catalogue:
        state = self.current()
        if state is None:
            raise FileNotFoundError(f"no snapshot published under {self.root}")
        self._base = state["version"]
        return Catalogue(
            **{t: self.spark.read.schema(SCHEMAS[t]).parquet(state["locations"][t]) for t in TABLES}
        )

    def last_run(self):
        state = self.current()
        return None if state is None else state["last_run"]

    def publish(self, t: Catalogue, changed: list[str] | None = None, last_run=None) -> dict[str, str]:
        """Write ``changed`` tables (all twelve when None, or when the store is
        empty) to a fresh version and switch to it. Returns table -> folder.

        Raises :class:`StaleSnapshot`, and leaves the current version as it is, if the
        version that this store last read is no longer the newest."""
        state = self.current()
        self._refuse_if_moved(state)
        if state is None:
            changed = list(TABLES)
        changed = list(TABLES) if changed is None else changed
        version = (state["version"] + 1) if state else 1
        folder = os.path.join(self.root, "snapshots", f"{version:08d}-{uuid.uuid4().hex[:8]}")
        locations = dict(state["locations"]) if state else {}
        for name in changed:
            location = table_path(folder, name)
            t.table(name).write.mode("errorifexists").parquet(location)
            locations[name] = location
        if last_run is None and state is not None:
            last_run = state["last_run"]
        self._refuse_if_moved(self.current())
        self._switch(version, locations, last_run)
        return locations

    def _refuse_if_moved(self, state: dict | None) -> None:
        if self._base is not None and state is not None and state["version"] != self._base:
            raise StaleSnapshot(f"version {state['version']} was published after version {self._base} was read")

    def _switch(self, version: int, locations: dict[str, str], last_run) -> None:
        publication = uuid.uuid4().hex
        row = (version, publication, {name: locations[name] for name in TABLES}, last_run, dt.datetime.now())
        self.spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)
        if self.current()["publication"] != publication:
            raise StaleSnapshot(f"version {version} was published by another job at the same moment")
        self._base = version

    def register(self, source: str, last_run=None) -> None:
        """Make the catalogue stored at ``source`` the first version, in place:
        nothing is copied, and the source folder is only ever read."""
        self._switch(0, {name: table_path(source, name) for name in TABLES}, last_run)


def open_store(spark: SparkSession, root: str, source: str | None = None) -> SnapshotStore:
    """The store at ``root``; an empty store first registers the catalogue folder
    ``source`` as its first version."""
    store = SnapshotStore(spark, root)
    if store.current() is None:
        if source is None:
            raise FileNotFoundError(f"no snapshot published under {root}")
        store.register(source)
    return store


def table_counts(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """``(table_name, row_count)`` of stored tables, counted from storage."""
    rows = [(name, read_table(spark, os.path.dirname(loc), name).count()) for name, loc in locations.items()]
    return spark.createDataFrame(rows, "table_name string, row_count long")
