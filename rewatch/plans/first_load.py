"""The first load of a new site from raw tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewatch.functions.columns import DEFAULT_AS_OF
from rewatch.functions.workspace import job_folder
from rewatch.operators import admission
from rewatch.sources.catalogue import load_catalogue, table_path
from rewatch.sources.schema import COLUMNS, KEYS, LINK_TABLES
from rewatch.sources.sinks import write_table
from rewatch.sources.snapshots import SnapshotStore


def initial_load(spark: SparkSession, path: str, store: str | None = None, quarantine: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Admit all twelve raw tables and publish them as the first snapshot of ``store``.

    Tables are admitted after those they refer to, and a reference must lead to an accepted
    row. Readers see the snapshot once all of its tables are written. Refused rows go to
    ``quarantine`` with their rule, accounts without their password. A store that holds a
    snapshot already is left alone, with an error.

    Returns table_name, ``outcome`` ('accepted' or the rule that refused the rows) and
    row_count; the copies of a viewing count as one row."""
    root = job_folder(spark, "initial_load")
    quarantine = quarantine or os.path.join(root, "quarantine")
    snapshots = SnapshotStore(spark, store or os.path.join(root, "store"))
    if snapshots.current() is not None:
        raise ValueError(f"{snapshots.root} holds a snapshot already")
    t, reports = load_catalogue(spark, path), []

    def settle(table: str, accepted: DataFrame, refused: DataFrame, outcomes: DataFrame) -> None:
        nonlocal t
        refused.write.parquet(table_path(quarantine, table))
        t = t.replace(**{table: accepted.select(*[c for c, _ in COLUMNS[table]])})
        counted = outcomes.groupBy("outcome").agg(F.sum("n").cast("long").alias("row_count")).filter("row_count > 0")
        reports.append(counted.select(F.lit(table).alias("table_name"), "outcome", "row_count"))

    def admit(table: str, decisions: DataFrame, secret: str | None = None) -> None:
        key = KEYS[table][0]
        if table == "viewings":  # decided rows come with all their columns
            ruled = decisions.drop("accepted", "error_code")
        else:
            ruled = t.table(table).join(decisions.select(key, "rule"), key)
        if secret:  # a refused row's secret is not stored anywhere
            ruled = ruled.withColumn(secret, F.when(F.col("rule").isNull(), F.col(secret)))
        ruled = write_table(ruled, os.path.join(root, table))
        refused = ruled.filter(F.col("rule").isNotNull()).drop(*[secret] if secret else [])
        outcomes = ruled.select(F.coalesce("rule", F.lit("accepted")).alias("outcome"), F.lit(1).alias("n"))
        settle(table, ruled.filter(F.col("rule").isNull()), refused, outcomes)

    admit("categories", admission.category_decisions(t))
    admit("users", admission.user_decisions(t), secret="password")
    admit("videos", admission.video_decisions(t, as_of))
    admit("archived_titles", admission.first_archive_decisions(t, as_of))
    admit("shows", admission.show_decisions(t))
    for table in LINK_TABLES:
        if table in ("viewings", "favourites"):  # these have limits of their own
            continue
        links = write_table(admission.link_decisions(t, table), os.path.join(root, table))
        refused = F.col("rows") - F.col("accepted")
        outcomes = links.select(F.lit("accepted").alias("outcome"), F.col("accepted").alias("n"))
        outcomes = outcomes.union(links.filter(F.col("rule").isNotNull()).select("rule", refused))
        settle(table, admission.copies(links, F.col("accepted")), admission.copies(links, refused).drop("rows", "accepted"), outcomes)
    admit("viewings", admission.viewing_decisions(t, as_of))
    decided = write_table(admission.favourites_decisions(t), os.path.join(root, "favourites"))
    reason = F.when(F.col("reason") == "reference", F.lit("references")).otherwise(F.coalesce("reason", F.lit("accepted")))
    refused = decided.filter(F.col("reason").isNotNull()).withColumnRenamed("reason", "rule").drop("error_code")
    settle("favourites", decided.filter(F.col("reason").isNull()), refused, decided.select(reason.alias("outcome"), F.lit(1).alias("n")))
    snapshots.publish(t)
    return reduce(DataFrame.unionByName, reports)
