"""Merging accounts of one person: the oldest account takes over what the others hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.functions.joins import bounded_broadcast
from rewatch.sources.catalogue import Catalogue
from rewatch.sources.schema import COLUMNS


def account_takeovers(users: DataFrame) -> DataFrame:
    """``(user_id, kept_id)`` of every account whose email another one shares, the kept
    account itself included. Emails are compared without outer white space and in lower
    case; null and blank ones match nothing. The lowest id of a group is kept."""
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    keyed = users.select("user_id", email.alias("_email")).filter(F.col("_email") != "")
    groups = keyed.groupBy("_email").agg(F.min("user_id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
    return keyed.join(groups.filter(F.col("_n") > 1), "_email").select("user_id", "kept_id")


def merge_accounts(t: Catalogue) -> tuple[Catalogue, DataFrame, DataFrame]:
    """Merge accounts that share an email.

    Returns the changed catalogue, the merged accounts as ``(user_id, kept_id)``, and what
    each kept account holds afterwards. Links that the merge makes equal stay once, while
    viewings and favourites lose no row. Rows of all other accounts stay as they are,
    repeated ones too. A second merge finds nothing to do."""
    takeovers = bounded_broadcast(account_takeovers(t.users))
    merged = takeovers.filter(F.col("user_id") != F.col("kept_id"))
    changes = {"users": t.users.join(merged, "user_id", "left_anti").select(*[c for c, _ in COLUMNS["users"]])}
    held = {}
    for name in ("viewings", "favourites", "user_categories", "subscriptions"):
        columns = [c for c, _ in COLUMNS[name]]
        own = [F.col("kept_id").alias(c) if c == "user_id" else F.col(c) for c in columns]
        taken = t.table(name).join(takeovers, "user_id").select(*own)
        if name in ("user_categories", "subscriptions"):
            taken = taken.distinct()
        held[name] = taken
        changes[name] = t.table(name).join(takeovers, "user_id", "left_anti").select(*columns).unionByName(taken)
    counts = {
        "viewings": held["viewings"].select("user_id", "viewing_id").distinct(),
        "favourites": held["favourites"],
        "categories": held["user_categories"],
        "shows": held["subscriptions"],
    }
    report = merged.groupBy(F.col("kept_id").alias("user_id")).agg(F.count(F.lit(1)).alias("merged"))
    for name, rows in counts.items():
        report = report.join(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(name)), "user_id", "left")
    return t.replace(**changes), merged, report.fillna(0, list(counts))
