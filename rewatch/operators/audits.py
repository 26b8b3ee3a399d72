"""Integrity audits: every declared rule of the catalogue checked in bulk.

Each check returns rows ``(table_name, rule, row_key, violation_count)``, one per
violating key. The checks are written so that a hot key never funnels a large
group into one task:

* rules of single rows are tested together in one scan of the table, and the failing
  ones exploded;
* counts per ``row_key`` are ordinary aggregations, combined map-side first;
* references are checked on the distinct referenced values (bounded by the
  parent table, not by the child), and only the few lost ones are looked up in the
  rows. They are broadcast if a count shows that they are few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewatch.functions.columns import key_text, missing
from rewatch.functions.joins import bounded_broadcast
from rewatch.sources.catalogue import Catalogue
from rewatch.sources.schema import (
    COLUMNS,
    DOMAINS,
    FOREIGN_KEYS,
    KEYS,
    STR,
    TABLES,
    TITLE_LINK_TABLES,
    WIDTHS,
    required_columns,
    row_key_columns,
)


def _empty(t: Catalogue) -> DataFrame:
    spark = t.categories.sparkSession
    return spark.createDataFrame([], "table_name string, rule string, row_key string, violation_count bigint")


def _union(frames: list[DataFrame], t: Catalogue) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else _empty(t)


Tests = dict[str, list[tuple[str, Column]]]
Reference = tuple[str, str, str, str]


def lost_references(t: Catalogue, references: list[Reference]) -> DataFrame:
    """``(parent, id)`` of every referenced id that its parent table lacks.

    The references of a table are read together and reduced to distinct ids before the
    shuffle, so a hot id is collapsed; all parents are then checked by one anti join."""
    values, parents = [], {}
    for table in dict.fromkeys(r[0] for r in references):
        own = [r for r in references if r[0] == table]
        pairs = F.array(*[F.struct(F.lit(parent).alias("parent"), F.col(c).alias("id")) for _, c, parent, _ in own])
        values.append(t.table(table).select(F.inline(pairs)))
        parents |= {parent: key for _, _, parent, key in own}
    keys = [t.table(parent).select(F.lit(parent).alias("parent"), F.col(key).alias("id")) for parent, key in parents.items()]
    referenced = reduce(DataFrame.unionByName, values).filter(F.col("id").isNotNull()).distinct()
    return referenced.join(reduce(DataFrame.unionByName, keys), ["parent", "id"], "left_anti")


def violations(t: Catalogue, tests: Tests, references: list[Reference] = ()) -> DataFrame:
    """Count the rows per (table, rule, key) that fail a test or hold a lost reference.

    Each table is read once here, whatever the number of its rules: a row gives an entry
    per failed test, and one per reference, which stays if the id is among the lost ones."""
    lost = bounded_broadcast(lost_references(t, references).withColumn("lost", F.lit(True))) if references else None
    out = []
    for table in TABLES:
        entry = lambda rule, parent, value: F.struct(
            F.lit(rule).alias("rule"), F.lit(parent).cast("string").alias("parent"), value.cast("long").alias("id")
        )
        entries = [F.when(failed, entry(rule, None, F.lit(None))) for rule, failed in tests.get(table, [])]
        own = [r for r in references if r[0] == table]
        entries += [F.when(F.col(c).isNotNull(), entry(f"foreign_key:{c}", parent, F.col(c))) for _, c, parent, _ in own]
        if not entries:
            continue
        key = F.struct(*row_key_columns(table)).alias("key")
        rows = t.table(table).select(key, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
        rows = rows.select("key", "e.*")
        if own:
            rows = rows.join(lost, ["parent", "id"], "left").filter(F.col("parent").isNull() | F.col("lost"))
        rows = rows.select("key.*", "rule").select(key_text(row_key_columns(table)).alias("row_key"), "rule")
        counted = rows.groupBy("rule", "row_key").agg(F.count(F.lit(1)).alias("violation_count"))
        out.append(counted.select(F.lit(table).alias("table_name"), "rule", "row_key", "violation_count"))
    return _union(out, t)


def not_null_tests() -> Tests:
    types = {table: dict(COLUMNS[table]) for table in TABLES}
    return {
        table: [(f"not_null:{c}", missing(c, types[table][c] == STR)) for c in required_columns(table)] for table in TABLES
    }


def length_tests() -> Tests:
    return {table: [(f"length:{c}", F.length(c) > w) for c, w in widths.items()] for table, widths in WIDTHS.items()}


def domain_tests() -> Tests:
    outside = lambda c, allowed: (F.col(c) != "") & ~F.col(c).isin(*allowed)
    return {table: [(f"domain:{c}", outside(c, allowed)) for c, allowed in d.items()] for table, d in DOMAINS.items()}


def date_order_tests() -> Tests:
    return {table: [("date_order", F.col("expires_at") <= F.col("released_at"))] for table in ("videos", "shows")}


def exclusive_ref_failure() -> Column:
    """Both title references set, or neither."""
    return F.col("video_id").isNull() == F.col("archive_id").isNull()


def exclusive_ref_tests() -> Tests:
    return {table: [("exclusive_refs", exclusive_ref_failure())] for table in TITLE_LINK_TABLES}


def check_not_null(t: Catalogue) -> DataFrame:
    """Required columns that are null, or for text columns the empty string."""
    return violations(t, not_null_tests())


def check_lengths(t: Catalogue) -> DataFrame:
    """Text longer than its declared width, counted in characters; null passes."""
    return violations(t, length_tests())


def check_primary_keys(t: Catalogue) -> DataFrame:
    """Null key columns, repeated keys, and title ids held by both title tables."""
    out = []
    for table, cols in KEYS.items():
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        counted = t.table(table).groupBy(*cols).agg(F.count(F.lit(1)).alias("violation_count"))
        out.append(
            counted.filter(any_null | (F.col("violation_count") > 1)).select(
                F.lit(table).alias("table_name"),
                F.when(any_null, "primary_key_null").otherwise("primary_key_repeat").alias("rule"),
                key_text(cols).alias("row_key"),
                "violation_count",
            )
        )
    live = t.videos.select(F.col("video_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    archived = t.archived_titles.select(F.col("archive_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    shared = live.join(archived, "id", "inner").select(
        F.lit("videos,archived_titles").alias("table_name"),
        F.lit("shared_title_id").alias("rule"),
        F.col("id").cast("string").alias("row_key"),
        F.lit(2).cast("bigint").alias("violation_count"),
    )
    return _union(out + [shared], t)


# Unique rules: (table, rule suffix, compared columns).
UNIQUE_RULES = [
    ("users", "email", ["email"]),
    ("users", "login_password", ["login", "password"]),
    ("archived_titles", "name", ["name"]),
]


def check_unique(t: Catalogue) -> DataFrame:
    """Rows whose compared value is shared with another row, compared exactly.

    The values are counted with a map-side combined aggregation; only values held
    more than once are joined back to their rows. The compared values themselves
    (emails, passwords) never reach the output."""
    out = []
    for table, name, cols in UNIQUE_RULES:
        df = t.table(table)
        key = row_key_columns(table)
        present = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        shared = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("violation_count")).filter(
            F.col("violation_count") > 1
        )
        out.append(
            present.join(shared, cols, "inner").select(
                F.lit(table).alias("table_name"),
                F.lit(f"unique:{name}").alias("rule"),
                key_text(key).alias("row_key"),
                "violation_count",
            )
        )
    return _union(out, t)


def check_domains(t: Catalogue) -> DataFrame:
    """Flag, type and status values outside their lists; null and '' pass."""
    return violations(t, domain_tests())


def check_date_order(t: Catalogue) -> DataFrame:
    """Live titles and shows whose expiry is not strictly after their release."""
    return violations(t, date_order_tests())


def check_exclusive_refs(t: Catalogue) -> DataFrame:
    """Link rows that do not set exactly one title reference."""
    return violations(t, exclusive_ref_tests())


def check_foreign_keys(t: Catalogue) -> DataFrame:
    """The eighteen declared references that point at no parent row."""
    return violations(t, {}, FOREIGN_KEYS)


def integrity_audit(t: Catalogue) -> DataFrame:
    """Every check's rows in one violation table. A table is read three times: for its
    repeated keys, for the ids it refers to, and for all rules of single rows."""
    tests: Tests = {}
    for group in (not_null_tests(), length_tests(), domain_tests(), date_order_tests(), exclusive_ref_tests()):
        for table, own in group.items():
            tests[table] = tests.get(table, []) + own
    return _union([violations(t, tests, FOREIGN_KEYS), check_primary_keys(t), check_unique(t)], t)
