"""Streaming jobs over the viewing stream.

Every job reads the viewings as a file stream, joins static title and account
tables per micro-batch (stream-static joins), and writes to sinks whose progress
lives in a checkpoint folder, so a stopped job restarted on the same checkpoint
neither loses nor repeats rows:

- file sinks (exactly once) for row-by-row outputs;
- ``foreachBatch`` sinks that store each micro-batch as its own version
  (``v=<batch_id>``, replaced on a replay) for tables that are updated in place.

Redelivered copies are dropped with streaming deduplication on viewing_id. Its
state holds every id seen, so it is kept in RocksDB rather than on the heap. The
views of categories keep what has arrived in a table instead.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from rewatch.functions.columns import DEFAULT_AS_OF, plus_days, title_ref, ts
from rewatch.functions.joins import bounded_broadcast
from rewatch.operators.admission import first_failing
from rewatch.operators.audits import exclusive_ref_failure
from rewatch.operators.rate_limit import LIMIT, SECONDS, epoch_seconds
from rewatch.operators.reports import referenced_ids, title_row_counts
from rewatch.operators.views import resolve_references
from rewatch.sources.catalogue import Catalogue
from rewatch.sources.schema import COLUMNS, ERR_FUTURE_VIEWING, ERR_RATE_LIMIT
from rewatch.streaming.source import as_instant, as_wall_time, latest_version, merge_version, write_version

WINDOW_DAYS = 14
CATEGORY_DAYS = StructType().add("category", "string").add("day", "timestamp_ntz").add("views", "long")
VIEWING_COLUMNS = [c for c, _ in COLUMNS["viewings"]]


def _present(parent: DataFrame, key: str, flag: str) -> DataFrame:
    return parent.toDF(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def arrival_rules(stream: DataFrame, t: Catalogue, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stream with ``rule`` and ``error_code`` of the first failing arrival
    rule: 'future', 'exclusive_refs', 'foreign_key'. One row out per row in: the
    static key sets are distinct, so the left joins never repeat a row."""
    checked = stream
    flags = []
    for key, parent in (
        ("video_id", t.videos.select("video_id")),
        ("archive_id", t.archived_titles.select("archive_id")),
        ("user_id", t.users.select("user_id")),
    ):
        flag = f"_has_{key}"
        checked = checked.join(_present(parent, key, flag), key, "left")
        flags.append(F.col(key).isNotNull() & F.col(flag).isNull())
    missing = flags[0] | flags[1] | flags[2]
    rule, code = first_failing(
        [
            ("future", F.col("viewed_at") > ts(as_of), ERR_FUTURE_VIEWING),
            ("exclusive_refs", exclusive_ref_failure(), None),
            ("foreign_key", missing, None),
        ]
    )
    return checked.select(*VIEWING_COLUMNS, rule.alias("rule"), code.alias("error_code"))


def admit_viewings(stream: DataFrame, t: Catalogue, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``(viewing_id, accepted, rule, error_code)`` per arriving row, copies included."""
    ruled = arrival_rules(stream, t, as_of)
    return ruled.select("viewing_id", F.col("rule").isNull().alias("accepted"), "rule", "error_code")


def distinct_arrivals(stream: DataFrame) -> DataFrame:
    """The first arrival of every viewing_id; later copies are dropped."""
    return stream.dropDuplicates(["viewing_id"])


def ingest_batch_writer(target: str, quarantine: str):
    """A ``foreachBatch`` function appending a ruled micro-batch: accepted rows to
    ``target``, refused rows with their rule to ``quarantine``, each under the
    batch's own version so that a replayed batch replaces what it wrote."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_version(batch.filter(F.col("rule").isNull()).select(*VIEWING_COLUMNS), target, batch_id)
        write_version(batch.filter(F.col("rule").isNotNull()), quarantine, batch_id)
        batch.unpersist()

    return write


# -- rate limit --------------------------------------------------------------------

RATE_STATE = "accepted array<long>, latest long"
RATE_OUT = "viewing_id long, status string, error_code int"


def _rate_limiter(limit: int, seconds: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        accepted, latest = ([], None)
        if state.exists:
            saved = state.get
            accepted, latest = list(saved[0]), saved[1]
        parts = [(rows["viewing_id"].to_numpy(), rows["_t"].to_numpy()) for rows in batches]
        ids, times = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(ids, kind="stable")
        status = []
        for t in times[order].tolist():
            if latest is not None and t < latest:
                status.append("late")
                continue
            latest = t
            if len(accepted) >= limit and accepted[-limit] >= t - seconds:
                status.append("rejected")
            else:
                accepted = (accepted + [t])[-limit:]
                status.append("accepted")
        state.update((accepted, latest))
        free = np.array([s != "rejected" for s in status])
        codes = pd.arrays.IntegerArray(np.full(len(free), ERR_RATE_LIMIT, np.int32), free)
        yield pd.DataFrame({"viewing_id": ids[order], "status": status, "error_code": codes})

    return step


def rate_limit_stream(stream: DataFrame, limit: int = LIMIT, seconds: int = SECONDS) -> DataFrame:
    """``(viewing_id, status, error_code)`` per distinct viewing, in arrival
    (viewing_id) order per account across micro-batches.

    The state of an account is its last ``limit`` accepted times and the latest
    time of its non-late viewings: a constant size per account."""
    timed = F.col("user_id").isNotNull() & F.col("viewed_at").isNotNull()
    # Copies are equal, so each side drops its own and remembers its own ids only.
    free = distinct_arrivals(stream.filter(~timed)).select(
        "viewing_id", F.lit("accepted").alias("status"), F.lit(None).cast("int").alias("error_code")
    )
    limited = (
        distinct_arrivals(stream.filter(timed))
        .select("viewing_id", "user_id", epoch_seconds("viewed_at").alias("_t"))
        .groupBy("user_id")
        .applyInPandasWithState(
            _rate_limiter(limit, seconds), RATE_OUT, RATE_STATE, "append", GroupStateTimeout.NoTimeout
        )
    )
    return limited.unionByName(free)


# -- running counts ----------------------------------------------------------------


def title_view_counts(stream: DataFrame, t: Catalogue) -> DataFrame:
    """Running distinct viewings per resolved title (complete counts)."""
    resolved = resolve_references(distinct_arrivals(stream), t)
    return resolved.groupBy("title_id").agg(F.count(F.lit(1)).alias("views"))


def counts_writer(folder: str, keys: list[str]):
    """A ``foreachBatch`` function upserting updated rows into a versioned table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_version(batch, folder, keys, batch_id)

    return write


def category_weights(t: Catalogue) -> DataFrame:
    """``(T, category, w)``: what one viewing referencing id T adds to each
    category name under the live-link rule (link rows of the name with video_id
    T, times the title rows carrying T)."""
    links = (
        t.video_categories.filter(F.col("video_id").isNotNull())
        .join(t.categories.select("category_id", F.col("name").alias("category")), "category_id")
        .groupBy(F.col("video_id").alias("T"), "category")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    return links.join(title_row_counts(t), "T").select("T", "category", (F.col("links") * F.col("rows")).alias("w"))


def with_window_ends(daily: DataFrame) -> DataFrame:
    """Rows of daily counts once for every window that holds their ``day``: windows are
    [end - 14 days, end) for each midnight ``window_end``."""
    ends = F.sequence(plus_days("day", 1), plus_days("day", WINDOW_DAYS), F.make_dt_interval(F.lit(1)))
    return daily.withColumn("window_end", F.explode(ends)).drop("day")


def category_day_writer(t: Catalogue, arrived: str, days: str):
    """A ``foreachBatch`` function that adds a micro-batch to the views per (category, day)
    in the versioned table ``days``, each viewing counted once and in one day only.

    Which viewings came is kept in ``arrived``, a version per micro-batch. Copies are equal,
    so an earlier one is looked for among viewings of the same days only."""
    weights = category_weights(t)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.col("viewed_at").cast("date").cast("timestamp_ntz").alias("day")
        dated = batch.filter(F.col("viewed_at").isNotNull()).select("viewing_id", "video_id", "archive_id", day)
        # All copies meet in one task first: hardly any could be combined before the shuffle.
        once = distinct_arrivals(dated.repartition("viewing_id"))
        once.write.mode("overwrite").parquet(os.path.join(arrived, f"v={batch_id}"))

        stored = spark.read.schema(StructType([*dated.schema, StructField("v", LongType())])).parquet(arrived)
        fresh = stored.filter(F.col("v") == batch_id)
        first, last = fresh.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        earlier = stored.filter((F.col("v") < batch_id) & F.col("day").between(ts(first), ts(last)))
        if not earlier.isEmpty():
            fresh = fresh.join(earlier, "viewing_id", "left_anti")
        counts = fresh.select("day", referenced_ids(fresh).alias("T")).join(weights, "T").select("category", "day", F.col("w").alias("views"))
        previous = latest_version(spark, days, CATEGORY_DAYS, before=batch_id)
        if previous is not None:
            counts = counts.unionByName(previous)
        write_version(counts.groupBy("category", "day").agg(F.sum("views").alias("views")), days, batch_id)

    return write


def category_window_views(daily: DataFrame) -> DataFrame:
    """Views per (category, window end), summed from daily counts."""
    return with_window_ends(daily).groupBy("category", "window_end").agg(F.sum("views").alias("views"))


def title_day_counts(stream: DataFrame, t: Catalogue) -> DataFrame:
    """Views per (day, category, title); no viewing is too late, so every day stays open."""
    dated = distinct_arrivals(stream).filter(F.col("viewed_at").isNotNull())
    members = (
        t.video_categories.select(title_ref().alias("title_id"), "category_id")
        .filter(F.col("title_id").isNotNull())
        .distinct()
    )
    events = dated.select(as_instant("viewed_at").alias("_at"), title_ref().alias("title_id")).join(
        members, "title_id"
    )
    return events.groupBy(F.window("_at", "1 day").alias("win"), "category_id", "title_id").agg(
        F.count(F.lit(1)).alias("views")
    ).select(as_wall_time(F.col("win.start")).alias("day"), "category_id", "title_id", "views")


def top_titles(counts: DataFrame, k: int = 5) -> DataFrame:
    """Ranks 1..k per (window_end, category_id) by views desc, then title_id."""
    order = Window.partitionBy("window_end", "category_id").orderBy(F.col("views").desc(), F.col("title_id"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("window_end", "category_id", "rank", "title_id", "views")
    )


def trending_writer(counts_folder: str, top_folder: str, k: int = 5):
    """Upsert updated daily counts, then sum and rank only the (window, category) groups
    that hold a day the micro-batch touched, and upsert their top ``k``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read again below; without this the whole micro-batch would run twice
        daily = merge_version(batch, counts_folder, ["day", "category_id", "title_id"], batch_id)
        touched = bounded_broadcast(with_window_ends(batch.select("day", "category_id").distinct()).distinct())
        batch.unpersist()
        group = ["window_end", "category_id"]
        # Days are brought together by title before each becomes a row for every window.
        counts = with_window_ends(daily.repartition("category_id", "title_id")).join(touched, group, "left_semi").groupBy(*group, "title_id").agg(F.sum("views").alias("views"))
        merge_version(top_titles(counts, k), top_folder, [*group, "rank"], batch_id)

    return write
