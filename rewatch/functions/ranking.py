"""Positions in a total order without a single-task window.

``Window.partitionBy(user).orderBy(...)`` puts a whole group in one task, which
breaks down when one account holds a large share of the rows. Here the rows are
range-partitioned on the full sort key instead, so a hot group spreads over several
partitions; each partition numbers its rows locally, and a small table of per-
partition counts (one row per partition and group) supplies the offsets. The
partitioned rows are checkpointed to reliable storage in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewatch.functions.workspace import ensure_checkpoint_dir


def ordered_position(
    df: DataFrame,
    order: list[Column],
    group: str | None = None,
    out: str = "position",
    num_partitions: int | None = None,
    dtype: str = "int",
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` within ``group``
    (or over the whole frame when ``group`` is None). ``order`` must be total."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group)] if group else []
    ensure_checkpoint_dir(spark)
    # Range bounds come from sampling, which is only reproducible on identical input
    # order; the partitioned rows are checkpointed so the local numbering and the
    # per-partition counts below read the same assignment.
    ranged = df.repartitionByRange(n, *(keys + order)).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local_keys = ["_pid"] + ([group] if group else [])
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(*local_keys).orderBy(*order)))
    counts = local.groupBy(*local_keys).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(group) if group else Window.partitionBy(F.lit(0))).orderBy("_pid")
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    return (
        local.join(offsets, local_keys, "inner")
        .withColumn(out, (F.col("_off") + F.col("_local")).cast(dtype))
        .drop("_pid", "_local", "_off")
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, spread: str, buckets: int = 32, out: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be total).

    A group holding a large share of the rows is first cut into ``buckets``
    salted sub-groups by a hash of the ``spread`` column; each sub-group keeps
    its own top k, so the final ranking of a group sees at most ``buckets * k``
    rows. The result is exact: a row outside its sub-group's top k cannot be in
    the group's top k."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    kept = salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return kept.withColumn(out, F.row_number().over(final).cast("int")).filter(F.col(out) <= k)


def next_value(df: DataFrame, group: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the closest later row of the same ``group`` where it is
    not null, in ascending ``order`` (columns without nulls that make the order total).

    Rows are range-partitioned like in :func:`ordered_position`, so a hot group is spread
    over several parts. Where a part has no later value of a group, it comes from the
    parts after it, of which only the first value of each is looked at."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumn("_value", value)
        .repartitionByRange(n, *[F.col(c) for c in [group, *order]])
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    later = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    backwards = Window.partitionBy("_part", group).orderBy(*[F.col(c).desc() for c in order])
    local = ranged.withColumn("_near", F.last("_value", ignorenulls=True).over(later(backwards)))
    entry = F.struct(*order, F.col("_value").alias("_value"))
    firsts = ranged.groupBy("_part", group).agg(F.min(F.when(F.col("_value").isNotNull(), entry))["_value"].alias("_first"))
    parts = Window.partitionBy(group).orderBy(F.col("_part").desc())
    beyond = firsts.withColumn("_far", F.last("_first", ignorenulls=True).over(later(parts))).drop("_first")
    return (
        local.join(beyond.filter(F.col("_far").isNotNull()), ["_part", group], "left")
        .withColumn(out, F.coalesce("_near", "_far"))
        .drop("_part", "_value", "_near", "_far")
    )
