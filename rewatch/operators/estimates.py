"""Audience estimates with bounded error.

- Distinct viewers per title use HyperLogLog sketches (``hll_sketch_agg``), merged
  map-side, so a title with a very large audience costs one sketch per partition
  instead of a shuffle of its accounts. A sketch of a small audience is a short list,
  and a task that meets many titles sorts them instead of holding all their sketches.
- The top titles per category and the top co-viewed pairs are answered exactly:
  the per-(category, title) counts are pre-aggregated map-side and ranked with a
  salted two-stage top-k, and the pair counts come from the pruned exact top-k of
  :mod:`rewatch.operators.pairs`, which never forms the pairs that cannot reach
  the top. Exact answers lie inside every allowed error band.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.functions.columns import DEFAULT_AS_OF, days_before, distinct_viewings, title_ref, ts
from rewatch.functions.ranking import top_k_per_group
from rewatch.operators.pairs import account_histories, top_pairs
from rewatch.sources.catalogue import Catalogue

# Relative standard deviation of the distinct-count sketch: 1% keeps the error
# far inside 5% of the exact count with at most 16 KB per sketch.
VIEWERS_RSD = 0.01


def approx_distinct_viewers_per_title(t: Catalogue, rsd: float = VIEWERS_RSD) -> DataFrame:
    """``(title_id, viewers)``: estimated distinct accounts per title (video_id,
    else archive_id); anonymous viewings count no account."""
    v = t.viewings.select(title_ref().alias("title_id"), "user_id").filter(F.col("title_id").isNotNull())
    # A sketch of 2^n registers has a deviation of 1.04 / sqrt(2^n); Spark takes n from 4 to 21.
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return v.groupBy("title_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", size)).alias("viewers"))


def approx_top_titles_per_category(t: Catalogue, as_of=DEFAULT_AS_OF, days: int = 14, k: int = 10) -> DataFrame:
    """``(category_id, rank, title_id, views)``: the k most-viewed titles of each
    category over [as_of - days, as_of], a title counted once per category."""
    recent = distinct_viewings(
        t.viewings.filter((F.col("viewed_at") >= days_before(as_of, days)) & (F.col("viewed_at") <= ts(as_of)))
    )
    per_title = recent.groupBy(title_ref().alias("title_id")).agg(F.count(F.lit(1)).alias("views"))
    members = (
        t.video_categories.select(title_ref().alias("title_id"), "category_id")
        .filter(F.col("title_id").isNotNull())
        .distinct()
    )
    counts = per_title.join(members, "title_id")
    ranked = top_k_per_group(
        counts, ["category_id"], [F.col("views").desc(), F.col("title_id")], k, spread="title_id"
    )
    return ranked.select("category_id", "rank", "title_id", F.col("views").cast("bigint"))


def approx_co_viewed_pairs(t: Catalogue, k: int = 10) -> DataFrame:
    """The k title pairs shared by the most account histories, from the pruned
    top-k (see the module notes)."""
    return top_pairs(account_histories(t), k, weighted=False)
