"""Broadcasts that are checked by size first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.functions.workspace import ensure_checkpoint_dir

# Largest id set sent to every task as a broadcast (8-byte ids: about 16 MB).
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The frame is checkpointed first, so the count and the join read the same rows."""
    ensure_checkpoint_dir(small.sparkSession)
    small = small.checkpoint()
    return F.broadcast(small) if small.count() <= max_rows else small
