"""Shared steps of the vector searches: which vectors count, how rows are cut into
blocks, and how the best rows of all blocks are merged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, x, dim) of every row with a vector of finite components; rows with a null
    id, a null or empty vector, or a null, infinite or NaN component are left out."""
    x = F.col(vector_column).cast("array<double>")
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), x.alias("x"))
        .filter(F.col("id").isNotNull() & (F.size("x") > 0) & ~F.exists("x", odd))
        .withColumn("dim", F.size("x"))
    )


def blocks_of(rows: int, block_rows: int) -> int:
    """Into how many blocks ``rows`` rows go."""
    return max(1, -(-rows // block_rows))


def block_number(blocks: int, salt: str) -> Column:
    """An even spread of ids over ``blocks`` blocks, whatever the vectors hold."""
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(blocks)).cast("int")


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors of a block whose vectors have one length."""
    t = table.combine_chunks()
    ids = t["id"].to_numpy()
    x = np.concatenate([c.flatten().to_numpy() for c in t["x"].chunks]) if len(ids) else np.empty(0)
    return ids, x.reshape(len(ids), -1)


def best_of_blocks(found: DataFrame, k: int, order: Column) -> DataFrame:
    """The ``k`` first rows of each query over all blocks, ties to the smaller id, as
    (query_id, rank, vec_id, score)."""
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
