"""Approximate nearest neighbours by cross-polytope hashing.

A unit vector is turned by fast pseudo-rotations (random signs and a Hadamard
transform, three times) and hashed to the signed axis nearest to it. Several tables
use different signs. A query looks in the buckets of its few nearest axes in every
table, and the vectors found there are ranked by their exact distance.

Vectors are spread evenly over blocks. Each block holds its own tables, queries visit
every block in blocks of their own, and the few best of each block are merged; so no
bucket, however full, has to fit one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewatch.functions.workspace import ensure_checkpoint_dir
from rewatch.llm.vectors import best_of_blocks, block_number, blocks_of, finite_vectors, matrix


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two."""
    n, d = x.shape
    step = 1
    while step < d:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, d)
        step *= 2
    return x / np.sqrt(d)


def rotated(x: np.ndarray, table: int, seed: int) -> np.ndarray:
    """Each row scaled to length one, padded to a power of two and pseudo-rotated."""
    # Division by the largest component first keeps squares of very large or small ones in range.
    unit = x / np.abs(x).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    width = 1 << max(0, (x.shape[1] - 1).bit_length())
    turned = np.zeros((len(x), width))
    turned[:, : x.shape[1]] = unit
    for signs in np.random.default_rng([seed, table]).choice([-1.0, 1.0], size=(3, width)):
        turned = hadamard(turned * signs)
    return turned


def signed_axes(turned: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each row, nearest first: axis i is 2i in
    its positive and 2i + 1 in its negative direction."""
    along = np.stack((turned, -turned), axis=2).reshape(len(turned), -1)
    return np.argsort(-along, axis=1, kind="stable")[:, :probes]


def search_block(
    ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int, tables: int, probes: int, seed: int
) -> tuple[list[int], list[int], list[float]]:
    """The ``k`` nearest candidates of each query in one block. A query whose buckets hold
    fewer than ``k`` is compared with the whole block."""
    buckets = [signed_axes(rotated(x, t, seed), 1)[:, 0] for t in range(tables)]
    probed = [signed_axes(rotated(q, t, seed), probes) for t in range(tables)]
    width = 2 * (1 << max(0, (x.shape[1] - 1).bit_length()))
    out: tuple[list[int], list[int], list[float]] = ([], [], [])
    for i, own in enumerate(query_ids.tolist()):
        hit = np.zeros(len(ids), bool)
        for t in range(tables):
            wanted = np.zeros(width, bool)
            wanted[probed[t][i]] = True
            hit |= wanted[buckets[t]]
        others = ids != own
        hit &= others
        rows = np.flatnonzero(hit if np.count_nonzero(hit) >= k else others)
        far = np.sqrt(((x[rows] - q[i]) ** 2).sum(axis=1))
        first = np.lexsort((ids[rows], far))[:k]
        out[0].extend([own] * len(first))
        out[1].extend(ids[rows[first]].tolist())
        out[2].extend(far[first].tolist())
    return out


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tables: int = 16,
    probes: int = 6,
    block_rows: int = 8192,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``vectors`` that ``is_query`` (a
    condition on the column ``id``) selects, the row itself excepted.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller id. A query with at most ``k`` candidates in a
    block gets them all. Null, empty and zero vectors and those with a null or non-
    finite component take no part; vectors are only compared with those of their own
    length. No vectors give no rows; other columns are ignored."""
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = finite_vectors(vectors, id_column, vector_column).filter(F.exists("x", lambda c: c != 0)).checkpoint()
    queries = usable.filter(is_query)
    blocks = blocks_of(usable.count(), block_rows)
    query_blocks = blocks_of(queries.count(), block_rows)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = usable.withColumn("block", block_number(blocks, "row")).withColumn("query_block", every(query_blocks))
    asked = queries.withColumn("query_block", block_number(query_blocks, "query")).withColumn("block", every(blocks))

    def run(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if len(rows) and len(wanted):
            ids, x = matrix(rows)
            own, q = matrix(wanted)
            few = len(ids) <= k + 1  # then every row is an answer
            found = search_block(ids, x, own, q, k, 1 if few else tables, 4 * x.shape[1] if few else probes, seed)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    keys = ["dim", "block", "query_block"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")
    return best_of_blocks(found, k, F.col("score").asc())
