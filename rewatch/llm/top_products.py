"""Exact search for the largest inner products with a pair of cover trees.

Queries and data are both indexed by cover trees: a node has a centre and a covering
radius, and its children's centres keep a distance from each other. No product of a
query in node Q with a vector in node R exceeds

    cQ.cR + |cQ| rR + |cR| rQ + rQ rR

so a pair of nodes is dropped once this bound lies below the worst k-th score that any
query in Q has reached. Blocks of queries and data have bounded sizes. A first pass
over one block of data gives every query k true scores to start from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewatch.functions.workspace import ensure_checkpoint_dir
from rewatch.llm.vectors import best_of_blocks, block_number, blocks_of, finite_vectors, matrix

LEAF = 128  # rows that a node compares without dividing further
SHRINK = 0.5  # a child's largest radius as a share of its parent's


class Node:
    """A cover-tree node: its rows' positions, centre, covering radius and children."""

    def __init__(self, x: np.ndarray, rows: np.ndarray, centre: np.ndarray, divide: bool = True):
        self.rows, self.centre = rows, centre
        self.radius = float(np.sqrt(((x[rows] - centre) ** 2).sum(axis=1).max()))
        self.norm = float(np.linalg.norm(centre))
        self.children = self._divided(x) if divide and len(rows) > LEAF and self.radius > 0 else []

    def _divided(self, x: np.ndarray) -> list[Node]:
        """Take centres that are further than SHRINK times the radius from each other
        until they cover all rows. Rows whose centre covers only a few stay together
        under this node's centre, since a node for each of them would prune nothing."""
        children, sparse, left = [], [], self.rows
        while len(left):
            near = ((x[left] - x[left[0]]) ** 2).sum(axis=1) <= (self.radius * SHRINK) ** 2
            if near.sum() > LEAF // 8:
                children.append(Node(x, left[near], x[left[0]]))
            else:
                sparse.append(left[near])
            left = left[~near]
        return children + ([Node(x, np.concatenate(sparse), self.centre, divide=False)] if sparse else [])


class Best:
    """The k best (score, id) of each query so far, and the score each must reach."""

    def __init__(self, floors: np.ndarray, k: int):
        self.k, self.worst = k, floors.copy()
        self.found: list[list[tuple[int, int]]] = [[] for _ in floors]

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        mine = self.found[query] + list(zip((-scores).tolist(), ids.tolist()))
        mine.sort()
        self.found[query] = mine[: self.k]
        if len(mine) >= self.k:
            self.worst[query] = max(self.worst[query], -mine[self.k - 1][0])


def search_trees(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, floors: np.ndarray, k: int) -> Best:
    """Traverse both trees together. ``floors`` holds scores that ``k`` other rows are
    known to reach; rows below them may be left out."""
    top = np.abs(x).max() * np.abs(q).max() * x.shape[1]
    whole = (x, q) if top < 2**53 else (x.astype(np.int64), q.astype(np.int64))  # doubles add integers exactly up to 2**53
    best = Best(floors, k)
    stack = [(Node(q, np.arange(len(q)), q.mean(axis=0)), Node(x, np.arange(len(x)), x.mean(axis=0)))]
    while stack:
        a, b = stack.pop()
        bound = float(a.centre @ b.centre) + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius
        if bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 < best.worst[a.rows].min():
            continue
        if a.children or b.children:
            if a.children and (not b.children or a.radius > b.radius):
                stack += [(child, b) for child in a.children]
            else:  # the most promising child is visited first
                stack += [(a, child) for child in sorted(b.children, key=lambda c: float(a.centre @ c.centre) + a.norm * c.radius)]
            continue
        scores = whole[1][a.rows] @ whole[0][b.rows].T
        reached = (scores >= best.worst[a.rows][:, None]) & (ids[b.rows][None, :] != query_ids[a.rows][:, None])
        for i in np.flatnonzero(reached.any(axis=1)):
            best.offer(int(a.rows[i]), scores[i, reached[i]].astype(np.int64), ids[b.rows[reached[i]]])
    return best


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 256,
    block_rows: int = 4096,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row of ``vectors`` that
    ``is_query`` (a condition on the column ``id``) selects, the row itself excepted.

    Components x count as floor(scale * x). Returns query_id, rank (from 1), vec_id and
    score, an exact whole number; ties go to the smaller id. Null and empty vectors and
    those with a null or non-finite component take no part; zero vectors do. Vectors
    are only compared with those of their own length. No vectors give no rows; other
    columns are ignored."""
    ensure_checkpoint_dir(vectors.sparkSession)
    # Doubles hold the whole numbers; floor() alone would turn them into 64-bit ones.
    usable = finite_vectors(vectors, id_column, vector_column)
    usable = usable.withColumn("x", F.transform("x", lambda c: F.floor(c * scale).cast("double"))).checkpoint()
    queries = usable.filter(is_query)
    blocks = blocks_of(usable.count(), block_rows)
    query_blocks = blocks_of(queries.count(), block_rows)
    every = lambda low, n: F.explode(F.sequence(F.lit(low), F.lit(n - 1)))
    data = usable.withColumn("block", block_number(blocks, "row"))
    asked = queries.withColumn("query_block", block_number(query_blocks, "query"))

    def run(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        own: list[int] = []
        found: list[tuple[int, int]] = []
        if len(rows) and len(wanted):
            ids, x = matrix(rows)
            query_ids, q = matrix(wanted)
            floors = wanted["floor"].fill_null(-(2**63)).to_numpy().astype(np.float64)
            best = search_trees(ids, x, query_ids, q, floors, k)
            for query_id, mine in zip(query_ids.tolist(), best.found):
                own += [query_id] * len(mine)
                found += mine
        return pa.table({
            "query_id": pa.array(own, pa.int64()),
            "vec_id": pa.array([i for _, i in found], pa.int64()),
            "score": pa.array([-s for s, _ in found], pa.int64()),
        })

    def search(rows: DataFrame, wanted: DataFrame) -> DataFrame:
        keys = ["dim", "block", "query_block"]
        wanted = wanted.toDF(*wanted.columns)  # columns of its own, although both sides stem from one frame
        pairs = rows.withColumn("query_block", every(0, query_blocks)).groupBy(*keys).cogroup(wanted.groupBy(*keys))
        return pairs.applyInArrow(run, "query_id long, vec_id long, score long")

    nothing = F.lit(None).cast("long")
    first = search(data.filter(F.col("block") == 0), asked.withColumn("block", F.lit(0)).withColumn("floor", nothing)).checkpoint()
    if blocks == 1:
        return best_of_blocks(first, k, F.col("score").desc())
    floors = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
    rest = search(data.filter(F.col("block") > 0), asked.join(floors, "id", "left").withColumn("block", every(1, blocks)))
    return best_of_blocks(first.unionByName(rest), k, F.col("score").desc())
