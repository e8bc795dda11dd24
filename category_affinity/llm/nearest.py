"""Exact top-k search by inner product with two cover trees.

Vectors and queries are dealt into blocks, and every pair of a query block and
a vector block is searched in one task.  There both get a cover tree, in which a
node's points lie within its radius of its centre and each level halves the
radius.  The trees are descended together: a pair of nodes is dropped if even
the largest inner product that their radii allow is below the worst k-th score
among the queries of its query node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.llm.storage import read_corpus_table, written

K = 5
QUERY_EVERY = 50
SCALE = 256
BLOCK_ROWS = 4096
LEAF_ROWS = 48
FOUND = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """A centre, the distance to its farthest point, and child nodes or the rows of a leaf."""

    centre: np.ndarray
    norm: float
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """Build the tree over ``points[rows]``.

    Children are centred on points more than half the radius apart, each taking
    the points nearest to it, so that they cover their parent's points.
    """
    centre = points[rows[0]]
    away = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(centre, float(np.linalg.norm(centre)), float(away.max()), rows)
    if len(rows) <= LEAF_ROWS or node.radius == 0:
        return node
    owner = np.zeros(len(rows), np.int64)
    nearest, n = away.copy(), 1
    while nearest.max() > node.radius / 2:
        other = np.linalg.norm(points[rows] - points[rows[int(nearest.argmax())]], axis=1)
        closer = other < nearest
        owner[closer], nearest[closer] = n, other[closer]
        n += 1
    order = np.argsort(owner, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)
    # Parts of a few points would be nodes hardly smaller than their points; they share leaves.
    small = [p for p in parts if len(p) <= LEAF_ROWS // 4]
    node.children = [cover_tree(points, rows[p]) for p in parts if len(p) > LEAF_ROWS // 4]
    if small:
        rest = rows[np.concatenate(small)]
        for i in range(0, len(rest), LEAF_ROWS):
            part = rest[i : i + LEAF_ROWS]
            reach = float(np.linalg.norm(points[part] - points[part[0]], axis=1).max())
            node.children.append(Node(points[part[0]], float(np.linalg.norm(points[part[0]])), reach, part))
    return node


def _bound(q: Node, p: Node) -> float:
    """The largest inner product of any query of ``q`` and any point of ``p``."""
    best = float(q.centre @ p.centre) + q.radius * p.norm + p.radius * q.norm + q.radius * p.radius
    return best + 1e-9 * (1 + abs(best))


def search(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (scores, ids) of each query, ties to the smaller id; -inf where there are fewer."""
    by_id = np.argsort(ids, kind="stable")
    points, ids = points[by_id], ids[by_id]
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    if not len(points) or not len(queries):
        return scores, found
    stack = [(cover_tree(queries, np.arange(len(queries))), cover_tree(points, np.arange(len(points))))]
    while stack:
        q, p = stack.pop()
        if _bound(q, p) < scores[q.rows, -1].min():
            continue
        if not q.children and not p.children:
            # Equal points tie, so of a leaf without radius only the smallest ids can be among the best.
            rows = np.sort(p.rows)[: k + 1] if p.radius == 0 else p.rows
            new = queries[q.rows] @ points[rows].T
            new[query_ids[q.rows][:, None] == ids[rows]] = -np.inf
            all_scores = np.hstack([scores[q.rows], new])
            all_ids = np.hstack([found[q.rows], np.broadcast_to(ids[rows], new.shape)])
            order = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
            scores[q.rows] = np.take_along_axis(all_scores, order, 1)
            found[q.rows] = np.take_along_axis(all_ids, order, 1)
        else:
            pairs = [(a, b) for a in q.children or [q] for b in p.children or [p]]
            stack += sorted(pairs, key=lambda pair: _bound(*pair))  # the most promising pair comes off first
    return scores, found


def _matrix(vectors: pd.Series) -> np.ndarray:
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers held
    as doubles.  A vector is no answer to the query of its own id; ties go to
    the smaller vec_id; a query with fewer than ``k`` others gets all of them.
    A shorter vector counts as filled up with zeros.
    """

    def blocks(df: DataFrame) -> int:
        return -(-df.count() // BLOCK_ROWS) or 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("long").alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other),
            "vec_id",
            "vector",
        )

    def match(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, [*points.vector, *asked.vector]), default=0)
        a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (_matrix(points.vector), _matrix(asked.vector)))
        scores, ids = search(a, points.vec_id.to_numpy(), b, asked.vec_id.to_numpy(), k)
        there = scores > -np.inf
        query_ids = np.broadcast_to(asked.vec_id.to_numpy()[:, None], ids.shape)
        return pd.DataFrame({"query_id": query_ids[there], "vec_id": ids[there], "score": scores[there].astype(np.int64)})

    n_points, n_queries = blocks(vectors), blocks(queries)
    left = dealt(vectors, "p", n_points, "q", n_queries).groupBy("p", "q")
    right = dealt(queries, "q", n_queries, "p", n_points).groupBy("p", "q")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = left.cogroup(right).applyInPandas(match, FOUND).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, vector`` with components scaled and floored; rows that lack a finite component are left out."""

    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))

    return table.where(F.col("embedding").isNotNull() & F.forall("embedding", finite)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches of every ``QUERY_EVERY``-th embedding among all others."""
    vectors = written(whole_vectors(read_corpus_table(spark, data_dir, "embeddings")), "whole_vectors")
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
