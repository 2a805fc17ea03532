"""Exact top-k inner products by walking two cover trees together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xshred.llm.tables import saved
from xshred.llm.vectors import is_finite, matrix

#: Rows and queries that one task compares.
ROW_BLOCK, QUERY_BLOCK = 16_384, 4_096

_LEAF, _CHILDREN = 128, 16


class CoverTree:
    """Vectors under centres that cover them: a node has a centre, the radius around it, and children or rows."""

    def __init__(self, rows: np.ndarray, members: np.ndarray, centre: int):
        self.members, self.centre = members, rows[centre]
        self.length = float(np.linalg.norm(self.centre))
        far = np.linalg.norm(rows[members] - self.centre, axis=1)
        self.radius = float(far.max())
        self.children: list[CoverTree] = []
        if len(members) <= _LEAF or not self.radius:
            return
        near, owner, centres = far, np.zeros(len(members), int), [centre]
        while len(centres) < _CHILDREN and near.max() > self.radius / 2:
            centres.append(int(members[near.argmax()]))
            far = np.linalg.norm(rows[members] - rows[centres[-1]], axis=1)
            owner[far < near] = len(centres) - 1
            near = np.minimum(near, far)
        self.children = [CoverTree(rows, members[owner == i], c) for i, c in enumerate(centres) if (owner == i).any()]


class Search:
    """The k best rows of each query; ties go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
        self.query_ids, self.queries, self.ids, self.rows, self.k = query_ids, queries, ids, rows, k
        self.worst = np.full(len(queries), -np.inf)  # each query's kth score
        self.found: dict[int, list[np.ndarray]] = {}
        if len(queries) and len(rows):
            self._visit(CoverTree(queries, np.arange(len(queries)), 0), CoverTree(rows, np.arange(len(rows)), 0))

    def _visit(self, a: CoverTree, b: CoverTree) -> None:
        """Compare what is below two nodes, unless no product can reach the worst kth score of the queries."""
        reach = float(a.centre @ b.centre) + a.length * b.radius + b.length * a.radius + a.radius * b.radius
        if reach * (1 + 1e-9) + 1e-6 < self.worst[a.members].min():
            return
        if not a.children and not b.children:
            self._compare(a.members, b.members)
        elif a.children and (not b.children or a.radius > b.radius):
            for child in a.children:
                self._visit(child, b)
        else:
            for child in sorted(b.children, key=lambda c: -float(a.centre @ c.centre) - a.length * c.radius):
                self._visit(a, child)

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = self.queries[queries] @ self.rows[rows].T
        good = (scores >= self.worst[queries, None]) & (self.query_ids[queries, None] != self.ids[rows])
        for i in np.flatnonzero(good.any(1)):
            q = int(queries[i])
            new = np.stack([scores[i, good[i]], self.ids[rows[good[i]]]]).astype(np.int64)
            every = np.concatenate([self.found[q], new], 1) if q in self.found else new
            self.found[q] = every = every[:, np.lexsort((every[1], -every[0]))[: self.k]]
            if every.shape[1] == self.k:
                self.worst[q] = every[0, -1]


def _search(k: int):
    def task(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        ids, vectors = table["id"].to_numpy(), matrix(table["vector"], np.int64)
        # Products are exact in doubles below 2**53; larger components are multiplied as integers.
        if len(vectors) and float(np.abs(vectors).max()) ** 2 * vectors.shape[1] < 2**53:
            vectors = vectors.astype(np.float64)
        found = Search(ids[asks], vectors[asks], ids[~asks], vectors[~asks], k).found
        queries = [np.full(v.shape[1], ids[asks][q]) for q, v in found.items()]
        score, row = np.concatenate(list(found.values()), 1) if found else np.zeros((2, 0), np.int64)
        queries = np.concatenate(queries) if queries else np.zeros(0, np.int64)
        return pa.table({"query_id": pa.array(queries, pa.int64()), "id": pa.array(row, pa.int64()), "score": pa.array(score, pa.int64())})

    return task


def top_products(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The k rows with the largest inner product for each query (both: id long, vector array<long>).

    Queries and rows are cut into blocks; each pair of blocks is searched by one
    task, with a cover tree over either. A pair of nodes is left out when the
    centres and covering radii show that no product can reach the worst kth score
    of the queries below. The best of all blocks are then ranked.

    Returns query_id, rank (from 1), id and score; ties go to the smaller id, and a
    row with the query's id is no result. With fewer than k rows, all are returned.
    Null vectors take no part, and vectors only meet others of their length.
    """
    parts = []
    for table, size, asks in ((queries, QUERY_BLOCK, True), (rows, ROW_BLOCK, False)):
        table = saved(table.where("vector is not null and id is not null").select("id", "vector"), "search-vectors")
        blocks = max(1, -(-table.count() // size))
        own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        parts.append((table.withColumns({"asks": F.lit(asks), "_own": own, "_size": F.size("vector")}), blocks))
    (asked, n), (given, m) = parts
    asked = asked.withColumnRenamed("_own", "_q").withColumn("_r", F.explode(F.lit(list(range(m)))))
    given = given.withColumnRenamed("_own", "_r").withColumn("_q", F.explode(F.lit(list(range(n)))))
    task = _search(k)
    found = asked.unionByName(given).groupBy("_size", "_q", "_r").applyInArrow(lambda t: task(t), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, by components in 64ths."""
    vector = F.col("embedding").cast("array<double>")
    steps = F.transform(vector, lambda x: F.floor(x * 64))
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.when(is_finite(vector), steps).alias("vector"))
    found = top_products(rows.where("id % 20 = 0"), rows, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
