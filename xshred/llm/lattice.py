"""Near-duplicate embeddings by hashing onto the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.llm.components import connected_components
from xshred.llm.tables import saved
from xshred.llm.vectors import is_finite, lists, matrix
from xshred.llm.words import mix

#: Least cosine of a link.
SIMILAR = 0.95

#: Number of random projections, neighbouring cells that are probed in each, and the spread of unit vectors in a cell's units.
TABLES, PROBES, SCALE = 16, 24, 1.0

#: Pairs whose random hyperplanes differ in more than this many of 128 signs aren't compared; at a cosine of 0.95, 13 do on average.
SIGNS = 36


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice, which lead from a cell to its neighbours."""
    whole = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = a, b
            whole.append(v)
    halves = [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) == 1]
    return np.array(whole + halves)


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: integers with an even sum, or all of them shifted by a half."""
    best = []
    for shift in (0.0, 0.5):
        near = np.rint(x - shift)
        off = x - shift - near
        worst = np.abs(off).argmax(1)
        rows = np.flatnonzero(near.sum(1) % 2)
        near[rows, worst[rows]] += np.where(off[rows, worst[rows]] < 0, -1, 1)
        best.append(near + shift)
    closer = ((x - best[0]) ** 2).sum(1) <= ((x - best[1]) ** 2).sum(1)
    return np.where(closer[:, None], best[0], best[1])


def _cell_keys(points: np.ndarray, table: int) -> np.ndarray:
    """One long for each lattice point (last axis) of a table."""
    key = np.full(points.shape[:-1], table + 1, np.uint64)
    for i in range(8):
        key = mix(key + np.rint(2 * points[..., i]).astype(np.int64).view(np.uint64))
    return key.view(np.int64)


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's own cell in every table, the cells to probe, and the signs of random hyperplanes."""
    steps = shortest_vectors()
    for batch in batches:
        if not batch.num_rows:
            continue
        x = matrix(batch["vector"])
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        random = np.random.default_rng(x.shape[1])
        own, probed = [], []
        for table in range(TABLES):
            y = x @ random.normal(size=(x.shape[1], 8)) * SCALE
            point = nearest_points(y)
            near = np.argpartition(-(y - point) @ steps.T, PROBES, axis=1)[:, :PROBES]
            own.append(_cell_keys(point, table))
            probed.append(_cell_keys(point[:, None] + steps[near], table))
        signs = np.packbits(x @ random.normal(size=(x.shape[1], 128)) > 0, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], lists(np.stack(own, 1)), lists(np.concatenate([np.stack(own, 1), *probed], 1)), pa.array(signs[:, 0]), pa.array(signs[:, 1])],
            ["id", "own", "probed", "s", "t"])


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that are similar enough."""
    for batch in batches:
        if batch.num_rows:
            x, y = (matrix(batch[c]) for c in ("x", "y"))
            x, y = (v / np.abs(v).max(1, keepdims=True) for v in (x, y))
            cosine = (x * y).sum(1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
            yield batch.select(["a", "b"]).filter(pa.array(cosine >= SIMILAR))


def similar_vectors(rows: DataFrame) -> DataFrame:
    """Link vectors (vec_id, embedding) with a cosine of 0.95 or more.

    Random projections to eight dimensions are decoded to points of the E8 lattice,
    in several tables. Vectors meet when one's cell is the other's or among the
    nearest neighbours of it; their cosine then decides. Equal vectors are one from
    the start and are never paired. Every vector is hashed; a link can be missed
    when no table brings its ends into neighbouring cells, which is rare.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable) and kept (vec_id = component_id), one row per row. Vectors
    that are null, empty, zero or hold null or non-finite components have no links,
    nor do vectors of different lengths.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(sound, vector).alias("vector"))
    groups = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    groups = saved(groups, "vectors")
    found = None
    for size in sorted(r[0] for r in groups.select(F.size("vector")).distinct().collect()):
        part = groups.where(F.size("vector") == size).select("id", "vector")
        part = part.mapInArrow(cells, "id long, own array<long>, probed array<long>, s long, t long")
        found = found.unionAll(part) if found else part
    empty = rows.sparkSession.createDataFrame([], "a long, b long")
    links = empty
    if found:
        found = saved(found, "cells")
        one, two = (found.select(F.col("id").alias(i), F.col("s").alias(f"s{i}"), F.col("t").alias(f"t{i}"), F.explode(c).alias("cell"))
                    for i, c in (("a", "own"), ("b", "probed")))
        differ = F.bit_count(F.col("sa").bitwiseXOR(F.col("sb"))) + F.bit_count(F.col("ta").bitwiseXOR(F.col("tb")))
        pairs = one.join(two, "cell").where((F.col("a") != F.col("b")) & (differ <= SIGNS))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        x, y = (groups.select(F.col("id").alias(i), F.col("vector").alias(v)) for i, v in (("a", "x"), ("b", "y")))
        pairs = pairs.join(x, "a").join(y, "b").where("size(x) = size(y)").select("a", "b", "x", "y")
        links = saved(pairs.mapInArrow(_cosines, "a long, b long"), "vector-links")
    ends = links.union(links.select("b", "a"))
    counts = ends.join(groups.select(F.col("id").alias("b"), "n"), "b").groupBy("a").agg(F.sum("n").alias("others"))
    groups = groups.join(counts, groups.id == counts.a, "left").drop("a")
    groups = groups.join(connected_components(links), "id", "left")
    groups = groups.select("vector", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
