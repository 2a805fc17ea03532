"""Whitened embeddings: projections on the strongest principal components, scaled to unit variance.

Spark gathers sums over all vectors; what reaches the driver is one matrix as wide
as the vectors. Its strongest eigenvectors are found by contour integration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.llm.tables import saved
from xshred.llm.vectors import is_finite, matrix

#: Points on the upper half of a contour, and relative precision of eigenvalues.
POINTS, PRECISION = 8, 1e-14


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Main and side diagonal of a matrix with the same eigenvalues, by reflections."""
    rest, sides = symmetric.copy(), []
    diagonal = []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror, rest = rest[1:, 0].copy(), rest[1:, 1:]
        side = -np.copysign(np.linalg.norm(mirror), mirror[0])
        sides.append(side)
        mirror[0] -= side
        if (length := np.linalg.norm(mirror)) > 0:
            mirror /= length
            turned = rest @ mirror
            turned -= (mirror @ turned) * mirror
            rest = rest - 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
    return np.array([*diagonal, *rest.diagonal()]), np.array(sides)


def eigenvalues_above(diagonals: tuple[np.ndarray, np.ndarray], bounds: np.ndarray) -> np.ndarray:
    """Number of eigenvalues above each bound: by the law of inertia, that of positive pivots of the shifted matrix."""
    main, side = diagonals
    least = np.finfo(float).eps * max(np.abs(main).max(), np.finfo(float).tiny)
    pivot, positive = np.inf, np.zeros(len(bounds), np.int64)
    for value, beside in zip(main, np.append(0.0, side)):
        pivot = value - bounds - beside * (beside / pivot)
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        positive += pivot > 0
    return positive


def _interval(symmetric: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """Bounds around the greatest eigenvalues, all positive, and how many lie between.

    These are ``wanted``, or as many more as it takes to cut between two clearly
    different ones; fewer if no more are positive.
    """
    diagonals = tridiagonal(symmetric)
    top = np.abs(symmetric).sum(1).max() * (1 + 1e-9)
    places = np.arange(1, len(symmetric) + 1)
    low, high = np.full(len(places), top * 1e-11), np.full(len(places), top)
    positive = int(eigenvalues_above(diagonals, low[:1])[0])
    if not positive:
        return 0.0, 0.0, 0
    for _ in range(45):
        middle = (low + high) / 2
        reached = eigenvalues_above(diagonals, middle) >= places
        low, high = np.where(reached, middle, low), np.where(reached, high, middle)
    values = np.append(low[:positive], 0.0)
    apart = values[:-1] - values[1:] > 1e-3 * (values[0] - values[1:])
    cut = next(k for k in range(min(wanted, positive), positive + 1) if k == positive or apart[k - 1])
    low, high = (values[cut - 1] + values[cut]) / 2, values[0] + (values[0] - values[cut]) / 10
    return low, high, int(np.subtract(*eigenvalues_above(diagonals, np.array([low, high]))))


def strongest_components(symmetric: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest positive eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Each round projects random vectors onto the eigenvectors whose values lie inside a
    circle, by solving shifted systems at points of that circle, and extracts them from
    the small space that is left. It ends when they are exact and as many as the
    inertia counts promise. There are fewer than ``wanted`` if the rank is smaller.
    """
    size = len(symmetric)
    low, high, promised = _interval(symmetric, wanted) if symmetric.any() else (0.0, 0.0, 0)
    if not promised:
        return np.zeros(0), np.zeros((size, 0))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(1j * np.pi * (nodes + 1) / 2)
    shifts = (low + high) / 2 + (high - low) / 2 * turn
    space = np.random.default_rng(size).normal(size=(size, min(size, 2 * promised + 8)))
    for _ in range(50):
        filtered = sum(w * (t * np.linalg.solve(z * np.eye(size) - symmetric, space.astype(complex))).real
                       for w, t, z in zip(weights, turn, shifts))
        basis = np.linalg.qr(filtered)[0]
        values, small = np.linalg.eigh(basis.T @ symmetric @ basis)
        space = basis @ small
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        off = np.abs(symmetric @ space[:, inside] - space[:, inside] * values[inside]).max(initial=0.0)
        if len(inside) == promised and off <= 100 * PRECISION * high:
            return values[inside][:wanted], space[:, inside][:, :wanted]
    raise ArithmeticError(f"{len(inside)} of {promised} components found, the worst off by {off:.2g}")


def _summed(rows: DataFrame, sums, kind: str, size: int) -> np.ndarray:
    """Add up an array that ``sums`` makes from each batch of vectors; Spark adds within tasks before it shuffles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([sums(matrix(batch["vector"], np.int64)).ravel()])], ["sums"])

    found = rows.mapInArrow(run, f"sums array<{kind}>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    total = np.zeros(size, np.int64 if kind == "bigint" else float)
    for row in found:
        total[row["pos"]] = row["total"]
    return total


def whitened(rows: DataFrame, components: int = 8) -> DataFrame:
    """Project vectors of whole numbers (vec_id, vector) on their strongest principal components.

    All vectors are learned from. Sums are exact, so results don't depend on how rows
    are spread. Rows whose vector is null, empty or holds nulls are left out, as are
    those whose length isn't the most frequent one (of equally frequent ones, the
    greatest). Repeated rows count as often as they occur.

    Returns one row for each remaining row and component, numbered from 1 by falling
    variance: vec_id, component, n (vectors), deviation (squared distance from the
    mean, times n squared), whitened, explained (the component's share of the whole
    variance) and identity_error (how far the covariance of the results is from the
    identity). Components without variance are left out.
    """
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False)) & (F.size("vector") > 0)
    rows = saved(rows.where(sound).select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")), "whole-vectors")
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return rows.sparkSession.createDataFrame([], schema)
    size, n = common["size"], common["count"]
    rows = rows.where(F.size("vector") == size)
    sums = _summed(rows, lambda x: x.sum(0), "bigint", size)
    centre = (2 * sums + n) // (2 * n)
    left = sums - n * centre
    # centred on whole numbers next to the means, so that nothing is lost to rounding before the sums are complete
    products = _summed(rows, lambda x: (x - centre).T @ (x - centre), "bigint", size * size).reshape(size, size)
    covariance = products / n - np.outer(left / n, left / n)
    values, vectors = strongest_components(covariance, components)
    scaled = vectors / np.sqrt(values)
    explained = values / covariance.trace() if len(values) else values
    k = len(values)
    project = lambda x: ((x - centre) - left / n) @ scaled
    moments = _summed(rows, lambda x: np.vstack([project(x).sum(0), project(x).T @ project(x)]), "double", (k + 1) * k).reshape(k + 1, k) / n
    error = float(np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(k)).max(initial=0.0))
    rest = sum(int(x) ** 2 for x in left)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch["vector"], np.int64)
            off = x - centre
            deviation = [n * n * a - 2 * n * b + rest for a, b in zip((off * off).sum(1).tolist(), (off @ left).tolist())]
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                 pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(each)), pa.array(project(x).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)


def fixed_point(vector: Column, scale: int = 1024, shift: int = 100_000) -> Column:
    """Components as whole numbers; null for vectors that are null or hold null or non-finite components."""
    vector = vector.cast("array<double>")
    return F.when(is_finite(vector), F.transform(vector, lambda x: F.floor(x * scale) + shift))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight strongest components."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    return whitened(rows).withColumn("deviation", F.col("deviation").cast("long"))
