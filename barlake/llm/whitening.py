"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

With the centred rows as the matrix X, alternating products Xv and X'u build two orthonormal
bases in which X is bidiagonal. Each new vector is orthogonalised against all earlier ones. The
singular values and vectors of the small bidiagonal matrix give the principal components and
the deviations along them.

A left vector has one entry for each row and is never stored. It always is X times a short
vector, so every task computes its own part of it again from the rows that it reads, and one pass
over the rows gives both products of a step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import scratch_path

MOST_STEPS = 2**40  # numbers further from zero than this many steps are left out, so that sums stay exact
NO_LENGTH = 1e-13  # vectors this short, next to the largest singular value, are taken as zero
CLOSE_ENOUGH = 1e-15  # error of a singular vector, next to the largest singular value, at which the search ends


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Centre:
    """The exact mean of integer vectors: ``floor + rest / n`` in every dimension."""

    n: int
    floor: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, n: int, sums: list[int]) -> Centre:
        parts = np.array([divmod(s, n) for s in sums], np.int64).reshape(-1, 2)
        return cls(n, parts[:, 0], parts[:, 1])

    def rows(self, x: np.ndarray) -> np.ndarray:
        return (x - self.floor) - self.rest / self.n

    def squares(self, x: np.ndarray) -> list[int]:
        """For each row the sum of ``(n x - sum)^2``, exact whatever its size."""
        apart = x - self.floor
        if x.size and float(np.abs(apart).max() + 1) * self.n * len(self.floor) ** 0.5 >= 2.0**31:
            apart = apart.astype(object)
        return ((apart * self.n - self.rest) ** 2).sum(axis=1).tolist()


def _sums(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part``, an array of ``size`` numbers, over all blocks of rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += part(_matrix(batch["x"]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    rows = fit.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(size)
    for place, value in rows:
        out[place] = value
    return out


def _apart(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along an orthonormal basis; the second turn removes what rounding left."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def bidiagonalise(fit: DataFrame, centre: Centre, components: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of the centred rows, falling, and their right singular vectors as columns.

    ``scale`` is the length of the whole matrix. Directions in which the rows do not differ are left out.
    """
    size = len(centre.floor)
    random = np.random.default_rng(7)
    right: list[np.ndarray] = []
    short: list[np.ndarray] = []  # left vector j is X @ short[j]
    back: list[np.ndarray] = []  # X' times left vector j
    diagonal, above = [], [0.0]
    fresh = True

    while True:
        if fresh:  # the first vector, or a new start where the last one led no further
            start = _apart(random.normal(size=size), right)
            right.append(start / np.linalg.norm(start))
        vector = right[-1] - (above[-1] * short[-1] if short else 0)
        known = np.array([*short, vector]).T

        def products(x: np.ndarray) -> np.ndarray:
            rows = centre.rows(x)
            left = rows @ known
            return np.concatenate([rows.T @ left[:, -1], left.T @ left[:, -1]])

        found = _sums(fit, products, size + known.shape[1])
        image, along, square = found[:size], found[size:-1], found[-1]
        length = max(square - along @ along, 0.0) ** 0.5
        if length <= NO_LENGTH * scale:
            if fresh:  # no direction is left in which the rows differ
                right.pop()
                break
            length, left, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            left = (vector - (np.array(short).T @ along if short else 0)) / length
            image = (image - (np.array(back).T @ along if back else 0)) / length
        diagonal.append(length)
        short.append(left)
        back.append(image)

        following = _apart(image - length * right[-1], right)
        step = float(np.linalg.norm(following))
        fresh = step <= NO_LENGTH * scale
        above.append(0.0 if fresh else step)
        if len(right) == size:
            break
        if not fresh:
            turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[1:-1], 1))[0]
            if len(right) >= components and step * np.abs(turned[-1, :components]).max() <= CLOSE_ENOUGH * scale:
                break
            right.append(following / step)

    if not diagonal:
        return np.zeros(0), np.zeros((size, 0))
    k = len(diagonal)
    _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[1:k], 1))
    keep = [i for i in range(min(components, k)) if values[i] > NO_LENGTH * scale]
    return values[keep], (np.array(right[:k]).T @ turned.T)[:, keep]


def whiten(table: DataFrame, components: int = 16, steps: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector along the principal components, each scaled to a deviation of one.

    Numbers are first rounded down to multiples of ``1 / steps``, so that sums over any number of
    rows are exact and in no need of an order. The components are fitted on the distinct vectors.

    Returns for each row and component, numbered from 1 by falling variance: the row's id, ``component``, ``n``
    (distinct vectors), ``deviation`` (an exact whole number: the square of ``n * steps`` times the distance
    to the mean), ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``
    (the largest difference between the covariance of the whitened vectors and the identity).

    Vectors that are null or hold a null or non-finite number take no part, nor do those of another length than
    most (the longer one in a tie) or with numbers beyond 2^40 steps. Directions without variance are no components: if all
    vectors are equal, or there are none, the result is empty. Repeated rows give repeated results.
    """
    numbers = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < MOST_STEPS / steps))
    rows = numbers.where(usable & (F.size("vector") > 0)).select("id", F.transform("vector", lambda c: F.floor(c * steps)).alias("x"))
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = f"{id_col} {table.schema[id_col].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if length is None:
        return table.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == length["size"])

    path = scratch_path(table.sparkSession, "distinct-vectors")
    rows.select("x").distinct().write.parquet(path)
    fit = table.sparkSession.read.schema("x array<long>").parquet(path)
    totals = fit.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"))
    n = fit.count()
    centre = Centre.of(n, [int(r["sum"]) for r in totals.orderBy("place").collect()])

    trace = float(_sums(fit, lambda x: np.array([(centre.rows(x) ** 2).sum()]), 1)[0])
    values, directions = bidiagonalise(fit, centre, components, trace**0.5)
    k = len(values)
    turn = directions * (n**0.5 / values)

    def products(x: np.ndarray) -> np.ndarray:
        white = centre.rows(x) @ turn
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])

    second = _sums(fit, products, k * k + k) / n
    mean = second[k * k :]
    error = float(np.abs(second[: k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max(initial=0.0))
    explained = values**2 / trace if k else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not k:
                continue
            x = _matrix(batch["x"])
            each = np.repeat(np.arange(len(x)), k)
            squares = pa.array([Decimal(s) for s in centre.squares(x)], pa.decimal128(38, 0))
            columns = [
                batch["id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)), squares.take(pa.array(each)), pa.array((centre.rows(x) @ turn).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
