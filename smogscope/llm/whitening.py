"""Whitening of embeddings from an incrementally kept eigendecomposition of their covariance.

Every task keeps the eigenvalues and eigenvectors of the scatter of its vectors.  A centred
vector changes them by a rank-one update: the new eigenvalues are the roots of a secular
equation.  The spectra of tasks are combined by successive rank-one updates, one for each eigenvector
of the other.  A last pass over the vectors projects them on the basis found (Rayleigh-Ritz), which
takes away the rounding errors of the many updates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.sources.storage import saved

_TINY = 8 * np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots ``x`` of ``1 + sum(weights / (poles - x)) = 0``, one behind each of the ascending ``poles``.

    Returns for each root the number of its nearest pole and its distance from it, which keeps all digits of
    roots close to a pole.  Weights are positive.
    """
    at = np.arange(len(poles))
    gaps = np.append(np.diff(poles), 2 * weights.sum())  # the last root is at most that sum away
    # The sign half-way between two poles tells which of them is nearer.
    beyond = (1 / (poles - (poles + gaps / 2)[:, None])) @ weights < -1
    right = beyond & (at < at[-1])
    apart = poles - poles[at + right][:, None]
    begin, end = np.where(right, -gaps, 0), np.where(right, 0, gaps)
    low, high = np.where(beyond, begin + gaps / 2, begin), np.where(beyond, end, end - gaps / 2)
    x, before = (low + high) / 2, weights * (at <= at[:, None])
    for _ in range(60):
        shares = 1 / (apart - x[:, None])
        value, squares = 1 + shares @ weights, shares * shares
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # The poles on either side are fitted by one term each; the root of that function is the next guess.
        slope, slope_before, left, behind = squares @ weights, np.einsum("ij,ij->i", squares, before), begin - x, end - x
        both = left * behind
        a = (left + behind) * value - both * slope
        b, c = both * value, value - left * slope_before - behind * (slope - slope_before)
        root = np.sqrt(np.abs(a * a - 4 * b * c))
        guess = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        guess = np.where((guess >= low) & (guess <= high), guess, (low + high) / 2)  # an undefined guess is not inside
        change, x = np.abs(guess - x), guess
        if (change <= 1e-9 * np.abs(x)).all():  # each step squares the relative error
            break
    return at + right, x


class Spectrum:
    """Eigenvalues (ascending) and eigenvectors (columns) of a sum of outer products."""

    def __init__(self, size: int):
        self.values, self.vectors = np.zeros(size), np.eye(size)

    @np.errstate(divide="ignore", invalid="ignore")
    def add(self, vector: np.ndarray, weight: float = 1.0) -> None:
        """Add ``weight`` times the outer product of ``vector`` with itself."""
        z = vector @ self.vectors
        scale = max(self.values[-1], weight * (z @ z))
        if not scale:
            return
        # Deflation: of equal eigenvalues, one eigenvector is turned towards the new vector; the others are free of it.
        starts = np.flatnonzero(np.append(True, np.diff(self.values) > _TINY * scale))
        if len(starts) < len(z):
            for begin, end in zip(starts, np.append(starts[1:], len(z))):
                if end - begin > 1 and (length := np.linalg.norm(z[begin:end])):
                    mirror = z[begin:end].copy()
                    mirror[-1] += np.copysign(length, mirror[-1])
                    basis = self.vectors[:, begin:end]
                    self.vectors[:, begin:end] = basis - np.outer(basis @ mirror, mirror) * (2 / (mirror @ mirror))
                    z[begin:end - 1], z[end - 1] = 0, -np.copysign(length, z[end - 1])
        # Deflation: an eigenvector without a share in the new vector stays.
        moved = np.flatnonzero(np.abs(z) * np.sqrt(weight) > _TINY * np.sqrt(scale))
        if not len(moved):
            return
        poles = self.values[moved]
        near, away = secular_roots(poles, weight * z[moved] ** 2)
        # Distances root - pole; the vector that has exactly these roots gives orthogonal eigenvectors.
        apart = (poles[near][:, None] - poles) + away[:, None]
        between = poles[None, :] - poles[:, None]
        np.fill_diagonal(between, 1)
        ratio = apart / between.T
        share = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(z[moved])
        turned = share / -apart
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        self.vectors[:, moved] = self.vectors[:, moved] @ turned.T
        self.values[moved] = poles[near] + away
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def dump(self) -> np.ndarray:
        return np.append(self.values, self.vectors)

    @classmethod
    def load(cls, state: np.ndarray) -> Spectrum:
        """The spectrum that :meth:`dump` gave."""
        found = cls(round((0.25 + len(state)) ** 0.5 - 0.5))
        found.values, found.vectors = state[:len(found.values)].copy(), state[len(found.values):].reshape(found.vectors.shape).copy()
        return found

    def merge(self, other: Spectrum) -> None:
        """Add the matrix of ``other``."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.add(vector, value)


def _reduced(parts: DataFrame, combine: Callable[[list[np.ndarray]], np.ndarray], fan_in: int = 16) -> np.ndarray | None:
    """The arrays of all tasks (``part``, ``state``) combined into one, ``fan_in`` at a time by many tasks."""
    def run(key: tuple, group: pa.Table) -> pa.Table:
        states = [np.frombuffer(s) for s in group.sort_by("part").column("state").to_pylist()]
        return pa.table({"part": [key[0].as_py()], "state": [combine(states).tobytes()]})

    parts = saved(parts, "partial-matrices")
    while parts.agg(F.max("part")).first()[0]:
        parts = saved(parts.groupBy(F.floor(F.col("part") / fan_in).alias("next")).applyInArrow(run, "part long, state binary"), "partial-matrices")
    found = parts.first()
    return np.frombuffer(found.state).copy() if found else None


def _partial(vectors: DataFrame, column: str, start: Callable, step: Callable, end: Callable) -> DataFrame:
    """One array for each task: ``step(state, matrix)`` sees all its vectors, as rows of whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if batch.num_rows:
                state = start() if state is None else state
                state = step(state, _matrix(batch.column(0)))
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([end(state).tobytes()])], names=["part", "state"])

    return vectors.select(column).mapInArrow(run, "part long, state binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Whitening:
    """What maps vectors to uncorrelated components of variance 1.

    ``n`` vectors with the exact ``sums`` of each dimension; ``values``, all eigenvalues of their covariance (divisor
    ``n``) in falling order; ``axes``, one column for each component: its eigenvector over the root of its eigenvalue.
    ``error`` is the largest entry of the components' covariance less the identity, measured over all vectors.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    error: float

    def explained(self) -> list[float]:
        """The share of each component in the whole variance."""
        return (self.values[:self.axes.shape[1]] / self.values.sum()).tolist()

    def components(self, vector: Column) -> Column:
        """A struct of ``whitened``, the components of a vector, and ``deviation``, its squared distance from the mean times ``n ** 2``.

        The deviation is exact, or null if it doesn't fit 64 bits.
        """
        n, sums, axes = self.n, self.sums, self.axes

        @F.arrow_udf("struct<whitened array<double>, deviation long>")
        def project(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                apart = _matrix(column) * n - sums
                fits = np.square(apart.astype(float)).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                found = (apart / n) @ axes
                ends = pa.array(np.arange(len(found) + 1) * axes.shape[1], pa.int32())
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(ends, pa.array(found.ravel())), pa.array(np.square(apart).sum(axis=1), mask=~fits)],
                    names=["whitened", "deviation"])

        return project(vector)


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Learn the ``components`` of largest variance of all ``vectors``; None if there are none.

    ``column`` holds equally long arrays of whole numbers (bigint) without nulls, so sums are exact and every vector is centred
    on the same mean, however the rows are divided.  Directions without variance are no components.
    """
    sums = _reduced(_partial(
        vectors, column, lambda: 0, lambda total, rows: total + np.append(len(rows), rows.sum(axis=0)), lambda total: total.view(float)),
        lambda states: np.sum([s.view(np.int64) for s in states], axis=0).view(float))
    if sums is None:
        return None
    n, sums = int(sums.view(np.int64)[0]), sums.view(np.int64)[1:]
    size = len(sums)

    def update(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
        for vector in (rows * n - sums) / n:
            spectrum.add(vector)
        return spectrum

    def combined(states: list[np.ndarray]) -> np.ndarray:
        first, *others = map(Spectrum.load, states)
        for other in others:
            first.merge(other)
        return first.dump()

    def covariance(basis: np.ndarray) -> np.ndarray:
        """The covariance of the vectors' projections on the columns of ``basis``."""
        def add(total: np.ndarray, rows: np.ndarray) -> np.ndarray:
            projected = ((rows * n - sums) / n) @ basis
            return total + projected.T @ projected

        total = _reduced(_partial(vectors, column, lambda: 0, add, np.ravel), lambda states: np.sum(states, axis=0))
        return total.reshape(basis.shape[1], basis.shape[1]) / n

    basis = Spectrum.load(_reduced(_partial(vectors, column, lambda: Spectrum(size), update, Spectrum.dump), combined)).vectors
    values, turned = np.linalg.eigh(covariance(basis))
    values, turned = np.maximum(values[::-1], 0), turned[:, ::-1]
    kept = min(components, int((values > 1e-12 * values[0]).sum()))
    axes = (basis @ turned)[:, :kept]
    axes /= np.linalg.norm(axes, axis=0) * np.sqrt(values[:kept])
    error = np.abs(covariance(axes) - np.eye(kept)).max(initial=0)
    return Whitening(n, sums, values, axes, float(error))
