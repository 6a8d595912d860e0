"""Whitens embeddings with eigenvectors refined beyond single precision.

Tasks add up exact integer products of the centred vectors, which give the
covariance.  Its eigenvectors are found in single precision and corrected by
matrix products in extended precision, after Ogita and Aishima.  Eigenvalues
too close to be told apart are left to a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors are taken as floor(SCALE * component) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Largest component of a vector, so that products stay exact.
LARGEST = 2.0**18
#: Vectors handled together.
ROWS = 5000
EXTENDED = np.longdouble


def usable_vectors(embeddings: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(vec_id, vector) of vectors that are not null, not empty and hold finite components only."""
    vector = F.col(column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where("vector is not null and size(vector) > 0").where(finite)


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The integer form of a column of vectors, less SHIFT."""
    values = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST:.0f}")
    return np.floor(SCALE * values)


def add_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], int | float]:
    """The sum of ``measure`` over all vectors, a matrix that is first added up in each task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in _parts(batches):
            own = measure(whole_numbers(batch.column("vector")))
            total = own if total is None else total + own
        if total is not None:
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    cells = vectors.select("vector").mapInArrow(scan, f"i int, j int, value {kind}")
    return {(r.i, r.j): r.value for r in cells.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _matrix(cells: dict[tuple[int, int], int | float], shape: tuple[int, int]) -> np.ndarray:
    return np.array([[cells[i, j] for j in range(shape[1])] for i in range(shape[0])], object)


def eigenvectors(matrix: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and unit eigenvectors (columns) of a symmetric matrix, in extended precision."""
    a = matrix.astype(EXTENDED)
    size = np.abs(a).max() or EXTENDED(1)
    a = a / size
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(EXTENDED)
    one, unit = np.eye(len(a), dtype=EXTENDED), np.finfo(EXTENDED).eps
    for _ in range(rounds):
        lack = one - vectors.T @ vectors
        seen = vectors.T @ (a @ vectors)
        seen = (seen + seen.T) / 2
        values = seen.diagonal() / (1 - lack.diagonal())
        rest = seen - np.diag(values)
        # Differences below this bound may come from errors alone.
        doubt = 2 * (np.sqrt((rest**2).sum()) + np.sqrt((lack**2).sum()))
        apart = values[None, :] - values[:, None]
        clear = np.abs(apart) > doubt
        change = np.where(clear, (seen + values[None, :] * lack) / np.where(clear, apart, 1), lack / 2)
        vectors = vectors + vectors @ change
        mixed = _split_clusters(a, vectors, values, doubt)
        if max(np.abs(change).max(), mixed) < 8 * len(a) * unit:
            break
    vectors = vectors + vectors @ ((one - vectors.T @ vectors) / 2)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]


def _split_clusters(a: np.ndarray, vectors: np.ndarray, values: np.ndarray, doubt: np.floating) -> float:
    """Solve each cluster of close eigenvalues within its own subspace; the largest change made.

    Without the cluster's mean, the small matrix holds only the differences,
    which are then found to their own precision.
    """
    order, largest = np.argsort(values), 0.0
    for own in np.split(order, np.flatnonzero(np.diff(values[order]) > doubt) + 1):
        if len(own) == 1:
            continue
        basis = vectors[:, own]
        inner = basis.T @ (a @ basis - values[own].mean() * basis)
        scale = np.abs(inner).max()
        if scale <= 8 * len(a) * np.finfo(EXTENDED).eps:
            continue  # equal eigenvalues: any basis will do
        turn = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(np.float64))[1]
        vectors[:, own] = basis @ turn.astype(EXTENDED)
        largest = max(largest, float(np.abs(np.abs(turn).max(0) - 1).max()))
    return largest


class Whitening(NamedTuple):
    """Turns vectors into components of unit variance.

    ``centre`` are the means rounded to whole numbers and ``rest`` what the sums
    of ``count`` vectors then still differ by.
    """

    count: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def project(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers - self.centre - self.rest / self.count) @ self.directions

    def deviations(self, numbers: np.ndarray) -> list[int]:
        """Exact sums over dimensions of (count * x - sum) squared."""
        own = (numbers - self.centre).astype(np.int64)
        squares, products = (own * own).sum(1).tolist(), (own @ self.rest).tolist()
        last = sum(r * r for r in self.rest.tolist())
        return [self.count * (self.count * a - 2 * b) + last for a, b in zip(squares, products)]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all ``vectors``, which have one length; None without any."""
    cells = add_up(vectors, lambda x: np.vstack([np.full(x.shape[1], len(x)), x.sum(0)]).astype(np.int64), "long")
    if not cells:
        return None
    size = len(cells) // 2
    count, sums = cells[0, 0], [cells[1, j] for j in range(size)]
    centre = np.array([round(s / count) for s in sums], np.float64)
    rest = np.array([s - count * int(c) for s, c in zip(sums, centre)], np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        # Sums of at most ROWS products of such numbers are exact in double precision.
        own = x - centre
        return (own.T @ own).astype(np.int64)

    exact = _matrix(add_up(vectors, products, "long"), (size, size))
    rests = rest.astype(object)
    scaled = count * exact - np.outer(rests, rests)
    covariance = np.array([[EXTENDED(int(v) >> 40) * 2**40 + int(v) % 2**40 for v in row] for row in scaled])
    values, directions = eigenvectors(covariance / EXTENDED(count) / EXTENDED(count))
    total = values.sum()
    values, directions = values[:components], directions[:, :components]
    varied = values > total * size * np.finfo(np.float64).eps
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), np.nan)
    explained = values / total if total > 0 else np.zeros(len(values))
    return Whitening(count, centre, rest, (directions * scale).astype(np.float64), explained.astype(np.float64))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance less the identity."""
    varied = ~np.isnan(whitening.directions[0])
    kept = whitening._replace(directions=whitening.directions[:, varied])

    def products(x: np.ndarray) -> np.ndarray:
        own = kept.project(x)
        return np.vstack([own.T @ own, own.sum(0)])

    size = int(varied.sum())
    if not size:
        return 0.0
    found = _matrix(add_up(vectors, products, "double"), (size + 1, size)).astype(float) / kept.count
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(size)).max())


def common_length(vectors: DataFrame) -> int:
    """The most frequent length; of equally frequent ones the largest."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else 0


def whitening_report(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component, by falling eigenvalue.

    Columns: vec_id, component (from 1), n (vectors), deviation (of the vector
    from the mean, times n, squared), whitened, explained (share of the
    variance) and identity_error.  Vectors that are null, empty, not finite or
    of another length than most are left out.  A component without variance has
    a null ``whitened``, a deviation beyond 64 bits is null.
    """
    vectors = usable_vectors(embeddings)
    vectors = vectors.where(F.size("vector") == common_length(vectors))
    fitted = fit_whitening(vectors, components)
    error = identity_error(vectors, fitted) if fitted else 0.0
    shared = embeddings.sparkSession.sparkContext.broadcast(fitted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            model, numbers = shared.value, whole_numbers(batch.column("vector"))
            found, size = model.project(numbers), model.directions.shape[1]
            deviations = [d if d < 2**63 else None for d in model.deviations(numbers)]
            rows = pa.array(np.repeat(np.arange(len(numbers)), size))
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").take(rows),
                    "component": np.tile(np.arange(1, size + 1, dtype=np.int32), len(numbers)),
                    "n": np.full(len(rows), model.count),
                    "deviation": pa.array(deviations, pa.int64()).take(rows),
                    "whitened": pa.array(found.ravel(), from_pandas=True),
                    "explained": np.tile(model.explained, len(numbers)),
                    "identity_error": np.full(len(rows), error),
                }
            )

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return vectors.mapInArrow(scan, schema)
