"""Whitening of vectors: uncorrelated components of unit variance, the widest first.

The components are eigenvectors of the covariance. An LDL' factorisation of the
covariance less ``s`` on its diagonal has as many negative pivots as there are
eigenvalues below ``s``. Such counts close in on one eigenvalue after the other;
Rayleigh quotient iteration then finds it and its vector to full precision, and two
more counts show that it is the one wanted. The matrix has the size of one vector;
everything that grows with the rows is computed where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.sources.sinks import Materializer


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are less than ``shift``.

    Factorises ``matrix - shift * I`` into ``LDL'`` with pivots of one or two rows, chosen as by Bunch
    and Parlett so that no entry grows much. By Sylvester's law ``D`` has as many negative
    eigenvalues as the matrix.
    """
    a = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(a):
        sizes = np.abs(a)
        top = int(sizes.diagonal().argmax())
        i, j = sorted(divmod(int(sizes.argmax()), len(a)))
        if sizes[i, j] == 0:
            break
        # The largest entry of all lies off the diagonal if the largest on it is smaller.
        pivot = [top] if sizes[top, top] >= 0.64 * sizes[i, j] else [i, j]
        for k, row in enumerate(pivot):
            a[[k, row]] = a[[row, k]]
            a[:, [k, row]] = a[:, [row, k]]
        if len(pivot) == 1:
            below += int(a[0, 0] < 0)
            a = a[1:, 1:] - np.outer(a[1:, 0], a[0, 1:] / a[0, 0])
        else:  # one eigenvalue of each sign
            below += 1
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
    return below


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues that are 0 up to rounding are left out. Where several are equal, their vectors are any that
    span the same space. The largest entry of each vector is positive.
    """
    size = len(matrix)
    width = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    exact = 8 * size * float(np.finfo(float).eps) * width
    if not width:
        return np.zeros(0), np.zeros((size, 0))
    counts = {0.0: 0, width + 2 * exact: size}

    def below(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_below(matrix, shift)
        return counts[shift]

    values, vectors = np.zeros(0), np.zeros((size, 0))
    while len(values) < min(most, size):
        number = size - 1 - len(values)  # so many eigenvalues are smaller than the wanted one
        low = max(s for s, n in counts.items() if n <= number)
        high = min(s for s, n in counts.items() if n > number)
        found = None
        while found is None and high > exact:
            close = high - low <= exact
            if close or below(high) - below(low) == 1:
                found = _rayleigh(matrix, low, high, vectors, exact)
                if found and not close and not below(found[0] - exact) <= number < below(found[0] + exact):
                    found = None
                if found is None and close:
                    raise ArithmeticError(f"no eigenvector found near {low}")
            if found is None:
                middle = (low + high) / 2
                low, high = (low, middle) if below(middle) > number else (middle, high)
        if found is None or found[0] <= exact:
            break
        values, vectors = np.append(values, found[0]), np.column_stack([vectors, found[1]])
    return values, vectors


def _rayleigh(matrix: np.ndarray, low: float, high: float, others: np.ndarray, exact: float) -> tuple[float, np.ndarray] | None:
    """An eigenvalue between ``low`` and ``high`` and its vector, or None if the iteration leaves that range.

    The vector is kept at right angles to those found before, the columns of ``others``.
    """
    unit = np.eye(len(matrix))
    vector, shift, least = np.random.default_rng(len(others.T)).standard_normal(len(matrix)), (low + high) / 2, np.inf
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * unit, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (shift + exact / 8) * unit, vector)
        vector -= others @ (others.T @ vector)
        vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if least <= exact and error >= least / 2:
            return value, vector * np.sign(vector[np.abs(vector).argmax()])
        if step < 2:
            continue  # from the middle, the vector first turns towards the nearest eigenvalue
        if not low - exact <= value <= high + exact:
            return None
        shift, least = value, error
    return None


def _totals(rows: DataFrame, type_of: str, summed: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``summed``, which maps the vectors of a batch (as rows) to an array.

    Each task adds up its own rows, and Spark adds up the tasks', entry by entry.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = summed(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["entry", "total"])

    sums = rows.select("vector").mapInArrow(run, f"entry long, total {type_of}").groupBy("entry").agg(F.sum("total").alias("total"))
    return np.array([r.total for r in sums.orderBy("entry").collect()])


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def whiten(rows: DataFrame, store: Materializer, components: int = 32) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every row and component.

    ``rows`` has ``vec_id`` and whole-number ``vector`` (array<long>). All rows make up the covariance, repeated ones
    as often as they occur; rows without a vector, and those whose length isn't the most frequent (the longer of
    equals), take no part. Components are numbered from 1 by falling variance; those without any are left out.
    ``deviation`` is the squared distance from the mean times the square of the number of rows ``n``, exact, or null if
    it takes more than 64 bits. ``explained`` is the component's share of the total variance.
    ``identity_error`` is the largest entry of the difference between the covariance of ``whitened`` and the identity.
    """
    rows = store.write(rows.where("vector is not null and size(vector) > 0").select("vec_id", "vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    size, n = (sizes.orderBy(F.desc("n"), F.desc("size")).first() or (1, 0))
    rows = rows.where(F.size("vector") == size)
    sums = _totals(rows, "long", lambda x: x.sum(axis=0)) if n else np.zeros(1, np.int64)
    centred = lambda x: (n * x - sums) / n
    covariance = _totals(rows, "double", lambda x: centred(x).T @ centred(x)).reshape(size, size) / n if n else np.zeros((1, 1))
    values, vectors = leading_eigenpairs(covariance, components)
    scales = vectors / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1)) if batch.num_rows else np.zeros((0, size), np.int64)
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2**63 * (1 - 1e-9)
            white = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(values), (apart / n @ scales).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((apart**2).sum(axis=1), mask=~fits), white],
                                             names=["vec_id", "deviation", "vector"])

    white = store.write(rows.mapInArrow(project, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, deviation long, vector array<double>"))
    error = 0.0
    if len(values):
        means = _totals(white, "double", lambda x: x.sum(axis=0)) / n
        spread = _totals(white, "double", lambda x: (x - means).T @ (x - means)).reshape(len(values), -1) / n
        error = float(np.abs(spread - np.eye(len(values))).max())
    shares = F.array(*map(F.lit, (values / max(covariance.trace(), 1e-300)).tolist())).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("vector").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 whitened components of every vector, its own components taken in steps of 1/64.

    Vectors that are null or hold a null or a non-finite component take no part.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(F.lit(64.0) * x.cast("double")) + 1_000_000)
    return whiten(rows.select("vec_id", F.when(finite, steps).alias("vector")), Materializer(spark, "whitening"))
