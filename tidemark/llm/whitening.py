"""Whitened principal components of embeddings, from eigenvalues that are counted one by one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.tables import read_table

#: Entries become whole numbers, ``floor(SCALE * entry) + SHIFT``, so that sums are exact in any order.
SCALE, SHIFT = 1024, 100_000


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squares of the side diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    n = len(a)
    for k in range(n - 2):
        x = a[k + 1:, k].copy()
        size = np.linalg.norm(x)
        if size == 0:
            continue
        x[0] += size if x[0] >= 0 else -size
        x /= np.linalg.norm(x)
        part = a[k + 1:, k + 1:]
        y = part @ x
        y -= (x @ y) * x
        part -= 2 * (np.outer(x, y) + np.outer(y, x))
        a[k + 1, k] = a[k, k + 1] = size
    return np.diagonal(a).copy(), np.diagonal(a, -1) ** 2


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``: the positive pivots of LDLᵀ of the shifted matrix."""
    least = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for value, squared in zip(diagonal.tolist(), [0.0, *side.tolist()]):
        pivot = value - shift - squared / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a covariance matrix, falling, and unit eigenvectors as columns.

    Intervals are halved until each holds one eigenvalue, by the counts of LDLᵀ pivots. Rayleigh
    quotient iteration then starts inside the interval; if it leaves it, the interval is halved
    further. Eigenvalues equal to rounding are taken as a group, and vectors are kept at right
    angles. Eigenvalues that are zero to rounding have no component.
    """
    n = len(covariance)
    size = float(np.abs(covariance).sum(axis=1).max()) if n else 0.0
    rounding = 8 * n * np.finfo(float).eps * size
    diagonal, side = tridiagonal(covariance)
    above = lambda shift: count_above(diagonal, side, shift)
    values, vectors = [], np.zeros((n, 0))
    random = np.random.default_rng(0)
    for number in range(min(count, above(rounding))):
        low, high = 0.0, size + 2 * rounding
        alone = False
        while True:
            # The interval always holds the eigenvalue of this number: more than ``number`` lie above ``low``.
            middle = (low + high) / 2
            if above(middle) > number:
                low = middle
            else:
                high = middle
            alone = alone or above(low) == number + 1 and above(high) == number
            close = high - low <= rounding
            if not (close or alone and high - low <= 0.01 * high):
                continue
            vector, shift, aside = random.standard_normal(n), (low + high) / 2, 0.0
            for _ in range(40):
                for _ in range(2):
                    vector = vector / np.linalg.norm(vector)
                    vector -= vectors @ (vectors.T @ vector)
                vector /= np.linalg.norm(vector)
                product = covariance @ vector
                value = float(vector @ product)
                if np.linalg.norm(product - value * vector) <= rounding:
                    break
                if not close and low <= value <= high:
                    shift = value
                try:
                    vector = np.linalg.solve(covariance - (shift + aside) * np.eye(n), vector)
                except np.linalg.LinAlgError:  # the shift is an eigenvalue exactly
                    aside += rounding / 8
            if close or low - rounding <= value <= high + rounding:
                break
        values.append(value)
        vectors = np.column_stack((vectors, vector))
    return np.array(values), vectors


def _summed(vectors: DataFrame, function: Callable[[np.ndarray], np.ndarray], dims: int) -> np.ndarray:
    """The sum of ``function`` over blocks of rows. However many rows there are, one array reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(function(_matrix(batch.column(0), dims)).ravel() for batch in batches if batch.num_rows)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = vectors.select("_vector").mapInArrow(run, "place long, value double")
    summed = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return summed["value"].to_numpy()


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of whole numbers, held as doubles, which are exact up to 2^53."""
    entries = np.asarray(column.flatten().to_numpy(zero_copy_only=False), float).reshape(-1, dims)
    return np.floor(SCALE * entries) + SHIFT


def whiten(embeddings: DataFrame, vector: str, components: int = 8) -> DataFrame:
    """Whitened leading components of vectors, one row for each row of ``embeddings`` and component.

    Left out are rows whose vector is null or empty, or has an entry that is null, infinite or no
    number. All others form the covariance; where they differ in length, only those of the most
    frequent length count and are returned. Entries are rounded down to 1/1024. Added to the other
    columns are

    * ``component``, from 1, by falling variance. Directions without variance have none, so fewer
      than ``components`` may come back, and nothing for an empty table or equal rows,
    * ``n``, the number of rows in the fit,
    * ``deviation``, the squared distance from the mean times the square of 1024 n, exact,
    * ``whitened``, the row's place along the component in standard deviations,
    * ``explained``, the component's share of all variance,
    * ``identity_error``, how far the covariance of ``whitened`` is from the identity at most.

    Columns with these names and ``vector`` itself are replaced. Repeated rows all count and get
    equal results. The driver gets sums only: a matrix of the size of the vectors.
    """
    added = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    names = [field.split()[0] for field in added.split(", ")]
    finite = F.forall("_vector", lambda entry: entry.isNotNull() & (F.abs(entry) < float("inf")))
    rows = embeddings.select(*(F.col(f"`{c}`") for c in embeddings.columns if c not in {*names, vector}),
                             F.col(vector).cast("array<double>").alias("_vector")).where((F.size("_vector") > 0) & finite)
    target = StructType([*rows.drop("_vector").schema, *StructType.fromDDL(added)])
    lengths = rows.groupBy(F.size("_vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], target)
    dims, n = lengths
    rows = rows.where(F.size("_vector") == dims)
    sums = [int(total) for total in _summed(rows, lambda x: x.sum(axis=0), dims)]
    # Rows are centred on whole numbers near the mean, which keeps products exact; the rest is taken off after.
    centre = np.array([total // n for total in sums], float)
    rest = [total % n for total in sums]
    offset = np.array([part / n for part in rest])
    products = _summed(rows, lambda x: (x - centre).T @ (x - centre), dims).reshape(dims, dims)
    covariance = products / n - np.outer(offset, offset)
    values, vectors = leading_components(covariance, components)
    scaled = vectors / np.sqrt(values)
    place = lambda x: (x - centre - offset) @ scaled
    k = len(values)
    if k == 0:
        return embeddings.sparkSession.createDataFrame([], target)
    error = float(np.abs(_summed(rows, lambda x: place(x).T @ place(x), dims).reshape(k, k) / n - np.eye(k)).max())
    explained = values / np.trace(covariance)
    whole = np.array(rest, np.int64)
    constant = sum(part * part for part in rest)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, x = batch.num_rows, _matrix(batch.column(batch.num_columns - 1), dims)
            from_centre = (x - centre).astype(np.int64)
            # The sum of (n * d - rest)^2, taken apart so that only three products a row need large numbers.
            squares, crossed = (from_centre ** 2).sum(axis=1).tolist(), (from_centre @ whole).tolist()
            deviation = pa.array([Decimal(n * n * a - 2 * n * b + constant) for a, b in zip(squares, crossed)], pa.decimal128(38, 0))
            each = np.repeat(np.arange(size), k)
            others = [batch.column(i).take(pa.array(each)) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)), pa.array(np.full(size * k, n)),
                 deviation.take(pa.array(each)), pa.array(place(x).ravel()), pa.array(np.tile(explained, size)),
                 pa.array(np.full(size * k, error))], names=target.names)

    return rows.mapInArrow(project, target)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    found = whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    return found.withColumn("deviation", F.col("deviation").cast("long"))
