"""Whitens vectors: uncorrelated components of equal variance, the strongest first.

Vectors are first put on a grid of whole numbers, so that their sums are exact,
and every distinct one counts once for the covariance, however many copies there
are. The leading eigenvalues are found by slicing the spectrum: the signs of the
pivots in the LDL^T factors of the covariance less a shift count the eigenvalues
above that shift. Halving intervals isolates each eigenvalue, Rayleigh quotient
iteration finds it with its vector, and two more counts prove its number.

Spark sums and whitens; only sums whose size depends on the vectors' length alone
reach the driver.

Defined cases: vectors that are null or empty, hold null or non-finite entries or
have another length than most take no part; repeated rows are each whitened; rows
without an id are kept; directions in which the vectors don't vary give no
component, so a table of equal vectors gives no rows. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.storage import read_table, stored

#: An entry c stands at floor(STEPS * c) + ORIGIN on the grid.
STEPS, ORIGIN = 64, 1_000_000
#: Sums are added up in parts of so many numbers.
PART = 100_000
#: Above this ratio of diagonal to other entries a single pivot keeps the factors small.
SINGLE = (1 + 17**0.5) / 8
#: Eigenvalues closer than this, relative to the largest, aren't told apart by counts.
NEAR = 1e-11


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are above ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        sizes = np.abs(rest)
        diagonal = np.diag(sizes).copy()
        one = int(diagonal.argmax())
        np.fill_diagonal(sizes, 0)
        pair = np.unravel_index(sizes.argmax(), sizes.shape)
        if diagonal[one] >= SINGLE * sizes[pair]:
            pivot = [one]
            above += int(rest[one, one] > 0)
        else:  # a block of two has one eigenvalue on either side
            pivot = sorted(map(int, pair))
            above += 1
        if not sizes[pair] and not diagonal[one]:
            break
        column = np.delete(rest[:, pivot], pivot, axis=0)
        block = rest[np.ix_(pivot, pivot)]
        rest = np.delete(np.delete(rest, pivot, axis=0), pivot, axis=1) - column @ np.linalg.solve(block, column.T)
    return above


def refined(matrix: np.ndarray, shift: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, at right angles to the rows of ``known``."""
    size = np.linalg.norm(matrix)
    vector = np.random.default_rng(len(known)).standard_normal(len(matrix))
    best = (np.inf, shift, vector)
    for turn in range(30):
        vector -= known.T @ (known @ vector)
        vector /= np.linalg.norm(vector)
        value = vector @ matrix @ vector
        error = np.linalg.norm(matrix @ vector - value * vector)
        if turn > 4 and error >= best[0]:
            break
        best = min(best, (error, value, vector), key=lambda b: b[0])
        # the first steps stay at the shift, so as not to run to another eigenvalue
        at = shift if turn < 3 else value
        try:
            vector = np.linalg.solve(matrix - at * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (at + 1e-15 * size) * np.eye(len(matrix)), vector)
    return best[1], best[2]


def leading_eigenvectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues above 0, largest first, and their unit vectors as rows."""
    size = len(matrix)
    largest = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    near = NEAR * largest
    counts = {size * 1e-15 * largest: 0, largest + near: 0}
    least = min(counts)
    counts[least] = count_above(matrix, least) if largest else 0
    values: list[float] = []
    vectors = np.empty((0, size))
    for number in range(1, min(most, counts[least]) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            middle = (low + high) / 2
            if counts[low] - counts[high] == 1 or high - low <= near:
                value, vector = refined(matrix, middle, vectors)
                sure = count_above(matrix, value + near) < number <= count_above(matrix, value - near)
                if sure or not low < middle < high:
                    break
            counts[middle] = count_above(matrix, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def on_grid(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, x) of the vectors that take part, with whole numbers."""
    rows = vectors.select(id_col, F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where(F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where((F.size("v") == (usual["n"] if usual else 0)) & (F.size("v") > 0))
    return rows.select(id_col, F.transform("v", lambda c: F.floor(STEPS * c) + ORIGIN).alias("x"))


def summed(points: DataFrame, measure: Callable[[np.ndarray], np.ndarray], dtype: type, length: int) -> np.ndarray:
    """The sum of ``measure`` over all points, ``length`` numbers for any set of points.

    Every task sums its own points; long results are added up in parts.
    """
    cuts = range(0, length, PART)
    schema = "part int, data binary"

    def rows(total: np.ndarray) -> Iterator[pd.DataFrame]:
        data = [total[a : a + PART].tobytes() for a in cuts]
        yield pd.DataFrame({"part": np.arange(len(data), dtype=np.int32), "data": data})

    def note(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(length, dtype)
        for batch in batches:
            if len(batch):
                total += measure(np.stack(batch["x"])).ravel()
        yield from rows(total)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in batch.itertuples(index=False):
                totals[part] = totals.get(part, 0) + np.frombuffer(data, dtype)
        data = [t.tobytes() for t in totals.values()]
        yield pd.DataFrame({"part": np.array(list(totals), np.int32), "data": data})

    noted = points.mapInPandas(note, schema).repartition(max(len(cuts), 1), "part")
    found = {r["part"]: r["data"] for r in noted.mapInPandas(add, schema).collect()}
    total = np.zeros(length, dtype)
    for part, data in found.items():
        total[part * PART : (part + 1) * PART] = np.frombuffer(data, dtype)
    return total


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: less ``sums`` / ``n``, times ``directions``.

    ``explained`` has each component's share of the whole variance,
    ``identity_error`` how far the covariance of the whitened fit list is from
    the identity at most.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(points: DataFrame, most: int = 16) -> Whitening:
    """Fit on the distinct points of a table with the column ``x``."""
    points = stored(points.select("x").distinct(), "distinct-points")
    first = points.first()
    size = len(first["x"]) if first else 0
    totals = summed(points, lambda x: np.append(x.sum(axis=0), len(x)), np.int64, size + 1)
    n, sums = int(totals[-1]), totals[:-1]
    mean = sums / max(n, 1)

    def products(directions: np.ndarray) -> np.ndarray:
        def measure(x: np.ndarray) -> np.ndarray:
            y = (x - mean) @ directions
            return y.T @ y

        width = directions.shape[1]
        return summed(points, measure, np.float64, width * width).reshape(width, width) / max(n, 1)

    covariance = products(np.eye(size))
    values, vectors = leading_eigenvectors((covariance + covariance.T) / 2, most)
    directions = vectors.T / np.sqrt(values)
    error = np.abs(products(directions) - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, directions, values / max(np.trace(covariance), 1e-300), float(error))


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of (n * x - sums)^2 for each row, None where it passes the range of a long."""
    if float(np.abs(x - sums / n).max() * n) ** 2 * len(sums) < 2**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = [sum((n * a - s) ** 2 for a, s in zip(row, sums.tolist(), strict=True)) for row in x.tolist()]
    return [d if d < 2**63 else None for d in exact]


def whiten(vectors: DataFrame, most: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (id, component, n, deviation, whitened, explained, identity_error).

    ``deviation`` is n^2 times the squared distance from the mean, exactly.
    """
    points = on_grid(vectors, id_col, vector_col)
    fit = fit_whitening(points, most)
    components = len(fit.explained)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch) or not components:
                continue
            x = np.stack(batch["x"])
            whitened = (x - fit.sums / fit.n) @ fit.directions
            yield pd.DataFrame(
                {
                    id_col: batch[id_col].repeat(components),
                    "component": np.tile(np.arange(1, components + 1, dtype=np.int32), len(x)),
                    "n": fit.n,
                    "deviation": pd.Series(deviations(x, fit.n, fit.sums), dtype="Int64").repeat(components).array,
                    "whitened": whitened.ravel(),
                    "explained": np.tile(fit.explained, len(x)),
                    "identity_error": fit.identity_error,
                }
            )

    id_type = vectors.schema[id_col].dataType.simpleString()
    return points.mapInPandas(
        apply,
        f"`{id_col}` {id_type}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings table's sixteen strongest components."""
    return whiten(read_table(spark, folder, "embeddings"))
