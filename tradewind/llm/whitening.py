"""Embedding whitening: the leading principal components, scaled to unit variance.

Vectors are put on a grid of whole numbers, and each distinct grid vector counts once, so
copies don't bend the covariance. Spark adds up the sums and the centred products.
The covariance itself, one small matrix, is taken apart by spectrum slicing:
the signs of the LDLᵀ factors of the shifted matrix tell how many eigenvalues lie above
the shift. Halving intervals by these counts isolates each leading eigenvalue, Rayleigh quotient
iteration then converges on it cubically, and the interval certifies its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.text import read_documents, stored

GRID = 256
N_COMPONENTS = 4
# Eigenvalues below this share of the greatest are rounding, not spread.
LEAST_SHARE = 1e-12
# Scaled entries from here on don't fit a long.
LONG_LIMIT = 2.0**63


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``matrix`` (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        column = a[k + 1:, k]
        mirror = column.copy()
        mirror[0] += np.copysign(np.linalg.norm(column), column[0])
        size = mirror @ mirror
        if size > 0:
            inner = a[k + 1:, k + 1:] @ mirror * (2 / size)
            inner -= mirror * (inner @ mirror / size)
            a[k + 1:, k + 1:] -= np.outer(mirror, inner) + np.outer(inner, mirror)
            a[k + 1, k] = -np.copysign(np.linalg.norm(column), column[0])
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: positive entries of D in the LDLᵀ factors of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    above, pivot = 0, 1.0
    for k, entry in enumerate(diagonal):
        pivot = entry - shift - (off[k - 1] ** 2 / pivot if k else 0.0)
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of up to ``wanted`` leading components with any spread.

    Equal eigenvalues share a space; its axes are then any orthogonal ones. Each
    component's greatest entry is positive.
    """
    size = len(covariance)
    diagonal, off = tridiagonal(covariance)
    reach = np.abs(diagonal) + np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    top = float(reach.max(initial=0.0))
    values, vectors = np.zeros(0), np.zeros((size, 0))
    rng = np.random.default_rng(0)
    for number in range(1, min(wanted, size) + 1):
        low, high = -top, top * (1 + 1e-12)
        n_low, n_high = size, 0
        resolution = 4 * np.finfo(float).eps * top
        found = None
        while found is None and top > 0:
            # halve until the interval holds this eigenvalue alone, or only equal ones
            middle = (low + high) / 2
            n_middle = count_above(diagonal, off, middle)
            if n_middle >= number:
                low, n_low = middle, n_middle
            else:
                high, n_high = middle, n_middle
            narrow = high - low <= resolution * size
            if n_low - n_high == 1 or narrow:
                found = _iterate(covariance, (low + high) / 2, vectors, rng)
                slack = resolution * size
                if not (narrow or low - slack <= found[0] <= high + slack):
                    found = None  # it ran to a neighbour; a narrower interval starts closer
        if found is None or found[0] <= LEAST_SHARE * max(top, 0.0):
            break
        values, vectors = np.append(values, found[0]), np.column_stack([vectors, found[1]])
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]) if vectors.size else 1.0
    return values, vectors * signs


def _iterate(matrix: np.ndarray, shift: float, known: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept orthogonal to the ``known`` vectors."""
    scale = np.abs(matrix).max()
    identity = np.eye(len(matrix))

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - known @ (known.T @ v)
        return v / np.linalg.norm(v)

    vector, value = orthogonal(rng.standard_normal(len(matrix))), shift
    for step in range(50):
        # two steps with the fixed shift lead to the interval's own vector before the shift moves
        try:
            solved = np.linalg.solve(matrix - value * identity, vector)
        except np.linalg.LinAlgError:
            solved = np.linalg.solve(matrix - (value + np.finfo(float).eps * scale) * identity, vector)
        vector = orthogonal(solved / np.abs(solved).max())
        quotient = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - quotient * vector) <= 1e-14 * scale * len(matrix) ** 0.5:
            return quotient, vector
        value = shift if step < 1 else quotient
    return quotient, vector


def on_grid(vectors: DataFrame) -> DataFrame:
    """Adds ``x``, the vector in whole steps of 1/256, and drops rows without a usable vector."""
    scaled = F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID))
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double") * GRID) < LONG_LIMIT, F.lit(False)))
    return vectors.where(F.coalesce(usable, F.lit(False)) & (F.size("embedding") > 0)).select("vec_id", scaled.alias("x"))


def as_matrix(x: pd.Series, size: int) -> np.ndarray:
    """Grid vectors as the rows of one matrix of longs; shorter ones end in zeros."""
    grid = np.zeros((len(x), size), dtype=np.int64)
    for row, vector in enumerate(x):
        grid[row, :len(vector)] = vector
    return grid


def summed(fit: DataFrame, size: int, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over the rows of ``fit`` of a small matrix that ``terms`` makes of each slab."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            part = terms(as_matrix(batch["x"], size))
            total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"row": np.repeat(np.arange(total.shape[0]), total.shape[1]),
                                "place": np.tile(np.arange(total.shape[1]), total.shape[0]), "value": total.ravel()})

    cells = fit.select("x").mapInPandas(add, "row int, place int, value double")
    # one value for each pair of dimensions, whatever the number of rows
    cells = cells.groupBy("row", "place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((cells["row"].max() + 1, cells["place"].max() + 1))
    total[cells["row"], cells["place"]] = cells["value"]
    return total


def whiten(vectors: DataFrame, n_components: int = N_COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    ``vectors`` is (vec_id, embedding). ``n`` is the number of distinct grid vectors, ``deviation``
    the vector's squared distance from their mean in units of 1/n (null beyond a long),
    ``whitened`` its coordinate on the component at unit variance, ``explained`` the component's
    share of all variance, and ``identity_error`` how far the covariance of the whitened
    coordinates is from the identity.

    Rows whose vector is null, empty, or holds null, non-finite or too large entries are left out.
    Shorter vectors count as ending in zeros. Components without any spread are left out, so
    equal vectors alone, or an empty table, give no rows. Repeated rows are each returned.
    """
    spark = vectors.sparkSession
    grid = on_grid(vectors)
    fit = stored(grid.select("x").distinct(), "grid-vectors")
    n, size = fit.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if not n:
        return spark.createDataFrame([], schema)
    places = fit.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    sums = [0] * size
    for row in places.collect():  # one row for each dimension
        sums[row["place"]] = int(row["total"])
    mean = np.array([s / n for s in sums])

    def products(grid: np.ndarray) -> np.ndarray:
        centred = grid - mean
        return centred.T @ centred

    covariance = summed(fit, size, products) / n
    values, axes = leading_components(covariance, n_components)
    if not len(values):
        return spark.createDataFrame([], schema)
    axes_scaled = axes / np.sqrt(values)
    centre = summed(fit, size, lambda g: ((g - mean) @ axes_scaled).sum(axis=0, keepdims=True)) / n

    def whitened_products(grid: np.ndarray) -> np.ndarray:
        w = (grid - mean) @ axes_scaled - centre
        return w.T @ w

    error = float(np.abs(summed(fit, size, whitened_products) / n - np.eye(len(values))).max())
    explained = values / np.trace(covariance)
    # differences are taken in 64-bit arithmetic, which wraps around: they are exact wherever the result fits
    wrapped = np.array([s % (1 << 64) for s in sums], dtype=np.uint64).view(np.int64)

    @F.pandas_udf("struct<deviation: long, whitened: array<double>>")
    def project(x: pd.Series) -> pd.DataFrame:
        grid = as_matrix(x, size)
        centred = grid - mean
        with np.errstate(over="ignore"):
            deviation = pd.array(np.square(grid * np.int64(n) - wrapped).sum(axis=1), dtype="Int64")
        deviation[np.square(n * centred).sum(axis=1) >= LONG_LIMIT] = pd.NA
        return pd.DataFrame({"deviation": deviation, "whitened": list(centred @ axes_scaled)})

    projected = grid.select("vec_id", project("x").alias("_p"))
    return projected.select("vec_id", F.col("_p.deviation").alias("deviation"), F.posexplode("_p.whitened").alias("_k", "whitened")).select(
        "vec_id", (F.col("_k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(float(e)) for e in explained]), "_k").alias("explained"), F.lit(error).alias("identity_error"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The stored embeddings on their leading whitened components."""
    return whiten(read_documents(spark, folder, "embeddings"))
