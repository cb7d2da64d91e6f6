"""Whiten vectors by their exact covariance, counted on bit planes.

Entries become whole numbers.  Less the smallest of their batch they need few
bits, and each bit of a dimension is packed over all rows into 64-bit words.
The product sum of two dimensions is then a weighted sum of how many bits two
planes share.  Products are centred as integers of any size before the
eigenvectors are computed, so rounding starts only there.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.vectors import finite_vectors, matrix, whole, widest

#: Sums travel as two decimals, so that none can overflow.
PART = 10**18
#: Words of two planes that are compared at once.
WORDS = 1 << 20
#: Components whose variance is below this share of the whole have none but rounding errors.
NOISE = 1e-13

PRODUCTS = "a int, b int, high decimal(38,0), low decimal(38,0)"
RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


def scaled(vectors: pa.Array, width: int, scale: float, shift: int) -> np.ndarray:
    """Entries times ``scale``, rounded down, plus ``shift``."""
    return whole(scale * matrix(vectors, width)) + shift


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bits of non-negative numbers as words over all rows: (bit, dimension, word)."""
    rows, width = values.shape
    padded = np.zeros((-(-rows // 64) * 64, width), np.int64)
    padded[:rows] = values
    bits = range(int(values.max(initial=0)).bit_length())
    turned = np.ascontiguousarray(padded.T)
    packed = [np.packbits((turned >> b & 1).astype(bool), axis=1).view(np.uint64) for b in bits]
    return np.stack(packed) if packed else np.empty((0, width, 0), np.uint64)


def product_sums(values: np.ndarray) -> np.ndarray:
    """Sum over all rows of the product of every two dimensions, exact at any size."""
    rows, width = values.shape
    least = values.min(axis=0)
    shifted = values - least
    planes = bit_planes(shifted)
    kind = np.int64 if 2 * len(planes) + rows.bit_length() < 63 else object
    sums = np.zeros((width, width), kind)
    some = max(1, WORDS // max(1, width * planes.shape[2]))
    for a in range(len(planes)):
        for b in range(a, len(planes)):
            for i in range(0, width, some):
                shared = np.bitwise_count(planes[a, i : i + some, None] & planes[b]).sum(axis=2, dtype=np.int64).astype(kind) * (1 << a + b)
                sums[i : i + some] += shared
                if a != b:
                    sums[:, i : i + some] += shared.T
    # Undo the shift.
    total, least = shifted.astype(object).sum(axis=0), least.astype(object)
    cross = np.outer(least, total)
    return sums.astype(object) + cross + cross.T + rows * np.outer(least, least)


def _counter(width: int, scale: float, shift: int):
    """Product sums of a task's vectors; a leading constant 1 adds their number and plain sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            values = scaled(batch.column("vector"), width, scale, shift)
            if len(values):
                sums = sums + product_sums(np.column_stack([np.ones(len(values), np.int64), values]))
        if isinstance(sums, int):
            return
        a, b = np.triu_indices(width + 1)
        parts = [divmod(x, PART) for x in sums[a, b]]
        decimals = [pa.array([Decimal(p[k]) for p in parts], pa.decimal128(38, 0)) for k in range(2)]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), *decimals], names=["a", "b", "high", "low"])

    return count


class Whitening:
    """Mean, leading components and their variances of ``n`` vectors, from their product sums."""

    def __init__(self, products: np.ndarray, components: int) -> None:
        self.n = int(products[0, 0])
        #: Exact sum of each dimension.
        self.sums = products[0, 1:]
        centred = self.n * products[1:, 1:] - np.outer(self.sums, self.sums)
        covariance = (centred / self.n**2).astype(np.float64)
        variances, vectors = np.linalg.eigh(covariance)
        order = np.argsort(-variances, kind="stable")[:components]
        total = float(covariance.trace())
        self.mean = (self.sums / self.n).astype(np.float64)
        self.explained = variances[order].clip(0) / total if total else np.zeros(len(order))
        #: Whether a component has any variance to divide by.
        self.varies = self.explained > NOISE
        self.weights = vectors[:, order] / np.sqrt(np.where(self.varies, variances[order], np.nan))

    def whiten(self, values: np.ndarray) -> np.ndarray:
        """Centred vectors on the components, each with variance 1; not a number where there is none."""
        return (values - self.mean) @ self.weights

    def deviations(self, values: np.ndarray) -> list[Decimal | None]:
        """Exact sum over dimensions of (n * x - sum) squared; null beyond 38 digits."""
        def fitting(most: int) -> type:
            return np.int64 if most < 2**63 else object

        most = int(np.abs(values).max(initial=0)) * self.n
        away = values.astype(fitting(2 * most)) * self.n - self.sums.astype(fitting(2 * most))
        most = int(np.abs(away).max(initial=0))
        away = away.astype(fitting(most**2 * len(self.sums)))
        return [Decimal(int(x)) if x < 10**38 else None for x in (away**2).sum(axis=1)]


def whiten(
    vectors: DataFrame, components: int = 8, scale: float = 1024, shift: int = 100_000, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every vector on the leading components of the table's covariance, scaled to variance 1.

    One row per vector and component (from 1, by falling variance): vec_id,
    component, n (vectors of the fit), deviation (squared distance from the mean
    times n squared, exact), whitened, explained (the component's share of the
    variance) and identity_error (how far the covariance of all whitened vectors is from the identity).

    Vectors that are null or hold a null or non-finite entry take no part; a
    repeated row counts as often as it occurs, and an id may be null.  Shorter vectors are filled
    up with 0.  A component without variance has a null ``whitened``.  The
    driver holds one number for every two dimensions.
    """
    rows = finite_vectors(vectors, vector_col, F.col(id_col).cast("long").alias("vec_id"))
    width = widest(rows)
    found = rows.mapInArrow(_counter(width, scale, shift), PRODUCTS).groupBy("a", "b").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    if not found or not width:
        return vectors.sparkSession.createDataFrame([], RESULT + ", identity_error double")
    products = np.zeros((width + 1, width + 1), object)
    for r in found:
        products[r.a, r.b] = products[r.b, r.a] = int(r.high) * PART + int(r.low)
    fit = Whitening(products, components)
    varies = np.flatnonzero(fit.varies)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(varies) + 1, len(varies)))
        for batch in batches:
            white = fit.whiten(scaled(batch.column("vector"), width, scale, shift))[:, varies]
            sums += np.vstack([white.sum(axis=0), white.T @ white])
        at = np.indices(sums.shape, np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(sums.ravel())], names=["a", "b", "s"])

    measured = np.zeros((len(varies) + 1, len(varies)))
    for r in rows.mapInArrow(check, "a int, b int, s double").groupBy("a", "b").agg(F.sum("s").alias("s")).collect():
        measured[r.a, r.b] = r.s / fit.n
    away = measured[1:] - np.outer(measured[0], measured[0]) - np.eye(len(varies))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = len(fit.explained)
        for batch in batches:
            values = scaled(batch.column("vector"), width, scale, shift)
            each = np.repeat(np.arange(len(values)), kept)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(values))),
                    pa.array(np.full(len(each), fit.n)),
                    pa.array(fit.deviations(values), pa.decimal128(38, 0)).take(pa.array(each)),
                    pa.array(fit.whiten(values).ravel(), from_pandas=True),
                    pa.array(np.tile(fit.explained, len(values))),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained"],
            )

    return rows.mapInArrow(project, RESULT).withColumn("identity_error", F.lit(float(np.abs(away).max(initial=0))))
