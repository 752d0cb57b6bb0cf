"""Whitening of embeddings by contour integration of their covariance.

The leading components are the eigenvectors of the covariance whose eigenvalues lie in an
interval. A quadrature along a contour around that interval, each point of it a linear system with
a complex shift, projects trial vectors onto them; a small eigenproblem inside the projection then
separates them. The inertia of the shifted covariance says how many eigenvalues the interval
holds, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from specnorm.llm.frames import stored
from specnorm.llm.vectors import lists, matrix, on_grid

#: Points on the upper half of the contour.
CONTOUR_POINTS = 8


class Whitening(NamedTuple):
    """What turns a vector on the grid into whitened components."""

    n: int
    sums: np.ndarray
    #: One column for each component, largest first, and their eigenvalues.
    components: np.ndarray
    values: np.ndarray
    total: float


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of `a`."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            part = a[k + 1 :, :]
            part -= np.outer(v, (2 / size) * (v @ part))
            part = a[:, k + 1 :]
            part -= np.outer(part @ v, (2 / size) * v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Positive part of the inertia of the matrix less `shift`: how many eigenvalues are larger."""
    above, pivot = 0, 1.0
    tiny = np.finfo(float).tiny ** 0.5
    for d, b in zip(diagonal, np.r_[0.0, beside], strict=True):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_interval(a: np.ndarray, k: int) -> tuple[float, float, int]:
    """An interval with the k largest eigenvalues of a covariance, and their count.

    There are more if the k-th is a tie, and fewer if not as many differ from 0 beyond rounding.
    """
    diagonal, beside = tridiagonal(a)
    top = float(np.abs(a).sum(axis=1).max()) * 1.01
    low, high = 1e-12 * top, top
    if (found := count_above(diagonal, beside, low)) <= k:
        return low, top, found
    while high - low > 1e-12 * top:
        middle = (low + high) / 2
        found = count_above(diagonal, beside, middle)
        if found == k:
            return middle, top, k
        low, high = (middle, high) if found > k else (low, middle)
    return low, top, count_above(diagonal, beside, low)


def eigenpairs_between(a: np.ndarray, low: float, high: float, count: int, turns: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The `count` eigenvalues of symmetric `a` inside the interval, falling, and their unit eigenvectors.

    `count` is the interval's count by inertia. If trial vectors don't yield as many, more are taken.
    """
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    radius, angle = (high - low) / 2, np.pi / 2 * (nodes + 1)
    spots = (low + high) / 2 + radius * np.exp(1j * angle)
    eye, rng = np.eye(len(a)), np.random.default_rng(5)
    inverses = [np.linalg.inv(spot * eye - a) for spot in spots]
    size = min(len(a), 2 * count + 8)
    while True:
        trial, last = rng.normal(size=(len(a), size)), np.inf
        for _ in range(turns):
            projected = sum(w / 2 * (radius * np.exp(1j * t) * (inverse @ trial)).real for w, t, inverse in zip(weights, angle, inverses, strict=True))
            basis, _ = np.linalg.qr(projected)
            values, within = np.linalg.eigh(basis.T @ a @ basis)
            trial = basis @ within
            inside = np.flatnonzero((values > low) & (values < high))[::-1]
            error = np.abs(a @ trial[:, inside] - trial[:, inside] * values[inside]).max(initial=0)
            # Rounding ends the improvement at about this size.
            if len(inside) == count and (error >= last / 2 and error <= 1e-10 * high):
                return values[inside], trial[:, inside]
            last = error if len(inside) == count else np.inf
        if size == len(a):
            raise ArithmeticError(f"{len(inside)} of {count} eigenvalues found")
        size = min(len(a), 2 * size)


def _totals(cells: DataFrame, value_type: str) -> dict[int, float]:
    return {r.cell: r.total for r in cells.groupBy("cell").agg(F.sum("value").cast(value_type).alias("total")).collect()}


def column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors x and the exact sum of every dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            if len(batch):
                n, sums = n + len(batch), sums + matrix(batch.column("x")).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(sums))), pa.array(np.r_[n, sums])], names=["cell", "value"])

    found = _totals(vectors.select("x").mapInArrow(add, "cell long, value long"), "long")
    return found.get(-1, 0), np.array([found[i] for i in range(len(found) - 1)], np.int64)


def covariance(vectors: DataFrame, mean: np.ndarray, onto: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors x around `mean`, after mapping them `onto` fewer dimensions if given.

    Each task sends one row for each pair of dimensions, whatever the number of vectors.
    """
    width = len(mean) if onto is None else onto.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, products = 0, np.zeros((width, width))
        for batch in batches:
            if len(batch):
                centred = matrix(batch.column("x")) - mean
                centred = centred if onto is None else centred @ onto
                n, products = n + len(batch), products + centred.T @ centred
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, width * width)), pa.array(np.r_[n, products.ravel()])], names=["cell", "value"])

    found = _totals(vectors.select("x").mapInArrow(multiply, "cell long, value double"), "double")
    return np.array([found[i] for i in range(width * width)]).reshape(width, width) / found[-1]


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """The leading components of the vectors x; None if there are none.

    Components without variance are left out, so there may be fewer than asked for.
    """
    n, sums = column_sums(vectors)
    if not n:
        return None
    spread = covariance(vectors, sums / n)
    spread = (spread + spread.T) / 2
    total = float(np.trace(spread))
    if total <= 0:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), total)
    low, high, count = leading_interval(spread, min(components, len(sums)))
    values, found = eigenpairs_between(spread, low, high, count)
    kept = np.flatnonzero(values > 1e-12 * total)[:components]
    return Whitening(n, sums, found[:, kept], values[kept], total)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Replace x by `whitened`, one number for each component, and `deviation`.

    `deviation` is the exact squared distance between n times x and the sums of the n fitted vectors.
    """
    mean, onto = model.sums / model.n, model.components / np.sqrt(model.values)
    source = vectors.select(*[c for c in vectors.columns if c != "x"], "x")
    schema = source.drop("x").schema.add("whitened", ArrayType(DoubleType())).add("own", "long").add("shared", "long")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column("x"))
                found = (x - mean) @ onto
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists(found), pa.array((x * x).sum(axis=1)), pa.array(x @ model.sums)], names=schema.names)

    def exact(value: int):
        return F.lit(str(value)).cast("decimal(38,0)")

    apart = exact(model.n**2) * F.col("own") - exact(2 * model.n) * F.col("shared") + exact(sum(int(s) ** 2 for s in model.sums))
    return source.mapInArrow(add, schema).withColumn("deviation", apart.cast("decimal(38,0)")).drop("own", "shared")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Leading whitened components of every embedding, fitted on each distinct vector once.

    Embeddings that are null or incomplete are left out. One row for each embedding and component,
    with the component's share of the variance and the measured error of the whitening.
    """
    vectors = stored(on_grid(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "embedding", F.col("vec_id")))
    distinct = stored(vectors.select("x").distinct())
    model = fit_whitening(distinct)
    if model is None or not len(model.values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = np.abs(covariance(distinct, model.sums / model.n, model.components / np.sqrt(model.values)) - np.eye(len(model.values))).max()
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.values])
    rows = whiten(vectors, model).select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
                       F.lit(float(error)).alias("identity_error"))
