"""Embedding whitening: project vectors on their main components, each with variance 1.

The components are eigenvectors of the vectors' covariance, found by the Jacobi-Davidson
method without ever forming that matrix.  All it needs are products of the covariance with
a few vectors, and each of these is one distributed pass over the centred data:

- Rayleigh-Ritz: the best estimates within a growing subspace.
- Correction: for each estimate, a few steps of MINRES solve the projected correction
  equation; the solution extends the subspace.  All equations share the passes.
- Locking: an estimate is left alone once its residual has reached double precision.

Vectors are cut to whole steps first, so sums over any number of them are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored

#: Passes return one small matrix a task; this many tasks keep what the driver adds up small.
_MAX_TASKS = 4096


def _pack(vectors: DataFrame, steps: int, block_bytes: int = 16_000_000) -> DataFrame:
    """Blocks of usable vectors of one length, in whole steps: length, n, ids, data."""
    def pack(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            ids, lists = batch.columns
            lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
            values = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
            bad = np.append(0, np.cumsum(~np.isfinite(values)))
            stops = np.cumsum(lengths)
            usable = (lengths > 0) & (bad[stops] == bad[stops - lengths])
            for length in np.unique(lengths[usable]).tolist():
                rows = np.flatnonzero(usable & (lengths == length))
                many = max(1, block_bytes // (8 * length))
                for part in (rows[at:at + many] for at in range(0, len(rows), many)):
                    x = np.floor(steps * values[(stops[part] - length)[:, None] + np.arange(length)])
                    if np.abs(x).max() >= 2.0 ** 53:
                        raise ValueError("vector entries are too large for exact sums")
                    x = x.astype(np.int32 if np.abs(x).max() < 2 ** 31 else np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([length], pa.int32()), pa.array([len(part)], pa.int64()),
                         pa.array([ids.take(pa.array(part)).to_pylist()], pa.list_(ids.type)),
                         pa.array([x.tobytes()], pa.binary())], names=["length", "n", "ids", "data"])

    id_type = vectors.schema[0].dataType.simpleString()
    return vectors.mapInArrow(pack, f"length int, n long, ids array<{id_type}>, data binary")


def _rows(data: pa.Scalar, n: int, length: int) -> np.ndarray:
    raw = data.as_buffer()
    return np.frombuffer(raw, f"<i{len(raw) // (n * length)}").reshape(n, length)


class _Centre(NamedTuple):
    """The mean as whole steps and the rest, so that centred values are rounded only once."""

    whole: np.ndarray
    rest: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest


def _sums(blocks: DataFrame, length: int, of_rows: Callable[[np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """The sum of ``of_rows`` over the blocks of each task, as flat arrays."""
    def add(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in stream:
            for n, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = of_rows(_rows(data, n, length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])],
                                             names=["total", "kind"])

    found = blocks.select("n", "data").coalesce(_MAX_TASKS).mapInArrow(add, "total binary, kind string").collect()
    return [np.frombuffer(row["total"], row["kind"]) for row in found]


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def _corrections(product, estimates: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Solve (C - value) t = -residual, orthogonal to all estimates, for each residual by ``steps`` of MINRES."""
    r = -_orthogonal(residuals, estimates)
    size = np.linalg.norm(r, axis=0)
    directions = [r / np.where(size > 0, size, 1)]
    projected = np.zeros((r.shape[1], steps + 1, steps))
    for j in range(steps):
        w = _orthogonal(product(directions[-1]) - directions[-1] * values, estimates)
        for _ in range(2):
            for i, q in enumerate(directions):
                h = (q * w).sum(axis=0)
                projected[:, i, j] += h
                w = w - q * h
        length = np.linalg.norm(w, axis=0)
        projected[:, j + 1, j] = length
        directions.append(w / np.where(length > 0, length, 1))
    first = np.eye(steps + 1)[0]
    shares = np.stack([np.linalg.lstsq(small, s * first)[0] for small, s in zip(projected, size)], axis=1)
    return sum(q * share for q, share in zip(directions, shares))


def main_components(product: Callable[[np.ndarray], np.ndarray], length: int, count: int, steps: int = 2,
                    rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors, as columns.

    ``product`` multiplies the matrix with some columns.  Ends when all residuals are as small as
    double precision allows.
    """
    count = min(count, length)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((length, min(4 * count, length))))[0]
    images = product(basis)
    last = np.inf
    for _ in range(rounds):
        values, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        best = basis @ turn[:, :count]
        residuals = images @ turn[:, :count] - best * values[:count]
        sizes = np.linalg.norm(residuals, axis=0)
        limit = 64 * np.finfo(float).eps * abs(values[0])
        waiting = np.flatnonzero(sizes > limit)
        # Over very many rows rounding alone can exceed the limit; residuals then stop shrinking.
        if not len(waiting) or last / 2 < sizes.max() < 1000 * limit:
            return values[:count], best
        last = sizes.max()
        if basis.shape[1] + len(waiting) > max(12 * count, 64):  # restart from the best half
            basis, images = basis @ turn[:, :6 * count], images @ turn[:, :6 * count]
        found = _corrections(product, best, values[waiting], residuals[:, waiting], steps)
        new = basis[:, :0]
        for t in found.T:
            for _ in range(2):
                t = _orthogonal(t / (np.linalg.norm(t) or 1), np.hstack([basis, new]))
            if (size := np.linalg.norm(t)) > 0.5:  # else it already lies in the subspace
                new = np.hstack([new, t[:, None] / size])
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise ArithmeticError(f"no convergence after {rounds} rounds")


def _squares(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact sum of (n * x - sum) ** 2 over the entries of each row."""
    kind = pa.decimal128(38, 0)
    largest = n * int(np.abs(x).max()) + int(np.abs(sums).max())
    if largest ** 2 * x.shape[1] < 2 ** 63:
        return pa.array(((n * x.astype(np.int64) - sums) ** 2).sum(axis=1)).cast(kind)
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([Decimal(int(v)) for v in exact], kind)


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8,
           steps: int = 1024) -> DataFrame:
    """Each vector's whitened coordinates along the ``components`` directions of largest variance.

    Entries are cut down to whole multiples of 1 / ``steps`` first.  Returns a row for each vector
    and component: the key, ``component`` (from 1, by falling variance), ``n`` vectors, ``deviation``
    (the sum over entries of (n * x - sum of x) ** 2, exact), ``whitened`` (variance 1 and mean 0
    over all vectors), ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened values is from the identity).

    Missing or empty vectors, those with missing or non-finite entries, and those of
    another than the most frequent length are left out.  Repeated rows and missing keys count like
    any others.  Where nothing varies along a component, ``whitened`` is missing.  Without usable
    vectors there are no rows.
    """
    packed = stored(_pack(df.select(F.col(key), F.col(vector)), steps), "vectors")
    lengths = packed.groupBy("length").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("length")).limit(1).collect()
    length, n = lengths[0] if lengths else (1, 0)
    blocks = packed.where(F.col("length") == length)
    values, directions = np.zeros(0), np.zeros((length, 0))
    sums = np.zeros(length, np.int64)
    explained, error = values, 0.0
    if n:
        sums = np.array([sum(map(int, entry)) for entry in zip(*_sums(
            blocks, length, lambda x: x.sum(axis=0, dtype=np.int64)))])
        centre = _Centre(sums // n, sums % n / n)

        def product(v: np.ndarray) -> np.ndarray:
            def of_rows(x: np.ndarray) -> np.ndarray:
                y = centre(x)
                return (y.T @ (y @ v)).ravel()
            return sum(_sums(blocks, length, of_rows)).reshape(v.shape) / n

        values, directions = main_components(product, length, components)
        varies = values > 64 * np.finfo(float).eps * length * values[0]
        scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), np.nan)

        def moments(x: np.ndarray) -> np.ndarray:
            y = centre(x)
            w = (y @ directions * scale)[:, varies]
            return np.append((w.T @ w).ravel(), (y ** 2).sum())

        *covariance, total = sum(_sums(blocks, length, moments)) / n
        error = float(np.abs(np.array(covariance) - np.eye(int(varies.sum())).ravel()).max(initial=0))
        explained = values / total if total else np.full(len(values), np.nan)

    def project(stream: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in stream:
            for many, ids, data in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                x = _rows(data, many, length)
                whitened = centre(x) @ directions * scale
                each = pa.array(np.repeat(np.arange(many), count))
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), many)),
                    pa.array(np.full(many * count, n)), _squares(x, n, sums).take(each),
                    pa.array(whitened.ravel(), from_pandas=True),
                    pa.array(np.tile(explained, many), from_pandas=True), pa.array(np.full(many * count, error))],
                    names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.select("n", "ids", "data").mapInArrow(
        project, f"`{key}` {df.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38, 0), "
                 "whitened double, explained double, identity_error double")
