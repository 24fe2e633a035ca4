"""Truncated SVD of the zero-filled user-by-item residual matrix, and rank-k estimates from it.

The matrix Z is never made dense.  It comes as a long table ``(user_id, item_id, resid)``; unrated cells are
zero.  ``SparseMatrix`` multiplies it with packed blocks of item vectors, and ``_Blocks`` keeps these orthonormal.  Only small
matrices, whose size depends on the rank and the number of steps alone, reach Spark's driver.

* Exact SVD: block Lanczos.  A random block of item vectors is multiplied by Z'Z again and again, each product is made
  orthogonal to all blocks before it, and the singular values are read from Z'Z in the space of all blocks.  The
  search ends when another block changes none of them.
* Randomized SVD (Halko, Martinsson and Tropp, 2011): the same products, but only the last block is kept.
* A rank-k estimate of a cell is ``(Z V)(u) . V(i)``: user factors ``Z V`` are one product, and each
  wanted pair is two joins and a dot product.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.sizing import bounded_broadcast
from ratecraft.operators.sparse_matrix import PACKED, SparseMatrix, numbers
from ratecraft.session import Workspace, ship_package

#: Vectors of a block beyond the rank that is asked for; they speed up the last values.
SPARE = 15
#: Largest change of a singular value, as a share of the first, at which it counts as found; each step leaves a hundredth of the error or less.
SETTLED = 1e-10


def residual_rows(resid: DataFrame) -> DataFrame:
    """One row per user: ascending item_ids and aligned resids; a repeated pair fails the job."""
    grouped = resid.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("item_id", "resid"))).alias("_cells")
    )
    item_ids = F.col("_cells.item_id")
    checked = F.when(
        F.size(F.array_distinct(item_ids)) != F.size(item_ids),
        F.raise_error(F.concat(F.lit("repeated user-item pair for user "), F.col("user_id").cast("string"))),
    )
    return grouped.select(
        "user_id",
        F.coalesce(checked.cast("array<bigint>"), item_ids).alias("item_ids"),
        F.col("_cells.resid").alias("resids"),
    )


@dataclass
class ResidualSVD:
    """Leading singular values of Z and its right factor, with Z's size."""

    singular_values: list[float]
    factors: DataFrame            # item_id, v: the item's row of the right factor
    n_rows: int
    n_cols: int
    total_sq: float               # sum of resid^2 over Z = sum of all squared singular values
    users: DataFrame | None = None  # user_id, p: the user's row of Z V

    @property
    def k(self) -> int:
        return len(self.singular_values)

    def spectrum(self, spark: SparkSession) -> DataFrame:
        rows = [(c + 1, float(s)) for c, s in enumerate(self.singular_values)]
        return spark.createDataFrame(rows, "component int, singular_value double")

    def item_factors(self, k: int | None = None) -> DataFrame:
        """item_id, v: the item's row of V restricted to the first k components."""
        return self.factors if k is None else self.factors.select("item_id", F.slice("v", 1, k).alias("v"))


def _shape_and_energy(resid: DataFrame) -> tuple[int, int, float, int]:
    row = resid.agg(
        F.count_distinct("user_id").alias("m"),
        F.count_distinct("item_id").alias("n"),
        F.sum(F.col("resid") * F.col("resid")).alias("e"),
        F.count("*").alias("cells"),
    ).first()
    return int(row["m"]), int(row["n"]), float(row["e"] or 0.0), int(row["cells"])


def exact_svd(resid: DataFrame, k: int = 50, seed: int = 1978) -> ResidualSVD:
    """Top-k singular values and right vectors of Z (k capped at the smaller dimension)."""
    work = Workspace(resid.sparkSession)
    m, n, energy, n_cells = _shape_and_energy(resid)
    k = max(0, min(k, m, n))
    items = resid.select("item_id").distinct()
    if k == 0:
        return ResidualSVD([], items.select("item_id", F.array().cast("array<double>").alias("v")), m, n, energy)
    matrix = SparseMatrix(resid, work, n_cells, n)
    algebra = _Blocks(matrix.stride, work)
    start = work.save(matrix.packed(gaussian_rows(items, "item_id", min(k + SPARE, n), seed)), "start")
    block, width = algebra.orthonormal([], start, [], "block-0")
    blocks, inner, before = [block], np.zeros((0, 0)), None
    while True:
        product = work.save(matrix.squared_packed(block, width), f"product-{len(blocks)}")
        share = algebra.cross(blocks, product)[:-width]  # Z'Z between all blocks and the last one
        grown = np.zeros((len(share), len(share)))
        grown[:len(inner), :len(inner)] = inner
        grown[:, len(inner):], grown[len(inner):] = share, share.T
        inner = (grown + grown.T) / 2
        values, vectors = np.linalg.eigh(inner)
        values = np.sqrt(np.maximum(values[::-1][:k], 0))
        if len(inner) >= n or before is not None and np.all(np.abs(values - before) <= SETTLED * values[0]):
            break
        before = values if len(values) == k else None
        following, found = algebra.orthonormal(blocks, product, [(share, None)], f"block-{len(blocks)}", np.abs(inner).max())
        if not found:  # the blocks hold all that Z has
            break
        block, width = following, found
        blocks.append(block)
    right = vectors[:, ::-1][:, :k]
    right = np.hstack([right, np.zeros((len(right), k - right.shape[1]))])
    factors = work.save(algebra.changed(blocks[:-1], block, [(None, right[-width:]), (-right[:-width], None)]), "unordered")
    # roots of the eigenvalues of Z'Z would lose half of the digits, so a value of 0 would come out well above rounding
    lengths = matrix.lengths(factors, k)
    order = np.argsort(-lengths, kind="stable")
    factors = work.save(matrix.unpacked(algebra.changed([], factors, [(None, np.eye(k)[:, order])])), "factors")
    return ResidualSVD([float(x) for x in lengths[order]], factors, m, n, energy, matrix.times(factors, k))


def user_factors(resid: DataFrame, item_factors: DataFrame) -> DataFrame:
    """user_id, p = sum over the user's cells of resid * V(item)  (the user's row of Z V)."""
    _, n, _, n_cells = _shape_and_energy(resid)
    found = item_factors.select(F.size("v")).first()
    return SparseMatrix(resid, Workspace(resid.sparkSession), n_cells, n).times(item_factors, found[0] if found else 0)


def dot(a: F.Column, b: F.Column) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def low_rank_estimates(pairs: DataFrame, resid: DataFrame, model: ResidualSVD, k: int | None = None) -> DataFrame:
    """Rank-k estimate of Z at each (user_id, item_id) of ``pairs`` whose user and item are in Z."""
    vf = model.item_factors(k)
    pf = user_factors(resid, vf) if model.users is None else model.users if k is None else model.users.select("user_id", F.slice("p", 1, k).alias("p"))
    return (
        pairs.select("user_id", "item_id")
        .join(bounded_broadcast(vf, model.n_cols, vector="v"), "item_id")
        .join(pf, "user_id")
        .select("user_id", "item_id", dot(F.col("p"), F.col("v")).alias("estimate"))
    )


def reconstruction_error(resid: DataFrame, model: ResidualSVD) -> DataFrame:
    """n_cells, the largest |Z - U D V'| over every cell (unrated ones too) and the largest |Z|.

    D holds the model's singular values, and U the columns of Z V scaled to length 1, so a wrong value or vector shows.
    Each user's dense row of length n_cols is rebuilt inside a task with the
    broadcast V, so no (user, item) cross product is ever formed as rows.
    It is a check for samples, whose number of items is bounded.
    """
    spark = resid.sparkSession
    ship_package(spark)
    n = model.n_cols
    right = model.item_factors().toPandas()  # of a sample
    items = spark.createDataFrame([(int(i), c) for c, i in enumerate(right["item_id"])], "item_id long, col int")
    bv = spark.sparkContext.broadcast(np.stack(right["v"]) if n else np.zeros((0, 0)))
    rows = resid.join(F.broadcast(items), "item_id").groupBy("user_id").agg(
        F.collect_list("col").alias("cols"), F.collect_list("resid").alias("vals")
    )

    def dense(cols, vals):
        z = np.zeros(n)
        z[np.asarray(cols, dtype=int)] = np.asarray(vals, dtype=float)
        return z

    def squares(batches):
        import pandas as pd

        total = np.zeros(bv.value.shape[1])
        for b in batches:
            for cols, vals in zip(b["cols"], b["vals"]):
                total += (dense(cols, vals) @ bv.value) ** 2
        yield pd.DataFrame({"q": [total]})

    summed = rows.mapInPandas(squares, "q array<double>").agg(Summarizer.sum(array_to_vector("q")).alias("q")).first()["q"]
    lengths = np.sqrt(summed.toArray()) if summed is not None else np.zeros(model.k)
    scale = np.divide(model.singular_values, lengths, out=np.zeros(model.k), where=lengths > 0)

    def per_user(batches):
        import pandas as pd

        v = bv.value
        for b in batches:
            err, mx = 0.0, 0.0
            for cols, vals in zip(b["cols"], b["vals"]):
                z = dense(cols, vals)
                zhat = ((z @ v) * scale) @ v.T
                err = max(err, float(np.max(np.abs(z - zhat))) if n else 0.0)
                mx = max(mx, float(np.max(np.abs(z))) if n else 0.0)
            yield pd.DataFrame({"err": [err], "mx": [mx]})

    parts = rows.mapInPandas(per_user, "err double, mx double")
    return parts.agg(
        F.lit(model.n_rows * model.n_cols).cast("bigint").alias("n_cells"),
        F.max("err").alias("max_abs_error"),
        F.max("mx").alias("max_abs_value"),
    )


class _Blocks:
    """Algebra on packed blocks of item vectors.  Each task has some pieces of all blocks; only products of columns reach the driver.

    A change of a block W, given other blocks Q side by side, is a list of steps (share, root): W - Q share, then W root; None leaves one out."""

    def __init__(self, stride: int, work: Workspace):
        self.stride, self.work = stride, work

    def _by_piece(self, blocks: list[DataFrame], last: DataFrame, steps: list[tuple], finish: Callable, schema: str) -> DataFrame:
        stride, shared = self.stride, last.sparkSession.sparkContext.broadcast(steps)

        def change(table: pa.Table) -> pa.Table:
            found = [numbers(v).reshape(-1, stride) for _, v in sorted(zip(table["at"].to_pylist(), table["v"]), key=lambda x: x[0])]
            q, w = np.vstack([np.zeros((0, stride)), *found[:-1]]), found[-1]
            for share, root in shared.value:
                w = w if share is None else w - share.T @ q
                w = w if root is None else root.T @ w
            return finish(table["piece"][0].as_py(), q, w)

        rows = [b.select("piece", F.lit(at).alias("at"), "v") for at, b in enumerate([*blocks, last])]
        return reduce(DataFrame.unionByName, rows).groupBy("piece").applyInArrow(change, schema)

    def changed(self, blocks: list[DataFrame], last: DataFrame, steps: list[tuple]) -> DataFrame:
        """``last`` after ``steps``, packed."""
        return self._by_piece(blocks, last, steps, lambda piece, q, w: pa.table(
            {"piece": pa.array([piece], pa.int32()), "v": pa.array([w.tobytes()], pa.binary())}), PACKED)

    def cross(self, blocks: list[DataFrame], last: DataFrame, steps: list[tuple] = ()) -> np.ndarray:
        """The products of all columns of ``blocks``, then of ``last`` after ``steps``, with those of the latter."""
        def products(piece, q, w):
            found = np.vstack([q, w]) @ w.T
            return pa.table({"i": np.arange(len(found)), "row": pa.array(list(found), pa.list_(pa.float64()))})

        rows = self._by_piece(blocks, last, list(steps), products, "i long, row array<double>").groupBy("i").agg(
            Summarizer.sum(array_to_vector("row")).alias("row")).collect()  # one for each column
        return np.stack([r["row"].toArray() for r in sorted(rows, key=lambda r: r["i"])])

    def orthonormal(self, blocks: list[DataFrame], last: DataFrame, steps: list[tuple], name: str, scale: float = 0.0) -> tuple[DataFrame | None, int]:
        """Orthonormal columns that span what ``blocks`` leave of ``last`` after ``steps``, and their number; 0 if that is nothing above rounding.

        Directions at rounding level, as a share of the longest or of ``scale``, are dropped."""
        for again in (False, True):  # once more, for what rounding left
            found = self.cross(blocks, last, steps)
            width = found.shape[1]
            share = found[:-width]
            w, u = np.linalg.eigh(found[-width:] - share.T @ share)
            if not again:
                keep = w > max(w.max(initial=0) * 1e-12, (scale * 1e-13) ** 2)
                if not keep.any():
                    return None, 0
                w, u = w[keep], u[:, keep]
            steps = [*steps, (share, u / np.sqrt(w))]
            if w.min() > w.max() * 1e-4:  # of squares; rounding leaves nothing that counts
                break
        return self.work.save(self.changed(blocks, last, steps), name), len(w)


def _inverse_sqrt(g: np.ndarray) -> np.ndarray:
    """Pseudo-inverse square root of a Gram matrix.

    Directions whose eigenvalue is at rounding level (a sketch wider than the
    rank of the matrix) are dropped rather than amplified, so the whitened
    columns stay orthonormal or zero.
    """
    w, u = np.linalg.eigh(g)
    keep = w > (w.max() * 1e-12 if w.size else 0.0)
    inv = np.zeros_like(w)
    inv[keep] = 1.0 / np.sqrt(w[keep])
    return u @ np.diag(inv) @ u.T


def _leading_roots(g: np.ndarray, k: int) -> list[float]:
    """Square roots of the k largest eigenvalues of a Gram matrix, largest first."""
    w = np.sort(np.clip(np.linalg.eigvalsh(g), 0.0, None))[::-1]
    return [float(np.sqrt(x)) for x in w[:k]]


def gaussian_rows(keys: DataFrame, key: str, l: int, seed: int) -> DataFrame:
    """``key, v``: l standard normal numbers per key, made on the executors.

    Each number comes from two uniforms hashed from (seed, key, component) through
    the Box-Muller transform, so the random matrix depends only on the keys and the
    seed: it is repeatable at any partitioning and never passes through the driver.
    """
    scale = F.lit(float(1 << 53))

    def uniform(j: F.Column, salt: int) -> F.Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), j, F.lit(salt)), 11)
        return (bits + F.lit(1)) / scale

    draw = F.transform(
        F.sequence(F.lit(0), F.lit(l - 1)),
        lambda j: F.sqrt(F.log(uniform(j, 0)) * F.lit(-2.0)) * F.cos(uniform(j, 1) * F.lit(2.0 * np.pi)),
    )
    return keys.select(key, draw.alias("v"))


def randomized_svd_by_iteration(resid: DataFrame, k: int = 50, oversample: int = 15, power_iters: int = 4,
                                seed: int = 1978) -> list[list[float]]:
    """Approximate top-k singular values of Z after 0, 1, ..., ``power_iters`` power iterations.

    Entry q holds the values the range finder gives when stopped after q
    iterations.  With W the current item vectors, the range is that of Z W.  Its
    Gram matrix is W'(Z'Z W), and Z' times its orthonormal basis is Z'Z W times that
    matrix's inverse root, so each entry costs one product with Z'Z and nothing per user.
    """
    spark = resid.sparkSession
    m, n, _, n_cells = _shape_and_energy(resid)
    k = max(0, min(k, m, n))
    if k == 0:
        return [[] for _ in range(power_iters + 1)]
    work = Workspace(spark)
    matrix = SparseMatrix(resid, work, n_cells, n)
    algebra, curve = _Blocks(matrix.stride, work), []
    start = work.save(matrix.packed(gaussian_rows(matrix.items.select("item_id"), "item_id", min(k + oversample, m, n), seed)), "start")
    block, width = algebra.orthonormal([], start, [], "block-0")
    for step in range(power_iters + 1):
        product = work.save(matrix.squared_packed(block, width), f"product-{step}")
        found = algebra.cross([block], product)
        inner, squares = found[:width], found[width:]
        root = _inverse_sqrt((inner + inner.T) / 2)
        curve.append((_leading_roots(root @ squares @ root, k) + [0.0] * k)[:k])
        if step < power_iters:
            block, width = algebra.orthonormal([], product, [(None, root)], f"block-{step + 1}")
            if not width:  # Z is zero
                return curve + [[0.0] * k] * (power_iters - step)
    return curve


def randomized_svd(resid: DataFrame, k: int = 50, oversample: int = 15, power_iters: int = 4,
                   seed: int = 1978) -> list[float]:
    """Approximate top-k singular values of Z by a randomized range finder with power iterations."""
    return randomized_svd_by_iteration(resid, k, oversample, power_iters, seed)[-1]
