"""What the vector operators share: whole-number vectors, exact products and sums over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024


def integer_vectors(vectors: DataFrame, *others: str | Column, scale: int = SCALE, components: int | None = None) -> DataFrame:
    """``vec_id, values`` and the columns ``others``: each component x of ``embedding`` becomes ``floor(scale * x)``.

    Vectors that are null or hold a null or non-finite component are left out, and with
    ``components`` those of any other length too.
    """
    x = F.col("embedding")
    fit = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    if components is not None:
        fit &= F.size(x) == components
    return vectors.where(fit).select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("values"), *others)


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width`` numbers: shorter ones are filled up with zeros, longer ones are cut."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    widest = max(width, int(lengths.max(initial=0)))
    if (lengths == widest).all():
        return flat.reshape(len(lengths), widest)[:, :width]
    rows = np.zeros((len(lengths), widest), np.int64)
    rows[np.arange(widest) < lengths[:, None]] = flat
    return rows[:, :width]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, exact although computed in floating point.

    No partial sum of a product exceeds the product of the two rows' lengths, so whole numbers
    stay exact in the smallest type that holds that. Raises if none does.
    """
    largest = np.prod([np.sqrt(np.square(m, dtype=np.float64).sum(axis=1).max(initial=0)) for m in (a, b)])
    if largest >= 2**52:
        raise OverflowError("vector components are too large for exact products")
    kind = np.float32 if largest < 2**23 else np.float64
    return a.astype(kind) @ b.astype(kind).T


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of all ``rows`` to all ``points``."""
    return np.square(rows).sum(axis=1)[:, None] - 2 * products(rows, points).astype(np.int64) + np.square(points).sum(axis=1)


def sums_by(group: np.ndarray, rows: np.ndarray, groups: int) -> np.ndarray:
    """Sum of the rows of each group, with the group's size as a last column."""
    counted = np.column_stack([rows, np.ones(len(rows), np.int64)])
    out = np.zeros((groups, counted.shape[1]), np.int64)
    if len(rows):
        order = np.argsort(group, kind="stable")
        found, first = np.unique(group[order], return_index=True)
        out[found] = np.add.reduceat(counted[order], first)
    return out


def summed(df: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``partial`` over all of ``df``, an array of ``shape``: each task sums its own rows, Spark the tasks."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            total += partial(batch)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "n"])

    out = np.zeros(int(np.prod(shape)), np.int64)
    for row in df.mapInArrow(each, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        out[row["place"]] = row["n"]
    return out.reshape(shape)
