"""k-means that scans only the vectors whose cluster can have changed.

A full assignment stores each vector with its cluster and margin: how much nearer its centroid
is than the second nearest. When centroids have moved since, a vector keeps its cluster if the
margin exceeds what its own centroid can have lost and any other can have gained on it. For the
latter the whole cluster is taken as a sphere around its old centroid. The sphere's centre and
another centroid's old and new place span a plane, and the geometry in it tells how much nearer
that centroid came to any point of the sphere, which is mostly less than it moved. Vectors with
smaller margins are picked by a plain filter and compared exactly with all centroids.

All arithmetic on vectors is in whole numbers, so results don't depend on the bounds or on how
rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staytrace.llm.storage import stored
from staytrace.llm.vectors import as_matrix, squared_distances, summed, sums_by

#: The sphere's outline is followed in this many arcs; more give slightly smaller bounds.
ARCS = 32
#: All vectors are assigned and stored anew if more than this share was compared in a round, and
#: the centroids' last move alone would put them at risk with less than this share of the margins.
RENEW_SHARE = 0.4


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """Upper bound of how much nearer than ``old`` the point ``new`` is to any point of a sphere.

    In the plane, let the first axis run through ``old`` and ``new`` with its origin midway.
    A point comes nearer the further along this axis and the closer to it the point lies. So for
    each arc of the sphere's outline, the corner furthest along and closest bounds the whole arc.
    Zero if no point of the sphere is nearer to ``new``.
    """
    step = new - old
    moved = float(np.sqrt(np.square(step).sum()))
    if not moved:
        return 0.0
    place = centre - (old + new) / 2
    along = float(place @ step) / moved
    aside = float(np.sqrt(max(np.square(place).sum() - along**2, 0.0)))
    angle = np.linspace(0, np.pi / 2, ARCS + 1)
    furthest = along + radius * np.cos(angle[:-1])
    closest = np.maximum(aside - radius * np.sin(angle[1:]), 0)
    return float((np.hypot(furthest + moved / 2, closest) - np.hypot(furthest - moved / 2, closest)).max(initial=0))


def margins_at_risk(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster, the largest margin with which a vector may have another nearest centroid now."""
    own = np.sqrt(np.square(new - old).sum(axis=1))
    others = [max((approach(old[i], radius[i], old[j], new[j]) for j in range(len(old)) if j != i), default=0.0) for i in range(len(old))]
    return (own + others) * (1 + 1e-9) + 1e-6  # far above the rounding errors of the bounds


def _assign(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, values, cluster, distance, margin`` of all rows, stored so that small margins are read alone."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = squared_distances(as_matrix(batch.column("values"), centroids.shape[1]), centroids)
            nearest = distances.argmin(axis=1)
            two = np.sqrt(np.partition(np.column_stack([distances, np.full(len(distances), np.iinfo(np.int64).max)]), 1, axis=1)[:, :2])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("values"), pa.array(nearest.astype(np.int32)),
                 pa.array(distances[np.arange(len(distances)), nearest]), pa.array(two[:, 1] - two[:, 0])],
                ["vec_id", "values", "cluster", "distance", "margin"])

    found = rows.select("vec_id", "values").mapInArrow(each, "vec_id long, values array<long>, cluster int, distance long, margin double")
    return stored(found.sortWithinPartitions("cluster", "margin"))


def _at_risk(limits: np.ndarray) -> Column:
    return reduce(Column.__or__, [(F.col("cluster") == i) & (F.col("margin") <= float(m)) for i, m in enumerate(limits)])


def _member_sums(centroids: np.ndarray) -> Callable[[pa.RecordBatch], np.ndarray]:
    def sums(batch: pa.RecordBatch) -> np.ndarray:
        return sums_by(batch.column("cluster").to_numpy(), as_matrix(batch.column("values"), centroids.shape[1]), len(centroids))

    return sums


def _changed_sums(centroids: np.ndarray) -> Callable[[pa.RecordBatch], np.ndarray]:
    """What the clusters' sums and sizes gain or lose; a last row counts the vectors that were compared."""

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        values, before = as_matrix(batch.column("values"), centroids.shape[1]), batch.column("cluster").to_numpy()
        now = squared_distances(values, centroids).argmin(axis=1)
        moved = now != before
        change = sums_by(now[moved], values[moved], len(centroids)) - sums_by(before[moved], values[moved], len(centroids))
        return np.vstack([change, np.full(change.shape[1], batch.num_rows)])

    return sums


def _settled(rows: DataFrame, centroids: np.ndarray, limits: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` for the last centroids."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, cluster = as_matrix(batch.column("values"), centroids.shape[1]), batch.column("cluster").to_numpy().copy()
            open_ = batch.column("margin").to_numpy() <= limits[cluster]
            cluster[open_] = squared_distances(values[open_], centroids).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(np.square(values - centroids[cluster]).sum(axis=1))],
                                             ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(each, "vec_id long, cluster int, distance long")


def first_by_hash(vectors: DataFrame, k: int = 8, seed: int = 3) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order; all if there are fewer."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").select(place.alias("place"), "values").orderBy("place", "values").limit(k).collect()
    return np.array([r["values"] for r in first], np.int64).reshape(len(first), -1 if first else 0)


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every row of ``vectors``, and the last centroids.

    ``vectors`` has a long ``vec_id`` and whole-number ``values`` as long as the centroids. Each
    round assigns all vectors to the nearest centroid (ties: the first) and moves each centroid
    to the mean of its vectors, rounded down; one without vectors stays. ``distance`` is squared.
    Repeated rows count as often as they come, and rows without an id like any other.
    """
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    rows, renew = vectors, True
    for _ in range(rounds):
        if renew:
            rows, base = _assign(rows, centroids), centroids
            base_sums = sums = summed(rows, _member_sums(base), (len(base), base.shape[1] + 1))
            furthest = {r["cluster"]: r["far"] for r in rows.groupBy("cluster").agg(F.max("distance").alias("far")).collect()}
            radius = np.sqrt([furthest.get(i, 0) for i in range(len(base))])
            renew = False
        else:
            limits = margins_at_risk(base, centroids, radius)
            change = summed(rows.where(_at_risk(limits)), _changed_sums(centroids), (len(base) + 1, base.shape[1] + 1))
            sums = base_sums + change[:-1]
            last_move = margins_at_risk(before, centroids, radius)
            renew = change[-1, 0] > RENEW_SHARE * base_sums[:, -1].sum() and last_move.max() < RENEW_SHARE * limits.max()
        size, before = sums[:, -1:], centroids
        centroids = np.where(size > 0, sums[:, :-1] // np.maximum(size, 1), centroids)
    if not rounds:
        rows, base, radius = _assign(rows, centroids), centroids, np.zeros(len(centroids))
    return _settled(rows, centroids, margins_at_risk(base, centroids, radius)), centroids
