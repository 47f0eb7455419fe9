"""Exact top-k search by refining histograms of all scores.

Every vector is scored against every query, in blocks. A first pass counts the scores of each
query in wide bins; summed over all tasks, they tell which bin holds the k-th best score. The
next pass splits that bin, until it is a single score. A last pass keeps what reaches it.
Scores are never stored or moved: tasks only report the bins that can hold the k-th best.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytrace.llm.storage import shared_dir, stored
from staytrace.llm.vectors import as_matrix, products

#: Queries that are searched at once, vectors scored at once, and bins of a query's histogram.
QUERIES, ROWS, BINS = 2048, 2048, 2048


@dataclass
class _Search:
    """A set of queries. Each one's k-th best score lies from ``low`` up to, but not at, ``high``."""

    ids: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    missing: np.ndarray
    """How many of the k best scores are below ``high``."""
    bins: int

    @property
    def width(self) -> np.ndarray:
        """Scores in a bin."""
        return np.maximum(-(-(self.high - self.low) // self.bins), 1)

    def scored(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Vector ids, scores (queries x vectors), and which of these count: a query's own row doesn't."""
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = part.column("vec_id").to_numpy(zero_copy_only=False)
                counts = np.ones((len(self.ids), len(ids)), bool)
                own = np.flatnonzero(np.isin(ids, self.ids))
                counts[:, own] = self.ids[:, None] != ids[own]
                yield ids, products(self.values, as_matrix(part.column("values"), self.values.shape[1])), counts


def _bins_in_reach(search: _Search, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``query, missing, bin, n``: one task's scores per bin, down to the bin that holds its own k-th best.

    The k-th best of all vectors is no worse than that of some of them, so lower bins are of no use.
    """
    bins, width, least = np.zeros((len(search.ids), search.bins), np.int64), search.width, np.zeros(len(search.ids), np.int64)
    for _, scores, counts in search.scored(batches):
        counts &= scores >= (search.low + least * width)[:, None]
        query, row = np.nonzero(counts & (scores < search.high[:, None]))
        place = (scores[query, row].astype(np.int64) - search.low[query]) // width[query]
        bins += np.bincount(query * search.bins + place, minlength=bins.size).reshape(bins.shape)
        seen = np.unique(query)
        enough = bins[seen, ::-1].cumsum(axis=1) >= search.missing[seen, None]
        least[seen] = np.where(enough[:, -1], search.bins - 1 - enough.argmax(axis=1), 0)
    bins[np.arange(search.bins) < least[:, None]] = 0
    query, place = np.nonzero(bins)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query, search.missing[query], place, bins[query, place])],
                                     ["query", "missing", "bin", "n"])


def _refine(vectors: DataFrame, search: _Search) -> None:
    """Narrow each query's range to the bin that holds its k-th best score."""
    bins = vectors.mapInArrow(lambda batches: _bins_in_reach(search, batches), "query long, missing long, bin long, n long")
    above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))) - F.col("n")
    reached = bins.groupBy("query", "missing", "bin").agg(F.sum("n").alias("n")).withColumn("above", above).where("above < missing and above + n >= missing")
    found = np.array([(r["query"], r["bin"], r["above"]) for r in reached.collect()], np.int64).reshape(-1, 3)
    query, place, above = found.T
    width = search.width[query]
    exhausted = np.setdiff1d(np.arange(len(search.ids)), query)
    search.high[exhausted] = search.low[exhausted]  # fewer than k vectors in all: each is a match
    search.low[query] += place * width
    search.high[query] = np.minimum(search.high[query], search.low[query] + width)
    search.missing[query] -= above


def _best(search: _Search, k: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``query, query_id, vec_id, score`` of one task's vectors that reach the k-th best score, ``k`` a query at most."""
    kept = np.empty((3, 0), np.int64)
    for ids, scores, counts in search.scored(batches):
        query, row = np.nonzero(counts & (scores >= search.low[:, None]))
        kept = np.column_stack([kept, [query, ids[row], scores[query, row].astype(np.int64)]])
        kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]
        kept = kept[:, np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0]) < k]
    yield pa.RecordBatch.from_arrays([pa.array(kept[0]), pa.array(search.ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])],
                                     ["query", "query_id", "vec_id", "score"])


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, at_once: int = QUERIES, bins: int = BINS) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` vectors with the highest inner products.

    Both tables have a long ``vec_id`` and whole-number ``values``; other columns are ignored.
    Rows with the query's own id are no matches, ties go to smaller ids, and components that one
    of two vectors lacks count as zero. Repeated vectors are matches of their own; repeated
    queries are answered once. Rows without an id are left out. About ``at_once`` queries are
    searched at a time, which bounds what the driver and a task hold, with ``bins`` counts for each.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors.where("vec_id is not null").select("vec_id", "values"))
    queries = stored(queries.where("vec_id is not null").select("vec_id", "values").distinct())
    squares = F.aggregate("values", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    longest = math.sqrt(vectors.agg(F.max(squares)).first()[0] or 0)
    sets = max(1, math.ceil(queries.count() / at_once))
    path = shared_dir(spark, f"text-{uuid.uuid4().hex}")
    for part in range(sets):
        asked = queries.where(F.pmod(F.xxhash64("vec_id", "values"), F.lit(sets)) == part).toArrow()
        values = as_matrix(asked["values"], max(map(len, asked["values"]), default=0))
        reach = np.ceil(np.sqrt(np.square(values, dtype=np.float64).sum(axis=1)) * longest * 1.001).astype(np.int64) + 1
        search = _Search(asked["vec_id"].to_numpy(), values, -reach, reach, np.full(len(reach), k), bins)
        while (search.high - search.low > 1).any():
            _refine(vectors, search)
        found = vectors.mapInArrow(lambda batches: _best(search, k, batches), "query long, query_id long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.parquet(f"{path}/set={part}")
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(path).drop("set")
