"""Vector compression by codebooks, searched outward from the entry with the nearest sum.

Each vector is cut into equal parts, and each part is replaced by the index of the nearest entry
of that part's codebook. Two parts of ``n`` components whose sums differ by ``s`` are at least
``s * s / n`` apart (squared). Entries are therefore sorted by sum and compared outward from a
part's own sum, until the next one on either side is surely farther than the best so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staytrace.llm.vectors import as_matrix, squared_distances, summed, sums_by

#: Parts with similar sums that are searched together, and entries compared at a time on each side.
GROUP, STEP = 512, 32


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry of ``book`` nearest to each row of ``parts`` (ties: the first), and its squared distance."""
    by_sum = np.argsort(book.sum(axis=1), kind="stable")
    entries, entry_sums, part_sums = book[by_sum], book.sum(axis=1)[by_sum], parts.sum(axis=1)
    index, distance = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    waiting = np.argsort(part_sums, kind="stable")

    def compare(which: np.ndarray, low: int, high: int) -> None:
        found = squared_distances(parts[which], entries[low:high])
        best = found.min(axis=1)
        first = np.where(found == best[:, None], by_sum[low:high], len(book)).min(axis=1)
        better = (best < distance[which]) | ((best == distance[which]) & (first < index[which]))
        index[which[better]], distance[which[better]] = first[better], best[better]

    def in_reach(which: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Parts whose next entry, ``gap`` further out by sum, may be as near as the best one."""
        return which[(gap <= 0) | (np.square(gap, dtype=np.float64) <= distance[which].astype(np.float64) * parts.shape[1] * (1 + 1e-12))]

    for at in range(0, len(parts), GROUP):
        group = waiting[at:at + GROUP]
        low = high = int(np.searchsorted(entry_sums, part_sums[group[len(group) // 2]]))
        below = above = group
        while below.size or above.size:
            below = in_reach(below, part_sums[below] - entry_sums[low - 1]) if low else below[:0]
            if below.size:
                compare(below, max(low - STEP, 0), low)
                low = max(low - STEP, 0)
            above = in_reach(above, entry_sums[high] - part_sums[above]) if high < len(book) else above[:0]
            if above.size:
                compare(above, high, high + STEP)
                high += STEP
    return index, distance


def learn_codebooks(vectors: DataFrame, components: int, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) that start from the vectors with the smallest ids.

    ``vectors`` has ``vec_id`` and ``components`` whole-number ``values`` a row; ``parts`` divides
    ``components``. Each round replaces every entry by the mean, rounded down, of the parts it is
    nearest to; unused entries stay. With fewer vectors than ``entries`` there are as many entries.
    """
    first = vectors.where("vec_id is not null").select("vec_id", "values").orderBy("vec_id", "values").limit(entries).collect()
    books = np.array([r["values"] for r in first], np.int64).reshape(len(first), parts, components // parts).swapaxes(0, 1)
    for _ in range(rounds if first else 0):

        def sums(batch: pa.RecordBatch, books: np.ndarray = books) -> np.ndarray:
            cut = np.split(as_matrix(batch.column("values"), components), parts, axis=1)
            return np.stack([sums_by(nearest_entries(part, book)[0], part, len(book)) for part, book in zip(cut, books)])

        total = summed(vectors.select("values"), sums, (parts, len(first), components // parts + 1))
        size = total[..., -1:]
        books = np.where(size > 0, total[..., :-1] // np.maximum(size, 1), books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (a byte for each part) and ``error`` (squared distance to the decoded vector) for ``values``.

    Codebooks have 256 entries at most. Other columns, ``vec_id`` included, stay as they are.
    """
    others = [f for f in vectors.schema.fields if f.name != "values"]
    components = books.shape[0] * books.shape[2]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = np.split(as_matrix(batch.column("values"), components), len(books), axis=1)
            found = [nearest_entries(part, book) for part, book in zip(cut, books)]
            codes = np.column_stack([index for index, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in others] + [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(d for _, d in found))],
                [f.name for f in others] + ["code", "error"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return vectors.mapInArrow(each, f"{schema}, code binary, error long")


def decode_vectors(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The vectors that rows of code bytes stand for."""
    return np.hstack([book[codes[:, i]] for i, book in enumerate(books)])
