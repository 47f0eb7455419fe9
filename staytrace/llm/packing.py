"""Packing token sequences into fixed windows by non-negative least squares.

Documents are cut into full windows and one shorter rest each. All ways to fill a window
exactly with up to three lengths are enumerated, and non-negative least squares finds how
often to use each so that the lengths add up to their histogram. Repeat counts are rounded
down, the few rests left over are packed greedily, and documents then look up their places.
Only the histogram, with one count per length, is planned on the driver.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staytrace.llm.storage import stored

WINDOW, END_ID = 2048, 1
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that the vocabulary has besides its merged ones; each is a single id wherever a text has it.
ADDED_TOKENS = {"<|endoftext|>": 50256}
#: Pieces of one length are ranked in so many groups, so that no task ranks them all.
SALTS = 64
STEPS = 100


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file (a token in base64 and its id per line)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)


@lru_cache(maxsize=1)
def load_patient_tokenizer(path: str) -> Tokenizer:
    """The same encoding from the vocabulary's JSON file, beside the rank file: slower, but it takes every text."""
    return Tokenizer.from_file(f"{path.removesuffix('.tiktoken')}.json")


def token_ids(text: str, tokenizer: str) -> list[int]:
    """The text's ids. ``tokenizer`` is the path of a rank file with the JSON file of the same name beside it."""
    try:
        return load_tokenizer(tokenizer).encode(text, allowed_special="all")
    except ValueError:  # the splitting pattern can't follow white space for over half a million characters
        return load_patient_tokenizer(tokenizer).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Each document's token ids and ``end_id``, cut every ``window`` ids.

    Returns ``doc_id, start, length, doc_tokens, ids``; ``ids`` holds little-endian unsigned
    32-bit numbers. ``tokenizer`` is a path that each executor can open. A text's
    ``ADDED_TOKENS`` get their own ids; a null text is empty and has only ``end_id``.
    """
    width = 4 * window

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, start, total, ids = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                tokens = np.array([*token_ids(text or "", tokenizer), end_id], "<u4").tobytes()
                for cut in range(0, len(tokens), width):
                    at.append(row)
                    start.append(cut // 4)
                    total.append(len(tokens) // 4)
                    ids.append(tokens[cut:cut + width])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(start, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")


def window_fillings(window: int) -> np.ndarray:
    """All ``(a, b, c)`` with ``a >= b >= c >= 0`` and ``a, b > 0`` that add up to ``window``."""
    a, b = np.meshgrid(np.arange(1, window), np.arange(1, window), indexing="ij")
    c = window - a - b
    return np.stack([a, b, c], -1)[(a >= b) & (b >= c) & (c >= 0)]


def repeat_counts(counts: np.ndarray, fillings: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative repeats of ``fillings`` whose lengths come nearest to ``counts`` in least squares.

    Accelerated projected gradient steps on the sparse system; ``counts[n]`` is how many
    pieces have length n.
    """
    goal = counts / max(counts.max(), 1)
    used = lambda x: sum(np.bincount(fillings[:, k], x, len(goal)) for k in range(3)) * (np.arange(len(goal)) > 0)
    pull = lambda r: r[fillings].sum(axis=1)
    vector = np.ones(len(fillings))
    for _ in range(20):
        vector = pull(used(vector))
        size = np.linalg.norm(vector)
        vector /= size
    x = ahead = np.zeros(len(fillings))
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(ahead - pull(used(ahead) - goal) / size, 0)
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x * max(counts.max(), 1)


def plan_windows(counts: np.ndarray, window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """How to fill windows with ``counts[n]`` pieces of each length n: ``(lengths, repeats)``.

    Every piece is used exactly once. What rounding leaves goes, longest first, into the
    open window with the least room that still holds it.
    """
    left, plan = counts.astype(np.int64).copy(), []
    if left[window]:
        plan.append(((window,), int(left[window])))
        left[window] = 0
    if left.any():
        fillings = window_fillings(window)
        repeats = np.floor(repeat_counts(left[:window], fillings) + 1e-6).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
            lengths = tuple(int(n) for n in fillings[i] if n)
            most = min(int(left[n]) // lengths.count(n) for n in lengths)
            if n := min(int(repeats[i]), most):
                plan.append((lengths, n))
                for length in lengths:
                    left[length] -= n
    open_: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))  # by room left
    for length in range(window - 1, 0, -1):
        while left[length]:
            room = min((r for r in open_ if r >= length), default=None)
            held, n = next(iter(open_[room].items())) if room else ((), int(left[length]))
            n = min(n, int(left[length]))
            if room:
                open_[room][held] -= n
                if not open_[room][held]:
                    del open_[room][held]
                if not open_[room]:
                    del open_[room]
            open_[(room or window) - length][(*held, length)] += n
            left[length] -= n
    return plan + [(held, n) for windows in open_.values() for held, n in windows.items()]


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its window, and its place in it.

    ``pieces`` has ``doc_id``, ``start``, ``length`` (1 to ``window``) and any other columns,
    which are kept. Windows are filled without gaps from 0, and their numbers may have gaps; rows are packed as often as they
    come. Input columns named like the two new ones are replaced.
    """
    every = stored(pieces.drop("sequence_id", "offset"))
    pieces = every.where(F.col("length") < window)
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS))
    groups = pieces.groupBy("length", salt.alias("salt")).count().collect()  # a row for each length and salt at most
    counts, before = np.zeros(window + 1, np.int64), np.zeros((window + 1, SALTS), np.int64)
    for length, group, n in groups:
        before[length, group] = n
        counts[length] += n
    before = before.cumsum(axis=1) - before
    runs, first = defaultdict(list), 0  # by length: (ranks so far, first sequence, offset)
    ranked = np.zeros(window + 1, np.int64)
    for lengths, n in plan_windows(counts, window):
        offset = 0
        for length in lengths:
            runs[length].append((int(ranked[length]), first, offset))
            ranked[length] += n
            offset += length
        first += n
    starts = {length: np.array(rows, np.int64).T for length, rows in runs.items()}

    def placed(length, salt, nth):
        out = np.empty((len(length), 2), np.int64)
        lengths, rank = length.to_numpy(), before[length, salt] + nth.to_numpy() - 1
        for n in np.unique(lengths):
            own = lengths == n
            rank_from, sequence, offset = starts[int(n)]
            run = np.searchsorted(rank_from, rank[own], side="right") - 1
            out[own] = np.stack([sequence[run] + rank[own] - rank_from[run], offset[run]], -1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    place = F.pandas_udf(placed, "sequence_id long, offset long")
    order = Window.partitionBy("length", salt).orderBy("doc_id", "start")
    ranked = pieces.select(F.struct("*").alias("piece"), "length", salt.alias("salt"), F.row_number().over(order).alias("nth"))
    rests = ranked.select("piece", place("length", "salt", "nth").alias("place")).select("piece.*", "place.*")
    # A full window needs no more than a number of its own, so its piece stays where it is.
    full = every.where(F.col("length") == window).withColumns({"sequence_id": F.monotonically_increasing_id() + first, "offset": F.lit(0).cast("long")})
    return full.unionByName(rests)
