"""Near-duplicate texts by SimHash fingerprints and tables of distances to pivots.

Two fingerprints within three bits agree on at least three of six bit blocks, so every link
lies in one of the twenty tables that group distinct fingerprints by three blocks. Inside a
group, each fingerprint's distances to fixed pivot fingerprints are computed once. By the
triangle inequality two fingerprints are at least as far apart as any of their pivot
distances differ, so most pairs are discarded by the largest difference. Survivors are
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staytrace.llm.components import connected_components
from staytrace.llm.storage import rows_that_stay, stored

SHINGLE_WORDS, MAX_BITS, HASH_SEED = 3, 3, 42
#: Reference fingerprints; any fixed set is right, random ones tell pairs apart best.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
#: Shingles hashed at a time, and rows of a table compared at a time.
SHINGLE_BLOCK, TABLE_BLOCK = 1 << 15, 1 << 19
#: Fingerprints of a group from which it is divided again by the bits in which they differ.
CROWD = 2_000


def fingerprint(text: str | bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles: a bit is set if over half the shingle hashes set it.

    A-Z are lower-cased and words are runs of ``[^\\x20\\x09-\\x0D]``. A text with fewer words
    than a shingle is one shingle; a text without words, or null, has fingerprint zero.
    """
    words = (text.encode() if isinstance(text, str) else text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    while block := [xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, SHINGLE_BLOCK)]:
        ones += np.unpackbits(np.array(block, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes())


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` (the 64 bits as a signed long) of every row of ``docs``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch.column("text").cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(each, f"doc_id {id_type}, text_hash long, fingerprint long")


def block_masks(max_bits: int = MAX_BITS, among: int = (1 << 64) - 1) -> list[int]:
    """Masks of ``max_bits`` of ``2 * max_bits`` blocks: texts within ``max_bits`` agree under at least one.

    The blocks divide the bits of ``among``, in which alone the texts differ.
    """
    bits = [1 << i for i in range(64) if among >> i & 1]
    edges = np.linspace(0, len(bits), 2 * max_bits + 1).astype(int).tolist()
    return [sum(c) for c in combinations([sum(bits[a:b]) for a, b in zip(edges, edges[1:])], max_bits)]


def _linked(key: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked rows of equal ``key``: enough links to connect all that are within ``max_bits``.

    Rows are sorted by key and first pivot distance, and each is compared with the next one,
    the one after that, and so on while the first pivot allows a link. Pairs already
    connected are skipped, so links never outnumber rows, and a group is left once all of it
    is connected. A crowded group is first divided by blocks of the bits in which it differs.
    """
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    root, links = np.arange(len(key)), []

    def find(i: np.ndarray) -> np.ndarray:
        while (up := root[root[i]]).tobytes() != (now := root[i]).tobytes():
            root[i] = up
        return now

    def compare(rows: np.ndarray, key: np.ndarray) -> None:
        order = np.lexsort((table[rows, 0], key))
        rows, key = rows[order], key[order]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        sizes = np.diff(np.append(starts, len(key)))
        group, divided = np.repeat(np.arange(len(starts)), sizes), np.zeros(len(starts), bool)
        for g in np.flatnonzero(sizes > CROWD).tolist():
            crowd = rows[starts[g]:starts[g] + sizes[g]]
            among = int(np.bitwise_or.reduce(bits[crowd] ^ bits[crowd[0]]))
            if among.bit_count() >= 2 * max_bits > 0:
                divided[g] = True
                for mask in block_masks(max_bits, among):
                    compare(crowd, bits[crowd] & np.uint64(mask))
        apart = np.bincount(np.unique(np.stack([group, find(rows)]), axis=1)[0], minlength=len(starts))  # parts not yet connected
        apart[divided] = 1
        at, step = np.arange(len(rows)), 0
        while at.size:
            step += 1
            at = at[(at + step < len(rows)) & (apart[group[at]] > 1)]
            at = at[group[at] == group[at + step]]
            at = at[table[rows[at + step], 0] - table[rows[at], 0] <= max_bits]
            i = at[find(rows[at]) != find(rows[at + step])]
            a, b = rows[i], rows[i + step]
            near = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
            near[near] = np.bitwise_count(bits[a[near]] ^ bits[b[near]]) <= max_bits
            for g, x, y in zip(group[i[near]].tolist(), a[near].tolist(), b[near].tolist()):
                low, high = sorted(find(np.array([x, y])).tolist())
                if low != high:
                    root[high] = low
                    apart[g] -= 1
                    links.append((x, y))

    compare(np.arange(len(key)), key)
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between the ``rep`` of distinct fingerprints (``fingerprint, rep``) within ``max_bits`` bits.

    All linked fingerprints are connected by the returned links, though not each by its own.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part"))
                     for i, m in enumerate(np.array(block_masks(max_bits), np.uint64).view(np.int64).tolist())])
    spread = prints.select("rep", "fingerprint", F.explode(keys).alias("key")).select("rep", "fingerprint", F.xxhash64("key.mask", "key.part").alias("key"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compared(table: pa.Table) -> pa.RecordBatch:
            rep = table["rep"].to_numpy()
            a, b = _linked(table["key"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(rep[a]), pa.array(rep[b])], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TABLE_BLOCK:
                table = pa.Table.from_batches(held).combine_chunks()
                whole = int(np.searchsorted(table["key"].to_numpy(), table["key"][-1].as_py()))
                if whole:
                    yield compared(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield compared(pa.Table.from_batches(held))

    return spread.repartition("key").sortWithinPartitions("key").mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id`` for each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_bits`` differing
    bits lead to. Equal texts, and all texts without words, have equal fingerprints. Repeated
    rows are returned as often as they come; rows without an id have none and link nothing.
    """
    each = stored(fingerprints(docs, shingle))
    prints = each.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("rep"))
    components = connected_components(fingerprint_links(prints, max_bits))
    named = prints.join(components, prints.rep == components.node, "left").select("fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return each.join(named, "fingerprint", "left").select(
        "doc_id", "text_hash", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def as_hex(bits: Column) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` of each component, with all its columns: the one with the smallest ``doc_id``.

    Rows are judged by their own texts, also where several have the same id. Among rows of that
    id in a component, one text stays, always the same. Rows without an id stay.
    """
    each = stored(near_duplicates(docs, shingle, max_bits))
    first = each.where("doc_id = component_id").groupBy("component_id").agg(F.min("text_hash").alias("first_hash"))
    stays = F.coalesce((F.col("doc_id") == F.col("component_id")) & (F.col("text_hash") == F.col("first_hash")), F.lit(False))
    fates = (each.where("doc_id is not null").groupBy("doc_id", "text_hash", "component_id").agg(F.count(F.lit(1)).alias("copies"))
             .join(first, "component_id").select("doc_id", F.col("text_hash").alias("key"), stays.alias("stays"), "copies"))
    return rows_that_stay(docs, F.xxhash64("text"), fates)
