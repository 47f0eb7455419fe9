"""Near-duplicate lines within a few edits, by a segment-partition join.

A line within T edits of another contains at least one of the other's T + 1 segments unchanged
and nearly in place. Lines of about the same length have segments of the same size at the same
places from their nearer end, so that few substrings of each line are enough for both of a pair
to find each other. Crowded groups, such as copies of one line with a word changed here and there,
are divided by where their lines depart from a central one, or by how they begin or end. Lines that meet are verified by
their edit distance. Texts stay where they are until lines meet: before that, only hashes are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.llm.components import connected_components
from staytrace.llm.storage import stored

#: Edits between near duplicates by the longer line's length: ``(least characters, edits)``. Below the
#: first, one edit would be over a fifth of the line, so such lines must be equal.
EDITS = ((5, 1), (20, 2), (100, 3))
#: Seed with which built-in ``xxhash64`` hashes text.
SEED = 42
#: Bits of the filter that picks the lines to fetch, and rows matched at a time.
FILTER_BITS, BLOCK = 22, 1 << 20
#: Lines that share a segment are divided further if they are more than this. Their central line is
#: looked for among so many of them, which has no influence on the links. A group may be divided so many times.
CROWD, CANDIDATES, DIVISIONS = 64, 1024, 3
#: Places of a central line are told apart by stretches of at least so many characters, and at most so many stretches.
STRETCH, STRETCHES = 8, 64
#: The bits of a sketch that stand for kinds of characters.
BITS = np.uint32(1) << np.arange(32, dtype=np.uint32)


def edits_allowed(length: int, steps: Sequence[tuple[int, int]] = EDITS) -> int:
    return max((edits for least, edits in steps if length >= least), default=0)


def length_classes(length: int, steps: Sequence[tuple[int, int]] = EDITS) -> set[tuple[int, int]]:
    """``(least length, edits)`` of the classes in which a line meets all others within the edits allowed.

    A pair meets in the class of its longer line, so a line just below a class belongs to that one too.
    """
    found = set()
    for longer in range(length, length + max(edits for _, edits in steps) + 1):
        if longer - length <= (edits := edits_allowed(longer, steps)) > 0:
            least = max(at for at, _ in steps if at <= longer)
            while (more := least + max(1, least // 5)) <= longer:
                least = more
            found.add((least, edits))
    return found


def segments(length: int, least: int, edits: int) -> Iterator[tuple[int, int, int]]:
    """``(segment, start, size)`` of a line's substrings, one of which every line within ``edits`` shares.

    Of ``edits + 1`` segments, the first half lies at fixed places from the line's start and the
    second half at fixed places from its end. One of the halves has fewer edits than segments, so
    one of its segments is unchanged and has moved by at most the number of segments outside it.
    It is cut shorter by so many characters and also taken that much later: whichever line
    has it later then shares a substring with the other.
    """
    size = max(least - edits, 0) // (edits + 1)
    for i in range(edits + 1):
        moves = min(i, edits - i)
        start = i * size if i <= edits - i else length - (edits - i + 1) * size
        yield from ((i, start + by, max(size - moves, 0)) for by in range(moves + 1))


def shared_run(a: str, i: int, b: str, j: int) -> int:
    """How many characters of ``a`` from ``i`` on equal those of ``b`` from ``j`` on."""
    low, high = 0, min(len(a) - i, len(b) - j)
    if a[i:i + high] == b[j:j + high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[i + low:i + middle] == b[j + low:j + middle]:
            low = middle
        else:
            high = middle
    return low


def followed(a: str, b: str) -> Iterator[dict[int, int]]:
    """For no edit, one edit, two and so on: how far into ``a`` each diagonal can be followed.

    A diagonal is named by how much further on a place in ``b`` is than its place in ``a``.
    """
    reach, edits = {0: shared_run(a, 0, b, 0)}, 0
    while True:
        yield reach
        before, reach, edits = reach, {}, edits + 1
        for by in range(-edits, edits + 1):
            at = min(max(before.get(by, -2) + 1, before.get(by + 1, -2) + 1, before.get(by - 1, -2)), len(a), len(b) - by)
            if at >= max(0, -by):
                reach[by] = at + shared_run(a, at, b, at + by)


def edit_distance(a: str, b: str, most: int) -> int:
    """Levenshtein distance of ``a`` and ``b``, or ``most + 1`` if it is more than ``most``."""
    if abs(len(a) - len(b)) > most:
        return most + 1
    return next((edits for edits, reach in zip(range(most + 1), followed(a, b)) if reach.get(len(b) - len(a)) == len(a)), most + 1)


def departures(line: str, centre: str, edits: int) -> range:
    """Stretches of ``centre`` from where ``line`` first differs to where it has differed by more than ``edits``.

    If another line is within ``edits`` of this one, it follows the centre with ``edits`` edits at
    least as far as this one does with none, and the reverse. So both have a stretch in common.
    """
    ends = [max(at + by for by, at in reach.items()) for _, reach in zip(range(edits + 1), followed(line, centre))]
    size = max(STRETCH, -(-len(centre) // STRETCHES))
    return range(ends[0] // size, ends[-1] // size + 1)


def openings(line: str, edits: int) -> list[int]:
    """Hashes of short substrings from the start of ``line``, one of which every line within ``edits`` shares.

    Of ``edits + 1`` segments, the first that has no more edits up to its end than segments before it
    is unchanged, and has moved by at most their number. It is cut and repeated as in ``segments``.
    """
    size = 2 << edits
    return [xxhash.xxh64_intdigest(line[i * size + by:(i + 1) * size + by - i].encode(), i) for i in range(edits + 1) for by in range(i + 1)]


def sketch(line: str, span: int) -> tuple[int, int]:
    """For 32 kinds of characters, whether a line's start and its end have an odd number of them.

    Start and end are ``span`` characters together; the start is a third of them in the first
    sketch and two thirds in the second. An edit changes at most two bits of each sketch.
    """
    bits = BITS[np.frombuffer(line.encode("utf-32-le"), np.uint32) & 31]
    odd = lambda part: int(np.bitwise_xor.reduce(part))
    first, second = span // 3, span - span // 3
    return tuple(odd(bits[:cut]) << 32 | odd(bits[len(bits) - span + cut:]) for cut in (first, second))


def _signatures(lines: DataFrame, steps: Sequence[tuple[int, int]]) -> DataFrame:
    """``signature, edits, line_id, early, late``: hashes of the segments of each line of ``lines`` (``line``), the edits they allow for, and its sketches."""
    most = max(edits for _, edits in steps)

    def plan(length: int) -> list[tuple[int, int, list[tuple[int, int, int]]]]:
        """``(edits, span, [(seed, start, end)])`` for each class of the length: the substrings to hash."""
        return [(edits, max(least - edits, 0), [((least * (most + 1) + edits) * (most + 1) + i, start, start + size) for i, start, size in segments(length, least, edits)])
                for least, edits in length_classes(length, steps)]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, plans = xxhash.xxh64_intdigest, {}
        for batch in batches:
            found, allowed, about = [], [], []
            for line in set(batch.column("line").to_pylist()):
                if (n := len(line)) not in plans:
                    plans[n] = plan(n)
                for edits, span, parts in plans[n]:
                    found += [digest(line[start:end].encode(), seed) for seed, start, end in parts]
                    allowed += [edits] * len(parts)
                    about += [(digest(line.encode(), SEED), *sketch(line, span))] * len(parts)
            longs = [np.array(found, np.uint64), *np.array(about, np.uint64).reshape(-1, 3).T]
            signature, *rest = (pa.array(np.ascontiguousarray(x).view(np.int64)) for x in longs)
            yield pa.RecordBatch.from_arrays([signature, pa.array(allowed, pa.int8()), *rest], ["signature", "edits", "line_id", "early", "late"])

    return lines.select("line").mapInArrow(each, "signature long, edits byte, line_id long, early long, late long").withColumn("passing", F.lit(0).cast("byte"))


def _meetings(signatures: DataFrame, crowd: int | None = None) -> DataFrame:
    """``a, b``: distinct pairs of lines that share a signature, have like sketches and have no bit of ``passing`` in common.

    Signatures of more than ``crowd`` lines form no pairs. Each of their lines is a row without ``b``,
    with its columns of ``signatures``, the ``size`` of the group and whether it is its ``central`` line.
    """
    schema = "a long, b long, signature long, edits byte, early long, late long, passing byte, size long, central boolean"
    names = [column.split()[0] for column in schema.split(", ")]

    def rows(a: np.ndarray, b: np.ndarray | None, *others: np.ndarray) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.int8(), pa.int64(), pa.int64(), pa.int8(), pa.int64(), pa.bool_()
        columns = [pa.nulls(len(a), kind) if c is None else pa.array(c, kind) for c, kind in zip((b, *(others or [None] * 7)), kinds)]
        return pa.RecordBatch.from_arrays([pa.array(a), *columns], names)

    def matched(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, edits, line, early, late, passing = (table[c].to_numpy() for c in ("signature", "edits", "line_id", "early", "late", "passing"))
        order = np.lexsort((line, key))
        order = order[np.append(True, (np.diff(key[order]) != 0) | (np.diff(line[order]) != 0))[:len(key)]]
        key, edits, line, early, late = key[order], edits[order], line[order], early.view(np.uint64)[order], late.view(np.uint64)[order]
        passing = passing[order]
        starts = np.flatnonzero(np.append(True, np.diff(key) != 0)[:len(key)])
        sizes = np.diff(np.append(starts, len(key)))
        crowded = np.repeat(sizes > (len(key) if crowd is None else crowd), sizes)
        if crowded.any():
            central = np.zeros(len(key), bool)
            for start, size in zip(starts[crowded[starts]], sizes[crowded[starts]]):
                some = slice(start, start + min(size, CANDIDATES))
                bits = np.unpackbits(np.stack([early[some], late[some]], 1).view(np.uint8), axis=1)
                central[start + np.argmin((bits != (2 * bits.sum(0) > len(bits))).sum(1))] = True
            columns = key, edits, early.view(np.int64), late.view(np.int64), passing, np.repeat(sizes, sizes), central
            yield rows(line[crowded], None, *(c[crowded] for c in columns))
        at, step = np.flatnonzero(~crowded), 0
        while at.size:
            step += 1
            at = at[at + step < len(key)]
            at = at[key[at] == key[at + step]]
            met = at[passing[at] & passing[at + step] == 0]
            for bits in (early, late):
                met = met[np.bitwise_count(bits[met] ^ bits[met + step]) <= 2 * edits[met]]
            if met.size:
                ends = line[met], line[met + step]
                yield rows(np.minimum(*ends), np.maximum(*ends))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK:
                table = pa.Table.from_batches(held).combine_chunks()
                whole = int(np.searchsorted(table["signature"].to_numpy(), table["signature"][-1].as_py()))
                yield from matched(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield from matched(pa.Table.from_batches(held))

    return signatures.repartition("signature").sortWithinPartitions("signature").mapInArrow(each, schema).distinct()


def _divided(crowded: DataFrame, texts: DataFrame, division: int = 0) -> DataFrame:
    """Signatures that divide the groups of ``crowded`` without parting lines within the edits allowed.

    Each group is divided in the way that leaves the fewest pairs: by where its lines depart from
    the central one or by their openings, from the start or from the end. A group that would hardly
    become smaller keeps its signature. Where a line has departed before, it has the bit of this
    ``division`` in ``passing``: two such lines also meet where the later of them departs.
    """
    kept = ["signature", "edits", "line_id", "early", "late", "passing", "size"]
    lines = crowded.withColumnRenamed("a", "line_id").join(texts, "line_id")
    centres = lines.where("central").select("signature", F.col("line").alias("centre"))

    def parts_of(line: str, centre: str, edits: int) -> list[tuple[int, int, int]]:
        ways = departures(line, centre, edits), departures(line[::-1], centre[::-1], edits), openings(line, edits), openings(line[::-1], edits)
        return [(way, part, way < 2 and part > parts[0]) for way, parts in enumerate(ways) for part in set(parts)]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [parts_of(*x) for x in zip(*(batch.column(c).to_pylist() for c in ("line", "centre", "edits")))]
            rows = batch.select(kept).take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found])))
            ways, parts, later = np.array([x for xs in found for x in xs], np.uint64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ways.astype(np.int8)), pa.array(parts.astype(np.int64)), pa.array(later.astype(bool))], [*kept, "way", "part", "later"])

    parts = stored(lines.join(centres, "signature").select(*kept, "line", "centre").mapInArrow(
        each, "signature long, edits byte, line_id long, early long, late long, passing byte, size long, way byte, part long, later boolean"))
    sizes = parts.groupBy("signature", "way", "part").agg(F.count(F.lit(1)).cast("double").alias("n"), F.count_if("later").alias("n_later"), F.first("size").alias("size"))
    pairs = sizes.groupBy("signature", "way").agg((F.sum(F.col("n") * F.col("n") - F.col("n_later") * F.col("n_later")) / F.pow(F.first("size"), F.lit(2))).alias("share"))
    best = pairs.groupBy("signature").agg(F.min(F.struct("share", "way")).alias("best")).select("signature", "best.*")
    signature = F.when(F.col("share") < 0.7, F.xxhash64("signature", "way", "part")).otherwise(F.col("signature"))
    passing = F.when((F.col("share") < 0.7) & F.col("later"), F.col("passing").bitwiseOR(F.lit(1 << division))).otherwise(F.col("passing"))
    return parts.join(best, ["signature", "way"]).select(signature.alias("signature"), "edits", "line_id", "early", "late", passing.cast("byte").alias("passing")).distinct()


def line_links(lines: DataFrame, steps: Sequence[tuple[int, int]] = EDITS) -> DataFrame:
    """``a, b``: hashes of all pairs of different lines of ``lines`` (``line``) within the edits that ``steps`` allow."""
    lines = lines.where(F.length("line") >= min(least - edits for least, edits in steps))
    found = stored(_meetings(_signatures(lines, steps), CROWD))
    ends = found.select(F.explode(F.array("a", "b")).alias("line_id")).where("line_id is not null").distinct()
    slot = lambda c: F.shiftrightunsigned(c, 64 - FILTER_BITS)
    wanted = np.zeros(1 << FILTER_BITS, bool)  # a filter of fixed size: it lets few other lines pass
    wanted[ends.select(slot("line_id").cast("int").alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(wanted[batch.column("line_id").to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)]))

    named = lines.select(F.xxhash64("line").alias("line_id"), "line")
    texts = stored(named.mapInArrow(fetched, "line_id long, line string").distinct().join(ends, "line_id"))
    met = found.where("b is not null").select("a", "b")
    for left in reversed(range(DIVISIONS)):
        found = stored(_meetings(_divided(found.where("b is null"), texts, left), CROWD if left else None))
        met = met.unionByName(found.where("b is not null").select("a", "b"))
    pairs = met.distinct().join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("line_a").to_pylist(), batch.column("line_b").to_pylist())
            near = [edit_distance(a, b, most) <= most for a, b in pairs for most in (edits_allowed(max(len(a), len(b)), steps),)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.select("a", "b", "line_a", "line_b").mapInArrow(verified, "a long, b long").distinct()


def duplicate_lines(docs: DataFrame, steps: Sequence[tuple[int, int]] = EDITS) -> DataFrame:
    """Each line of ``docs`` (``doc_id``, ``text``) that has a character, with its class of near duplicates.

    Returns ``doc_id, line_no`` (from 0), ``line_id`` (a 64-bit hash of the line), ``class_id``
    (the smallest ``line_id`` that links within ``steps`` lead to), ``n_links`` (other
    texts linked to this one), ``class_lines`` (lines in the class) and ``kept`` (whether it is
    its class's first line by document and number). Null texts have no lines; repeated rows
    repeat theirs. ``steps`` tells how many edits make a link, by the longer line's length.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where("line <> ''")
    links = stored(line_links(lines, steps))
    each = lines.select("doc_id", "line_no", F.xxhash64("line").alias("line_id"))
    known = each.groupBy("line_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"))
    degree = links.select(F.explode(F.array("a", "b")).alias("line_id")).groupBy("line_id").agg(F.count(F.lit(1)).alias("n_links"))
    classes = connected_components(links).select(F.col("node").alias("line_id"), "component").join(degree, "line_id")
    known = known.join(classes, "line_id", "left").select("line_id", "first", "n", F.coalesce("component", "line_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    linked = known.where("n_links > 0").groupBy("class_id").agg(F.min("first").alias("class_first"), F.sum("n").alias("class_lines"))
    known = known.join(linked, "class_id", "left").select(
        "line_id", "class_id", "n_links", F.coalesce("class_lines", "n").alias("class_lines"), F.coalesce("class_first", "first").alias("first"))
    return each.join(known, "line_id").select(
        "doc_id", "line_no", "line_id", "class_id", "n_links", "class_lines",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("line_no") == F.col("first.line_no"))).alias("kept"))


def without_duplicate_lines(docs: DataFrame, steps: Sequence[tuple[int, int]] = EDITS) -> DataFrame:
    """``doc_id, text`` of ``docs`` with only the first line of each class; other lines are cut out."""
    dropped = duplicate_lines(docs, steps).where("not kept").groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))
    stays = lambda line, no: ~F.array_contains(F.coalesce("dropped", F.array().cast("array<int>")), no)
    return docs.select("doc_id", "text").join(dropped, "doc_id", "left").select("doc_id", F.array_join(F.filter(F.split("text", "\n"), stays), "\n").alias("text"))
