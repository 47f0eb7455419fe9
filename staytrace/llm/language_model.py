"""Language-model scores by prediction by partial matching (PPM).

A trie of byte contexts is counted over all training texts. The next byte is predicted from
the longest known context; if that context has never seen it, the model escapes to the next
shorter one, leaving out the bytes that the longer one would have predicted (symbol
exclusion). The escape estimate is the number of distinct bytes a context has seen (method C).
A text's score is the sum over its bytes, that is, its code length under the pretrained trie.

Every context of the training texts counts, however rare. The trie is stored as a table of
its longest contexts and grows with the corpus. Bytes whose context is common are scored in
memory; the others are joined to the table by the end of their context, where one task finds
all contexts that they can escape to.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytrace.llm.storage import stored

#: Bytes of context; with the next byte they fit six bytes of a 64-bit number.
DEPTH = 5
#: Bytes at the end of a context by which the stored trie is partitioned. Shorter contexts are
#: in memory: there are at most 256 to this power of them with their next byte.
ENDING = 3
#: Least share of all training bytes for a context with its next byte, and of all training
#: tokens for a token, to be looked up in memory; all others are joined.
COMMON_BYTES, COMMON_SHARE = 2.0**-22, 2.0**-20
#: Bytes coded or looked up at a time, and distinct entries held before they are handed on.
BLOCK, HELD = 1 << 19, 2_000_000
#: Texts scored together; a row's number must fit in 16 bits.
ROWS = 1 << 10
#: Ends each text, and stands for what comes before it.
END = "\n"


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of ``ROWS`` texts, which bounds what their codes take in memory."""
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


def split_words(text: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Each text's runs of ``[^\\x20\\x09-\\x0D]`` with A-Z lower-cased, and their number.

    A text without words has one empty string in its list, and counts zero.
    """
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(text.cast(pa.string()), "")))
    lists = pc.ascii_split_whitespace(plain)
    return lists, np.diff(lists.offsets.to_numpy()).astype(np.int64) - pc.equal(plain, "").to_numpy(zero_copy_only=False)


def coded_bytes(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of ``(codes, rows)``: each byte with the ``DEPTH`` bytes before it, and its text's number.

    A text is its words with single spaces between them and ``END`` after them. Long texts are
    spread over several blocks.
    """
    written = pc.binary_join_element_wise(END * DEPTH, pc.binary_join(lists, " "), END, "").cast(pa.large_binary())
    offsets = np.frombuffer(written.buffers()[1], np.int64)[written.offset:written.offset + len(written) + 1]
    data, u = np.frombuffer(written.buffers()[2] or b"", np.uint8), np.uint64
    for at in range(0, offsets[-1] if len(written) else 0, BLOCK):
        end = min(at + BLOCK, offsets[-1])
        part = data[max(at - DEPTH, 0):end].astype(u)
        two = (part[:-1] << u(8)) | part[1:]
        four = (two[:-2] << u(16)) | two[2:]
        codes = (four[:-2] << u(16)) | two[4:]
        place = np.arange(end - len(codes), end)
        rows = np.repeat(np.arange(len(written)), np.diff(np.clip(offsets, end - len(codes), end)))
        inside = place - offsets[rows] >= DEPTH
        yield codes[inside], rows[inside]


@dataclass(frozen=True)
class Depth:
    """Contexts of one length, and the bytes seen after them, both sorted.

    ``total`` and ``escape`` are a context's weight and the part of it that means "none of the
    seen bytes". ``left_total`` and ``left_escape`` are the same for the next shorter context
    once this one's bytes are excluded.
    """

    contexts: np.ndarray
    total: np.ndarray
    escape: np.ndarray
    left_total: np.ndarray
    left_escape: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys if len(table) else np.zeros(len(keys), bool))


def _grouped_lookup(table: np.ndarray, codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """``codes`` and their ``rows`` in order, their places in ``table``, and whether they are there; equal codes are looked up once."""
    packed = np.sort((codes << np.uint64(16)) | rows.astype(np.uint64))
    codes = packed >> np.uint64(16)
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    times = np.diff(np.append(first, len(codes)))
    place, seen = _lookup(table, codes[first])
    return codes, (packed & np.uint64(0xFFFF)).astype(np.int64), np.repeat(place, times), np.repeat(seen, times)


@dataclass(frozen=True)
class ByteModel:
    """The context trie, by length of context from none to ``DEPTH``."""

    depths: list[Depth]

    def log10_probability(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each code's last byte after the bytes before it."""
        out, todo = np.zeros(len(codes)), np.arange(len(codes))
        total, escape = np.zeros((2, len(codes)))  # of the context that is next, once one has been escaped from
        escaped = np.zeros(len(codes), bool)
        for n in range(len(self.depths) - 1, -1, -1):
            depth, pair = self.depths[n], codes[todo] & np.uint64((1 << (8 * n + 8)) - 1)
            place, seen = _lookup(depth.pairs, pair)
            at, known = _lookup(depth.contexts, pair >> np.uint64(8))
            if not known.any():
                continue
            weight = np.where(escaped[todo], total[todo], depth.total[at])
            leave = np.where(escaped[todo], escape[todo], depth.escape[at])
            out[todo[seen]] += np.log10(depth.counts[place[seen]] / weight[seen])
            missed = known & ~seen & (leave > 0)
            out[todo[missed]] += np.log10(leave[missed] / weight[missed])
            left = known & ~seen
            total[todo[left]], escape[todo[left]] = depth.left_total[at[left]], depth.left_escape[at[left]]
            escaped[todo[left]] = True
            todo = todo[~seen]
        out[todo] -= np.log10(np.where(escaped[todo], total[todo], 256))
        return out


def grow_trie(codes: np.ndarray, counts: np.ndarray, shorter: Sequence[Depth] = (), depth: int = DEPTH) -> list[Depth]:
    """The contexts of ``codes`` that are longer than those of ``shorter``, up to ``depth`` bytes.

    ``codes`` has every code that ends in one of the contexts, with its count.
    """
    depths = list(shorter)
    for n in range(len(depths), depth + 1):
        pairs, which = np.unique(codes & np.uint64((1 << (8 * n + 8)) - 1), return_inverse=True)
        seen = np.bincount(which, counts, len(pairs))
        contexts, owner, distinct = np.unique(pairs >> np.uint64(8), return_inverse=True, return_counts=True)
        sums = lambda x: np.bincount(owner, x, len(contexts))
        if n:
            up, mask = depths[n - 1], np.uint64((1 << (8 * n)) - 1)
            at = np.searchsorted(up.contexts, contexts & (mask >> np.uint64(8)))
            excluded = sums(up.counts[np.searchsorted(up.pairs, pairs & mask)])
            left_total, left_escape = up.total[at] - excluded - distinct, up.escape[at] - distinct
        else:
            left_total, left_escape = 256.0 - distinct, 0.0 * distinct
        depths.append(Depth(contexts, sums(seen) + distinct, distinct.astype(float), left_total, left_escape, pairs, seen))
    return depths[len(shorter):]


def count_contexts(training: DataFrame) -> DataFrame:
    """``ending, code, n, weight``: every code in the whole texts of ``training`` (``text``), and its count.

    ``ending`` is the end of its context, and ``weight`` the context's count and distinct next bytes.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        out = lambda: pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), pa.array(counts)], ["code", "n"])
        for part in _parts(batches):
            for codes, _ in coded_bytes(split_words(part.column("text"))[0]):
                new, n = np.unique(codes, return_counts=True)
                at, old = _lookup(held, new)
                counts[at[old]] += n[old]
                at = np.searchsorted(held, new[~old])
                held, counts = np.insert(held, at, new[~old]), np.insert(counts, at, n[~old])
                if len(held) > HELD:
                    yield out()
                    held, counts = held[:0], counts[:0]
        yield out()

    ending = F.shiftright("code", 8).bitwiseAND(F.lit((1 << (8 * ENDING)) - 1))
    counted = (training.select("text").mapInArrow(each, "code long, n long").withColumn("ending", ending).repartition("ending")
               .groupBy("ending", "code").agg(F.sum("n").alias("n")))
    context = Window.partitionBy("ending", F.shiftright("code", 8))
    return counted.withColumn("weight", F.sum("n").over(context) + F.count(F.lit(1)).over(context))


def _codes(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.select("code", "n").toArrow()
    return table["code"].to_numpy().view(np.uint64), table["n"].to_numpy()


def learn_bytes(training: DataFrame) -> ByteModel:
    """The whole trie of ``training`` in memory, for texts that one process can hold."""
    return ByteModel(grow_trie(*_codes(count_contexts(training))))


def score_codes(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """``code, score``: log10 of the probability of each distinct ``code`` of ``asked`` under ``counts``."""
    short = counts.groupBy(F.col("code").bitwiseAND(F.lit((1 << (8 * ENDING)) - 1)).alias("code")).agg(F.sum("n").alias("n"))
    shared = asked.sparkSession.sparkContext.broadcast(grow_trie(*_codes(short), depth=ENDING - 1))

    def scored(table: pa.Table) -> Iterator[pa.RecordBatch]:
        codes, n = table["code"].to_numpy().view(np.uint64), table["n"].to_numpy()
        if len(wanted := codes[n == 0]):
            model = ByteModel([*shared.value, *grow_trie(codes[n > 0], n[n > 0], shared.value)])
            yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(model.log10_probability(wanted))], ["code", "score"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            rows += batch.num_rows
            last = batch["ending"][-1].as_py()
            if rows >= BLOCK and held[0]["ending"][0].as_py() != last:
                table = pa.Table.from_batches(held)
                whole = int(np.searchsorted(table["ending"].to_numpy(), last))
                yield from scored(table.slice(0, whole))
                held, rows = table.slice(whole).to_batches(), rows - whole
        if held:
            yield from scored(pa.Table.from_batches(held))

    ending = F.shiftright("code", 8).bitwiseAND(F.lit((1 << (8 * ENDING)) - 1)).alias("ending")
    both = counts.select("ending", "code", "n").unionByName(asked.select("code").distinct().select(ending, "code", F.lit(0).cast("long").alias("n")))
    return both.repartition("ending").sortWithinPartitions("ending").mapInArrow(each, "code long, score double")


def count_words(training: DataFrame) -> DataFrame:
    """``word, n`` over every text of ``training``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"))[0].flatten().value_counts()
            yield pa.RecordBatch.from_arrays([words.field(0), words.field(1)], ["word", "n"])

    return training.select("text").mapInArrow(each, "word string, n long").where("word <> ''").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, common_bytes: float = COMMON_BYTES) -> DataFrame:
    """Scores each whole text of ``docs`` by a trie and by word counts learned from ``training``.

    Both have ``text``, and ``docs`` has ``doc_id``; other columns are ignored. Returns ``doc_id,
    n_tokens, n_known, train_tokens, base_score, score``: ``score`` is the model's log10
    probability of the text, ``base_score`` that of its tokens by their add-one smoothed
    counts. Tokens are the words and the end of the text. A null text is empty, and repeated
    rows are scored one by one. Without training texts every byte is equally likely.
    ``common_bytes`` only decides which contexts are looked up in memory, not the scores.
    """
    words, ends = stored(count_words(training)), training.count()
    total, distinct = (x or 0 for x in words.agg(F.sum("n"), F.count(F.lit(1))).first())
    total, distinct = total + ends, distinct + (ends > 0)
    is_common = F.col("n") > total * COMMON_SHARE
    common = words.where(is_common).toArrow()  # at most 1 / COMMON_SHARE rows
    contexts = stored(count_contexts(training))
    least = (contexts.agg(F.sum("n")).first()[0] or 0) * common_bytes
    frequent = contexts.where(F.col("n") > least).select("code", F.log10(F.col("n") / F.col("weight")).alias("score")).toArrow().sort_by("code")  # at most 1 / common_bytes rows
    shared = docs.sparkSession.sparkContext.broadcast(
        (frequent["code"].to_numpy().view(np.uint64), frequent["score"].to_numpy(), common["word"].combine_chunks(), np.append(common["n"].to_numpy(), 0)))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, logs, common, counts = shared.value
        row = TaskContext.get().partitionId() << 40
        for part in _parts(batches):
            lists, n_words = split_words(part.column("text"))
            scores, others, owners = np.zeros(len(lists)), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for codes, rows in coded_bytes(lists):
                codes, rows, place, seen = _grouped_lookup(frequent, codes, rows)
                scores += np.bincount(rows[seen], logs[place[seen]], len(lists))
                others.append(codes[~seen])
                owners.append(rows[~seen])
            others, owners = np.concatenate(others), np.concatenate(owners)
            others = others[np.argsort(owners, kind="stable")].view(np.int64)
            per_row = np.bincount(owners, minlength=len(lists))
            flat, owner = lists.flatten(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            n = counts[pc.fill_null(pc.index_in(flat, common), -1).to_numpy()]
            rare = (n == 0) & pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
            sizes = np.bincount(owner[rare], minlength=len(lists))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(lists))), part.column("doc_id"), pa.array(n_words + 1), pa.array(np.bincount(owner, n > 0, len(lists)).astype(np.int64)),
                 pa.array(np.bincount(owner, np.log10(n + 1), len(lists))), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), flat.filter(pa.array(rare))),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_row)), pa.int32()), pa.array(others)), pa.array(scores)],
                ["row", "doc_id", "n_tokens", "known", "logs", "rare", "codes", "score"])
            row += len(lists)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select("doc_id", "text").mapInArrow(
        each, f"row long, doc_id {id_type}, n_tokens long, known long, logs double, rare array<string>, codes array<long>, score double"))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words.where(~is_common), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    codes = scored.select("row", F.explode("codes").alias("code"))
    joined = codes.join(score_codes(codes, contexts), "code").groupBy("row").agg(F.sum("score").alias("more_score"))
    ended, weight = float(np.log10(ends + 1)), float(np.log10(total + distinct + 1))
    return scored.join(rare, "row", "left").join(joined, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + ended - F.col("n_tokens") * weight).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
