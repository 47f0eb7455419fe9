"""Text quality by divergence from language references.

Each language has two reference histograms, learned from all its documents: the share of each
class of character in the typical (median) document, and how often the language's most common
words occur. A document is compared with them by Jensen-Shannon distance. Ordinary prose lies close to a language's reference,
while shouting, markup, tables and symbol noise lie far from all of them. How far a text's words
may lie from a language follows from the distances of all its own documents. Short texts are not
judged by a histogram that they are too short to fill.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytrace.llm.storage import stored

#: Most common words per language that are compared; all others count as one more word.
COMMON_WORDS = 50
#: Distance (0 to 1) beyond which a text's character classes are unlike every language's, and the share
#: of a language's own documents whose words are near enough to it.
CLASS_DISTANCE, WORD_QUANTILE = 0.15, 0.995
#: Steps in which word distances are counted for that share.
DISTANCE_STEPS = 1000
#: Least lengths for each comparison.
CLASS_CHARS, WORD_WORDS = 200, 50
#: Base rules: least words, and most words in repeated three-word windows, in percent.
LEAST_WORDS, REPEATED_PERCENT = 50, 50
#: Steps in which a class's share of a document is counted for the median.
SHARES = 500
#: Distinct words counted in memory before they are handed on, and languages with a reference.
HELD_WORDS, LANGUAGES_MAX = 300_000, 500

SPACE, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
#: Character classes by first byte in UTF-8: white space, a-z and digits, A-Z, sentence marks,
#: other ASCII characters, and characters beyond ASCII. Continuation bytes count for nothing.
CLASSES = np.zeros((256, 6), np.int64)
for _byte in range(256):
    if not 0x80 <= _byte < 0xC0:
        _c = bytes([_byte])
        CLASSES[_byte, 0 if _c in SPACE else 5 if _byte > 127 else 1 if _c.islower() or _c.isdigit() else 2 if _c.isupper() else 3 if _c in b".,;:?'\"()-" else 4] = 1
#: Keeps letters, and makes a space of every other ASCII character.
LETTERS = bytes(b if b > 127 or bytes([b]).isalpha() else 32 for b in range(256))


def byte_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def plain_words(text: bytes) -> list[bytes]:
    """Words without case (A-Z) and without ASCII marks and digits."""
    return text.lower().translate(LETTERS).split()


def distances(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row's histogram from the reference's."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / reference.sum(), p.shape)
    middle = np.where(p + q > 0, (p + q) / 2, 1)
    apart = lambda a: (a * np.log2(np.where(a > 0, a, middle) / middle)).sum(axis=1)
    return np.sqrt(np.clip((apart(p) + apart(q)) / 2, 0, 1))


@dataclass(frozen=True)
class References:
    """Per language, shares of the character classes, and counts of its common words with all others last.

    ``column`` numbers the common words of all languages, and ``columns`` has each language's.
    ``limits`` has the distance from each language's words beyond which a text is unlike it.
    """

    classes: list[np.ndarray]
    column: dict[bytes, int]
    columns: list[np.ndarray]
    words: list[np.ndarray]
    langs: list[str]
    limits: list[float]

    def class_distances(self, counts: np.ndarray) -> np.ndarray:
        """Distance of each row's character classes from the nearest language's."""
        return np.min([distances(counts, own) for own in self.classes], axis=0)

    def word_distances(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Distance of each row's words from each language's, a row per language; ``counts`` has the columns of ``column``."""
        histogram = lambda own: np.column_stack([counts[:, own], totals - counts[:, own].sum(axis=1)])
        return np.array([distances(histogram(own), words) for own, words in zip(self.columns, self.words)])

    def common_counts(self, texts: list[list[bytes]]) -> np.ndarray:
        """How often each text, given as its words, has each common word."""
        out = np.zeros((len(texts), len(self.column)), np.int64)
        for i, words in enumerate(texts):
            out[i] = np.bincount(np.array([self.column[w] for w in words if w in self.column], np.int64), minlength=len(self.column))
        return out


def word_limits(docs: DataFrame, references: References) -> list[float]:
    """For each language, the distance that ``WORD_QUANTILE`` of its documents in ``docs`` keep to.

    It is always less than the distance of a text without any common word.
    """
    number = {lang: i for i, lang in enumerate(references.langs)}

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(number), DISTANCE_STEPS + 1), np.int64)
        for batch in batches:
            langs = np.array([number.get(lang, -1) for lang in batch.column("lang").to_pylist()], np.int64)
            texts = [plain_words(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            totals = np.array([len(t) for t in texts], np.int64)
            long = np.flatnonzero((totals >= WORD_WORDS) & (langs >= 0))
            if long.size:
                apart = references.word_distances(references.common_counts([texts[i] for i in long]), totals[long])
                np.add.at(seen, (langs[long], np.ceil(apart[langs[long], np.arange(len(long))] * DISTANCE_STEPS).astype(np.int64)), 1)
        lang, step = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(step), pa.array(seen[lang, step])], ["lang", "step", "n"])

    counted = np.zeros((len(number), DISTANCE_STEPS + 1), np.int64)
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    for lang, step, n in labelled.mapInArrow(each, "lang long, step long, n long").groupBy("lang", "step").agg(F.sum("n")).collect():
        counted[lang, step] = n
    limits = []
    for own, words in zip(counted, references.words):
        none = distances(np.eye(1, len(words), len(words) - 1), words)[0]
        step = np.searchsorted(own.cumsum(), WORD_QUANTILE * own.sum()) if own.any() else DISTANCE_STEPS
        limits.append(float(min(step / DISTANCE_STEPS, none - 1e-9)))
    return limits


def learn_references(docs: DataFrame, common: int = COMMON_WORDS) -> References:
    """References over all of ``docs`` (``text``, ``lang``); rows without a language or text add nothing.

    A language whose texts have no words, or are all too short, has no reference.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def rows() -> pa.RecordBatch:
            out = [(lang, term, n) for lang, own in held.items() for term, n in own.items()]
            held.clear()
            langs, terms, counts = zip(*out) if out else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(terms, pa.binary()), pa.array(counts, pa.int64())], ["lang", "term", "n"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                own = held.setdefault(lang, Counter())
                words = plain_words(text)
                own.update(words)
                own[b"# words"] += len(words)  # no word has a mark
                classes = byte_counts(text) @ CLASSES
                if classes.sum() >= CLASS_CHARS:
                    own.update(b"#%d %d" % x for x in enumerate((classes * SHARES // classes.sum()).tolist()))
                if len(own) > HELD_WORDS:
                    yield rows()
        yield rows()

    # Words, "# words" for their number, and "#class share" for documents with that share of a class.
    counted = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(each, "lang string, term binary, n long")
    totals = stored(counted.groupBy("lang", "term").agg(F.sum("n").alias("n")))
    mark = F.col("term").startswith(F.lit(b"#"))
    # Words are ranked apart from the marked rows, so that each task hands on its first few only.
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "term"))
    most_common = totals.where(~mark).withColumn("nth", nth).where(F.col("nth") <= common).drop("nth")
    most = LANGUAGES_MAX * (common + CLASSES.shape[1] * (SHARES + 1) + 1)
    rows = totals.where(mark).unionByName(most_common).limit(most + 1).collect()
    by_lang: dict[str, dict[bytes, int]] = {}
    for r in rows:
        by_lang.setdefault(r.lang, {})[bytes(r.term)] = r.n
    if len(by_lang) > LANGUAGES_MAX or len(rows) > most:
        raise ValueError(f"over {LANGUAGES_MAX} languages")
    found = References([], {}, [], [], [], [])
    for lang in sorted(by_lang):
        own = by_lang[lang]
        shares = np.array([[own.get(b"#%d %d" % (k, share), 0) for share in range(SHARES + 1)] for k in range(CLASSES.shape[1])])
        if shares.any() and own.get(b"# words"):
            top = sorted(t for t in own if not t.startswith(b"#"))
            found.langs.append(lang)
            found.classes.append((shares.cumsum(axis=1) * 2 < shares.sum(axis=1, keepdims=True)).sum(axis=1) + 0.5)
            found.columns.append(np.array([found.column.setdefault(t, len(found.column)) for t in top], np.int64))
            found.words.append(np.array([*(own[t] for t in top), own[b"# words"] - sum(own[t] for t in top)]))
    if found.langs:
        found.limits.extend(word_limits(docs, found))
    return found


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text has twice or more."""
    if len(words) < 4:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (each[:-2] * np.uint64(0x9E3779B97F4A7C15) + each[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + each[2:]
    order = np.argsort(windows, kind="stable")
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    covered = np.zeros(len(words), bool)
    for at in (order[same], order[same + 1]):
        covered[at] = covered[at + 1] = covered[at + 2] = True
    return int(covered.sum())


def judge_quality(docs: DataFrame, references: References) -> DataFrame:
    """Length, noise and repetition counts of each whole text, and whether it is kept.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, class_distance, word_distance``. Words are runs of
    ``[^\\x20\\x09-\\x0D]``. A null text has no words and fails the base rules, as does an empty
    one. A distance is null for a text too short for it, or without any reference, and then
    rejects nothing. Repeated rows get equal results; other columns are ignored.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            letters = np.array([byte_counts(t) for t in texts], np.int64).reshape(-1, 256)
            classes = letters @ CLASSES
            n_words, dup_lines, repeated, plain = (np.zeros(len(texts), np.int64) for _ in range(4))
            split = []
            for i, text in enumerate(texts):
                words = text.split()
                lines = [line for line in text.split(b"\n") if line.strip()]
                n_words[i], dup_lines[i], repeated[i] = len(words), len(lines) - len(set(lines)), repeated_words(words)
                split.append(plain_words(text))
                plain[i] = len(split[i])
            failed = (n_words < LEAST_WORDS) | (100 * repeated > REPEATED_PERCENT * n_words)
            by_class, by_word = np.full((2, len(texts)), np.nan)
            unlike = np.zeros(len(texts), bool)
            if references.classes and texts:
                by_class = np.where(classes.sum(axis=1) >= CLASS_CHARS, references.class_distances(classes), np.nan)
                apart = references.word_distances(references.common_counts(split), plain)
                by_word = np.where(plain >= WORD_WORDS, apart.min(axis=0), np.nan)
                unlike = (plain >= WORD_WORDS) & (apart > np.array(references.limits)[:, None]).all(axis=0)
            kept = ~failed & ~(by_class > CLASS_DISTANCE) & ~unlike
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (n_words, classes[:, 1:].sum(axis=1), letters[:, list(SYMBOLS)].sum(axis=1), dup_lines, repeated, failed, kept)),
                 *(pa.array(d, from_pandas=True) for d in (by_class, by_word))], names)

    types = [docs.schema["doc_id"].dataType.simpleString(), *["long"] * 5, *["boolean"] * 2, *["double"] * 2]
    return docs.select("doc_id", "text").mapInArrow(each, ", ".join(f"{n} {t}" for n, t in zip(names, types)))
