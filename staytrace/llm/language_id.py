"""Language identification with string kernels.

Two texts are as alike as the character n-grams that both contain (a blended-spectrum
presence kernel, normalised by the number of distinct n-grams of each). Kernel ridge
regression, one language against the rest, is fitted on a bounded sample in the space that a
set of landmark texts spans (the Nyström method). A text's scores are linear in its n-gram
presence, so landmarks and weights fold into one matrix, and whole batches are scored by a
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters per n-gram, and bits of the space that n-grams are hashed into.
ORDERS, HASH_BITS = (1, 2, 3), 18
#: Labelled texts per language that are fitted, and how many of them are landmarks.
FITTED, LANDMARKS = 200, 50
RIDGE = 1e-2
UNKNOWN = "und"
#: Characters hashed at a time, and texts scored by one matrix product.
CHARACTERS, BATCH = 1 << 20, 64
#: Languages that a model may tell apart; bounds the sample and the model.
LANGUAGES_MAX = 500


def ngrams_present(text: str, flags: np.ndarray) -> np.ndarray:
    """Sorted numbers of the hashed n-grams in ``text``, lower-cased; ``flags`` is cleared scratch space."""
    found = []
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, max(len(points), 1), CHARACTERS):
        block = points[at:at + CHARACTERS + max(ORDERS) - 1]
        code = np.zeros(len(block), np.uint32)
        for n in range(1, max(ORDERS) + 1):
            code = (code[:len(block) - n + 1] * np.uint32(0x9E3779B1)) + block[n - 1:] + np.uint32(1)
            if n in ORDERS:
                flags[(code * np.uint32(0x85EBCA6B)) >> np.uint32(32 - HASH_BITS)] = True
    found = np.flatnonzero(flags)
    flags[found] = False
    return found


@dataclass(frozen=True)
class KernelModel:
    """``column[n-gram]`` is its row in ``weights`` (n-grams by languages), or the last row, which is zero."""

    languages: list[str]
    column: np.ndarray
    weights: np.ndarray

    def scores(self, present: list[np.ndarray]) -> np.ndarray:
        """A row per text and a column per language; near 1 for the text's language and 0 for others."""
        x = np.zeros((len(present), len(self.weights)), np.float32)
        for row, found in enumerate(present):
            x[row, self.column[found]] = 1 / np.sqrt(max(len(found), 1))
        return x @ self.weights


def fit_kernel_model(samples: dict[str, list[np.ndarray]], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> KernelModel:
    """Fits one-versus-rest kernel ridge regression on n-gram presence per language."""
    languages = sorted(samples)
    texts = [(k, t) for k, lang in enumerate(languages) for t in samples[lang] if len(t)]
    marks = [t for lang in languages for t in [t for t in samples[lang] if len(t)][:landmarks]]
    if not marks:
        return KernelModel([], np.zeros(1 << HASH_BITS, np.int32), np.zeros((1, 0), np.float32))
    known = np.unique(np.concatenate(marks)).astype(np.int64)
    column = np.full(1 << HASH_BITS, len(known), np.int32)
    column[known] = np.arange(len(known))
    spectrum = np.zeros((len(known) + 1, len(marks)), np.float32)
    for k, mark in enumerate(marks):
        spectrum[column[mark], k] = 1 / np.sqrt(len(mark))
    spectrum[-1] = 0
    kernel = np.array([spectrum[column[t]].sum(axis=0) / np.sqrt(len(t)) for _, t in texts]).reshape(-1, len(marks))
    between = np.array([spectrum[column[t]].sum(axis=0) / np.sqrt(len(t)) for t in marks]).reshape(-1, len(marks))
    value, vector = np.linalg.eigh(between.astype(np.float64))
    sound = value > 1e-6 * value.max(initial=1e-6)
    root = vector[:, sound] / np.sqrt(value[sound])
    mapped = kernel @ root
    goal = np.eye(len(languages))[[k for k, _ in texts]]
    fitted = np.linalg.solve(mapped.T @ mapped + ridge * len(texts) * np.eye(mapped.shape[1]) / max(len(marks), 1), mapped.T @ goal)
    return KernelModel(languages, column, (spectrum @ (root @ fitted)).astype(np.float32))


def learn_languages(labelled: DataFrame, per_language: int = FITTED) -> KernelModel:
    """A model from ``labelled`` (``text``, ``lang``), on a bounded sample of ``per_language`` texts each.

    The sample is drawn by a hash of the text, so it doesn't depend on row order or ids. Rows
    without a language or a letter are not used. Whole texts are reduced to n-gram numbers
    where they are; only those of the sample reach the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang", "text", F.xxhash64("text").alias("ticket"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    tickets = usable.select("lang", "ticket").distinct().withColumn("nth", nth).where(F.col("nth") <= per_language).groupBy("lang").agg(F.max("ticket").alias("last"))
    bounds = tickets.limit(LANGUAGES_MAX + 1).collect()
    if len(bounds) > LANGUAGES_MAX:
        raise ValueError(f"over {LANGUAGES_MAX} languages")
    if not bounds:
        return fit_kernel_model({})
    limits = labelled.sparkSession.createDataFrame([tuple(r) for r in bounds], "lang string, last long")
    sample = usable.join(F.broadcast(limits), "lang").where("ticket <= last").dropDuplicates(["lang", "ticket"]).select("lang", "text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(1 << HASH_BITS, bool)
        for batch in batches:
            found = [ngrams_present(t, flags) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.list_(pa.int32()))], ["lang", "ngrams"])

    samples: dict[str, list[np.ndarray]] = {}
    table = sample.mapInArrow(each, "lang string, ngrams array<int>").toArrow()
    for lang, ngrams in sorted(zip(table["lang"].to_pylist(), (x.values.to_numpy() for x in table["ngrams"])), key=lambda x: (x[0], len(x[1]), x[1].tobytes())):
        samples.setdefault(lang, []).append(ngrams)
    spread = np.random.default_rng(0)
    return fit_kernel_model({lang: [own[i] for i in spread.permutation(len(own))] for lang, own in samples.items()})


def has_letter(text: Column) -> Column:
    """Whether a text contains any letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: KernelModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs``, from the whole ``text`` alone.

    ``score`` (0 to 1) is near 1 if the text is like its language's samples and unlike the
    others. A text that is null or has no letter is ``und`` with score 0, as is every text
    if the model knows no language. Repeated rows get equal results; other columns are ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(1 << HASH_BITS, bool)
        for batch in batches:
            langs, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            rows = np.flatnonzero(batch.column("known").to_numpy(zero_copy_only=False)) if model.languages else []
            for at in range(0, len(rows), BATCH):
                some = rows[at:at + BATCH]
                found = model.scores([ngrams_present(batch.column("text")[int(i)].as_py(), flags) for i in some])
                for i, best, score in zip(some, found.argmax(axis=1), found.max(axis=1)):
                    langs[i], scores[i] = model.languages[best], min(max(float(score), 0.0), 1.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", has_letter(F.col("text")).alias("known"))
            .mapInArrow(each, f"doc_id {id_type}, lang_pred string, score double"))


def keep_identified(docs: DataFrame, model: KernelModel, least: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has a letter and scores at least ``least`` for some language.

    Texts are judged where they are read. A model without languages only asks for a letter.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(1 << HASH_BITS, bool)
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, batch.num_rows, BATCH):
                found = model.scores([ngrams_present(t.as_py(), flags) for t in texts.slice(at, BATCH)])
                yield batch.slice(at, BATCH).filter(pa.array(found.max(axis=1) >= least))

    known = docs.where(has_letter(F.col("text")))
    return known.mapInArrow(each, docs.schema) if model.languages else known
