"""Exact de-duplication through recipes of content-defined chunks.

A text without its white space is cut into chunks whose ends depend on the text alone. Each
chunk gets a 64-bit identifier, and the identifiers of all distinct chunks are verified
against SHA-256 digests. From then on a text of any length is its recipe, the ordered list
of identifiers, and equal recipes mean equal texts. Documents never leave the task that
reads them; only identifiers, digests and recipes do. Everything is built-in SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staytrace.llm.storage import rows_that_stay, stored

#: A chunk ends at the first sentence mark after ``CHUNK_MIN`` characters, or at ``CHUNK_MAX``.
CHUNK_MIN, CHUNK_MAX = 1_000, 8_000
#: So many identifiers may name two chunks each before the identifier counts as unfit.
AMBIGUOUS_MAX = 10_000


def without_space(text: Column) -> Column:
    """The text without ``[\\x20\\x09-\\x0D]``; null is an empty text."""
    return reduce(lambda t, space: F.replace(t, F.lit(space)), " \t\n\x0b\x0c\r", F.coalesce(text, F.lit("")))


def chunks(body: Column, least: int = CHUNK_MIN, most: int = CHUNK_MAX) -> Column:
    """Content-defined chunks of ``body`` in order; joined they are ``body`` again."""
    return F.regexp_extract_all(body, F.lit(rf"(?s).{{{least},{most}}}?[.!?。！？]|.{{1,{most}}}"), F.lit(0))


def ambiguous_identifiers(pieces: DataFrame) -> list:
    """Identifiers that stand beside more than one digest in ``pieces`` (``id``, ``digest``); normally none."""
    shared = pieces.distinct().groupBy("id").count().where("count > 1").select("id").limit(AMBIGUOUS_MAX + 1)
    found = [row.id for row in shared.collect()]
    if len(found) > AMBIGUOUS_MAX:
        raise ValueError(f"over {AMBIGUOUS_MAX} chunk identifiers are ambiguous; use a wider one")
    return found


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     identify: Callable[[Column], Column] = F.xxhash64,
                     chunked: Callable[[Column], Column] = chunks) -> DataFrame:
    """One row per document with the document that stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, copies``. Texts are equal if they are
    identical without white space. Of equal texts the one with the most characters stays,
    then the smallest id. Null and empty texts form one group. A row repeated exactly
    counts in ``group_size`` but is returned once, with the number of its ``copies``. An identifier shared by two chunks is
    replaced by the chunk itself, so results are exact for any ``identify``. Other columns
    are not read.
    """
    bodies = docs.select(F.col(id_col).alias("doc_id"), F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
                         without_space(F.col(text_col)).alias("body"))
    piece = lambda chunk: F.struct(identify(chunk).alias("id"), F.sha2(chunk, 256).alias("digest"))
    cut = stored(bodies.select("doc_id", "n_chars", F.sha2("body", 256).alias("text_sha256"),
                               F.transform(chunked(F.col("body")), piece).alias("pieces")))
    shared = ambiguous_identifiers(cut.select(F.inline("pieces")))
    verified = lambda p: F.when(p["id"].isin(shared), p["digest"]).otherwise(p["id"].cast("string"))
    recipes = cut.withColumn("recipe", F.transform("pieces", verified) if shared else F.col("pieces.id")).drop("pieces")
    rows = recipes.groupBy("recipe", "text_sha256", "doc_id", "n_chars").agg(F.count(F.lit(1)).alias("copies"))
    best = F.struct("n_chars", (-F.col("doc_id")).alias("first"))
    groups = (recipes.groupBy("recipe").agg(F.count(F.lit(1)).alias("group_size"), F.max(best).alias("best"))
              .select("recipe", "group_size", (-F.col("best.first")).alias("keep_id"), F.col("best.n_chars").alias("keep_chars")))
    return rows.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))).alias("kept"), "text_sha256", "copies")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and any others) that stay, each once, with all their columns."""
    found = stored(exact_duplicates(docs))
    fates = found.groupBy("doc_id", F.col("text_sha256").alias("key")).agg(F.max("kept").alias("stays"), F.sum("copies").alias("copies"))
    return rows_that_stay(docs, F.sha2(without_space(F.col("text")), 256), fates)
