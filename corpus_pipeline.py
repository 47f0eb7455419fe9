"""A training corpus from raw documents: clean, de-duplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is stored before the
next stage reads it. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.llm import exact_dedup, language_id, packing, queries, simhash, source_mixing
from staytrace.llm.storage import stored

#: A text that is less than this like every known language is in none of them.
LEAST_LANGUAGE_SCORE = 0.1


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are null, have no letter, or are in no language that the labelled texts have."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs), LEAST_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of the texts that are equal but for white space."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of the texts whose fingerprints lead to each other."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents zero to three times, so that sources reach their shares of the words."""
    sized = docs.select("doc_id", F.array("source").alias("sources"), queries.word_count(F.col("text")).alias("size"))
    return source_mixing.take_mix(docs, source_mixing.mix(sized, queries.source_targets(source_mixing.source_sizes(sized))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in windows: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)
    return packing.pack(packing.token_pieces(docs, vocabulary))


STAGES = [
    ("language identification", identify_language),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``sf_dir``."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
