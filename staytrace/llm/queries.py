"""The text operators applied to the standard tables, each with its production settings.

Every job takes ``(spark, sf_dir)`` and works on the whole of its table in ``sf_dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.llm import (exact_dedup, language_id, language_model, licence_scan, line_dedup, packing, quality_divergence, simhash,
                           source_mixing, vector_clusters, vector_codes, vector_search)
from staytrace.llm.storage import stored
from staytrace.llm.vectors import integer_vectors

#: The byte-level vocabulary in the tokenizer folder.
VOCABULARY = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def held_out(parts: int) -> Column:
    """Whether a document is kept from learning: one part in ``parts``, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2, F.lit(False))


def quality_by_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Base quality counts of each document, and whether it is close to a language's typical text."""
    docs = documents(spark, sf_dir)
    return quality_divergence.judge_quality(docs, quality_divergence.learn_references(docs))


def language_by_string_kernel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = documents(spark, sf_dir)
    model = language_id.learn_languages(docs.where(~held_out(4)))
    return language_id.identify_languages(docs.withColumn("doc_id", F.struct("doc_id", held_out(4).alias("held_out"))), model).select("doc_id.*", "lang_pred", "score")


def pack_by_least_squares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document's tokens lies in windows of 2,048."""
    pieces = packing.token_pieces(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each line of each document with its class of lines within a few edits."""
    return line_dedup.duplicate_lines(documents(spark, sf_dir))


def exact_duplicates_by_recipe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with the one that stands for its text."""
    return exact_dedup.exact_duplicates(documents(spark, sf_dir))


def word_count(text: Column) -> Column:
    """Runs of ``[^\\x20\\x09-\\x0D]``; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict) -> dict:
    """Words to take per source: weights 1, 2, 3 and again 1 in order of name (null last), all words in total."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    return source_mixing.capped_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(names)}, sum(sizes.values()))


def mix_by_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = documents(spark, sf_dir).select("doc_id", F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    sizes = source_mixing.source_sizes(docs)
    targets = source_targets(sizes)
    plan = stored(spark.createDataFrame([(s, n, float(targets[s])) for s, n in sizes.items()], "source string, source_size long, target double"))
    mixed = source_mixing.mix(docs, targets)
    return mixed.join(plan, F.col("sources")[0].eqNullSafe(F.col("source"))).select("doc_id", "size", "source_size", "target", "taken")


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document states, and the most certain of its notices."""
    found = licence_scan.scan_licences(documents(spark, sf_dir))
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["similarity"].alias("similarity"), n["licence"].alias("licence"))))
    return found.select("doc_id", F.size("notices").alias("n_notices"), F.array_sort(F.array_distinct("notices.licence")).alias("licences"),
                        best["licence"].alias("licence"), best["similarity"].alias("similarity"))


def score_by_partial_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability under a byte model learned from six sevenths of the documents."""
    docs = documents(spark, sf_dir)
    scored = language_model.score_texts(docs.withColumn("doc_id", F.struct("doc_id", held_out(7).alias("held_out"))), docs.where(~held_out(7)))
    return scored.select("doc_id.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates_by_simhash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and the first document it leads to by links of up to three bits."""
    return simhash.near_duplicates(documents(spark, sf_dir)).select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


#: Components of the vectors in the ``embeddings`` table.
COMPONENTS = 64


def embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/embeddings.parquet")


def top_matches_by_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, by inner product."""
    vectors = integer_vectors(embeddings(spark, sf_dir))
    return vector_search.best_matches(vectors, vectors.where("vec_id % 100 = 0"))


def digest_of_numbers(numbers: Column) -> Column:
    """SHA-256 of whole numbers written as decimals with commas between."""
    return F.sha2(F.concat_ws(",", numbers.cast("array<string>")), 256)


def clusters_by_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's cluster after ten rounds, with how tight its cluster and all clusters are."""
    vectors = stored(integer_vectors(embeddings(spark, sf_dir), components=COMPONENTS))
    found, centroids = vector_clusters.cluster_vectors(vectors, vector_clusters.first_by_hash(vectors))
    found = stored(found)
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    places = spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    about = inertia.join(places, "cluster").select("cluster", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
                                                   digest_of_numbers(F.col("centroid")).alias("centroid_sha256"))
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def codes_by_equal_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector as four bytes, with its error, its label's total error and the codebooks' digest."""
    vectors = stored(integer_vectors(embeddings(spark, sf_dir), "label", components=COMPONENTS))
    books = vector_codes.learn_codebooks(vectors, COMPONENTS)
    codes = stored(vector_codes.encode_vectors(vectors, books))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
