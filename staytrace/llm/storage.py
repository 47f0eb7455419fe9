"""Intermediate tables of the text operators, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staytrace.sources.sinks import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor costs a re-read and not the work
    before it. Each call makes a new folder; the cluster's cleaning of that directory
    removes it.
    """
    path = shared_dir(df.sparkSession, f"text-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_that_stay(docs: DataFrame, key: Column, fates: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, each once, with all their columns.

    ``fates`` tells for each ``doc_id`` and ``key`` (an expression over ``docs``) whether it
    ``stays``, and how many ``copies`` of the row there are. Rows are dropped by the keys that
    have to go, which are fewer than those that stay, so texts need not move while Spark can
    send these keys to them. Only rows that come repeatedly are gathered to choose the longest.
    """
    rows = docs.select("doc_id", key.alias("key"), F.struct("*").alias("row"))
    named = lambda keys: keys.select(F.col("doc_id").alias("id_"), F.col("key").alias("key_"))
    same = F.col("doc_id").eqNullSafe(F.col("id_")) & (F.col("key") == F.col("key_"))
    once = rows.join(named(fates.where("not stays or copies > 1")), same, "left_anti")
    repeated = rows.join(named(fates.where("stays and copies > 1")), same, "left_semi")
    nth = F.row_number().over(Window.partitionBy("doc_id", "key").orderBy(F.length("row.text").desc()))
    return once.select("row.*").unionByName(repeated.withColumn("nth", nth).where("nth = 1").select("row.*"))
