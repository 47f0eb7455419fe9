"""Mixing overlapping sources to target weights by min-cost flow.

Documents are summed up by membership pattern, the set of sources a document belongs to.
A small flow network routes each pattern's words to its sources' quotas. Every further
repetition of a pattern costs more than the last, so repeats are spread before they pile up.
Each pattern's share of the flow then becomes whole passes over its documents and a seeded
selection for the rest.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytrace.llm.storage import stored

MAX_PASSES = 3
#: Distinct membership patterns the flow network is solved for. Sources that share no document need none.
PATTERNS_MAX = 10_000
#: A pattern's documents are dealt into so many seeded buckets; the selection is refined
#: over the bucket it ends in and as many following ones as hold ``REFINED_DOCS`` documents.
BUCKETS, REFINED_DOCS = 1 << 16, 1_000


def capped_targets(sizes: Mapping[str, int], weights: Mapping[str, float], total: float, most: float = MAX_PASSES) -> dict[str, float]:
    """Shares of ``total`` by weight, none above ``most`` times its source's size.

    What a capped source can't take is shared again by weight among the others, until none
    is above its cap.
    """
    targets, open_, left = {s: 0.0 for s in sizes}, [s for s in sizes if weights[s] > 0], total
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return targets


def route_words(patterns: Mapping[str, tuple[list, int]], quotas: Mapping, passes: int = MAX_PASSES) -> dict[str, int]:
    """Words to take from each pattern, by successive cheapest paths.

    ``patterns`` maps a key to its sources and words, ``quotas`` a source to its words. The
    n-th pass over a pattern costs n per word, so the flow that meets the quotas at the
    least cost repeats as little as it can.
    """
    arcs: list[list] = []  # [to, capacity left, cost]; arc i ^ 1 runs back
    leaving: dict = {"from": [], "to": []}

    def arc(a, b, room: int, cost: int) -> None:
        for node, end, free, price in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving.setdefault(node, []).append(len(arcs))
            arcs.append([end, free, price])

    for key, (sources, words) in patterns.items():
        for nth in range(1, passes + 1):
            arc("from", ("pattern", key), words, nth)
        for source in sources:
            arc(("pattern", key), ("source", source), passes * words, 0)
    for source, quota in quotas.items():
        arc(("source", source), "to", quota, 0)
    while True:
        cost, by, queue, waiting = {"from": 0}, {}, deque(["from"]), {"from"}
        while queue:
            waiting.discard(node := queue.popleft())
            for i in leaving[node]:
                end, room, price = arcs[i]
                if room and cost[node] + price < cost.get(end, float("inf")):
                    cost[end], by[end] = cost[node] + price, i
                    if end not in waiting:
                        waiting.add(end)
                        queue.append(end)
        if "to" not in by:
            break
        path, node = [], "to"
        while node != "from":
            path.append(by[node])
            node = arcs[by[node] ^ 1][0]
        moved = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= moved
            arcs[i ^ 1][1] += moved
    return {key: sum(arcs[i][1] for i in leaving[("pattern", key)] if arcs[i][0] == "from") for key in patterns}


def _first_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks documents, sorted by pattern and seeded order, as long as they fit what is left of their pattern's ``rest``."""
    pattern, left = None, 0
    for batch in batches:
        picked = []
        for own, size, rest in zip(*(batch.column(c).to_pylist() for c in ("pattern", "size", "rest"))):
            if own != pattern:
                pattern, left = own, rest
            picked.append(size <= left)
            left -= size * picked[-1]
        yield batch.select(["doc_id", "pattern", "size", "passes"]).append_column("picked", pa.array(picked, pa.bool_()))


def source_sizes(docs: DataFrame) -> dict:
    """Words per source of ``docs`` (``sources``, ``size``); a document counts for each of its sources."""
    rows = docs.groupBy("sources").agg(F.sum("size").alias("words")).select(F.explode("sources").alias("source"), "words")
    return {r.source: int(r.words) for r in rows.groupBy("source").agg(F.sum("words").alias("words")).collect()}


def _route(patterns: DataFrame, targets: Mapping, passes: int) -> DataFrame:
    """``pattern, words, flow``: the words to take from each of ``patterns`` (``pattern, sources, words``).

    A source whose documents are in no other source takes what it can of its own quota. Only
    patterns of sources that overlap compete, and go through the flow network.
    """
    spark = patterns.sparkSession
    quotas = stored(spark.createDataFrame([(s, round(t)) for s, t in targets.items()], "source string, quota long"))
    shared = patterns.select(F.explode("sources").alias("source")).groupBy("source").agg((F.count(F.lit(1)) > 1).alias("shared"))
    single = patterns.where("size(sources) = 1").withColumn("own", F.col("sources")[0])
    apart = stored(single.join(shared.where("not shared"), F.col("own").eqNullSafe(F.col("source"))).drop("source")
                   .join(quotas, F.col("own").eqNullSafe(F.col("source")), "left")
                   .select("pattern", "words", F.least(F.coalesce("quota", F.lit(0)), passes * F.col("words")).alias("flow")))
    found = patterns.join(apart, "pattern", "left_anti").select("pattern", "words").limit(PATTERNS_MAX + 1).collect()
    if len(found) > PATTERNS_MAX:
        raise ValueError(f"over {PATTERNS_MAX} membership patterns of overlapping sources")
    words = {r.pattern: int(r.words) for r in found}
    flow = route_words({p: (json.loads(p), n) for p, n in words.items()}, {s: round(t) for s, t in targets.items()}, passes) if words else {}
    return apart.unionByName(spark.createDataFrame([(p, words[p], flow[p]) for p in words], "pattern string, words long, flow long"))


def mix(docs: DataFrame, targets: Mapping, seed: int = 0, passes: int = MAX_PASSES) -> DataFrame:
    """``doc_id, sources, size, taken``: how many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``sources`` (array of names; null is a name too, and a null array is
    an empty one, from which nothing is taken) and ``size`` (words); other columns are ignored. ``targets`` maps each source to its words. Every
    document is taken whole, zero to ``passes`` times, and reruns choose the same ones.
    Repeated rows count and are taken one by one; empty documents take nothing. A pattern
    misses its share of the flow by less than its smallest refined document.
    """
    sources = F.coalesce(F.array_sort(F.array_distinct("sources")), F.array().cast("array<string>"))
    rows = stored(docs.select("doc_id", sources.alias("sources"), F.col("size").cast("long"))
                  .withColumn("pattern", F.to_json("sources", {"ignoreNullFields": "false"}))
                  .withColumn("ticket", F.xxhash64(F.lit(seed), "doc_id")))
    patterns = stored(rows.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("words")))
    some = F.col("words") > 0
    plan = stored(_route(patterns, targets, passes).select(
        "pattern", F.when(some, F.expr("flow div words")).otherwise(0).alias("passes"), F.when(some, F.expr("flow % words")).otherwise(0).alias("rest")))

    bucket = F.shiftrightunsigned("ticket", 64 - BUCKETS.bit_length() + 1)
    before = Window.partitionBy("pattern").orderBy("bucket")
    dealt = (rows.groupBy("pattern", bucket.alias("bucket")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"))
             .withColumns({"words_to": F.sum("words").over(before), "docs_to": F.sum("docs").over(before)}).join(plan, "pattern"))
    over = F.col("words_to") > F.col("rest")
    ends = (dealt.groupBy("pattern", "passes", "rest").agg(
                F.min(F.when(over, F.col("bucket"))).alias("edge"),
                F.min(F.when(over, F.col("docs_to") - F.col("docs"))).alias("docs_before"),
                F.min(F.when(over, F.col("words_to") - F.col("words"))).alias("words_before")))
    last = (dealt.join(ends.select("pattern", "docs_before"), "pattern").where(F.col("docs_to") - F.col("docs_before") >= REFINED_DOCS)
            .groupBy("pattern").agg(F.min("bucket").alias("last")))
    ends = stored(ends.join(last, "pattern", "left").select("pattern", "passes", "edge", "last", (F.col("rest") - F.col("words_before")).alias("rest")))

    placed = rows.join(ends, "pattern")
    refined = F.coalesce((bucket >= F.col("edge")) & ((bucket <= F.col("last")) | F.col("last").isNull()), F.lit(False))
    plain = placed.where(~refined).select("doc_id", "pattern", "size", "passes", F.coalesce(bucket < F.col("edge"), F.lit(True)).alias("picked"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chosen = (placed.where(refined).select("doc_id", "pattern", "size", "passes", "ticket", "rest")
              .repartition("pattern").sortWithinPartitions("pattern", "ticket", "doc_id", "size").mapInArrow(_first_fit, f"doc_id {id_type}, pattern string, size long, passes long, picked boolean"))
    return plain.unionByName(chosen).select(
        "doc_id", F.from_json("pattern", "array<string>").alias("sources"), "size",
        (F.col("size") * (F.col("passes") + F.col("picked").cast("long"))).alias("taken"))


def take_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` (from :func:`mix`) takes their ``doc_id``, with all their columns.

    Rows with equal ids are taken equally often, by the highest of their counts.
    """
    passes = mixed.where("taken > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max(F.expr("taken div size")).cast("int").alias("passes"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(passes, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "passes"))).select("row.*")
