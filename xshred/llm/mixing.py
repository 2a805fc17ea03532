"""Mixing overlapping sources to target weights by min-cost flow."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.llm.ranks import ranked, unit_hash
from xshred.llm.tables import saved
from xshred.llm.words import WORD

#: How often a document may be taken.
REPEATS = 3


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: int,
            repeats: int = REPEATS) -> dict[str | None, float]:
    """Share ``total`` words by weight; no source gets more than ``repeats`` times its size.

    What a full source can't take is shared again among the others by weight.
    """
    got, left, open_ = {}, float(total), set(sizes)
    while open_:
        whole = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] > repeats * sizes[s] * whole} if whole else set(open_)
        if not full:
            return got | {s: left * weights[s] / whole for s in open_}
        for s in full:
            got[s] = float(repeats * sizes[s]) if whole else 0.0
        left -= sum(got[s] for s in full)
        open_ -= full
    return got


def min_cost_flow(sizes: list[int], members: list[list[int]], quotas: list[int],
                  repeats: int = REPEATS) -> dict[tuple[int, int], int]:
    """Words that go from each pattern to each source; the nth use of a word costs n - 1.

    Cheapest paths are filled one after the other. A path runs from a pattern
    with room left to a source below its quota, and may take words back from
    another source on its way. As costs are convex, this gives the largest flow
    at the least cost.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    used, need = [0] * len(sizes), list(quotas)
    inside = defaultdict(list)
    for p, own in enumerate(members):
        for s in own:
            inside[s].append(p)
    for level in range(1, repeats + 1):
        for start in range(len(sizes)):
            while room := level * sizes[start] - used[start]:
                came: dict[int, tuple[int, int] | None] = dict.fromkeys(members[start])
                queue, end = list(members[start]), None
                for s in queue:
                    if need[s]:
                        end = s
                        break
                    for p in inside[s]:
                        if flow[p, s] > 0:
                            for other in members[p]:
                                if other not in came:
                                    came[other] = (p, s)
                                    queue.append(other)
                if end is None:
                    break
                path, at = [], end
                while came[at]:
                    p, s = came[at]
                    path.append((p, s, at))
                    at = s
                much = min([room, need[end], *(flow[p, s] for p, s, _ in path)])
                for p, s, to in path:
                    flow[p, s] -= much
                    flow[p, to] += much
                flow[start, at] += much
                used[start] += much
                need[end] -= much
    return {k: v for k, v in flow.items() if v}


def mixed(docs: DataFrame, weights: list[float], seed: int = 0, repeats: int = REPEATS) -> DataFrame:
    """Take documents (doc_id, text, sources: array of names) so that each source gets its share of all words.

    Weights go to the sources in the order of their names, a null name last, and
    repeat when there are more sources. Documents are counted by the set of
    sources that hold them, and a min-cost flow sends each set's words to the
    sources, with repeats only where first uses don't suffice. Within a set,
    documents are taken in a seeded order; the one at which the quota ends is
    taken in part, so the totals are exact to a word for each source.

    The driver holds one row for each different set of sources, and none of documents.

    Returns doc_id, size (words), taken (words, repeats counted), copies (taken
    in whole documents, rounded), parts (words by source) and goals (size and target
    of each source that holds the document). Null and empty texts
    have size 0 and are never taken; a null or empty set counts as the null source.
    Each row counts for itself, repeated rows too. No rows give no rows.
    """
    spark = docs.sparkSession
    sources = F.when(F.size("sources") > 0, F.array_sort(F.array_distinct("sources")))
    sources = F.coalesce(sources, F.array(F.lit(None).cast("string")))
    rows = saved(docs.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        sources.alias("_set"), F.to_json(F.struct(sources.alias("x")), {"ignoreNullFields": "false"}).alias("_pattern"),
        unit_hash(F.lit(seed), "doc_id", "text").alias("_place"),
    ), "mix-rows")
    found = rows.groupBy("_pattern").agg(F.first("_set").alias("own"), F.sum("size").alias("size"))
    found = sorted(found.collect(), key=lambda r: r["_pattern"])
    names = sorted({s for r in found for s in r["own"]}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    share = {s: weights[i % len(weights)] for s, i in place.items()}
    sizes = dict.fromkeys(names, 0)
    for r in found:
        for s in r["own"]:
            sizes[s] += r["size"]
    goal = targets(sizes, share, sum(r["size"] for r in found), repeats)
    flow = min_cost_flow([r["size"] for r in found], [[place[s] for s in r["own"]] for r in found],
                         [round(goal[s]) for s in names], repeats)
    cuts = []
    for p, r in enumerate(found):
        at, own = 0, []
        for s in sorted(r["own"], key=place.get):
            if much := flow.get((p, place[s]), 0):
                own.append((s, at, at + much))
                at += much
        cuts.append((r["_pattern"], own, [(s, sizes[s], goal[s]) for s in r["own"]]))
    cuts = spark.createDataFrame(cuts, """_pattern string, _cuts array<struct<source: string, low: long, high: long>>,
                                          goals array<struct<source: string, size: long, target: double>>""")
    rows = ranked(rows, "_pattern", "_place", ["doc_id", "size"], "size").join(cuts, "_pattern")

    def overlap(cut):
        """Words of the cut that fall on this document, in each pass over its set."""
        words = F.lit(0).cast("long")
        for turn in range(repeats):
            start = F.col("before") + turn * F.col("group_sum")
            words += F.greatest(F.lit(0), F.least(cut["high"], start + F.col("size")) - F.greatest(cut["low"], start))
        return words

    parts = F.transform("_cuts", lambda c: F.struct(c["source"].alias("source"), overlap(c).alias("words")))
    rows = rows.withColumn("parts", F.filter(parts, lambda p: p["words"] > 0))
    rows = rows.withColumn("taken", F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["words"]))
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return rows.select("doc_id", "size", "taken", copies.alias("copies"), "parts", "goals")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that their sources weigh 5, 2, 1, repeating, in the order of their names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    taken = mixed(docs.select("doc_id", "text", F.array("source").alias("sources")), [5, 2, 1])
    return taken.select("doc_id", "size", F.col("goals")[0]["size"].alias("source_size"),
                        F.col("goals")[0]["target"].alias("target"), "taken", "copies")
