"""Near-duplicate documents: a Jaccard join on word shingles, decided by signature trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.llm.components import connected_components
from xshred.llm.tables import saved
from xshred.llm.words import Texts, find_words, mix, slices, whole_windows, window_hashes

#: Words in a shingle, and the least share of common shingles, in percent.
SHINGLE, SIMILAR = 5, 75

#: Documents meet when all ROWS least hashes of one of BANDS bands agree. At a
#: similarity of 0.75 a pair misses all bands with a chance of (1 - 0.75**4)**48 = 1e-8.
BANDS, ROWS = 48, 4

#: A tree holds at most about so many documents; larger clusters are divided, or else joined block by block.
TREE_DOCS = 2000

#: Large clusters are mostly chains of documents with little in common. They are divided by SHARP_BANDS bands
#: of SHARP_ROWS of the same least hashes, drawn at random: a pair at 0.3 meets with a chance of 0.09 instead
#: of 0.32, one at 0.75 misses all bands with a chance of 4e-7.
SHARP_BANDS, SHARP_ROWS = 128, 6

_LEAF = 8
_SEEDS = np.random.default_rng(7).integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint32)
_DRAWN = np.random.default_rng(8).permuted(np.tile(np.arange(BANDS * ROWS), (SHARP_BANDS, 1)), axis=1)[:, :SHARP_ROWS]


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, with A-Z in lower case; short texts are one shingle."""
    found = find_words(column)
    upper = (found.data >= 65) & (found.data <= 90)
    found = Texts(found.data + upper.astype(np.uint8) * np.uint8(32), found.offsets, found.starts, found.ends, found.first)
    words, first = found.hashes(), found.first
    shingles, whole = window_hashes(words, SHINGLE), whole_windows(first, SHINGLE)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE:
            sets.append(np.unique(shingles[a:b][whole[a:b]]))
        else:
            sets.append(window_hashes(words[a:b], int(b - a))[:1])
    return sets


def least_hashes(every: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """The least value of each set under every hash function; ``every``: all sets in a row, that begin at ``starts``."""
    short = (every >> np.uint64(32)).astype(np.uint32)
    for add, times in _SEEDS.T:
        value = (short ^ add) * (times | np.uint32(1))
        value ^= value >> np.uint32(15)
        yield np.minimum.reduceat(value * np.uint32(0x2C1B3C6D), starts)


def key_lists(keys: np.ndarray) -> pa.Array:
    """The rows of a matrix of keys as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.view(np.int64).ravel()))


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, a 128-bit digest and the band keys of each document's set."""
    for batch in slices(batches):
        sets = shingle_sets(batch["text"])
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        keys = np.zeros((len(sets), BANDS), np.uint64)
        digest = np.zeros((len(sets), 2), np.uint64)
        if len(full):
            every = np.concatenate(sets)
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            digest[full, 0] = np.add.reduceat(mix(every), starts)
            digest[full, 1] = np.add.reduceat(mix(every ^ np.uint64(0xA5A5A5A5A5A5A5A5)), starts)
            for i, least in enumerate(least_hashes(every, starts)):
                keys[full, i // ROWS] = mix(keys[full, i // ROWS] + least + np.uint64(i + 1))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), *(pa.array(d) for d in digest.view(np.int64).T), key_lists(keys)],
            ["doc_id", "n_shingles", "set_a", "set_b", "keys"])


def sharp_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of the sharper bands of documents (id, text) that have shingles."""
    for batch in slices(batches):
        sets = shingle_sets(batch["text"])
        full = [i for i, s in enumerate(sets) if len(s)]
        if not full:
            continue
        sets = [sets[i] for i in full]
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
        least = np.stack(list(least_hashes(np.concatenate(sets), starts)), 1)
        keys = np.tile(np.arange(1, SHARP_BANDS + 1, dtype=np.uint64), (len(sets), 1))
        for place in _DRAWN.T:
            keys = mix(keys + least[:, place])
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(full)), key_lists(keys)], ["id", "keys"])


class SignatureTree:
    """Sets in a binary tree whose nodes hold the joint bitmap and the range of sizes of all sets below them.

    ``join`` walks over pairs of nodes. It leaves out a pair when the sizes or the
    common bits show that no two sets can be similar enough, or when all sets of
    both nodes are already known to be connected.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted((i for i, s in enumerate(sets) if len(s)), key=lambda i: (len(sets[i]), sets[i][0], i))
        self.sets = [sets[i] for i in self.order]
        self.group = np.arange(len(self.sets))
        if not self.sets:
            return
        sizes = np.array([len(s) for s in self.sets])
        width = 1 << max(6, int(4 * sizes[-1] - 1).bit_length())
        bits = np.zeros((len(sizes), width // 8), np.uint8)
        for row, own in zip(bits, self.sets):
            flags = np.zeros(width, bool)
            flags[own & np.uint64(width - 1)] = True
            row[:] = np.packbits(flags)
        bits = bits.view(np.uint64)
        extra = sizes - np.bitwise_count(bits).sum(1)
        self.levels = [(bits, sizes, sizes, extra)]
        step = _LEAF
        while len(bits) > 1:
            cuts = np.arange(0, len(bits), step)
            _, low, high, extra = self.levels[-1]
            bits = np.bitwise_or.reduceat(bits, cuts)
            self.levels.append((bits, np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.maximum.reduceat(extra, cuts)))
            step = 2

    def possible(self, level: int, x: int, ys: np.ndarray) -> np.ndarray:
        """Which of the nodes ``ys`` may hold a set similar to one below ``x``?"""
        bits, low, high, extra = self.levels[level]
        common = np.bitwise_count(bits[x] & bits[ys]).sum(1, dtype=np.int64) + np.minimum(extra[x], extra[ys])
        enough = common * (100 + SIMILAR) >= SIMILAR * (low[x] + low[ys])
        return enough & (100 * high[x] >= SIMILAR * low[ys]) & (100 * high[ys] >= SIMILAR * low[x])

    def _span(self, level: int, node: int) -> slice:
        size = _LEAF * 2 ** (level - 1) if level else 1
        return slice(node * size, (node + 1) * size)

    def join(self) -> np.ndarray:
        """Connect all similar sets; returns the group of each set, as the least place in ``order``."""
        todo = [(len(self.levels) - 1, 0, 0)] if self.sets else []
        while todo:
            level, x, y = todo.pop()
            a, b = self.group[self._span(level, x)], self.group[self._span(level, y)]
            if (a == a[0]).all() and (b == a[0]).all():
                continue
            if not level:
                self._compare(x, y)
                continue
            below = len(self.levels[level - 1][0])
            parts = _LEAF if level == 1 else 2
            ys = np.arange(y * parts, min(below, (y + 1) * parts))
            for child in range(x * parts, min(below, (x + 1) * parts)):
                rest = ys[ys >= child] if x == y else ys
                todo += [(level - 1, child, int(k)) for k in rest[self.possible(level - 1, child, rest)]]
        return self.group

    def _compare(self, x: int, y: int) -> None:
        a, b = self.sets[x], self.sets[y]
        common = len(np.intersect1d(a, b, assume_unique=True))
        if 100 * common >= SIMILAR * (len(a) + len(b) - common):
            low, high = sorted((self.group[x], self.group[y]))
            self.group[self.group == high] = low


def connect(rows: pa.Table) -> pa.Table:
    """Links (a, b) that connect the similar documents among ``rows`` (id, text)."""
    tree = SignatureTree(shingle_sets(rows["text"].combine_chunks()))
    group = tree.join()
    ids = rows["id"].to_numpy()[tree.order]
    moved = group != np.arange(len(group))
    return pa.table({"a": pa.array(ids[moved], pa.int64()), "b": pa.array(ids[group[moved]], pa.int64())})


def meeting(sets: DataFrame) -> DataFrame:
    """Clusters (id, component) of the documents (id, keys) that are connected by equal keys."""
    keys = sets.select("id", F.explode("keys").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    near = keys.join(leaders, "key").select(F.col("id").alias("a"), F.col("leader").alias("b")).where("a != b").distinct()
    return saved(connected_components(near), "clusters")


def cluster_texts(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Documents (id, text) with their cluster, the number of its blocks and their own block."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / TREE_DOCS).alias("blocks"))
    clusters = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    # Clusters grow with the corpus, so they are never broadcast, however few they are now.
    return saved(docs.select("id", "text").join(clusters.hint("merge"), "id"), "cluster-texts")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Documents with equal sets are one from the start. Others form clusters by
    equal bands of least hashes, and a signature tree over each cluster finds the
    similar ones by their whole sets. A cluster of more than TREE_DOCS documents is
    divided by sharper bands. If a part is still as large, it is cut into blocks that
    share its first document; what that leaves apart is compared with every block.

    Returns doc_id, n_shingles (size of the set) and component_id (smallest doc_id
    reachable over links), one row per row of ``docs``. Null texts and texts without
    words have no shingles and no links; with fewer than five words all words are
    one shingle. Rows that share an id count as linked; rows with a null id are only
    linked to equal sets.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = saved(docs.mapInArrow(signatures, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    sets = found.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"))
    sets = saved(sets, "shingle-sets")
    members = cluster_texts(docs.withColumnRenamed("doc_id", "id"), meeting(sets))
    large = members.where("blocks > 1")
    if not large.isEmpty():
        divided = meeting(large.select("id", "text").mapInArrow(sharp_keys, "id long, keys array<long>"))
        members = members.where("blocks = 1").unionByName(cluster_texts(large, divided))
    everywhere = (F.col("id") == F.col("component")) & (F.col("blocks") > 1)
    blocks = F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = members.withColumn("block", F.explode(blocks)).select("component", "block", "id", "text")
    links = saved(first.groupBy("component", "block").applyInArrow(lambda t: connect(t), "a long, b long"), "similar")
    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = links.union(_across_blocks(large, links))
    groups = connected_components(links).withColumnRenamed("component", "component_id")
    sets = sets.drop("keys").join(groups, "id", "left")
    sets = sets.select(*same, F.coalesce("component_id", "id").alias("component_id"))
    return found.drop("keys").join(sets, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _across_blocks(large: DataFrame, links: DataFrame) -> DataFrame:
    """Links between the blocks of large clusters: all that isn't yet in a cluster's largest group, against every block."""
    groups = connected_components(links).withColumnRenamed("component", "group")
    large = large.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    counts = large.groupBy("component", "group").count().groupBy("component")
    main = counts.agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("most"))
    main = main.select("component", "main", F.ceil((F.col("all") - F.col("most")) / TREE_DOCS).alias("parts")).where("parts > 0")
    large = large.join(main, "component")
    part = F.pmod(F.xxhash64("id", F.lit(1)), "parts")
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = large.withColumn("part", F.explode(upto("parts"))).select("component", "block", "part", "id", "text")
    rest = large.where("`group` != main").withColumn("part", part).withColumn("block", F.explode(upto("blocks")))
    both = own.union(rest.select("component", "block", "part", "id", "text"))
    return both.groupBy("component", "block", "part").applyInArrow(lambda t: connect(t), "a long, b long")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
