"""The n best segmentations of texts into the pieces of a SentencePiece model."""

from __future__ import annotations

import heapq
import math
import os
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.llm.words import slices

#: The model's mark for a space.
SPACE = "▁"

#: Stands for that mark while a text itself holds it: a code that no text can hold.
HIDDEN = "\udfff"

#: Digits, punctuation and other signs; the remaining characters are letters and their marks.
SIGNS = r"\x00-@\[-`{-\xbf\u2000-\u206f"

#: Ways to cut a text, finest first; one is right for a model if it leaves all its pieces whole: where letters and signs
#: meet, only before a space, or not at all.
CUTS = (f"{SPACE}*[^{SPACE}{SIGNS}]+|{SPACE}*[{SIGNS}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")

#: Chunks up to this length are solved many at once, longer ones by themselves.
SHORT = 64

#: Segmented chunks that a task remembers, at most.
REMEMBERED = 600_000

#: A word with the spaces before it, but for the first one unless the text begins with it. A single space at the end is no word.
_WORDS = re.compile(r"(?:^|\x20)(\x20*[^\x20]+|\x20+$)")

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BITS = 19


@dataclass
class Pieces:
    """A model's pieces with their scores, as tables for whole batches of chunks."""

    scores: dict[str, tuple[float, int]]
    bytes_: list[int]
    texts: list[bytes]
    unknown: float
    longest: int = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.scores), default=1)
        names = sorted(self.scores)
        hashes = np.array([self._hash(p) for p in names], np.uint64)
        self.hashes = np.append(hashes, 0)
        self.values = np.array([*(self.scores[p][0] for p in names), -np.inf])
        self.ids = np.array([*(self.scores[p][1] for p in names), -1])
        # Each table finds pieces by other bits of their hashes; it holds those that share a place in the ones before.
        self.tables, left = [], np.arange(len(names))
        while len(left) and len(self.tables) < 45:
            table = np.full(1 << _BITS, len(names), np.int32)
            place = self._places(hashes[left], len(self.tables))
            table[place] = left
            self.tables.append(table)
            left = left[table[place] != left]

    @staticmethod
    def _places(hashes: np.ndarray, table: int) -> np.ndarray:
        return (hashes >> np.uint64(64 - _BITS - table)) & np.uint64((1 << _BITS) - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of the piece with each hash in ``values`` and ``ids``; their last place if there is none."""
        found = np.full(len(hashes), len(self.values) - 1)
        for i, table in enumerate(self.tables):
            place = table[self._places(hashes, i)]
            found = np.where(self.hashes[place] == hashes, place, found)
        return found

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value + ord(c) + 1) * int(_BASE) % 2**64
        return value

    @classmethod
    def load(cls, proto: bytes, counts: dict[int, int]) -> Pieces:
        """Read a model; scores are log-probabilities from how often it uses each piece.

        The scores in a BPE model are only the order of its merges. Control pieces are
        left out: text never turns into them.
        """
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        total = sum(counts.values()) + model.get_piece_size() / 2
        scores, texts, raw = {}, [], [0] * 256
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            texts.append(b"")
            if model.is_byte(i):
                raw[int(name[1:-1], 16)] = i
                texts[i] = bytes([int(name[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                scores[name] = (math.log((counts.get(i, 0) + 0.5) / total), i)
                texts[i] = name.replace(SPACE, " ").encode()
        return cls(scores, raw, texts, min((s for s, _ in scores.values()), default=0.0) - 10)

    def edges(self, chunk: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """Pieces that end here: start, score, ids. A character without a piece is spelled in bytes."""
        for start in range(max(0, end - self.longest), end):
            if found := self.scores.get(chunk[start:end]):
                yield start, found[0], (found[1],)
        if chunk[end - 1] not in self.scores:
            yield end - 1, self.unknown, self.spelled(chunk[end - 1])

    def spelled(self, character: str) -> tuple[int, ...]:
        return tuple(self.bytes_[b] for b in character.replace(HIDDEN, SPACE).encode())

    def n_best(self, chunk: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The n best segmentations of a chunk, with their scores: Viterbi forwards, then A* from the end back.

        The forward score of what is still to come is exact, so paths leave the
        queue in the order of their whole scores and none is extended in vain.
        """
        forward, into = [0.0], [[]]
        for end in range(1, len(chunk) + 1):
            into.append(list(self.edges(chunk, end)))
            forward.append(max(forward[start] + own for start, own, _ in into[end]))
        found: list[tuple[float, tuple[int, ...]]] = []
        # a path is its first piece and the path behind it, so that long ones are never copied; numbers decide ties
        turn, visits = count(), [0] * (len(chunk) + 1)
        queue = [(-forward[-1], next(turn), None, len(chunk), 0.0)]
        while queue and len(found) < n:
            cost, _, path, at, score = heapq.heappop(queue)
            if not at:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((-cost, tuple(ids)))
                continue
            # the n best paths lead through the n best ones to any place
            visits[at] += 1
            if visits[at] > n:
                continue
            for start, own, piece in into[at]:
                heapq.heappush(queue, (-(forward[start] + own + score), next(turn), (piece, path), start, score + own))
        return found

    def solve(self, chunks: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Of many chunks at once: the best ids, their score, and how much the second best segmentation loses."""
        width, n = max(map(len, chunks)), np.arange(len(chunks))
        lengths = np.array([len(c) for c in chunks])
        codes = np.zeros((width, len(chunks)), np.uint64)
        for i, c in enumerate(chunks):
            codes[: len(c), i] = np.frombuffer(c.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        forward = np.full((width + 1, len(chunks)), -np.inf)
        forward[0], came, piece, edges = 0, np.zeros((width + 1, len(chunks)), int), np.zeros((width + 1, len(chunks)), int), []
        for start in range(width):
            value = np.zeros(len(chunks), np.uint64)
            for end in range(start + 1, min(width, start + self.longest) + 1):
                value = (value + codes[end - 1]) * _BASE
                place = self.find(value)
                score, own = np.where(end <= lengths, self.values[place], -np.inf), self.ids[place]
                if end == start + 1:
                    score = np.where(own < 0, self.unknown, score)
                better = forward[start] + score > forward[end]
                forward[end] = np.where(better, forward[start] + score, forward[end])
                came[end], piece[end] = np.where(better, start, came[end]), np.where(better, own, piece[end])
                edges.append((start, end, score))
        on_path, at, steps = np.full((width + 1, len(chunks)), -1), lengths.copy(), []
        while at.any():
            steps.append(np.where(at > 0, piece[at, n], -2))
            on_path[at, n] = came[at, n]
            at = np.where(at > 0, came[at, n], 0)
        backward = np.full((width + 1, len(chunks)), -np.inf)
        backward[lengths, n] = 0
        second = np.full(len(chunks), -np.inf)
        for start, end, score in reversed(edges):
            rest = score + backward[end]
            backward[start] = np.maximum(backward[start], rest)
        for start, end, score in edges:
            whole = np.where(on_path[end] == start, -np.inf, forward[start] + score + backward[end])
            second = np.maximum(second, whole)
        best, total = np.stack(steps[::-1], 1), forward[lengths, n]
        ids = [row[row != -2] for row in best]
        for i in np.flatnonzero((best == -1).any(1)):
            ids[i] = np.array(self.n_best(chunks[i], 1)[0][1])
        return ids, total, total - second


class Segmenter:
    """Segments whole texts; what no piece can cross is solved apart and remembered."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.cut = next(c for c in map(re.compile, CUTS) if all(c.findall(p) == [p] for p in pieces.scores))
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.scores, self.losses = np.zeros(0), np.zeros(0)

    def _learn(self, chunks: set[str]) -> None:
        """Solve new chunks, in groups of similar length."""
        if len(self.places) > REMEMBERED:
            self._forget()
        new = sorted(chunks - self.places.keys(), key=lambda c: (len(c), c))
        ids, scores, losses, at = [], [], [], 0
        while at < len(new) and len(new[at]) <= SHORT:
            group = new[at : at + max(1, 40_000 // len(new[at]))]
            group = [c for c in group if len(c) <= min(SHORT, len(group[0]) * 1.3 + 1)]
            for every, part in zip((ids, scores, losses), self.pieces.solve(group)):
                every.extend(part)
            at += len(group)
        for chunk in new[at:]:
            ways = self.pieces.n_best(chunk, 2)
            ids.append(np.array(ways[0][1]))
            scores.append(ways[0][0])
            losses.append(ways[0][0] - ways[1][0] if len(ways) > 1 else np.inf)
        if new:
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(i) for i in ids])])
            self.ids = np.concatenate([self.ids, *ids]).astype(np.int32)
            self.scores, self.losses = np.concatenate([self.scores, scores]), np.concatenate([self.losses, losses])

    def segment(self, texts: list[str], n: int) -> list[list[tuple[float, np.ndarray]]]:
        """The n best segmentations of each text (fewer if there are no more), best first."""
        chunks = [self.cut.findall(SPACE + t.replace(SPACE, HIDDEN).replace(" ", SPACE)) if t else [] for t in texts]
        self._learn(set().union(*chunks))
        out = []
        for own in chunks:
            if not own:
                out.append([(0.0, np.zeros(0, np.int32))])
                continue
            places = np.fromiter(map(self.places.__getitem__, own), np.int64, len(own))
            sizes = self.starts[places + 1] - self.starts[places]
            ends = np.cumsum(sizes)
            ids = self.ids[np.repeat(self.starts[places] - ends + sizes, sizes) + np.arange(ends[-1])]
            # Other segmentations of the whole change those words first that lose least.
            losses = self.losses[places]
            order = np.argpartition(losses, n - 2)[: n - 1] if 1 < n <= len(own) else np.arange(len(own) if n > 1 else 0)
            found: list[tuple[float, tuple]] = [(0.0, ())]
            for at in sorted(order.tolist()):
                ways, best = self.pieces.n_best(own[at], n), tuple(ids[ends[at] - sizes[at] : ends[at]].tolist())
                others = [w for w in ways if w[1] != best][: n - 1]
                more = [(loss + ways[0][0] - score, (*changes, (at, way))) for loss, changes in found for score, way in others]
                found = heapq.nsmallest(n, found + more, key=lambda x: x[0])
            total, whole = float(self.scores[places].sum()), []
            for loss, changes in found:
                parts, done = [], 0
                for at, way in changes:
                    parts += [ids[done : ends[at] - sizes[at]], np.array(way, np.int32)]
                    done = ends[at]
                whole.append((total - loss, np.concatenate([*parts, ids[done:]])))
            out.append(whole)
        return out

    def text(self, ids: np.ndarray) -> str:
        """The text that these pieces spell."""
        return b"".join(map(self.pieces.texts.__getitem__, ids.tolist()))[1:].decode(errors="replace")


@cache
def _worker_segmenter(pieces: bytes) -> Segmenter:
    """One segmenter for all tasks of a Python worker, so that what it has solved stays known."""
    return Segmenter(pickle.loads(pieces))


def count_pieces(docs: DataFrame, proto: bytes) -> dict[int, int]:
    """How often each piece occurs when the model itself encodes all texts.

    No piece reaches beyond a space, so a task encodes each of its words once and counts how often it occurs.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        total, words = np.zeros(model.get_piece_size(), np.int64), Counter()

        def add() -> None:
            found = model.encode(list(words), num_threads=1)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), sizes)
            np.add.at(total, np.fromiter(chain.from_iterable(found), np.int64, len(times)), times)
            words.clear()

        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                # the model puts a space before what it encodes, which stands for the one that a word begins with
                words.update(_WORDS.findall(text or ""))
            if len(words) > REMEMBERED:
                add()
        add()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["piece", "n"])

    counts = docs.select("text").mapInArrow(task, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return {r["piece"]: r["n"] for r in counts.collect()}


def segmented(docs: DataFrame, model: str | None = None, n: int = 2) -> DataFrame:
    """The n best segmentations of documents (doc_id, text) into the pieces of a model.

    ``model`` is a SentencePiece file that the driver reads; by default the one in
    the folder TOKENIZER_DIR. A segmentation's score is the sum of its pieces'
    log-probabilities, which come from the model's own encoding of all ``docs``. The
    best one mostly is that encoding, but not always: merges don't weigh whole words. Characters without a piece are spelled in bytes, and so is the mark
    that stands for a space, so every text can be restored.

    Returns doc_id, segmentations (arrays of ids, best first), scores, and restored:
    does the best one decode to the same text? A null text has no segmentation, an
    empty one the empty segmentation. There are fewer than n if no more exist.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        proto = file.read()
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    pieces = pickle.dumps(Pieces.load(proto, count_pieces(docs, proto)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _worker_segmenter(pieces)
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            found = known.segment([t or "" for t in texts], n)
            found = [f if t is not None else [] for t, f in zip(texts, found)]
            ids = [i for f in found for _, i in f]
            counts = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            flat = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.ListArray.from_arrays(counts, lists),
                pa.ListArray.from_arrays(counts, pa.array([s for f in found for s, _ in f], pa.float64())),
                pa.array([known.text(f[0][1]) == t if f else None for t, f in zip(texts, found)], pa.bool_()),
            ], ["doc_id", "segmentations", "scores", "restored"])

    return docs.mapInArrow(task, "doc_id long, segmentations array<array<int>>, scores array<double>, restored boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The two best segmentations of every document."""
    return segmented(spark.read.parquet(f"{folder}/documents.parquet"))
