"""Scoring documents by a masked language model: how well do the words around a word predict it?"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.llm.tables import saved
from xshred.llm.words import find_words, slices

#: Tokens of the network: the most frequent words, one for each length of a rare word, and one for what lies outside a text.
#: Which rare word of its length it is, is judged by how often the corpus holds it.
WORDS, RARE = 992, 32
TOKENS = WORDS + RARE

#: Every task holds the counts of words that are one in so many of all words, or more; there can't be more such words than this.
#: The counts of all other words are joined.
KNOWN = 200_000

#: Words are predicted in two steps: one of so many classes, then one of so many tokens in it.
CLASSES = 32

#: Words on each side of a masked word, and the width of the network.
SIDE, WIDTH = 2, 16

#: Every word of every document trains the network once, in one of so many rounds.
ROUNDS = 2

_BATCH, _RATE = 512, 0.15

Weights = dict[str, np.ndarray]


def new_weights() -> Weights:
    """Inputs of every neighbouring place, and outputs for classes and for tokens within them."""
    random = np.random.default_rng(1)
    normal = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    inputs = normal(2 * SIDE, TOKENS + 1, WIDTH)
    return {"inputs": inputs, "classes": normal(CLASSES, WIDTH + 1), "tokens": normal(CLASSES, TOKENS // CLASSES, WIDTH + 1)}


def _hidden(w: Weights, around: np.ndarray) -> np.ndarray:
    """Width + 1 values for each masked word: what its neighbours add up to, and a constant 1."""
    total = w["inputs"][0].take(around[0], 0)
    for place in range(1, 2 * SIDE):
        total += w["inputs"][place].take(around[place], 0)
    out = np.ones((len(total), WIDTH + 1), np.float32)
    np.tanh(total, out=out[:, :-1])
    return out


def _by_class(tokens: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that sorts tokens by their class, and each class that occurs with its part of it."""
    kind = (tokens % CLASSES).astype(np.int16)
    ends = np.cumsum(np.bincount(kind, minlength=CLASSES)).tolist()
    parts = [(c, slice(start, end)) for c, (start, end) in enumerate(zip([0, *ends], ends)) if start < end]
    return np.argsort(kind, kind="stable"), parts


def _token_scores(w: Weights, hidden: np.ndarray, parts: list[tuple[int, slice]]) -> np.ndarray:
    """Scores of the tokens in each word's own class, one column for each word; words are sorted by class."""
    scores = np.empty((len(hidden), TOKENS // CLASSES), np.float32)
    for c, rows in parts:
        np.dot(hidden[rows], w["tokens"][c].T, out=scores[rows])
    return np.ascontiguousarray(scores.T)


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities from scores, which are overwritten; each column adds up to 1."""
    scores -= scores.max(0)
    np.exp(scores, out=scores)
    scores /= scores.sum(0)
    return scores


def _log_share(scores: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Log-probability of one row in each column of scores, which are overwritten."""
    scores -= scores.max(0)
    own = scores[row, np.arange(len(row))]
    return own - np.log(np.exp(scores, out=scores).sum(0))


def neighbours(tokens: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The tokens before and after each token in its text; TOKENS where the text has ended."""
    start, end = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
    at, out = np.arange(len(tokens)), []
    for step in (*range(-SIDE, 0), *range(1, SIDE + 1)):
        place = at + step
        inside = (place >= start) & (place < end)
        out.append(np.where(inside, tokens[np.where(inside, place, 0)], TOKENS))
    return out


def log_probabilities(w: Weights, tokens: np.ndarray, around: list[np.ndarray]) -> np.ndarray:
    """Log-probability of each token given its neighbours on both sides."""
    out = np.zeros(len(tokens))
    for begin in range(0, len(tokens), 8_192):
        part = slice(begin, begin + 8_192)
        order, parts = _by_class(tokens[part])
        own, hidden = tokens[part][order], _hidden(w, [a[part][order] for a in around])
        found = _log_share(w["classes"] @ hidden.T, own % CLASSES)
        out[begin + order] = found + _log_share(_token_scores(w, hidden, parts), own // CLASSES)
    return out


class Trainer:
    """Stochastic gradient descent with a step size for each weight (Adagrad)."""

    def __init__(self, w: Weights):
        self.w = {k: v.copy() for k, v in w.items()}
        self.seen = {k: np.full_like(v, 1e-2) for k, v in w.items()}

    def _step(self, name: str, rows: np.ndarray | slice, slope: np.ndarray) -> None:
        """Move some rows of the weights, each row given once."""
        shape = (-1, *slope.shape[1:])
        w, seen = self.w[name].reshape(shape), self.seen[name].reshape(shape)
        total = seen[rows] + slope**2
        seen[rows] = total
        w[rows] -= _RATE * slope / np.sqrt(total)

    def learn(self, tokens: np.ndarray, around: np.ndarray) -> None:
        """One step on one batch of masked words."""
        order, parts = _by_class(tokens)
        tokens, around = tokens[order], around[:, order]
        w, n = self.w, np.arange(len(tokens))
        hidden = _hidden(w, around)
        by_class = _softmax(w["classes"] @ hidden.T)
        by_class[tokens % CLASSES, n] -= 1
        by_token = np.ascontiguousarray(_softmax(_token_scores(w, hidden, parts)).T)
        by_token[n, tokens // CLASSES] -= 1
        back = np.empty_like(hidden)
        slopes = np.empty((len(parts), *w["tokens"].shape[1:]), np.float32)
        for slope, (c, rows) in zip(slopes, parts):
            np.dot(by_token[rows], w["tokens"][c], out=back[rows])
            np.dot(by_token[rows].T, hidden[rows], out=slope)
        back = (back + by_class.T @ w["classes"])[:, :-1] * (1 - hidden[:, :-1] ** 2)
        self._step("classes", slice(None), by_class @ hidden / len(n))
        self._step("tokens", np.array([c for c, _ in parts]), slopes / len(n))
        # the neighbours of all places at once: each place has rows of its own
        names = (around + np.arange(2 * SIDE)[:, None] * (TOKENS + 1)).astype(np.int16).ravel()
        order = np.argsort(names, kind="stable")
        names = names[order]
        firsts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        self._step("inputs", names[firsts], np.add.reduceat(back.take(order % len(n), 0), firsts) / len(n))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, by its hash, and its length, RARE at most."""
    for batch in slices(batches):
        found = find_words(batch["text"])
        words, at, counts = np.unique(found.hashes(), return_index=True, return_counts=True)
        sizes = np.minimum(found.ends - found.starts, RARE)[at]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())], ["word", "size", "n"])


def tokenize(column: pa.Array, frequent: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, each text's first, and the words' hashes; frequent: sorted hashes, ids: their tokens."""
    found = find_words(column)
    words = found.hashes()
    tokens = WORDS + np.minimum(found.ends - found.starts, RARE) - 1
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        tokens = np.where(frequent[place] == words, ids[place], tokens)
    return tokens, found.first, words


def _trained(w: Weights, vocabulary: tuple, turn: int):
    """Task code: train a copy of the network on this task's documents, and return its weights times the words seen."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = Trainer(w), 0
        kept: list[np.ndarray] = []
        for batch in slices(batches):
            tokens, first, _ = tokenize(batch["text"], *vocabulary)
            place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
            chosen = place % ROUNDS == turn
            rows = np.stack([tokens, *neighbours(tokens, first)])[:, chosen]
            rows = np.concatenate([*kept, rows[:, np.random.default_rng(turn).permutation(rows.shape[1])]], 1)
            whole = rows.shape[1] // _BATCH * _BATCH
            for i in range(0, whole, _BATCH):
                trainer.learn(rows[0, i : i + _BATCH], rows[1:, i : i + _BATCH])
            kept, seen = [rows[:, whole:]], seen + whole
        if kept and kept[0].shape[1]:
            trainer.learn(kept[0][0], kept[0][1:])
            seen += kept[0].shape[1]
        if seen:
            flat = np.concatenate([trainer.w[k].ravel() for k in sorted(w)]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat * seen), pa.array(np.full(len(flat), seen), pa.int64())],
                ["place", "total", "seen"])

    return task


def train(docs: DataFrame, vocabulary: tuple) -> Weights:
    """Train on all documents: each task on its own, then all weights are averaged; so for each round."""
    w = new_weights()
    for turn in range(ROUNDS):
        parts = docs.select("text").mapInArrow(_trained(w, vocabulary, turn), "place int, total double, seen long")
        mean = parts.groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("mean")).toPandas()
        if not len(mean):
            return w
        flat = mean.sort_values("place")["mean"].to_numpy(np.float32)
        for name in sorted(w):
            w[name], flat = flat[: w[name].size].reshape(w[name].shape), flat[w[name].size :]
    return w


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """Score documents (doc_id, text) by a masked language model that is trained on them.

    A small network predicts every word from two words on either side; of a rare
    word it predicts the length, and the word's share in all rare words of that
    length does the rest. The log-probabilities of all words of a text add up to its
    pseudo-likelihood. All words are counted over all documents, and each one trains
    the network once, in one of two rounds.

    Returns doc_id, n_tokens, log_likelihood (sum) and per_token (mean), one row per
    row of ``docs``. Null texts and texts without words have 0 tokens, a sum of 0
    and a null mean.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    counts = docs.select("text").mapInArrow(count_words, "word long, size int, n long")
    counts = saved(counts.groupBy("word", "size").agg(F.sum("n").alias("n")), "word-counts")
    most = counts.orderBy(F.desc("n"), "word").limit(WORDS).collect()
    top, rare, total = [r["word"] for r in most], [0] * (RARE + 1), 0
    for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect():
        rare[r["size"]] = r["n"] - sum(m["n"] for m in most if m["size"] == r["size"])
        total += r["n"]
    known = counts.where(F.col("n") * KNOWN >= total).where(~F.col("word").isin(top)).toPandas()
    known_words = known["word"].to_numpy(np.int64).view(np.uint64)
    by_word = np.argsort(known_words)
    known_words, known_shares = known_words[by_word], np.log(known["n"] / np.array(rare)[known["size"]]).to_numpy()[by_word]
    frequent = np.array(top, np.int64).view(np.uint64)
    order = np.argsort(frequent)
    vocabulary = (frequent[order], order)
    w = train(docs, vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, first, words = tokenize(batch["text"], *vocabulary)
            each = log_probabilities(w, tokens, neighbours(tokens, first))
            unknown = tokens >= WORDS
            if len(known_words):
                at = np.flatnonzero(unknown)
                place = np.minimum(np.searchsorted(known_words, words[at]), len(known_words) - 1)
                found = known_words[place] == words[at]
                each[at[found]] += known_shares[place[found]]
                unknown[at[found]] = False
            each = np.concatenate([[0.0], np.cumsum(each)])
            places = np.concatenate([[0], np.cumsum(unknown)])[first]
            words = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(words[unknown].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(first), pa.int64()), pa.array(np.diff(each[first])), words],
                ["doc_id", "n_tokens", "network", "rare"])

    scores = docs.mapInArrow(score, "doc_id long, n_tokens long, network double, rare array<long>")
    scores = saved(scores.withColumn("row", F.monotonically_increasing_id()), "network-scores")
    share = F.log(F.col("n") / F.get(F.lit(rare), F.col("size")))
    shares = scores.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.sum(share).alias("shares"))
    scores = scores.drop("rare").join(shares, "row", "left")
    scores = scores.select("doc_id", "n_tokens", F.round(F.col("network") + F.coalesce("shares", F.lit(0.0)), 4).alias("log_likelihood"))
    return scores.withColumn("per_token", F.try_divide("log_likelihood", "n_tokens"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document."""
    return pseudo_likelihood(spark.read.parquet(f"{folder}/documents.parquet"))
