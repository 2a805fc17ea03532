"""Stretches of a text that repeat the same words over and over, and texts without the repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xshred.llm.words import slices

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3

#: Any two places of a text are equally far before two places whose numbers modulo SPACING lie in COVER, by less than SPACING.
SPACING, COVER = 13, (0, 1, 3, 9)
_FIRST = np.array([next(a for a in COVER if (a + d) % SPACING in COVER) for d in range(SPACING)])

#: So many pairs of places are compared at once.
_PAIRS = 2_000_000


def agreeing(words: np.ndarray, i: np.ndarray, j: np.ndarray, limit: np.ndarray, step: int = 1) -> np.ndarray:
    """How many words in a row are equal from the places i and j on, counted up to a limit."""
    found = np.zeros(len(i), np.int64)
    still, at = np.flatnonzero(limit > 0), 0
    while len(still):
        still = still[words[i[still] + at * step] == words[j[still] + at * step]]
        at += 1
        found[still] = at
        still = still[limit[still] > at]
    return found


class CommonExtensions:
    """Answers how many words agree from any two places of a sequence on.

    Only the suffixes that start at places in the difference cover are sorted. A
    question first compares the few words up to the next two such places; the least
    common prefix between their ranks then gives the rest.
    """

    def __init__(self, words: np.ndarray):
        """``words`` ends with a number that occurs only once, as does every text in it."""
        self.words = np.concatenate([words, -1 - np.arange(SPACING)])
        self.places = places = np.flatnonzero(np.isin(np.arange(len(words)) % SPACING, COVER))
        self.index = index = np.full(len(words) + 1, len(places))
        index[places] = np.arange(len(places))
        blocks = self.words[places[:, None] + np.arange(SPACING)]
        order = np.lexsort(blocks.T[::-1])
        new = np.append(0, (blocks[order[1:]] != blocks[order[:-1]]).any(1))
        names = np.empty(len(places) + 1, np.int64)
        names[order], names[-1] = np.cumsum(new), -1
        levels, length = [names], SPACING
        while names.max() + 1 < len(places):
            pair = names[:-1] * (len(places) + 1) + names[self._after(np.arange(len(places)), length)] + 1
            names = np.append(np.unique(pair, return_inverse=True)[1], -1)
            levels.append(names)
            length *= 2
        self.rank = names
        self.least = self._least_of_ranges(self._neighbours(levels, blocks))

    def _after(self, suffix: np.ndarray, words: int) -> np.ndarray:
        """The sorted suffix that starts so many words after each given one; the number of suffixes if there is none."""
        return self.index[np.minimum(self.places[suffix] + words, len(self.index) - 1)]

    def _neighbours(self, levels: list[np.ndarray], blocks: np.ndarray) -> np.ndarray:
        """Words that each suffix shares with the next one in sorted order."""
        order = np.argsort(self.rank[:-1])
        a, b = order[:-1], order[1:]
        shared = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            length = SPACING << level
            same = np.flatnonzero(levels[level][a] == levels[level][b])
            shared[same] += length
            a, b = a.copy(), b.copy()
            a[same], b[same] = self._after(a[same], length), self._after(b[same], length)
        return shared + (blocks[a] != blocks[b]).argmax(1)

    @staticmethod
    def _least_of_ranges(values: np.ndarray) -> np.ndarray:
        """Row k holds the least of the 2**k values from each place on."""
        rows = [values]
        while 2 << (len(rows) - 1) <= len(values):
            half, last = 1 << (len(rows) - 1), rows[-1]
            rows.append(np.minimum(last, np.append(last[half:], last[len(last) - half:])))
        return np.stack(rows)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        ahead = (_FIRST[(j - i) % SPACING] - i) % SPACING
        found = agreeing(self.words, i, j, ahead)
        far = np.flatnonzero(found == ahead)
        a, b = (self.rank[self.index[x[far] + ahead[far]]] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        row = np.frexp(high - low)[1] - 1
        found[far] += np.minimum(self.least[row, low], self.least[row, high - (1 << row)])
        return found


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one sequence, with numbers that occur only once around them, and where each text starts."""
    starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    words = -1 - SPACING - np.arange(starts[-1])
    for text, start in zip(texts, starts):
        words[start : start + len(text)] = text
    return words, starts[:-1]


def _candidates(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which a run may lie; ``texts`` come by falling length.

    In a run of period p, more than one word in ``grid[p]`` equals the word p
    places on, so it is enough to look at every ``grid[p]``-th place.
    """
    words, _ = _joined(texts)
    padded = np.concatenate([words, -1 - np.arange(SPACING)])
    sizes = np.array([len(t) for t in texts])
    periods = np.arange(1, sizes[0] // LEAST_PERIODS + 1)
    least = np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    grid = least - periods
    ends = np.cumsum(np.append(1, sizes + 1))[np.searchsorted(-sizes, -least, "right")]
    counts = np.maximum(0, -((periods - ends) // grid))
    total = np.append(0, np.cumsum(counts))
    at = 0
    while at < len(periods):
        end = max(at + 1, int(np.searchsorted(total, total[at] + _PAIRS, "right")) - 1)
        n = counts[at:end]
        place = (np.arange(total[end] - total[at]) - np.repeat(total[at:end] - total[at], n)) * np.repeat(grid[at:end], n)
        period = np.repeat(periods[at:end], n)
        same = words[place] == words[place + period]
        place, period = place[same], period[same]
        # of the 16 or more equal words around the place, 8 lie on one side
        half = np.full(len(place), (LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS) // 2)
        long = agreeing(padded, place, place + period, half) == half
        long |= agreeing(padded, place - 1, place + period - 1, half, -1) == half
        yield place[long], period[long]
        at = end


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of texts given as arrays of word numbers, 0 or more.

    A run is a stretch with a smallest period p, at least 24 words and three periods
    long, that can't be extended. Returns text, start, length and period of each, by
    text, start and period.
    """
    order = sorted((k for k, t in enumerate(texts) if len(t) >= LEAST_WORDS), key=lambda k: -len(texts[k]))
    none = np.zeros(0, np.int64)
    if not order:
        return none, none, none, none
    sorted_texts = [texts[k] for k in order]
    place, period = (np.concatenate(x) for x in zip(*_candidates(sorted_texts)))
    starts = _joined(sorted_texts)[1]
    text = np.searchsorted(starts, place, "right") - 1
    chosen, text_of = np.unique(text, return_inverse=True)
    if not len(chosen):
        return none, none, none, none
    words, new_starts = _joined([sorted_texts[k] for k in chosen])
    place = place - starts[text] + new_starts[text_of]
    after = CommonExtensions(words)(place, place + period)
    before = CommonExtensions(words[::-1])(len(words) - place, len(words) - place - period)
    start, length = place - before, before + after + period
    whole = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    text_of, start, length, period = (x[whole] for x in (text_of, start, length, period))
    text, start = np.array(order)[chosen[text_of]], start - new_starts[text_of]
    # a run is found at multiples of its period too, always with the same ends
    by = np.lexsort([period, length, start, text])
    text, start, length, period = (x[by] for x in (text, start, length, period))
    first = np.append(True, (np.diff(text) != 0) | (np.diff(start) != 0) | (np.diff(length) != 0))[: len(text)]
    text, start, length, period = (x[first] for x in (text, start, length, period))
    by = np.lexsort([period, start, text])
    return text[by], start[by], length[by], period[by]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        numbers: dict[bytes, int] = {}
        # bytes split at exactly the six characters that separate words
        words = [(t or b"").split() for t in batch["text"].to_pylist()]
        texts = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in ws), np.int64, len(ws)) for ws in words]
        text, start, length, period = find_runs(texts)
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        kept = []
        for k, ws in enumerate(words):
            mine = slice(bounds[k], bounds[k + 1])
            if bounds[k] < bounds[k + 1]:
                change = np.zeros(len(ws) + 1, np.int64)
                np.add.at(change, start[mine] + period[mine], 1)
                np.add.at(change, start[mine] + length[mine], -1)
                ws = [ws[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            kept.append(b" ".join(ws))
        runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(t) for t in texts], pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
             pa.array(kept, pa.binary())], ["doc_id", "n_words", "runs", "collapsed"])


def without_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every whole text (doc_id, text) and keep only the first period of each.

    A run is a stretch of words that repeats its first p words, p being as small as
    possible, for at least three periods and 24 words, and can't be extended. Runs may
    overlap. Returns one row per row: doc_id, n_words, runs (start, length and period
    in words, by start and period) and collapsed, the text without the words that
    follow the first period of a run, joined by single spaces. Null and empty texts
    have no words. Texts are handled in the task that reads them.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(
        _collapse, f"doc_id {kind}, n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def strongest(runs: Column) -> Column:
    """The run with the most periods; of equal ones, the first. Null without runs."""
    better = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def run_summary(docs: DataFrame) -> DataFrame:
    """Number of runs of every text, its strongest run, and digests of its runs and of the text without repeats."""
    found = without_runs(docs).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    exponent = F.expr("1000 * best.length div best.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period", exponent.alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
