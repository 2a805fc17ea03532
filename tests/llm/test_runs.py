"""Periodic runs, against a plain search on small made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from xshred.llm.runs import run_summary, without_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs: every stretch in which words p apart are equal, smallest p first."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i - start + p >= max(24, 3 * p):
                    found.setdefault((start, i - start + p), p)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[str | None]:
    pick = random.Random(4)
    texts = ["", None, " \n\t", "one", "ja " * 23, "ja " * 24, "É x b " * 12, "a b c d e f g h i j " * 3, "la " * 60_000]
    for _ in range(300):
        alphabet = [f"w{i}" for i in range(pick.choice([1, 2, 3, 60]))]
        words = []
        for _ in range(pick.randint(1, 6)):
            part = pick.choices(alphabet, k=pick.randint(1, 30))
            words += (part * pick.randint(1, 9))[: pick.randint(1, 200)]
        texts.append(pick.choice([" ", "\n", "\x0b \t"]).join(words))
    return texts + texts[20:23]


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, n_words int").repartition(3)
    rows = {r["doc_id"]: r for r in without_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert rows[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert rows[i]["n_words"] == len(words)


def test_summary_names_the_run_with_most_periods(spark):
    # made up: 8 periods of three words, then 24 of one word, then 24 of another
    docs = spark.createDataFrame([(None, "a b c " * 8 + "x " * 24 + "y " * 24), (2, None), (2, None)], "doc_id long, text string")
    rows = run_summary(docs).orderBy(F.desc("n_runs")).collect()
    assert rows[0][:6] == (None, 3, 24, 24, 1, 24_000)
    assert [r[:6] for r in rows[1:]] == [(2, 0, None, None, None, None)] * 2
    assert rows[1]["runs_sha256"] == rows[1]["collapsed_sha256"] is not None
    assert run_summary(docs.limit(0)).count() == 0
