"""Operations on documents, against plain computations on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from xshred.llm import likelihood, mixing, ngram_join, pieces, quality, repeats, secrets, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, rank int, id string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, shared passages, odd characters, empty and null texts; extra columns clash on purpose."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "日本", "A b", "▁x", "a▁"]
    texts = [" ".join(pick.choices(words, k=pick.choice([3, 30, 80, 200]))) for _ in range(60)]
    passage = " ".join(pick.choices(words, k=25))
    texts += [texts[5], texts[5], texts[7] + " end", "Start " + texts[8], texts[9] + "\n" + passage, passage + "\t" + texts[10]]
    texts += ["", None, "  \n", "one", "ONE", "a a a a a a a a a a a a a a a a a a a a a a a a", "x" * 5000]
    return [(i, t, [None, "a", "b", "b", "b"][i % 5], 1, "z") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, rows, empty, monkeypatch):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    want = sorted((i, len(sets[i]), group[i]) for i in sets)
    assert sorted(map(tuple, ngram_join.near_duplicates(docs).collect())) == want
    monkeypatch.setattr(ngram_join, "TREE_DOCS", 2)
    assert sorted(map(tuple, ngram_join.near_duplicates(docs).collect())) == want
    assert ngram_join.near_duplicates(empty).count() == 0


def test_sharper_bands_divide_loose_clusters(spark):
    # made-up texts: all share a passage, a third of each, so none are near duplicates but for the last two
    texts = [" ".join(f"w{k}" for k in (*range(40), *range(100 * i + 100, 100 * i + 190))) for i in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (200, texts[-1] + " end"), (201, "")], "id long, text string")
    loose = docs.withColumnRenamed("id", "doc_id").mapInArrow(
        ngram_join.signatures, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>").where("n_shingles > 0")
    sharp = docs.mapInArrow(ngram_join.sharp_keys, "id long, keys array<long>")
    before, after = (ngram_join.meeting(keys).collect() for keys in (loose.withColumnRenamed("doc_id", "id"), sharp))
    largest = lambda rows: max(Counter(r["component"] for r in rows).values())
    assert largest(after) * 2 < largest(before)
    found = {r["id"]: r["component"] for r in after}
    assert found[199] == found[200]


def test_repeats_equal_a_plain_search(docs, rows, empty):
    seen, want = set(), []
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        drop = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                drop |= set(range(k, k + 20))
            seen.add(window)
        want.append((i, len(words), len(drop), " ".join(w for k, w in enumerate(words) if k not in drop)))
    assert sum(w[2] for w in want) > 100
    assert sorted(map(tuple, repeats.without_repeats(docs).collect())) == want
    assert repeats.without_repeats(empty).count() == 0


def test_shards_match_the_mixture(docs, rows, empty):
    found = sharding.interleaved_shards(docs, 4).collect()
    assert sorted(r["doc_id"] for r in found) == [r[0] for r in rows]
    by_shard = defaultdict(list)
    for r in found:
        by_shard[r["shard"]].append(r)
    sizes = [len(v) for v in by_shard.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1
    for part in by_shard.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))
        for source, n in Counter(r[2] for r in rows).items():
            assert abs(sum(r["source"] == source for r in part) - n / 4) <= 1
    assert sharding.interleaved_shards(empty, 4).count() == 0


def test_mixing_meets_targets(docs, rows, empty):
    found = mixing.mixed(docs.withColumn("sources", F.array("source")), [5, 2, 1]).collect()
    taken, goal = Counter(), {}
    for r in found:
        taken[r["goals"][0]["source"]] += r["taken"]
        goal[r["goals"][0]["source"]] = r["goals"][0]["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert len(found) == len(rows) and all(abs(taken[s] - goal[s]) <= 1 for s in goal)
    assert mixing.mixed(empty.withColumn("sources", F.array("source")), [1]).count() == 0


def test_flow_uses_overlaps_and_repeats_only_when_needed():
    # The second set belongs to both sources; its words must go to the one that has no others.
    flow = mixing.min_cost_flow([10, 10], [[0], [0, 1]], [10, 10])
    assert flow == {(0, 0): 10, (1, 1): 10}
    assert mixing.min_cost_flow([10], [[0]], [25]) == {(0, 0): 25}
    assert mixing.targets({"a": 10, "b": 90}, {"a": 5, "b": 1}, 100) == {"a": 30.0, "b": 70.0}


def test_secrets_have_the_positions_of_a_plain_search(spark, empty):
    # All credentials here are made up for the test.
    texts = ["é password = 'hunter22' and API_KEY: abc token=short12", "x" * 3 + " AKIA" + "Z9" * 8 + " " + "0a1f" * 8, "", None,
             "deadbeef" * 3 + "!" + "token:" + "ab12" * 6, "日本 secret = Zq8/xP0+Lm3v"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    forms = {"assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    found = secrets.secret_spans(docs, ["doc_id", "text"])
    for r in found.withColumn("clean", secrets.masked(F.col("text"), F.col("known"))).collect():
        want = [(m.start(), place, m.end(), kind) for place, (kind, (p, g, n)) in enumerate(forms.items())
                for m in re.finditer(p, r["text"] or "") if len(m[g]) >= n]
        assert [tuple(s)[:4] for s in r["known"]] == sorted(want)
        assert "hunter22" not in (r["clean"] or "") and (r["clean"] is None) == (r["text"] is None)
    assert secrets.secret_spans(empty, ["doc_id"]).count() == 0


def test_models_tell_random_strings_from_identifiers(spark):
    pick = random.Random(5)
    names = ["customer_order_history", "internationalization", "get_connected_components", "responsibilities_of_all"] * 5
    keys = ["".join(pick.choices(secrets.ALPHABET[:62], k=24)) for _ in range(60)]
    samples = spark.createDataFrame([(k, True) for k in keys[:40]] + [(n, False) for n in names], "value string, secret boolean")
    model = secrets.random_string_model(samples)
    unseen = spark.createDataFrame([(k, True) for k in keys[40:]] + [("connected_order_components", False)], "value string, secret boolean")
    for r in unseen.withColumn("score", secrets.randomness(F.col("value"), model)).collect():
        assert (r["score"] > secrets.MARGIN) == r["secret"]


def test_secrets_are_found_where_half_of_the_long_strings_are_random(spark):
    # All keys here are made up for the test.
    pick = random.Random(8)
    words = "customer order history connected component response internal get all of the list service account update".split()
    names = sorted({"_".join(pick.choices(words, k=4)) for _ in range(200)})
    keys = sorted("".join(pick.choices(secrets.ALPHABET[:62], k=pick.choice([16, 24]))) for _ in names)
    docs = spark.createDataFrame([(i, f"the {pick.choice(words)} {n} has {k} of") for i, (n, k) in enumerate(zip(names, keys))]
                                 + [(-1, " ".join(words))], "doc_id long, text string")
    found = {s["value"] for r in secrets.secret_spans(docs, ["doc_id"]).collect() for s in r["spans"]}
    assert len(found & set(keys)) >= 0.98 * len(keys) and not found & set(names)


def test_quality_is_learned_from_other_documents(spark, empty):
    pick = random.Random(1)
    good = [" ".join(pick.choices(["river", "stone", "walks", "slowly", "under", "bridge"], k=60)) for _ in range(80)]
    bad = [" ".join(pick.choices(["BUY!!", "NOW$$", "CLICK##", "FREE%%"], k=60)) for _ in range(80)]
    docs = spark.createDataFrame([*enumerate(good + bad), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(160)], "doc_id long, quality int")
    scores = {r[0]: r[1] for r in quality.quality_scores(docs, labels, ~quality.held_out()).withColumn("h", quality.held_out()).collect()}
    assert len(scores) == 162 and all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901]
    assert sum((scores[i] >= 0.3) == (i < 80) for i in range(160)) > 155
    none = quality.quality_scores(docs, labels.where("false"), quality.held_out())
    assert {r["score"] for r in none.collect()} == {0.5}
    assert quality.quality_scores(empty, labels, quality.held_out()).count() == 0


def test_likelihood_prefers_known_order(spark, empty):
    line = "the cat sat on the mat and the dog lay by the door".split()
    texts = [" ".join(line * 30)] * 60 + [" ".join(random.Random(2).sample(line * 30, 390)), None, " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    scores = {r["doc_id"]: r for r in likelihood.pseudo_likelihood(docs).collect()}
    assert scores[0]["per_token"] > scores[60]["per_token"] + 0.5
    assert scores[61]["n_tokens"] == 0 and scores[62]["per_token"] is None
    assert likelihood.pseudo_likelihood(empty).count() == 0


def test_every_word_trains_the_network_once(monkeypatch):
    learned = Counter()
    monkeypatch.setattr(likelihood.Trainer, "learn", lambda self, tokens, around: learned.update(tokens.tolist()))
    batch = pa.RecordBatch.from_pydict({"text": ["x" * i + " " + "y" * (i + 1) + " one" for i in range(1, 30)] + ["a b c d e f g h i j"] * 90})
    vocabulary = (np.zeros(0, np.uint64), np.zeros(0, int))
    for turn in range(likelihood.ROUNDS):
        list(likelihood._trained(likelihood.new_weights(), vocabulary, turn)(iter([batch])))
    assert learned == Counter(likelihood.tokenize(batch["text"], *vocabulary)[0].tolist())


def test_likelihood_is_the_same_whether_tasks_hold_counts_or_join_them(spark, monkeypatch):
    texts = [" ".join(f"w{i}" for i in range(1500))] * 3 + [" ".join(f"w{i} w{i * 7}" for i in range(900, 1400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    held = {r["doc_id"]: r["log_likelihood"] for r in likelihood.pseudo_likelihood(docs).collect()}
    monkeypatch.setattr(likelihood, "KNOWN", 0)
    joined = {r["doc_id"]: r["log_likelihood"] for r in likelihood.pseudo_likelihood(docs).collect()}
    assert held == pytest.approx(joined, abs=0.001)


def test_likelihood_tells_rare_words_from_nonsense(spark):
    # The nonsense words are made up for the test; they are as long as the rare words in their places.
    common = " ".join(f"w{i}" for i in range(1000))
    texts = [common] * 20 + [" ".join(f"w{i} rare{i:03}" for i in range(200))] * 5 + [" ".join(f"w{i} zzzz{i:03}" for i in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    scores = {r["doc_id"]: r["per_token"] for r in likelihood.pseudo_likelihood(docs).collect()}
    assert len(scores) == len(texts) and scores[20] > scores[25] + 0.5


def test_segmentations_are_the_best_and_restore_the_text(docs, rows, empty):
    found = {r["doc_id"]: r for r in pieces.segmented(docs, n=3).collect()}
    for i, text, *_ in rows:
        r = found[i]
        assert r["restored"] is (None if text is None else True)
        assert r["scores"] == sorted(r["scores"], reverse=True) and len({tuple(s) for s in r["segmentations"]}) == len(r["scores"])
    assert pieces.segmented(empty).count() == 0


def test_best_segmentation_is_close_to_the_models_own(spark, small):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{small}/documents.parquet").where("text is not null").select("doc_id", "text")
    same = total = 0
    for r in pieces.segmented(docs, n=1).join(docs, "doc_id").collect():
        own, found = Counter(model.encode(r["text"])), Counter(r["segmentations"][0])
        same, total = same + (own & found).total(), total + max(own.total(), found.total())
    assert same > 0.8 * total


def test_n_best_equals_all_segmentations():
    scores = {"a": (-1.0, 3), "b": (-2.0, 4), "ab": (-2.5, 5), "ba": (-2.7, 6), "▁": (-1.5, 7), "▁a": (-2.0, 8), "bab": (-4.0, 9)}
    model = pieces.Pieces(scores, list(range(100, 356)), [b""] * 400, -20.0)

    def every(text):
        if not text:
            return [(0.0, ())]
        return [(s + rest, (i, *ids)) for p, (s, i) in scores.items() if text.startswith(p) for rest, ids in every(text[len(p):])]

    want = sorted((s for s, _ in every("▁abab▁ba")), reverse=True)[:6]
    got = pieces.Segmenter(model).segment(["abab ba"], 6)[0]
    assert [round(s, 6) for s, _ in got] == [round(s, 6) for s in want]


def test_long_texts_without_spaces_are_segmented_quickly():
    scores = {"a": (-1.0, 0), "b": (-1.0, 1), "ab": (-1.5, 2), "ba": (-1.6, 3), "▁": (-1.0, 4)}
    model = pieces.Pieces(scores, list(range(100, 356)), [b" " if i == 4 else b"" for i in range(400)], -20.0)
    start = time.monotonic()
    best, second = pieces.Segmenter(model).segment(["ab" * 10_000], 2)[0]
    assert best[1].tolist() == [4, *[2] * 10_000] and second[0] == pytest.approx(best[0] - 0.5)
    assert time.monotonic() - start < 5
