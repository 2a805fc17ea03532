"""Secrets in texts: known forms, and random strings told from ordinary identifiers by two Markov models.

Everything here is a Spark SQL expression; no Python runs on the executors.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.llm.tables import saved

#: Known forms, in the order in which spans of the same start are listed: pattern, group that counts, its least length.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

#: Strings that the models judge, and the characters they may hold.
LONG = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: Words of letters alone. They are shorter than what is judged, so no secret can pass for ordinary by being one of them.
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{2,15}(?![A-Za-z0-9+/_=-])"

#: So many of the words that most texts hold make up ordinary strings; so many strings of each form teach the models.
WORDS, SAMPLE = 5_000, 20_000

#: A string counts as random when that explains it e**MARGIN times better than ordinary writing does.
MARGIN = 12.0

SPANS = "array<struct<start: bigint, place: int, end: bigint, kind: string, value: string>>"


def matches(text: Column, pattern: str, kind: str, place: int, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as spans in code points, end exclusive; value is the given group.

    The text between the matches gives their positions.
    """
    between, whole = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    rows = F.arrays_zip(between.alias("gap"), whole.alias("whole"), values.alias("value"))

    def add(state: Column, row: Column) -> Column:
        start = state["at"] + F.char_length(row["gap"])
        end = start + F.coalesce(F.char_length(row["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"),
                        row["value"].alias("value"))
        spans = F.when(row["whole"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(end.cast("long").alias("at"), spans.cast(SPANS).alias("spans"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(rows, start, add)["spans"]).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of all known forms, by start and then in the order of the forms."""
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        spans = matches(text, pattern, kind, place, group)
        found.append(F.filter(spans, lambda s: F.char_length(s["value"]) >= least))
    return F.array_sort(F.concat(*found))


#: The characters of judged strings lie among these code points.
LOWEST, WIDTH = ord("+"), ord("z") - ord("+") + 1

#: A pair counts as much as its characters alone once its first character has been seen so often.
TRUST = 20


def random_string_model(samples: DataFrame) -> list[float]:
    """Learn both models from strings (value) that are labelled random or ordinary (secret: boolean).

    Returns, for each pair of characters that follow one another, the logarithm of
    how much likelier it is in random strings than in ordinary ones. The list is a
    flat square over the code points from LOWEST on.
    """
    letters = samples.select("secret", F.split("value", "").alias("c"))
    pairs = letters.select("secret", F.explode(F.arrays_zip("c", F.slice("c", 2, F.size("c")).alias("d"))).alias("p"))
    pairs = pairs.groupBy("secret", F.ascii("p.c").alias("a"), F.ascii("p.d").alias("b")).count().collect()
    places = [ord(c) - LOWEST for c in ALPHABET]
    counts = {(kind, a, b): 0 for kind in (True, False) for a in places for b in places}
    for r in pairs:
        if (key := (r["secret"], (r["a"] or 0) - LOWEST, (r["b"] or 0) - LOWEST)) in counts:
            counts[key] += r["count"]
    # Pairs that a model has hardly seen are judged by how often it has seen their second character.
    models = {}
    for kind in (True, False):
        single = {b: sum(counts[kind, a, b] for a in places) + 1 for b in places}
        every = sum(single.values())
        for a in places:
            whole = sum(counts[kind, a, b] for b in places) + TRUST
            models |= {(kind, a, b): (counts[kind, a, b] + TRUST * single[b] / every) / whole for b in places}
    model = [0.0] * WIDTH**2
    for a in places:
        for b in places:
            model[a * WIDTH + b] = round(math.log(models[True, a, b] / models[False, a, b]), 3)
    return model


def randomness(value: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of the two models for a string of ALPHABET's characters: above 0, it looks random."""
    table = F.from_json(F.lit(json.dumps(model)), "array<double>")

    def add(state: Column, letter: Column) -> Column:
        code = F.ascii(letter) - LOWEST
        both = (state["last"] >= 0) & (code >= 0)
        ratio = F.when(both, F.get(table, state["last"] * WIDTH + code)).otherwise(0.0)
        return F.struct(code.alias("last"), (state["sum"] + F.coalesce(ratio, F.lit(0.0))).alias("sum"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), add)["sum"]


def ordinary_strings(docs: DataFrame) -> DataFrame:
    """Strings (value) as people write them: names, paths, numbers and lines, from the words that most texts hold."""
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("word"))
    words = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(WORDS).agg(F.collect_list("word").alias("words"))
    pick = lambda turn: F.get("words", F.pmod(F.xxhash64("id", F.lit(turn)), F.greatest(F.size("words"), F.lit(1))).cast("int"))
    made = docs.sparkSession.range(SAMPLE).crossJoin(F.broadcast(words)).select(
        pick(1).alias("a"), pick(2).alias("b"), F.abs(F.xxhash64("id")).cast("string").alias("n"))
    year, month = F.substring("n", 1, 4), F.substring("n", 5, 2)
    names = [F.concat("a", F.lower("b")), F.concat("a", F.initcap("b")), F.upper(F.concat_ws("_", "a", "b")),
             F.concat("a", month, F.lit("_"), "b"), *(F.concat(F.lit(c), "a", F.lit(c), "b") for c in "_-/=+")]
    others = [F.col("n"), F.concat_ws("-", year, month, month), *(F.lit(c * 16) for c in "_-/=+")]
    return made.select(F.explode(F.array(*names, *others)).alias("value")).where("value is not null")


def secret_spans(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Find secrets in every whole text of ``docs`` and add them to the columns in ``keep``.

    Adds known, the spans of the known forms, and spans, those and the strings that
    the models find random, by start. A span has start and end (code points, end
    exclusive), kind and value. Strings of 16 or more letters, digits and +/_=- are
    judged unless they touch a known secret. The ordinary model learns from strings
    made of frequent short words of ``docs``, the random one from Base64 digests; what
    is judged teaches neither, however many secrets there are. Null and empty texts
    have no spans; each row counts for itself.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(*keep, known_secrets(text).alias("known"), matches(text, LONG, "random", len(FORMS)).alias("_long"))
    touches = lambda s: F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    found = saved(found.withColumn("_long", F.filter("_long", lambda s: ~touches(s))), "secret-candidates")
    digests = docs.sparkSession.range(SAMPLE).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("value"))
    samples = ordinary_strings(docs).withColumn("secret", F.lit(False)).union(digests.withColumn("secret", F.lit(True)))
    model = random_string_model(samples)
    random = F.filter("_long", lambda s: randomness(s["value"], model) > MARGIN)
    return found.withColumn("spans", F.array_sort(F.concat("known", random))).drop("_long")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced; spans that overlap are replaced together."""
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

    def add(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        out = F.when(new, F.concat(state["out"], F.array(gap, F.lit(mask)))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    def end(state: Column) -> Column:
        rest = F.substring(text, (state["at"] + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(state["out"], ""), rest)

    return F.when(F.size(spans) > 0, F.aggregate(spans, state, add, end)).otherwise(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    found = secret_spans(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))
