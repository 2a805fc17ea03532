"""Fingerprints that add up, on small made-up texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from xshred.llm.fingerprints import added, as_text, fingerprint, fingerprints, likeness, paragraphs, removed


def test_order_does_not_matter_but_every_paragraph_does(spark):
    texts = ["One. Two!\nThree", "Three\n\nOne.\r\nTwo!  ", "One. Two!", "One. Two! Two!\nThree", "one. Two!\nThree", "", None, " \n "]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "id int, text string, other int")
    found = {r["id"]: r["fingerprint"] for r in fingerprints(docs).collect()}
    assert found[0] == found[1] and found[5] == found[6] == found[7] and not any(found[5])
    assert len({tuple(f) for f in found.values()}) == 5
    assert fingerprints(docs.limit(0)).count() == 0


def test_paragraphs_can_be_added_and_removed(spark):
    count = (1 << 20) + 5  # sums pass the modulus
    rows = spark.range(1).select(
        F.transform(F.sequence(F.lit(1), F.lit(count)), lambda i: (i % 3).cast("string")).alias("a"), F.array(F.lit("x"), F.lit("0")).alias("b"))
    a, b, both = fingerprint(F.col("a")), fingerprint(F.col("b")), fingerprint(F.concat("a", "b"))
    found = rows.select(a.alias("a"), b.alias("b"), both.alias("both")).select(
        "*", added(F.col("a"), F.col("b")).alias("sum"), removed(F.col("both"), F.col("a")).alias("rest")).first()
    assert found["sum"] == found["both"] and found["rest"] == found["b"]


def test_likeness_is_near_the_share_of_common_paragraphs(spark):
    def text(start, end):
        return "\n".join(f"Made-up line {i}." for i in range(start, end))

    pairs = [(text(0, 200), text(k, k + 200), 1 - k / 200) for k in (0, 20, 50, 100, 150, 200)]
    pairs += [(text(0, 9), text(3, 12), 2 / 3), ("", "", 1.0), (None, "a", 0.0), ("a", "", 0.0), ("a", "a", 1.0)]
    rows = spark.createDataFrame(pairs, "x string, y string, want double")
    found = rows.select("want", fingerprint(paragraphs(F.col("x"))).alias("x"), fingerprint(paragraphs(F.col("y"))).alias("y"))
    for row in found.select("want", likeness(F.col("x"), F.col("y")).alias("got"), as_text(F.col("x")).alias("text")).collect():
        assert 0 <= row["got"] <= 1 and row["text"]
        assert row["got"] == 1 if row["want"] == 1 else abs(row["got"] - row["want"]) < 0.2
