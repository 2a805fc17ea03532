"""Tables compared by the digests of their rows, on made-up rows."""

from __future__ import annotations

from xshred.plans.ingest import compare_rows, row_digests


def test_rows_count_as_often_as_they_occur_and_nulls_keep_their_place(spark):
    def compare(before, after):
        return compare_rows(*(row_digests(spark.createDataFrame(rows, "x string, y string")) for rows in (before, after)))

    assert compare([("a", None), ("b", "c")], [("b", "c"), ("a", None)]) == (2, 2, True)
    assert compare([("a", None)], [(None, "a")]) == (1, 1, False)
    assert compare([("a", "b")] * 2 + [("c", "d")], [("a", "b")] + [("c", "d")] * 2) == (3, 3, False)
    assert compare([], []) == (0, 0, True)
