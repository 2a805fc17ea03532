"""Text rules: casts accept plain literals only and never fail."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from xshred.functions import values


def run(spark, rule, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(rule(F.col("t"))).collect()]


def test_integers(spark):
    assert run(spark, values.as_int, ["2", " 7 ", "2.0", "", None, "-3", "99999999999"]) == [
        2, 7, None, None, None, -3, None]
    assert run(spark, values.as_bigint, ["9223372036854775807", "9223372036854775808", "12.5", "n/a"]) == [
        9223372036854775807, None, None, None]


def test_decimals_and_cleaning(spark):
    assert run(spark, values.as_decimal, ["91.37", "N/A", "", "1,234.56", "-$1,234.56", "1.005", "-.5"]) == [
        Decimal("91.37"), None, None, None, None, Decimal("1.01"), Decimal("-0.50")]
    assert run(spark, values.clean_amount, ["-$1,234.56", "1,234.56", "91.37", "N/A", "", "$-5"]) == [
        Decimal("-1234.56"), Decimal("1234.56"), Decimal("91.37"), None, None, Decimal("-5.00")]
    assert run(spark, values.positive_amount, ["10", "0", "-1", "N/A", None, "1,000"]) == [
        True, False, False, False, False, False]


def test_booleans_defaults_and_tidy(spark):
    assert run(spark, values.is_exactly_true, ["true", " true ", "TRUE", "yes", "", None]) == [
        True, True, False, False, False, False]
    assert run(spark, values.tidy, ["  a ", "   ", None]) == ["a", None, None]
    assert run(spark, values.with_default, [None, "x"]) == ["UNKNOWN", "x"]


def test_dates_and_instants(spark):
    assert run(spark, values.as_iso_date, ["2026-03-04", "2026/03/04", "2026-03-04T10:00:00", "2026-02-30"]) == [
        date(2026, 3, 4), None, date(2026, 3, 4), None]
    got = run(spark, values.as_instant, ["2026-12-09T08:42:18+02:00", "2026-12-09T13:55:10.721878Z",
                                         "2026-12-09T13:55:10", "05.03.2026 10:15"])
    utc = timezone.utc
    assert [g.replace(tzinfo=utc) if g else None for g in got] == [
        datetime(2026, 12, 9, 6, 42, 18, tzinfo=utc), datetime(2026, 12, 9, 13, 55, 10, 721878, tzinfo=utc),
        datetime(2026, 12, 9, 13, 55, 10, tzinfo=utc), None]
