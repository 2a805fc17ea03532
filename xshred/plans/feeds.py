"""Jobs over the transaction and patient feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xshred.functions import values
from xshred.operators import shred
from xshred.plans.common import feed_split, parsed, rec


def _txns(spark: SparkSession, base: str, paths: list[str] | None = None) -> DataFrame:
    return parsed(feed_split(spark, base, "transactions"), "transactions", paths)


def _patients(spark: SparkSession, base: str, paths: list[str] | None = None) -> DataFrame:
    return parsed(feed_split(spark, base, "patients"), "patients", paths)


def cast_temporal(spark: SparkSession, base: str) -> DataFrame:
    """Transaction timestamp text as an instant and its UTC date; NULL when it does not parse."""
    df = _txns(spark, base, ["_Timestamp"])
    t = values.as_instant(rec("_Timestamp"))
    return df.select("file_id", "ordinal", t.alias("txn_time"), values.utc_date(t).alias("txn_date"))


def txn_tags(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction's tags as child rows carrying the transaction id."""
    df = _txns(spark, base, ["_TransactionID", "Tags.Tag"])
    return df.select("file_id", "ordinal", values.tidy(rec("_TransactionID")).alias("transaction_id"),
                     F.posexplode_outer(rec("Tags.Tag")).alias("pos", "tag_value")).select(
        "file_id", "ordinal", "transaction_id", F.col("pos").cast("int").alias("pos"),
        values.tidy("tag_value").alias("tag_value"))


def flatten_structs(spark: SparkSession, base: str) -> DataFrame:
    """The nested transaction record flattened to one column per leaf."""
    df = _txns(spark, base)
    return shred.flatten(df, "rec", keep=("file_id", "ordinal"))


def promote_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Top-level transaction attributes first, prefix stripped, then text elements."""
    df = _txns(spark, base)
    return shred.promote_attributes(df, "rec")


def txn_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Amount totals per UTC day, currency and type, each transaction id counted once.

    The first good record per id in (file, position) order is kept with
    ``min_by``, an aggregation that combines a hot id map-side.
    """
    df = _txns(spark, base, ["_TransactionID", "_Timestamp", "Amount", "TransactionType"])
    rows = df.select(
        values.tidy(rec("_TransactionID")).alias("transaction_id"),
        F.struct("file_id", "ordinal").alias("at"),
        F.struct(
            values.utc_date(values.as_instant(rec("_Timestamp"))).alias("day"),
            values.tidy(rec("Amount._Currency")).alias("currency"),
            F.upper(values.tidy(rec("TransactionType"))).alias("transaction_type"),
            values.as_decimal(rec("Amount._VALUE")).alias("amount"),
        ).alias("v"),
    )
    with_id = rows.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min_by("v", "at").alias("v"))
    without_id = rows.filter(F.col("transaction_id").isNull()).select("v")
    firsts = with_id.select("v").unionByName(without_id).select("v.*")
    return firsts.groupBy("day", "currency", "transaction_type").agg(
        F.count("*").alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount_total"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("unparsed_amounts"),
    )


def patient_visits(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's visits with diagnosis; a patient without visits keeps one empty row."""
    df = _patients(spark, base, ["_PatientID", "Visits.Visit._VisitID", "Visits.Visit._VisitDate",
                                 "Visits.Visit.Diagnosis"])
    v = df.select("file_id", "ordinal", values.tidy(rec("_PatientID")).alias("patient_id"),
                  F.posexplode_outer(rec("Visits.Visit")).alias("pos", "v"))
    return v.select(
        "file_id", "ordinal", "patient_id", F.col("pos").cast("int").alias("pos"),
        values.tidy("v._VisitID").alias("visit_id"), values.as_iso_date("v._VisitDate").alias("visit_date"),
        values.tidy("v.Diagnosis._Code").alias("diagnosis_code"), values.tidy("v.Diagnosis._VALUE").alias("diagnosis"))


def patient_prescriptions(spark: SparkSession, base: str) -> DataFrame:
    """Prescriptions carrying visit and patient keys through two outer explodes."""
    df = _patients(spark, base, ["_PatientID", "Visits.Visit._VisitID", "Visits.Visit.Prescriptions"])
    v = df.select("file_id", "ordinal", values.tidy(rec("_PatientID")).alias("patient_id"),
                  F.posexplode_outer(rec("Visits.Visit")).alias("visit_pos", "v"))
    p = v.select("*", F.posexplode_outer(F.col("v.Prescriptions.Prescription")).alias("rx_pos", "p"))
    return p.select(
        "file_id", "ordinal", "patient_id", values.tidy("v._VisitID").alias("visit_id"),
        F.col("visit_pos").cast("int").alias("visit_pos"), F.col("rx_pos").cast("int").alias("rx_pos"),
        values.tidy("p._DrugName").alias("drug_name"), values.tidy("p._Dosage").alias("dosage"),
        values.tidy("p._Frequency").alias("frequency"))


def patient_visit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Visits, prescriptions, latest visit date and its diagnosis code per patient record.

    Computed with array functions on each record, so no shuffle is needed.
    """
    df = _patients(spark, base, ["_PatientID", "Visits.Visit"])
    visits = F.coalesce(rec("Visits.Visit"), F.array())
    dated = F.transform(visits, lambda v, i: F.struct(
        values.as_iso_date(v["_VisitDate"]).alias("d"), i.alias("i"),
        values.tidy(v["Diagnosis"]["_Code"]).alias("code")))
    best = F.array_max(F.filter(dated, lambda s: s["d"].isNotNull()))
    rx = F.aggregate(visits, F.lit(0), lambda acc, v: acc + values.count_of(
        v["Prescriptions"]["Prescription"]))
    return df.select(
        "file_id", "ordinal", values.tidy(rec("_PatientID")).alias("patient_id"),
        F.size(visits).cast("int").alias("visits"), rx.cast("int").alias("prescriptions"),
        best["d"].alias("last_visit_date"), best["code"].alias("last_diagnosis_code"))
