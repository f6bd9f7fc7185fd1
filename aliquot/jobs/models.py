"""Jobs for approximate aggregations and predictive models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aliquot.plans import anomalies, estimates, forecast, predictions
from aliquot.plans.tables import build_bronze_rows
from aliquot.schemas import SAMPLES
from aliquot.sources.dataset import read_for_parsing, read_table

DEFAULT_TRAIN_BEFORE = date(2024, 7, 1)


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct sample, patient and request counts, per month and overall."""
    landed = read_for_parsing(spark, data_dir, "landed_files")
    return estimates.estimate_distinct_entities(build_bronze_rows(landed, SAMPLES))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between file write and scan, to monitor data freshness."""
    return estimates.compute_ingest_lag(read_table(spark, data_dir, "landed_files"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: files that account for a large share of writes to the landing zone."""
    return estimates.find_hot_files(read_table(spark, data_dir, "landed_files"))


def qc_failure_model(
    spark: SparkSession, data_dir: str, train_before: date = DEFAULT_TRAIN_BEFORE
) -> DataFrame:
    """Train a QC failure model on samples before ``train_before`` and score the later ones."""
    return predictions.predict_qc_failure_risk(
        read_table(spark, data_dir, "landed_files"), train_before
    )


def tumor_normal_imputation(
    spark: SparkSession, data_dir: str, train_before: date = DEFAULT_TRAIN_BEFORE
) -> DataFrame:
    """Impute missing tumor/normal labels, and score later labelled samples as a holdout set."""
    landed = read_table(spark, data_dir, "landed_files")
    return predictions.predict_tumor_probability(landed, train_before)


def write_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily write volume for the last four weeks to highlight drops and spikes."""
    return forecast.forecast_write_volume(read_table(spark, data_dir, "landed_files"))


def metadata_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank current samples by metadata anomaly score for curator review."""
    return anomalies.compute_anomaly_scores(read_table(spark, data_dir, "landed_files"))
