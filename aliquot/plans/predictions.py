"""Classifiers that train on earlier samples and score later ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    exists,
    isnotnull,
    lit,
    transform,
    try_divide,
    when,
)

from aliquot.functions.text import normalize_text, plain_number
from aliquot.functions.times import utc_date
from aliquot.operators.classifier import fit_and_score
from aliquot.plans.current import get_current_samples
from aliquot.plans.sequencing import is_failure
from aliquot.workspace import materialize

TISSUE_FIELDS = ("preservation", "sampleClass", "sampleOrigin", "oncotreeCode")


def _mean_log(values: Column) -> Column:
    """Return the mean log of an array's positive, finite values, or null if there are none."""
    logs = F.filter(
        transform(values, lambda value: F.log(value)), lambda log: log < float("inf")
    )
    return try_divide(
        aggregate(logs, lit(0.0), lambda acc, x: acc + x), array_size(logs)
    )


def log_concentration() -> Column:
    """Return the mean log of the measured concentrations in a sample's ``libraries``."""
    return _mean_log(col("libraries.libraryConcentrationNgul"))


def log_capture_input() -> Column:
    """Return the mean log of the parseable capture inputs in a sample's ``libraries``."""
    return _mean_log(transform("libraries.captureInputNg", plain_number))


def predict_qc_failure_risk(landed: DataFrame, train_before: date) -> DataFrame:
    """Predict the QC failure risk of samples last written on or after ``train_before``.

    The model is trained on earlier samples. QC reports provide the label but are never features.
    """
    samples = materialize(
        get_current_samples(landed, "qcReports", "libraries", "preservation")
        .where(exists("qcReports", isnotnull))
        .select(
            "primary_id",
            exists(array_compact("qcReports"), is_failure).alias("failed"),
            (utc_date("modified_at") < train_before).alias("trains"),
            normalize_text("preservation").alias("preservation"),
            log_concentration().alias("concentration"),
            log_capture_input().alias("capture_input"),
        )
    )
    training_set = samples.where("trains")
    scoring_set = samples.where("NOT trains")
    numeric_features = ["concentration", "capture_input"]
    scored = fit_and_score(
        training_set, scoring_set, "failed", ["preservation"], numeric_features
    )
    return scored.selectExpr("primary_id", "failed", "probability AS risk")


def predict_tumor_probability(landed: DataFrame, train_before: date) -> DataFrame:
    """Classify unlabelled and later samples as tumor or normal, training on earlier labelled ones."""
    status = normalize_text("tumorOrNormal")
    is_labelled = status.isin("tumor", "normal")
    samples = materialize(
        get_current_samples(landed, "tumorOrNormal", *TISSUE_FIELDS).select(
            "primary_id",
            when(is_labelled, status).alias("label"),
            (status == "tumor").alias("is_tumor"),
            (is_labelled & (utc_date("modified_at") < train_before)).alias("trains"),
            (col("oncotreeCode") != "").alias("has_code"),
            *(normalize_text(name).alias(name) for name in TISSUE_FIELDS),
        )
    )
    training_set = samples.where("trains")
    scoring_set = samples.where("NOT trains")
    return fit_and_score(
        training_set, scoring_set, "is_tumor", ["has_code", *TISSUE_FIELDS]
    ).selectExpr(
        "primary_id",
        "label",
        "probability AS p_tumor",
        "if(probability >= 0.5, 'tumor', 'normal') AS predicted",
    )
