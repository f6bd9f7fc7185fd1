"""Anomaly detection for sample metadata, based on value frequencies among comparable samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    log,
    regexp_replace,
    rint,
    struct,
    zeroifnull,
)

from aliquot.functions.text import normalize_text
from aliquot.operators.joins import skew_join
from aliquot.operators.timeline import Timeline, total
from aliquot.plans.current import get_current_samples
from aliquot.plans.predictions import (
    TISSUE_FIELDS,
    log_capture_input,
    log_concentration,
)
from aliquot.schemas import SAMPLE
from aliquot.workspace import materialize

DESCRIPTIVE_FIELDS = ("species", "sex", "tumorOrNormal", "sampleType", "tissueLocation")
ID_FIELDS = ("primaryId", "cmoPatientId", "cmoSampleName", "tubeId")


def _anomaly_features() -> dict[str, tuple[Column, Column]]:
    """Map each feature name to the context it is conditioned on and its value."""

    def to_id_pattern(id_col: str) -> Column:
        return regexp_replace(id_col, r"[A-Za-z0-9]+", "x")

    def to_power_of_two(mean_log: Column) -> Column:
        return F.pow(2, rint(mean_log / log(lit(2))))

    global_context = lit("")
    tumor_status = normalize_text("tumorOrNormal")
    features = {name: (global_context, col(name)) for name in DESCRIPTIVE_FIELDS}
    features |= {name: (tumor_status, col(name)) for name in TISSUE_FIELDS}
    features |= {name: (global_context, to_id_pattern(name)) for name in ID_FIELDS}
    return features | {
        "baitSet": (col("genePanel"), col("baitSet")),
        "collectionYear": (global_context, col("collectionYear")),
        "libraries": (global_context, array_size("libraries")),
        "libraryConcentrationNgul": (
            normalize_text("preservation"),
            to_power_of_two(log_concentration()),
        ),
        "captureInputNg": (global_context, to_power_of_two(log_capture_input())),
    }


def compute_anomaly_scores(landed: DataFrame) -> DataFrame:
    """Rank the current samples by anomaly score and report each one's most anomalous value.

    A value's surprisal is the negative log of its relative frequency among samples in the same
    context, such as a bait set given the panel. A sample's score is the total surprisal, in bits, in
    excess of each context's mean, so a high-cardinality field of ordinary values adds little.
    IDs are scored and reported by pattern, such as ``x-x``, and numbers by their power of two.
    """
    features = _anomaly_features()
    entry_schema = "struct<field: string, context: string, value: string>"
    entries = (
        struct(lit(name), context, coalesce(value.cast("string"), lit(""))).cast(
            entry_schema
        )
        for name, (context, value) in features.items()
    )
    samples = get_current_samples(
        landed, "genePanel", *(n for n in features if n in SAMPLE.names)
    )
    observations = materialize(samples.select("primary_id", inline(array(*entries))))

    context_keys = ["field", "context"]
    value_keys = ["field", "context", "value"]
    counts = observations.groupBy(*value_keys).agg(count("*").alias("samples"))
    baselines = counts.groupBy(*context_keys).agg(
        expr("sum(samples * log2(samples)) / sum(samples) AS typical")
    )
    # Decimal sums are order-independent, so identical samples tie exactly and are ranked by ID.
    excess_bits = "CAST(typical - log2(samples) AS DECIMAL(8, 6)) AS bits"
    value_scores = materialize(
        skew_join(counts, baselines, context_keys)
        .selectExpr(*value_keys, excess_bits)
        .where("bits > 0")
    )
    all_sample_ids = observations.where("field = 'primaryId'").select("primary_id")
    scores = (
        skew_join(observations, value_scores, value_keys)
        .unionByName(all_sample_ids, allowMissingColumns=True)
        .groupBy("primary_id")
        .agg(
            (-zeroifnull(F.sum("bits"))).alias("plainness"),
            F.max(struct("bits", "field", "value")).alias("oddest"),
        )
        .withColumn("everyone", lit(0))
    )
    ranked = Timeline.of(scores, ["everyone"], ["plainness", "primary_id"])
    return ranked.look_back(ahead=total(lit(1))).rows.selectExpr(
        "primary_id",
        "ahead + 1 AS rank",
        "CAST(-plainness AS DOUBLE) AS score",
        "oddest.field AS oddest_field",
        "oddest.value AS oddest_value",
    )
