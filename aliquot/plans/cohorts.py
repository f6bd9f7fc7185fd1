"""Cohort analytics: counts, tumor-normal pairs, request overlap and access lists."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    split,
    when,
)

from aliquot.functions.text import normalize_text, null_if_empty
from aliquot.operators.joins import skew_join
from aliquot.operators.similarity import find_similar_sets
from aliquot.plans.current import get_current_requests, get_current_samples
from aliquot.workspace import materialize

EMAIL_FIELDS = (
    "piEmail",
    "labHeadEmail",
    "investigatorEmail",
    "dataAnalystEmail",
    "otherContactEmails",
    "dataAccessEmails",
    "qcAccessEmails",
)


def build_cohort_cube(landed: DataFrame) -> DataFrame:
    """Compute exact counts by OncoTree code, gene panel and tumor status, with all subtotals.

    Samples are pre-aggregated by patient and by request before expansion into grouping sets.
    """
    samples = get_current_samples(
        landed,
        "oncotreeCode",
        "genePanel",
        "tumorOrNormal",
        "igoComplete",
        "cmoPatientId",
    )
    dimensions = {
        "oncotree_code": col("oncotreeCode"),
        "gene_panel": col("genePanel"),
        "tumor_or_normal": normalize_text("tumorOrNormal"),
    }
    owners_sql = (
        "stack(2, true, cmoPatientId, false, request_id) AS (is_patient, owner)"
    )
    base_counts = (
        samples.withColumns(dimensions)
        .selectExpr(*dimensions, "igoComplete", owners_sql)
        .groupBy(*dimensions, "is_patient", "owner")
        .agg(count("*").alias("samples"), count_if("igoComplete").alias("complete"))
    )
    subsets = (subset for size in range(4) for subset in combinations(dimensions, size))
    grouping_sets = [[*subset, "is_patient", "owner"] for subset in subsets]
    return (
        base_counts.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(F.sum("samples").alias("samples"), F.sum("complete").alias("complete"))
        .groupBy(*dimensions)
        .agg(
            expr("sum(samples) FILTER (WHERE is_patient) AS samples"),
            expr("sum(complete) FILTER (WHERE is_patient) AS complete"),
            expr("count_if(is_patient AND owner != '') AS patients"),
            expr("count_if(NOT is_patient AND owner != '') AS requests"),
        )
    )


def match_tumors_to_normals(landed: DataFrame) -> DataFrame:
    """Match each tumor to a normal with the same patient and bait set, preferring the same request.

    Ties are broken by the smallest ID, so normals are aggregated to one per group without
    enumerating every pair.
    """
    samples = materialize(
        get_current_samples(landed, "cmoPatientId", "baitSet", "tumorOrNormal").select(
            "primary_id",
            "cmoPatientId",
            "baitSet",
            null_if_empty("request_id").alias("request_id"),
            normalize_text("tumorOrNormal").alias("status"),
        )
    )
    normals = samples.where(
        "status = 'normal' AND cmoPatientId != '' AND baitSet != ''"
    )
    patient_keys = ["cmoPatientId", "baitSet"]
    request_keys = ["cmoPatientId", "baitSet", "request_id"]
    patient_normals = normals.groupBy(*patient_keys).agg(
        count("*").alias("candidates"), F.min("primary_id").alias("any_normal")
    )
    request_normals = normals.groupBy(*request_keys).agg(
        F.min("primary_id").alias("own_normal")
    )
    tumors = skew_join(
        samples.where("status = 'tumor'"), patient_normals, patient_keys, "left"
    )
    return skew_join(tumors, request_normals, request_keys, "left").selectExpr(
        "primary_id AS tumor_id",
        "cmoPatientId AS patient_id",
        "coalesce(candidates, 0) AS candidates",
        "coalesce(own_normal, any_normal) AS normal_id",
        "if(any_normal IS NULL, NULL, own_normal IS NOT NULL) AS same_request",
    )


def build_access_list(landed: DataFrame) -> DataFrame:
    """Return one row per current request and email address, with the fields that list it."""
    email_lists = get_current_requests(landed, *EMAIL_FIELDS).unpivot(
        "request_id", None, "field", "list"
    )
    is_listed = {name: bool_or(col("field") == name) for name in EMAIL_FIELDS}
    return (
        email_lists.withColumn("piece", explode(split("list", "[,;]")))
        .where(col("piece").contains("@"))
        .groupBy("request_id", normalize_text("piece").alias("email"))
        .agg(
            concat_ws(",", *(when(is_listed[name], name) for name in is_listed)).alias(
                "listed_in"
            ),
            is_listed["dataAccessEmails"].alias("data_access"),
            is_listed["qcAccessEmails"].alias("qc_access"),
        )
    )


def find_similar_requests(
    silver_samples: DataFrame,
    threshold: Fraction = Fraction(1, 2),
    min_patients: int = 3,
) -> DataFrame:
    """Find all request pairs whose patient sets have a Jaccard similarity of at least ``threshold``."""
    members = silver_samples.selectExpr(
        "IGO_REQUEST_ID AS owner", "CMO_PATIENT_ID AS item"
    )
    pairs = find_similar_sets(
        members.where("owner != '' AND item != ''"), threshold, min_patients
    )
    return pairs.toDF("request_a", "request_b", "shared_patients", "similarity")
