"""Library, run, FASTQ and quality control (QC) reporting for the current samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    stddev_samp,
    transform,
    when,
    zeroifnull,
)

from aliquot.functions.text import normalize_text, null_if_empty, plain_number
from aliquot.functions.times import calendar_date
from aliquot.operators.graph import nearest_sources
from aliquot.operators.joins import skew_join
from aliquot.operators.medians import exact_medians
from aliquot.plans.current import get_current_requests, get_current_samples
from aliquot.workspace import materialize


def is_failure(report: Column) -> Column:
    """Check whether the investigator's decision in a QC report is ``fail``."""
    return normalize_text(report["investigatorDecision"]) == "fail"


def catalog(landed: DataFrame) -> DataFrame:
    """Return one flat row per current sample, with its project and its library and run counts."""
    libraries = array_compact("libraries")
    runs = array_compact(flatten(array_compact("libraries.runs")))
    year = col("collectionYear")
    samples = get_current_samples(
        landed, "cmoPatientId", "igoComplete", "collectionYear", "libraries"
    )
    derived_cols = {
        "collection_year": when(year.rlike(r"\A[0-9]{4}\z"), year.try_cast("int")),
        "libraries": zeroifnull(array_size(libraries)),
        "runs": zeroifnull(array_size(runs)),
        "last_run_date": array_max(transform(runs["runDate"], calendar_date)),
    }
    flattened = samples.select(
        "primary_id",
        "request_id",
        col("cmoPatientId").alias("patient_id"),
        col("igoComplete").alias("igo_complete"),
        *(column.alias(name) for name, column in derived_cols.items()),
    )
    projects = get_current_requests(landed, "igoProjectId", "labHeadName").toDF(
        "request_id", "project_id", "lab_head"
    )
    return skew_join(flattened, projects, ["request_id"], "left").select(
        "primary_id",
        "request_id",
        "patient_id",
        "igo_complete",
        "project_id",
        "lab_head",
        *derived_cols,
    )


def _runs(landed: DataFrame) -> DataFrame:
    return (
        get_current_samples(landed, "libraries")
        .selectExpr(
            "primary_id",
            "request_id",
            "posexplode(libraries) AS (library_pos, library)",
        )
        .selectExpr(
            "* EXCEPT (library)", "library.libraryIgoId AS library_id", "library.runs"
        )
        .selectExpr("* EXCEPT (runs)", "posexplode(runs) AS (run_pos, run)")
    )


def build_fastq_manifest(landed: DataFrame) -> DataFrame:
    """List each FASTQ entry with its position in the sample and its path's occurrence count."""
    fastqs = materialize(
        _runs(landed)
        .selectExpr("*", "posexplode(run.fastqs) AS (fastq_pos, path)")
        .where("path != ''")
        .selectExpr(
            "primary_id",
            "library_pos",
            "run_pos",
            "fastq_pos",
            "request_id",
            "library_id",
            "run.runId AS run_id",
            "run.flowCellId AS flow_cell_id",
            "coalesce(array_join(sort_array(array_distinct(run.flowCellLanes)), ','), '') AS lanes",
            "path",
        )
    )
    duplicates = (
        fastqs.groupBy("path").agg(count("*").alias("listings")).where("listings > 1")
    )
    return skew_join(fastqs, duplicates, ["path"], "left").fillna({"listings": 1})


def summarize_lane_loads(landed: DataFrame) -> DataFrame:
    """Count the run entries, libraries, samples and requests in each flow cell lane."""
    return (
        _runs(landed)
        .where("run.flowCellId != ''")
        .withColumn("lane", explode(array_distinct("run.flowCellLanes")))
        .groupBy(
            col("run.flowCellId").alias("flow_cell_id"),
            "lane",
            "primary_id",
            "request_id",
        )
        .agg(
            count("*").alias("run_entries"),
            count_distinct("library_id").alias("libraries"),
        )
        .groupBy("flow_cell_id", "lane")
        .agg(
            F.sum("run_entries").alias("run_entries"),
            F.sum("libraries").alias("libraries"),
            count("*").alias("samples"),
            count_distinct(null_if_empty("request_id")).alias("requests"),
        )
    )


def summarize_qc_decisions(landed: DataFrame) -> DataFrame:
    """Count QC decisions by gene panel and report type, with the fail rate of decided reports."""
    decision = normalize_text("report.investigatorDecision")
    totals = (
        get_current_samples(landed, "genePanel", "qcReports")
        .withColumn("report", explode(array_compact("qcReports")))
        .groupBy(
            expr("genePanel AS gene_panel"), expr("report.qcReportType AS report_type")
        )
        .agg(
            count("*").alias("reports"),
            count_distinct("primary_id").alias("samples"),
            count_if(decision == "pass").alias("passed"),
            count_if(decision == "retry").alias("retried"),
            count_if(decision == "fail").alias("failed"),
        )
    )
    return totals.selectExpr(
        "*",
        "reports - (passed + retried + failed) AS undecided",
        "try_divide(failed, passed + retried + failed) AS fail_rate",
    )


def summarize_library_yields(landed: DataFrame) -> DataFrame:
    """Summarize positive library concentrations and capture input by bait set and preservation."""
    group_cols = ["bait_set", "preservation"]
    concentration = col("library.libraryConcentrationNgul")
    libraries = materialize(
        get_current_samples(landed, "baitSet", "preservation", "libraries")
        .withColumn("library", explode(array_compact("libraries")))
        .select(
            col("baitSet").alias("bait_set"),
            "preservation",
            when(concentration > 0, concentration).alias("ngul"),
            plain_number("library.captureInputNg").alias("input_ng"),
        )
    )
    stats = libraries.groupBy(*group_cols).agg(
        count("*").alias("libraries"),
        count("ngul").alias("measured"),
        avg("ngul").alias("mean_ngul"),
        stddev_samp("ngul").alias("stddev_ngul"),
        count("input_ng").alias("inputs"),
        avg("input_ng").alias("mean_input_ng"),
    )
    return stats.join(
        exact_medians(libraries, group_cols, "ngul"), group_cols, "left"
    ).selectExpr(
        *group_cols,
        "libraries",
        "measured",
        "mean_ngul",
        "median AS median_ngul",
        "stddev_ngul",
        "inputs",
        "mean_input_ng",
    )


def trace_pool_exposure(landed: DataFrame) -> DataFrame:
    """Find samples linked to a pool QC failure through shared capture pools, with the hop count."""
    has_pool_failure = exists(
        "qcReports",
        lambda report: (normalize_text(report["qcReportType"]) == "pool")
        & is_failure(report),
    )
    samples = materialize(
        get_current_samples(landed, "qcReports", "libraries").select(
            col("primary_id").alias("node"),
            has_pool_failure.alias("is_source"),
            array_distinct("libraries.captureName").alias("pools"),
        )
    )
    memberships = samples.select("node", explode("pools").alias("group")).where(
        "group != ''"
    )
    exposed = nearest_sources(memberships, samples.where("is_source").select("node"))
    return exposed.toDF("primary_id", "hops", "source_id")
