"""Curator and analyst reports on the current requests and samples in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aliquot.plans import cohorts, identity, reassembly, reconcile, sequencing
from aliquot.plans.tables import build_silver_rows
from aliquot.schemas import SAMPLES, UuidNames
from aliquot.session import run_concurrently
from aliquot.sources.dataset import read_for_parsing, read_table
from aliquot.workspace import new_scratch_path, scratch, write_run


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def sample_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one flattened row per sample, with its project and its library and run totals."""
    output = output or new_scratch_path(spark, "sample_catalog")
    return write_run(
        sequencing.catalog(_read_landed_files(spark, data_dir)),
        f"{output}/sample_catalog",
    )


def request_reassembly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    uuid_names: UuidNames = UuidNames(),
) -> DataFrame:
    """Reassemble each request and its separately landed samples into one document.

    Writes and returns the ``requests`` table. Orphan samples are written to ``set_aside``.
    """
    output = output or new_scratch_path(spark, "request_reassembly")
    with scratch(spark):
        reassembled, orphan_samples = reassembly.reassemble_requests(
            _read_landed_files(spark, data_dir), uuid_names
        )
        requests, _ = run_concurrently(
            spark,
            lambda: write_run(reassembled, f"{output}/requests"),
            lambda: write_run(orphan_samples, f"{output}/set_aside"),
        )
    return requests


def fastq_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sample's FASTQ files with their library and run, for downstream analysis."""
    return sequencing.build_fastq_manifest(_read_landed_files(spark, data_dir))


def flow_cell_lane_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count libraries, samples and requests per flow cell lane."""
    return sequencing.summarize_lane_loads(_read_landed_files(spark, data_dir))


def qc_decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize QC decisions and failure rates by gene panel and report type."""
    return sequencing.summarize_qc_decisions(_read_landed_files(spark, data_dir))


def library_yield_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare library concentration and capture input across bait sets and preservation methods."""
    return sequencing.summarize_library_yields(_read_landed_files(spark, data_dir))


def pool_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples connected through shared capture pools to a sample that failed pool QC."""
    return sequencing.trace_pool_exposure(_read_landed_files(spark, data_dir))


def embedded_sample_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare samples embedded in requests with their standalone sample files.

    Embedded samples are never loaded into a sample table.
    """
    with scratch(spark) as materialize:
        return materialize(
            reconcile.detect_embedded_sample_drift(_read_landed_files(spark, data_dir))
        )


def patient_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose samples disagree on sex, species or UUID, a sign of a sample swap."""
    return identity.find_patient_conflicts(_read_landed_files(spark, data_dir))


def identifier_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes, tube IDs, names and UUIDs that should be unique but are shared by samples."""
    return identity.find_identifier_collisions(_read_landed_files(spark, data_dir))


def alias_crosswalk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a lookup table that maps external patient and sample aliases to internal lab IDs."""
    output = output or new_scratch_path(spark, "alias_crosswalk")
    return write_run(
        identity.build_alias_crosswalk(_read_landed_files(spark, data_dir)),
        f"{output}/alias_crosswalk",
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient IDs that are transitively linked by shared aliases or UUIDs."""
    return identity.cluster_patient_ids(_read_landed_files(spark, data_dir))


def cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples and patients by tumor code, gene panel and tumor status, with all subtotals."""
    return cohorts.build_cohort_cube(_read_landed_files(spark, data_dir))


def tumor_normal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each tumor sample with a matched normal sample from the same patient."""
    return cohorts.match_tumors_to_normals(_read_landed_files(spark, data_dir))


def request_access_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the access list for each request's data and QC reports from its email fields."""
    return cohorts.build_access_list(_read_landed_files(spark, data_dir))


def similar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of requests with high patient overlap, such as follow-up orders."""
    landed = read_for_parsing(spark, data_dir, "landed_files")
    return cohorts.find_similar_requests(build_silver_rows(landed, SAMPLES))
