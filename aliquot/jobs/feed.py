"""Jobs that audit bus messages and reconcile them with the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aliquot.plans import feed_checks, identity, reconcile, routing
from aliquot.sources.dataset import read_for_parsing, read_table


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate messages, distinguishing redeliveries from republished payloads."""
    return routing.find_duplicate_payloads(read_table(spark, data_dir, "bus_messages"))


def sample_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields changed by each sample update, using the message's embedded history."""
    return feed_checks.find_field_changes(
        read_for_parsing(spark, data_dir, "bus_messages")
    )


def parent_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples in new requests whose request ID doesn't match their parent request."""
    return feed_checks.find_parent_mismatches(
        read_for_parsing(spark, data_dir, "bus_messages")
    )


def stale_history_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect updates that roll a document back because a shorter history followed a longer one."""
    return feed_checks.find_stale_overwrites(
        read_for_parsing(spark, data_dir, "bus_messages")
    )


def unknown_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: list the payload fields that the schemas silently drop."""
    return feed_checks.find_unknown_fields(
        read_for_parsing(spark, data_dir, "bus_messages")
    )


def defaulted_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often each sample field is missing, null or empty before defaults are applied."""
    return feed_checks.profile_field_completeness(
        read_for_parsing(spark, data_dir, "bus_messages")
    )


def sample_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve former sample IDs to their final ID by following the renames in update histories."""
    return identity.resolve_rename_chains(
        read_for_parsing(spark, data_dir, "bus_messages")
    )


def backlog_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how applying the pending messages would affect each file in the landing zone."""
    messages = read_for_parsing(spark, data_dir, "bus_messages")
    return reconcile.classify_pending_writes(
        messages, read_table(spark, data_dir, "landed_files")
    )


def clinical_sample_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the current state of the clinical feed with the lab's samples."""
    messages = read_table(spark, data_dir, "bus_messages")
    return reconcile.reconcile_clinical_samples(
        messages, read_table(spark, data_dir, "landed_files")
    )
