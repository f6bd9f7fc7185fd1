"""Identity resolution: conflicts, identifier collisions, aliases, renames and patient clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, when

from aliquot.functions.text import normalize_text, null_if_empty
from aliquot.functions.uuids import NIL_UUID
from aliquot.operators.graph import connected_components, follow_links
from aliquot.operators.joins import skew_join
from aliquot.operators.latest import latest_per_key
from aliquot.plans.current import get_current_samples
from aliquot.plans.messages import WRITE_ORDER, accepted, decode
from aliquot.schemas import UUID_FIELDS
from aliquot.workspace import materialize

PATIENT_ATTRIBUTES = ("sex", "species", "patientUuid")
SAMPLE_IDENTIFIERS = ("cfDNA2dBarcode", "tubeId", "cmoSampleName", "sampleUuid")


def _unpivot_non_default_values(
    samples: DataFrame, id_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per sample and ``field``, dropping rows where ``value`` is the default."""
    default_value = when(col("field").isin(*UUID_FIELDS), NIL_UUID).otherwise("")
    unpivoted = samples.unpivot(list(id_cols), list(fields), "field", "value")
    return unpivoted.where(col("value") != default_value)


def find_patient_conflicts(landed: DataFrame) -> DataFrame:
    """Find patients whose current samples have conflicting attribute values.

    Each conflict includes the most frequent normalized value.
    """
    samples = get_current_samples(landed, "cmoPatientId", *PATIENT_ATTRIBUTES).where(
        "cmoPatientId != ''"
    )
    normalized = samples.select(
        col("cmoPatientId").alias("patient_id"),
        *(normalize_text(c).alias(c) for c in PATIENT_ATTRIBUTES),
    )
    return (
        _unpivot_non_default_values(normalized, ["patient_id"], PATIENT_ATTRIBUTES)
        .groupBy("patient_id", "field", "value")
        .agg(count("*").alias("votes"))
        .groupBy("patient_id", "field")
        .agg(
            expr("count(*) AS distinct_values"),
            expr("sum(votes) AS samples"),
            expr("min_by(value, struct(-votes, value)) AS majority_value"),
            expr("sum(votes) - max(votes) AS dissenting"),
        )
        .where("distinct_values > 1")
    )


def find_identifier_collisions(landed: DataFrame) -> DataFrame:
    """Find barcodes, tube IDs, names and UUIDs shared by multiple current samples."""
    samples = get_current_samples(landed, "cmoPatientId", *SAMPLE_IDENTIFIERS)
    return (
        _unpivot_non_default_values(
            samples, ["primary_id", "cmoPatientId", "request_id"], SAMPLE_IDENTIFIERS
        )
        .groupBy("field", col("value").alias("identifier"))
        .agg(
            count("*").alias("samples"),
            count_distinct(null_if_empty("cmoPatientId")).alias("patients"),
            count_distinct(null_if_empty("request_id")).alias("requests"),
            F.min("primary_id").alias("first_primary_id"),
            F.max("primary_id").alias("last_primary_id"),
        )
        .where("samples > 1")
    )


def build_alias_crosswalk(landed: DataFrame) -> DataFrame:
    """Map each external alias to its lab ID. ``resolved_id`` is null if the alias is ambiguous."""

    def alias_mappings_sql(entity: str, target_col: str) -> str:
        return f"""coalesce(transform(array_distinct({entity}Aliases), entry -> struct(
            '{entity}' AS entity, entry.namespace AS namespace, entry.value AS alias,
            {target_col} AS target)), array())"""

    mappings = f"concat({alias_mappings_sql('sample', 'primary_id')}, {alias_mappings_sql('patient', 'cmoPatientId')})"
    return (
        get_current_samples(landed, "cmoPatientId", "sampleAliases", "patientAliases")
        .selectExpr(f"inline({mappings})")
        .where("alias != '' AND target != ''")
        .groupBy("entity", "namespace", "alias")
        .agg(
            expr("count(DISTINCT target) AS targets"),
            expr("count(*) AS samples"),
            expr("if(count(DISTINCT target) = 1, min(target), NULL) AS resolved_id"),
        )
    )


def cluster_patient_ids(landed: DataFrame) -> DataFrame:
    """Assign each patient ID to a cluster of IDs connected by shared UUIDs or aliases."""
    samples = materialize(
        get_current_samples(landed, "cmoPatientId", "patientUuid", "patientAliases")
        .where("cmoPatientId != ''")
        .selectExpr("cmoPatientId AS patient_id", "patientUuid", "patientAliases")
    )
    # Treat a UUID as an alias in the null namespace, which no real alias uses.
    uuid_alias = (
        f"struct(NULL AS namespace, nullif(patientUuid, '{NIL_UUID}') AS value)"
    )
    identifiers = samples.selectExpr(
        "patient_id",
        f"inline(concat(array({uuid_alias}), coalesce(patientAliases, array())))",
    ).where("value != ''")
    # Link patients sharing an identifier to their minimum patient ID to avoid generating all pairs.
    min_patient_ids = identifiers.groupBy("namespace", "value").agg(
        F.min("patient_id").alias("hub")
    )
    edges = skew_join(
        identifiers, min_patient_ids, ["namespace", "value"], match_nulls=True
    )
    components = connected_components(edges.select("patient_id", "hub"))

    patients = (
        samples.groupBy("patient_id")
        .agg(count("*").alias("samples"))
        .join(components.toDF("patient_id", "cluster_id"), "patient_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "patient_id"))
    )
    cluster_sizes = patients.groupBy("cluster_id").agg(
        count("*").alias("cluster_patients"), F.sum("samples").alias("cluster_samples")
    )
    return skew_join(patients.drop("samples"), cluster_sizes, ["cluster_id"])


def resolve_rename_chains(messages: DataFrame) -> DataFrame:
    """Resolve each former sample ID to its final ID by following the latest rename of each ID.

    ``final_id`` is null if the chain leads to a cycle.
    """
    id_pairs = """transform(slice(history, 2, history_length - 1), (later, index) ->
        struct(history[index].record_id AS node, later.record_id AS next))"""
    renames = (
        accepted(decode(messages, ["sample_update"], history_fields=[]))
        .selectExpr("seq", f"posexplode({id_pairs}) AS (pos, step)")
        .select("seq", "pos", "step.*")
        .where("node != next AND node != '' AND next != ''")
    )
    edges = materialize(
        latest_per_key(renames, ["node"], WRITE_ORDER).select("node", "next")
    )
    return follow_links(edges).selectExpr(
        "node AS old_id",
        "next AS next_id",
        "final AS final_id",
        "CAST(hops AS INT) AS hops",
        "final IS NULL AS loops",
    )
