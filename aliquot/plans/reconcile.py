"""Reconciliation of the message bus, the quarantine and the landing zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from aliquot.consumers import CLINICAL_KINDS, JSON_KINDS
from aliquot.functions.keys import is_safe_key, object_key
from aliquot.functions.text import digest
from aliquot.operators.joins import never_broadcast, bitmap_prefilter, skew_join
from aliquot.operators.latest import latest_per_key
from aliquot.operators.strict_json import utf8_text
from aliquot.plans.current import (
    get_current_requests,
    get_current_samples,
    get_latest_lab_versions,
)
from aliquot.plans.extracts import parse_documents
from aliquot.plans.messages import (
    WRITE_ORDER,
    decode,
    decode_texts,
    explode_writes,
    write_count,
)
from aliquot.schemas import ENTITIES, SAMPLE
from aliquot.workspace import materialize


def _last_write_value(column: str) -> Column:
    return max_by(column, struct(*WRITE_ORDER))


def classify_pending_writes(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Classify the latest pending write to each lab file as create, repair, change or same."""
    pending = (
        explode_writes(decode(messages, JSON_KINDS, ["body"]))
        .where(is_safe_key("object_key"))
        .select(*WRITE_ORDER, "object_key", "entity", digest("body").alias("pending"))
        .distinct()
        .groupBy("object_key", "entity")
        .agg(
            count("*").alias("writes"),
            F.max("seq").alias("seq"),
            _last_write_value("pending").alias("pending"),
        )
    )
    files = never_broadcast(
        get_latest_lab_versions(landed).select("object_key", "version_id", "body")
    )
    effect = (
        when(isnull("version_id"), "create")
        .when(isnotnull("reason"), "repair")
        .when(digest("body") == col("pending"), "same")
        .otherwise("change")
    )
    parsed = parse_documents(
        pending.join(files, "object_key", "left"), ENTITIES, ["body"]
    )
    return parsed.select(
        "object_key", "writes", "seq", "version_id", effect.alias("effect")
    )


def detect_embedded_sample_drift(landed: DataFrame) -> DataFrame:
    """Compare each sample embedded in a current request to the current sample with the same ID."""
    embedded = materialize(
        get_current_requests(landed, "samples")
        .selectExpr("request_id", "posexplode(samples) AS (sample_pos, embedded)")
        .withColumn("primary_id", col("embedded.primaryId"))
    )
    sample_keys = embedded.select(
        object_key("primary_id", "sample").alias("object_key")
    )
    sample_files = bitmap_prefilter(landed, [landed["object_key"]], sample_keys)
    standalone = get_current_samples(sample_files, *SAMPLE.names).select(
        "primary_id", struct(*SAMPLE.names).alias("own")
    )
    diff_sql = ", ".join(
        f"if(embedded.{n} <=> own.{n}, NULL, '{n}')" for n in SAMPLE.names
    )
    return (
        skew_join(embedded, never_broadcast(standalone), ["primary_id"], "left")
        .withColumn(
            "fields", expr(f"if(own IS NULL, NULL, concat_ws(',', {diff_sql}))")
        )
        .selectExpr(
            "request_id",
            "sample_pos",
            "primary_id",
            """CASE WHEN fields IS NULL THEN 'missing' WHEN fields = '' THEN 'same'
                    ELSE 'differs' END AS status""",
            "nullif(fields, '') AS fields",
        )
    )


def reconcile_clinical_samples(messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Compare each sample's latest name in the clinical feed to its current name in the lab."""
    is_release = col("kind") == "clinical_release"
    clinical = (
        explode_writes(decode(messages, CLINICAL_KINDS, ["cmoSampleName"]))
        .where("record_id != ''")
        .select(*WRITE_ORDER, "ts", "kind", "record_id", "cmoSampleName")
        .distinct()
        .groupBy(col("record_id").alias("primary_id"))
        .agg(
            count_if(is_release).alias("releases"),
            count_if(~is_release).alias("updates"),
            F.min(when(is_release, col("ts"))).alias("first_released"),
            _last_write_value("cmoSampleName").alias("clinical_name"),
        )
    )
    samples = get_current_samples(landed, "cmoSampleName")
    lab_names = samples.selectExpr("primary_id", "cmoSampleName AS lab_name")
    return clinical.join(lab_names, "primary_id", "left").selectExpr(
        "*",
        """CASE WHEN lab_name IS NULL THEN 'unknown_sample'
                WHEN lab_name = clinical_name THEN 'match'
                ELSE 'name_differs' END AS status""",
    )


def decode_rejects_as_bare_json(rejects: DataFrame) -> DataFrame:
    """Retry decoding the ``bad_quoting`` rejects, treating each payload as unquoted JSON."""
    unquoted = rejects.where("reason = 'bad_quoting'").withColumn(
        "text", utf8_text("data")
    )
    decoded = decode_texts(unquoted, JSON_KINDS, ["body"])
    return decoded.withColumn(
        "reason", expr("if(text IS NULL, 'bad_json', reason)")
    ).drop("text")


def select_replay_writes(decoded: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the recovered writes that are not superseded by a newer write to the same key.

    ``applied`` holds the ``object_key``, ``seq`` and ``pos`` of previously applied writes.
    """
    recovered = explode_writes(decoded).select(
        *WRITE_ORDER, "destination", "object_key", "body"
    )
    existing = applied.select(*WRITE_ORDER, "object_key")
    candidates = recovered.unionByName(existing, allowMissingColumns=True)
    return latest_per_key(candidates, ["object_key"], WRITE_ORDER).where(
        "body IS NOT NULL"
    )


def summarize_replay_outcomes(
    decoded: DataFrame, replay_writes: DataFrame
) -> DataFrame:
    """Return each retried message's outcome and its counts of total and replayed writes."""
    replay_counts = replay_writes.groupBy("seq").agg(
        count("*").cast("int").alias("won")
    )
    outcome = coalesce("reason", lit("recovered")).alias("outcome")
    return (
        decoded.select("seq", "kind", outcome, write_count().alias("writes"))
        .join(replay_counts, "seq", "left")
        .selectExpr("* EXCEPT (won)", "coalesce(won, 0) AS winning_writes")
    )
