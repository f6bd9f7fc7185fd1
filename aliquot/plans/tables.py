"""The raw, bronze and silver layers.

*Raw* holds every ingested file version. *Bronze* holds the versions whose file name matches a
request or a sample, with their identifying fields. *Silver* holds the latest bronze row per key.

Bronze and silver rows share one schema for both entities: ``entity``, the six identifying columns,
``body``, ``INGEST_TIME`` and the load order tiebreakers. ``to_entity_table`` projects these rows to
an entity's published columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    exists,
    expr,
    get,
    lit,
    struct,
    transform,
    when,
)

from aliquot.functions.keys import entity_for_key, is_safe_key
from aliquot.functions.text import byte_size, sql_string
from aliquot.functions.times import ingest_stamp, stamp_date
from aliquot.operators.evaluation import with_column_once
from aliquot.operators.latest import latest_per_key
from aliquot.operators.strict_json import CORRUPT_RECORD_COLUMN, from_json_sql
from aliquot.schemas import LAB, SAMPLES, Entity

DEFAULT_DATASOURCE = "/landing/lab"

RAW_SCHEMA = """
    version_id bigint, fullFilePath string, datasource string, inputFileName string,
    ingestTime string, ingestDate date, value string,
    fileMetadata struct<file_path: string, file_name: string, file_size: bigint,
                        file_modification_time: timestamp>"""

SILVER_KEY = ("entity", *SAMPLES.keys)
FILE_ORDER = ("modified_at", "version_id")
LOAD_ORDER = ("INGEST_TIME", *FILE_ORDER)

# Maps each sample-only bronze column to its top-level JSON field.
_SAMPLE_FIELDS = {
    "IGO_PRIMARY_ID": "primaryId",
    "IGO_SAMPLE_NAME": "sampleName",
    "CMO_SAMPLE_NAME": "cmoSampleName",
    "CFDNA2DBARCODE": "cfDNA2dBarcode",
    "CMO_PATIENT_ID": "cmoPatientId",
}
LABEL_FIELDS = tuple(_SAMPLE_FIELDS.values())

_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?"
_REFORMATTED_NUMBER = r'\A(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'


def is_loadable() -> Column:
    """Check whether a landed version is in the lab folder, has a safe key and is not empty."""
    return (col("destination") == LAB) & is_safe_key("object_key") & (col("body") != "")


def _to_raw_rows(
    files: DataFrame,
    datasource: str,
    path: Column,
    ingested_at: Column,
    version_id: Column,
) -> DataFrame:
    ingest_time = ingest_stamp(ingested_at)
    metadata = struct(
        path.alias("file_path"),
        col("object_key").alias("file_name"),
        byte_size("body").alias("file_size"),
        col("modified_at").alias("file_modification_time"),
    )
    return files.select(
        version_id.alias("version_id"),
        path.alias("fullFilePath"),
        lit(datasource).alias("datasource"),
        col("object_key").alias("inputFileName"),
        ingest_time.alias("ingestTime"),
        stamp_date(ingest_time).alias("ingestDate"),
        col("body").alias("value"),
        metadata.alias("fileMetadata"),
    )


def raw_from_versions(
    landed: DataFrame, datasource: str = DEFAULT_DATASOURCE
) -> DataFrame:
    """Build raw rows from landed versions, using each version's scan time as its ingest time."""
    path = concat(lit(f"{datasource}/"), "object_key")
    loadable = landed.where(is_loadable())
    return _to_raw_rows(
        loadable, datasource, path, col("scanned_at"), col("version_id")
    )


def raw_from_files(files: DataFrame, folder: str) -> DataFrame:
    """Build raw rows from the files in a folder, using the current time as the ingest time."""
    null_version = lit(None).cast("bigint")
    return _to_raw_rows(
        files.where("body != ''"),
        folder,
        col("path"),
        current_timestamp(),
        null_version,
    )


def bronze_from_writes(writes: DataFrame) -> DataFrame:
    """Add the bronze columns to decoded writes whose extracts include the ``LABEL_FIELDS``."""
    labels = {name: col(field) for name, field in _SAMPLE_FIELDS.items()}
    return writes.withColumns({"IGO_REQUEST_ID": col("request_id"), **labels})


def identify_documents(documents: DataFrame) -> DataFrame:
    """Filter to rows whose ``object_key`` matches an entity, and extract the IDs from ``body``."""
    return with_ids(documents).dropna(subset="entity")


def with_ids(documents: DataFrame) -> DataFrame:
    """Add the ``entity`` inferred from ``object_key``, if any, and the IDs parsed from ``body``.

    Fields are extracted as is: no defaults are applied, and non-string values are returned as JSON
    text. Rows whose body is malformed or not a JSON object are kept, with null IDs.
    """
    id_fields = ("igoRequestId", *LABEL_FIELDS)
    flat_schema = ", ".join(
        f"{name} string" for name in (*id_fields, CORRUPT_RECORD_COLUMN)
    )
    schema = f"{flat_schema}, additionalProperties struct<igoRequestId: string>"

    def null_if_malformed(fields: Column) -> Column:
        # A type mismatch in additionalProperties marks the record corrupt, but other fields parse.
        is_object = expr(from_json_sql("body", flat_schema))[
            CORRUPT_RECORD_COLUMN
        ].isNull()
        return when(fields[CORRUPT_RECORD_COLUMN].isNull() | is_object, fields)

    def preserve_number_format(fields: Column) -> Column:
        # The parser reformats floats, so in the rare case of such an ID, quote it and parse again.
        ids = array(
            fields["additionalProperties"]["igoRequestId"],
            *(fields[n] for n in id_fields),
        )
        is_reformatted = exists(ids, lambda text: text.rlike(_REFORMATTED_NUMBER))
        pattern = sql_string(rf'("(?:{"|".join(id_fields)})"\s*:\s*)({_JSON_NUMBER})')
        reparse_sql = from_json_sql(
            f"""regexp_replace(body, {pattern}, '$1"$2"')""", schema
        )
        return when(is_reformatted, expr(reparse_sql)).otherwise(fields)

    parsed = transform(array(expr(from_json_sql("body", schema))), null_if_malformed)
    fields = transform(parsed, preserve_number_format)
    classified = documents.withColumn("entity", entity_for_key("object_key"))
    return with_column_once(classified, "_ids", get(fields, 0)).selectExpr(
        "* EXCEPT (_ids)",
        """if(entity = 'sample', _ids.additionalProperties.igoRequestId, _ids.igoRequestId)
           AS IGO_REQUEST_ID""",
        *(
            f"if(entity = 'sample', _ids.{f}, NULL) AS {name}"
            for name, f in _SAMPLE_FIELDS.items()
        ),
    )


def documents_from_raw(raw: DataFrame) -> DataFrame:
    """Project raw rows to the bronze column names."""
    return raw.selectExpr(
        "version_id",
        "inputFileName AS object_key",
        "fileMetadata.file_modification_time AS modified_at",
        "ingestTime AS INGEST_TIME",
        "value AS body",
    )


def bronze_from_raw(raw: DataFrame) -> DataFrame:
    """Build bronze rows for both entities from raw rows."""
    return identify_documents(documents_from_raw(raw))


def build_bronze_rows(landed: DataFrame, entity: Entity | None = None) -> DataFrame:
    """Build bronze rows from landed versions, optionally filtered to one entity."""
    bronze = bronze_from_raw(raw_from_versions(landed))
    return bronze.where(col("entity") == entity.name) if entity else bronze


def build_silver_rows(landed: DataFrame, entity: Entity | None = None) -> DataFrame:
    """Build silver rows from landed versions, optionally filtered to one entity."""
    return latest_per_key(build_bronze_rows(landed, entity), SILVER_KEY, LOAD_ORDER)


def to_entity_table(
    df: DataFrame, entity: Entity, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Project one entity's bronze or silver rows to its published columns plus ``extra_cols``."""
    entity_df = df.where(col("entity") == entity.name).withColumnRenamed(
        "body", entity.body_column
    )
    return entity_df.select(*entity.columns, *extra_cols)
