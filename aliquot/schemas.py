"""Schemas for lab records and input tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct_type(*fields: str | tuple[str, DataType]) -> StructType:
    """Build a struct from field names or (name, type) pairs. The default type is string."""
    typed_fields = [
        (field, StringType()) if isinstance(field, str) else field for field in fields
    ]
    return StructType(
        [StructField(name, data_type) for name, data_type in typed_fields]
    )


# The feed's JSON field names, in the order they appear in documents.
RUN = _struct_type(
    "runMode",
    "runId",
    "flowCellId",
    "readLength",
    "runDate",
    ("flowCellLanes", ArrayType(LongType())),
    ("fastqs", ArrayType(StringType())),
)
LIBRARY = _struct_type(
    "libraryIgoId",
    ("libraryConcentrationNgul", DoubleType()),
    "captureConcentrationNm",
    "captureInputNg",
    "captureName",
    ("runs", ArrayType(RUN)),
)
QC_REPORT = _struct_type("qcReportType", "comments", "investigatorDecision")
ALIAS = _struct_type("namespace", "value")
SAMPLE_ID_FIELDS = _struct_type(
    "naToExtract", "sampleType", "normalizedPatientId", "recipe"
)
SAMPLE = _struct_type(
    "sampleUuid",
    "patientUuid",
    "cmoSampleName",
    "sampleName",
    "sampleType",
    "oncotreeCode",
    "collectionYear",
    "tubeId",
    "cfDNA2dBarcode",
    ("qcReports", ArrayType(QC_REPORT)),
    ("libraries", ArrayType(LIBRARY)),
    "cmoPatientId",
    "primaryId",
    "investigatorSampleId",
    "species",
    "sex",
    "tumorOrNormal",
    "preservation",
    "sampleClass",
    "sampleOrigin",
    "tissueLocation",
    "baitSet",
    "genePanel",
    "datasource",
    ("igoComplete", BooleanType()),
    ("cmoSampleIdFields", SAMPLE_ID_FIELDS),
    ("patientAliases", ArrayType(ALIAS)),
    ("sampleAliases", ArrayType(ALIAS)),
    ("additionalProperties", _struct_type("isCmoSample", "igoRequestId")),
)
REQUEST = _struct_type(
    "requestUuid",
    "igoRequestId",
    "genePanel",
    "projectManagerName",
    "piEmail",
    "labHeadName",
    "labHeadEmail",
    "investigatorName",
    "investigatorEmail",
    "dataAnalystName",
    "dataAnalystEmail",
    "otherContactEmails",
    "dataAccessEmails",
    "qcAccessEmails",
    ("isCmoRequest", BooleanType()),
    ("bicAnalysis", BooleanType()),
    ("samples", ArrayType(SAMPLE)),
    ("pooledNormals", ArrayType(StringType())),
    "igoProjectId",
)
# A request whose samples are written separately. The samples field is present but always null.
REQUEST_HEADER = _struct_type(
    *(
        (field.name, NullType() if field.name == "samples" else field.dataType)
        for field in REQUEST
    )
)


class UuidNames(NamedTuple):
    """Names of the three UUID fields in a feed and its documents. Columns use the default names."""

    requestUuid: str = "requestUuid"
    sampleUuid: str = "sampleUuid"
    patientUuid: str = "patientUuid"

    def in_json(self, field: str) -> str:
        """Return the JSON name of a field. Non-UUID field names are returned unchanged."""
        return self._asdict().get(field, field)


UUID_FIELDS = UuidNames._fields

# Null structs of these types are filled with default values. All other null structs stay null.
NON_NULL_STRUCTS = (REQUEST, REQUEST_HEADER, SAMPLE, SAMPLE_ID_FIELDS)

LAB, CLINICAL = DESTINATIONS = ("lab", "clinical")
FILE_KEY = ("destination", "object_key")


@dataclass(frozen=True)
class Entity:
    """A lab record type and the column layout of its bronze and silver tables."""

    name: str
    schema: StructType
    id_field: str
    uuid_field: str
    keys: tuple[str, ...]
    labels: tuple[str, ...]
    body_column: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The published columns of the entity's bronze and silver tables."""
        return (*self.keys, *self.labels, self.body_column, "INGEST_TIME")


REQUESTS = Entity(
    name="request",
    schema=REQUEST,
    id_field="igoRequestId",
    uuid_field="requestUuid",
    keys=("IGO_REQUEST_ID",),
    labels=(),
    body_column="REQUEST_JSON",
)
SAMPLES = Entity(
    name="sample",
    schema=SAMPLE,
    id_field="primaryId",
    uuid_field="sampleUuid",
    keys=("IGO_REQUEST_ID", "IGO_PRIMARY_ID"),
    labels=("IGO_SAMPLE_NAME", "CMO_SAMPLE_NAME", "CFDNA2DBARCODE", "CMO_PATIENT_ID"),
    body_column="SAMPLE_JSON",
)
ENTITIES = (REQUESTS, SAMPLES)

INPUT_TABLES = {
    "bus_messages": _struct_type(
        ("seq", LongType()), ("ts", TimestampType()), "subject", ("data", BinaryType())
    ),
    "bus_consumers": _struct_type(
        "consumer",
        "subject_filter",
        "new_request",
        "request_update",
        "sample_update",
        "clinical_release",
        "clinical_update",
    ),
    "landed_files": _struct_type(
        ("version_id", LongType()),
        *FILE_KEY,
        ("modified_at", TimestampType()),
        ("scanned_at", TimestampType()),
        "body",
    ),
    "object_calls": _struct_type(
        ("call_id", LongType()), ("called_at", TimestampType()), "verb", *FILE_KEY
    ),
    "stored_requests": _struct_type(*(column.lower() for column in REQUESTS.columns)),
    "stored_samples": _struct_type(*(column.lower() for column in SAMPLES.columns)),
    "request_records": _struct_type(("record_id", LongType()), ("request", REQUEST)),
    "clinical_schemas": _struct_type(
        ("schema_id", LongType()), "batch_message", ("descriptor_set", BinaryType())
    ),
}
