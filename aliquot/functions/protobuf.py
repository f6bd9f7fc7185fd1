"""Protobuf decoding of clinical batches, with an optional caller-supplied schema.

Spark's ``from_protobuf`` requires a JAR that isn't bundled with PySpark, so decoding uses the
``protobuf`` package in an Arrow UDF. The package is imported lazily, only for clinical messages.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CLINICAL_SAMPLES = (
    "array<struct<primaryId: string, cmoSampleName: string, body: string>>"
)


@dataclass(frozen=True)
class ClinicalSchema:
    """Protobuf schema of a clinical batch, with the field names that the jobs depend on.

    ``descriptor_set`` is the output of ``protoc --include_imports --descriptor_set_out``.
    """

    descriptor_set: bytes
    message: str
    samples_field: str = "samples"
    id_field: str = "primaryId"
    name_field: str = "cmoSampleName"

    @classmethod
    def of_batch(cls, descriptor_set: bytes, message: str) -> ClinicalSchema:
        """Build a schema that uses the batch's only repeated message field as the samples field."""
        from google.protobuf import descriptor_pb2, message_factory

        files = descriptor_pb2.FileDescriptorSet.FromString(descriptor_set).file
        descriptor = descriptor_pb2.DescriptorProto()
        message_factory.GetMessages(files)[message].DESCRIPTOR.CopyToProto(descriptor)
        repeated = (
            field for field in descriptor.field if field.label == field.LABEL_REPEATED
        )
        (samples_field,) = (
            field.name for field in repeated if field.type == field.TYPE_MESSAGE
        )
        return cls(descriptor_set, message, samples_field)

    @classmethod
    def flat(cls, **extra_fields: str) -> ClinicalSchema:
        """Build a schema for a batch with flat samples in repeated field 1.

        Each sample has ``primaryId`` (field 1) and ``cmoSampleName`` (field 2). ``extra_fields``
        maps additional field names to protobuf scalar types; their field numbers start at 3.
        """
        try:
            from google.protobuf.descriptor_pb2 import FileDescriptorSet
        except ImportError as error:
            raise ImportError("Clinical messages need the protobuf package") from error

        files = FileDescriptorSet()
        messages = files.file.add(name="clinical.proto", syntax="proto3").message_type
        sample = messages.add(name="ClinicalSample")
        fields = {"primaryId": "string", "cmoSampleName": "string", **extra_fields}
        for number, (name, scalar_type) in enumerate(fields.items(), start=1):
            sample.field.add(
                name=name, number=number, type=f"TYPE_{scalar_type.upper()}"
            )
        messages.add(name="ClinicalBatch").field.add(
            name="samples",
            number=1,
            label="LABEL_REPEATED",
            type="TYPE_MESSAGE",
            type_name=".ClinicalSample",
        )
        return cls(files.SerializeToString(), "ClinicalBatch")


def decode_batch(
    data: Column | str, schema: ClinicalSchema | None = None, include_body: bool = False
) -> Column:
    """Decode a protobuf batch into an array of samples, each with its ID and name.

    If ``include_body`` is set, ``body`` holds all of the sample's fields as JSON. A null payload
    is treated as an empty batch. A payload that is malformed or fails JSON serialization returns
    null, never a partial result.
    """
    schema = schema or ClinicalSchema.flat()
    # Capture only plain values in the UDF closure, so executors don't need this package installed.
    descriptor_set = schema.descriptor_set
    message = schema.message
    samples_field = schema.samples_field
    id_field = schema.id_field
    name_field = schema.name_field

    @arrow_udf(CLINICAL_SAMPLES)
    def decode_clinical_samples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from google.protobuf import descriptor_pb2, json_format, message_factory
        from google.protobuf.message import DecodeError

        files = descriptor_pb2.FileDescriptorSet.FromString(descriptor_set).file
        batch_class = message_factory.GetMessages(files)[message]
        encode = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
        fields = [
            (name, pa.string()) for name in ("primaryId", "cmoSampleName", "body")
        ]

        def sample_to_json(sample):
            document = json_format.MessageToDict(
                sample,
                always_print_fields_with_no_presence=True,
                preserving_proto_field_name=True,
            )
            return encode(document)

        def sample_to_row(sample):
            body = sample_to_json(sample) if include_body else None
            return getattr(sample, id_field), getattr(sample, name_field, ""), body

        def decode_payload(payload):
            try:
                batch = batch_class.FromString(payload or b"")
                return [
                    sample_to_row(sample) for sample in getattr(batch, samples_field)
                ]
            except (
                DecodeError,
                json_format.Error,
                ValueError,
                TypeError,
                OverflowError,
            ):
                return None

        for payloads in batches:
            yield pa.array(
                list(map(decode_payload, payloads.to_pylist())),
                pa.list_(pa.struct(fields)),
            )

    return decode_clinical_samples(data)
