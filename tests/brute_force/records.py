"""Helpers for decoding and normalizing individual records."""

import json
import re
import uuid

from pyspark.sql.types import ArrayType, StructType

from aliquot.schemas import REQUEST, SAMPLE

NIL_UUID = str(uuid.UUID(int=0))
KIND_BY_SUBJECT = {
    "lab.request.new": "new_request",
    "lab.request.update": "request_update",
    "lab.sample.update": "sample_update",
    "lab.clinical.release": "clinical_release",
    "lab.clinical.update": "clinical_update",
}
SCHEMAS = {
    "new_request": REQUEST,
    "request_update": ArrayType(REQUEST),
    "sample_update": ArrayType(SAMPLE),
    "request": REQUEST,
    "sample": SAMPLE,
}
_SCALARS = {
    "string": ((str,), ""),
    "boolean": ((bool,), False),
    "bigint": ((int,), 0),
    "double": ((int, float), 0.0),
}


class RejectedRecordError(Exception):
    """Raised for an invalid record, with the rejection reason as its first argument."""


def classify_uuid_format(text):
    if text is None:
        return "missing"
    masked = re.sub("[0-9a-fA-F]", "0", text)
    if masked == NIL_UUID:
        return "hyphenated"
    if masked == "{" + NIL_UUID + "}":
        return "braced"
    if text.isascii() and text[:9].lower() == "urn:uuid:" and masked[9:] == NIL_UUID:
        return "urn"
    return "plain" if masked == "0" * 32 else "invalid"


def canonicalize_uuid(text):
    if classify_uuid_format(text) == "invalid":
        return None
    return NIL_UUID if text is None else str(uuid.UUID(text.lower()))


def _normalize_value(value, data_type, field_name, errors):
    if isinstance(data_type, StructType):
        if (
            value is None
            and data_type not in (REQUEST, SAMPLE)
            and field_name != "cmoSampleIdFields"
        ):
            return None
        if not isinstance(value, dict | None):
            raise RejectedRecordError("bad_json")
        raw_fields = value or {}
        return {
            f.name: _normalize_value(raw_fields.get(f.name), f.dataType, f.name, errors)
            for f in data_type
        }
    if isinstance(data_type, ArrayType):
        if not isinstance(value, list | None):
            raise RejectedRecordError("bad_json")
        return value and [
            _normalize_value(item, data_type.elementType, field_name, errors)
            for item in value
        ]
    allowed_types, default = _SCALARS[data_type.simpleString()]
    if value is not None and type(value) not in allowed_types:
        raise RejectedRecordError("bad_json")
    if field_name.endswith("Uuid"):
        if canonicalize_uuid(value) is None:
            errors.append("bad_uuid")
        return canonicalize_uuid(value)
    return default if value is None else value


def normalize(value, schema_name):
    errors = []
    result = _normalize_value(value, SCHEMAS[schema_name], "", errors)
    if errors:
        raise RejectedRecordError(errors[0])
    return result


def load(text):
    def reject_constant(_constant):
        raise ValueError

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (ValueError, TypeError):
        raise RejectedRecordError("bad_json") from None


def judge(text, schema_name):
    """Parse and validate JSON, returning (normalized record, None) or (None, rejection reason)."""
    try:
        return normalize(load(text), schema_name), None
    except RejectedRecordError as error:
        return None, error.args[0]


def decode_utf8(data):
    try:
        return data.decode()
    except (AttributeError, UnicodeDecodeError):
        return None


def unquote(data):
    literal = decode_utf8(data) or ""
    try:
        return (
            load(literal) if literal.startswith('"') and literal.endswith('"') else None
        )
    except RejectedRecordError:
        return None


def _parse_wire_fields(data):
    offset = 0

    def read_bytes(count):
        nonlocal offset
        if offset + count > len(data):
            raise RejectedRecordError("bad_protobuf")
        offset += count
        return data[offset - count : offset]

    def read_varint():
        value = 0
        for shift in range(0, 70, 7):
            byte = read_bytes(1)[0]
            value |= (byte & 127) << shift
            if byte < 128:
                return value
        raise RejectedRecordError("bad_protobuf")

    while offset < len(data):
        field_number, wire_type = divmod(read_varint(), 8)
        if field_number == 0 or wire_type not in (0, 1, 2, 5):
            raise RejectedRecordError("bad_protobuf")
        if wire_type == 2:
            yield field_number, read_bytes(read_varint())
        elif wire_type == 0:
            read_varint()
        else:
            read_bytes(8 if wire_type == 1 else 4)


def decode_clinical_batch(data):
    samples = []
    for field_number, content in _parse_wire_fields(data or b""):
        if field_number == 1:
            decoded_fields = [
                (n, decode_utf8(value))
                for n, value in _parse_wire_fields(content)
                if n in (1, 2)
            ]
            if any(text is None for _, text in decoded_fields):
                raise RejectedRecordError("bad_protobuf")
            last_values = dict(decoded_fields)
            samples.append(
                {
                    "primaryId": last_values.get(1, ""),
                    "cmoSampleName": last_values.get(2, ""),
                }
            )
    return samples


def record_id(record):
    return record["primaryId"] if "primaryId" in record else record["igoRequestId"]


def record_uuid(record):
    return record.get("requestUuid") or record.get("sampleUuid")


def request_id(record):
    properties = record.get("additionalProperties") or {}
    return record.get("igoRequestId", properties.get("igoRequestId"))


def is_safe_key(key):
    return (
        key is not None
        and 1 <= len(key.encode()) <= 200
        and key[0] not in "_."
        and all(char >= " " and char not in "/\\:" for char in key)
    )
