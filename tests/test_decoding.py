"""Tests for payload decoding and validation. All payloads are synthetic, and most are invalid."""

import json
from datetime import UTC, date, datetime

import pytest
from google.protobuf import descriptor_pb2, text_format, timestamp_pb2
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from aliquot.functions import times
from aliquot.functions.protobuf import ClinicalSchema
from aliquot.jobs.bus import clinical_full_decode, reject_causes
from aliquot.jobs.lab import request_reassembly
from aliquot.plans.extracts import parse_documents
from aliquot.plans.messages import decode, explode_writes
from aliquot.plans.tables import identify_documents
from aliquot.schemas import INPUT_TABLES, REQUEST, SAMPLE, SAMPLES, UuidNames
from aliquot.streaming.bus_service import QuarantineSink
from tests.brute_force import EXPECTED, records
from tests.brute_force.model import get_model
from tests.builders import (
    NOON,
    encode_clinical_batch,
    message,
    quote_payload,
    sample,
    encode_wire_field,
    write_dataset,
)
from tests.compare import assert_rows

UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"

DECODE_CASES = [
    ("new_request", b'{"igoRequestId": "R1"}', "bad_quoting"),
    ("new_request", b' "{}"', "bad_quoting"),
    ("new_request", b'"{}" "{}"', "bad_quoting"),
    ("new_request", b'"{}"}}"', "bad_quoting"),
    ("new_request", b'"{\n}"', "bad_quoting"),
    ("new_request", b'"{}\\"', "bad_quoting"),
    ("new_request", b'"\\u007b}"', None),
    ("new_request", quote_payload(" null\n"), None),
    ("new_request", quote_payload(""), "bad_json"),
    ("new_request", quote_payload('""'), "bad_json"),
    ("new_request", quote_payload("[]"), "bad_json"),
    ("new_request", quote_payload("[{}]"), "bad_json"),
    ("new_request", quote_payload("{}}}"), "bad_json"),
    ("new_request", quote_payload('{},"x":{}'), "bad_json"),
    ("new_request", quote_payload('{}},"other":{"x":{}'), "bad_json"),
    ("new_request", quote_payload('{}},"new_request":{"x":{}'), "bad_json"),
    ("new_request", quote_payload("{'genePanel': 'a'}"), "bad_json"),
    ("new_request", quote_payload('{"unknown": NaN}'), "bad_json"),
    ("new_request", quote_payload('{"unknown": [01]}'), "bad_json"),
    ("new_request", quote_payload('{"unknown": "\t"}'), "bad_json"),
    ("new_request", quote_payload('{"genePanel": "a",}'), "bad_json"),
    ("new_request", quote_payload('{"genePanel": 1}'), "bad_json"),
    ("new_request", quote_payload('{"gene\\u0050anel": 1}'), "bad_json"),
    ("new_request", quote_payload('{"bicAnalysis": ""}'), "bad_json"),
    (
        "new_request",
        quote_payload('{"samples": [{"cmoSampleIdFields": []}]}'),
        "bad_json",
    ),
    ("new_request", quote_payload('{"unknown": {"genePanel": 1}, "tubeId": 1}'), None),
    ("new_request", quote_payload('{"requestUuid": "x", "genePanel": 1}'), "bad_json"),
    ("new_request", quote_payload('{"requestUuid": 1}'), "bad_json"),
    (
        "new_request",
        quote_payload('{"samples": [null, {"patientUuid": ""}]}'),
        "bad_uuid",
    ),
    ("request_update", quote_payload("{}"), "bad_json"),
    ("request_update", quote_payload("[]"), "empty_history"),
    ("request_update", quote_payload('[{"requestUuid": "x"}, {}]'), "bad_uuid"),
    ("sample_update", quote_payload("null"), "empty_history"),
    ("sample_update", quote_payload("[null]"), None),
    ("sample_update", quote_payload('[""]'), "bad_json"),
    ("sample_update", quote_payload('[{"sex": {}}, {}]'), "bad_json"),
    (
        "sample_update",
        quote_payload('[{"libraries":[{"runs":[{"flowCellLanes":[1e0]}]}]}]'),
        "bad_json",
    ),
    (
        "sample_update",
        quote_payload('[{"libraries": [{"libraryConcentrationNgul": "1"}]}]'),
        "bad_json",
    ),
    ("clinical_release", b"", None),
    ("clinical_release", b"\x0d1234", None),
    (
        "clinical_update",
        encode_clinical_batch(("S1", "a"), ("S2", "b"))[:-1],
        "bad_protobuf",
    ),
    (
        "clinical_update",
        encode_wire_field(1, encode_wire_field(1, b"\xc3")),
        "bad_protobuf",
    ),
]


def decode_rows(spark, rows):
    return decode(
        spark.createDataFrame(rows, INPUT_TABLES["bus_messages"]), fields=["body"]
    )


def test_reports_first_applicable_reject_reason(spark):
    rows = [
        message(seq, kind, data) for seq, (kind, data, _) in enumerate(DECODE_CASES)
    ]
    assert_rows(decode_rows(spark, rows).select("kind", "data", "reason"), DECODE_CASES)


def test_serializes_all_fields_in_schema_order_with_defaults(spark):
    input_sample = {
        "unknown": 1,
        "sampleUuid": f"URN:UUID:{UUID.upper()}",
        "qcReports": [],
        "libraries": [None, {"runs": [{"flowCellLanes": [None, 3], "fastqs": [None]}]}],
    }
    rows = [message(1, "new_request", {"samples": [input_sample]})]
    request_row, sample_row = (
        explode_writes(decode_rows(spark, rows)).orderBy("pos").collect()
    )
    assert (request_row.object_key, sample_row.object_key) == (
        "_request.json",
        "_sample.json",
    )

    request = json.loads(request_row.body)
    record = json.loads(sample_row.body)
    assert list(request) == REQUEST.names and list(record) == SAMPLE.names
    assert request["samples"] is None and request["isCmoRequest"] is False
    assert (record["sampleUuid"], record["patientUuid"]) == (UUID, records.NIL_UUID)
    assert record["qcReports"] == [] and record["patientAliases"] is None
    assert (
        record["cmoSampleIdFields"]["recipe"] == ""
        and record["additionalProperties"] is None
    )
    null_library, library = record["libraries"]
    assert null_library is None and library["libraryConcentrationNgul"] == 0
    assert (library["runs"][0]["flowCellLanes"], library["runs"][0]["fastqs"]) == (
        [0, 3],
        [""],
    )


def test_decodes_large_payload_without_truncation(spark):
    comments = 'é "quoted" \\ ' * 500_000
    rows = [
        message(1, "sample_update", [sample("S1", qcReports=[{"comments": comments}])])
    ]
    body = explode_writes(decode_rows(spark, rows)).first().body
    assert json.loads(body)["qcReports"][0]["comments"] == comments


FIELD_NAMES = st.sampled_from(
    "sex sampleUuid igoComplete libraries runs fastqs additionalProperties other".split()
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.text(max_size=3)
    | st.just(UUID),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(FIELD_NAMES, inner, max_size=2),
    max_leaves=5,
)


@hypothesis_settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(FIELD_NAMES, JSON_VALUES, max_size=2), min_size=20, max_size=40
    )
)
def test_parsing_matches_brute_force_and_is_idempotent(spark, values):
    rows = [(index, json.dumps(value)) for index, value in enumerate(values)]
    expected = [(index, *records.judge(text, "sample")) for index, text in rows]
    parsed_df = parse_documents(
        spark.createDataFrame(rows, "n int, body string"), [SAMPLES], ["body"]
    )
    assert_rows(parsed_df.select("n", "body", "reason"), expected)

    valid_df = parsed_df.where("reason IS NULL").selectExpr("body", "body AS before")
    assert (
        parse_documents(valid_df, [SAMPLES], ["body"])
        .where("NOT body <=> before")
        .isEmpty()
    )


def test_extracts_bronze_fields_verbatim(spark):
    cases = [
        ('{"primaryId": "S1", "additionalProperties": {}}', None, "S1"),
        ('{"additionalProperties": 5, "primaryId": "S1", "sex": 1}', None, "S1"),
        (
            '{"primaryId": [1, true], "additionalProperties": {"igoRequestId": 7}}',
            "7",
            "[1,true]",
        ),
        (
            '{"primaryId": 1.50, "additionalProperties": {"igoRequestId" : 1e3}}',
            "1e3",
            "1.50",
        ),
        ('{"primaryId": 0.1000000000000000000001}', None, "0.1000000000000000000001"),
        ('{"PRIMARYID": "S1", "igoRequestId": "R1"}', None, None),
        ('{"primaryId": "S1", "sex": ', None, None),
        ('{"primaryId": "S1", "sex": x}', None, None),
        ('[{"primaryId": "S1"}]', None, None),
    ]
    rows = [("sample.json", body) for body, *_ in cases]
    files_df = spark.createDataFrame(rows, "object_key string, body string")
    assert_rows(identify_documents(files_df).select("body", *SAMPLES.keys), cases)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_ignore_dst_and_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    cases = [
        (
            datetime(2024, 7, 1, 4, 30, 0, 999_999, UTC),
            "2024-06-30 23:30:00",
            date(2024, 7, 1),
        ),
        (
            datetime(2024, 3, 10, 7, 30, 0, 0, UTC),
            "2024-03-10 02:30:00",
            date(2024, 3, 10),
        ),
        (
            datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
            "1969-12-31 18:59:59",
            date(1969, 12, 31),
        ),
    ]
    timestamps_df = spark.createDataFrame(
        [case[:1] for case in cases], "time timestamp"
    )
    assert_rows(
        timestamps_df.select(
            "time", times.ingest_stamp("time"), times.utc_date("time")
        ),
        cases,
    )


def test_custom_clinical_schema_decodes_all_fields(spark, tmp_path):
    descriptor_text = """file {
        name: "feed.proto" package: "feed" syntax: "proto3"
        message_type { name: "Site" field { name: "code" number: 1 type: TYPE_INT32 } }
        message_type {
            name: "Specimen"
            field { name: "label" number: 1 type: TYPE_STRING }
            field { name: "specimen_id" number: 2 type: TYPE_STRING }
            field { name: "tags" number: 3 type: TYPE_STRING label: LABEL_REPEATED }
            field { name: "site" number: 4 type: TYPE_MESSAGE type_name: ".feed.Site" }
        }
        message_type {
            name: "Delivery"
            field { name: "items" number: 5 label: LABEL_REPEATED type: TYPE_MESSAGE
                    type_name: ".feed.Specimen" }
        }
    }"""
    files = text_format.Parse(descriptor_text, descriptor_pb2.FileDescriptorSet())
    descriptor_bytes = files.SerializeToString()
    schema = ClinicalSchema(
        descriptor_bytes, "feed.Delivery", "items", "specimen_id", "label"
    )
    fields = [(2, b"S1"), (3, b"a"), (3, b"b"), (4, b"\x08\x07")]
    batch = encode_wire_field(
        5, b"".join(encode_wire_field(*field) for field in fields)
    )
    folder = write_dataset(
        tmp_path, bus_messages=[message(1, "clinical_update", batch)]
    )

    document = {
        "label": "",
        "specimen_id": "S1",
        "tags": ["a", "b"],
        "site": {"code": 7},
    }
    files = clinical_full_decode(spark, folder, schema=schema)
    assert_rows(files, [("S1_clinical.json", 1, 0, document)])


def test_defaults_to_latest_stored_clinical_schema(spark, tmp_path):
    payload = encode_wire_field(
        1, encode_wire_field(1, b"S1") + encode_wire_field(3, b"hold-1") + b"\x20\x01"
    )
    schemas = {
        2: ClinicalSchema.flat(holdLabel="string", onHold="bool"),
        1: ClinicalSchema.flat(),
    }
    folder = write_dataset(
        tmp_path,
        bus_messages=[message(1, "clinical_release", payload)],
        clinical_schemas=[
            (n, schema.message, schema.descriptor_set) for n, schema in schemas.items()
        ],
    )
    document = {
        "primaryId": "S1",
        "cmoSampleName": "",
        "holdLabel": "hold-1",
        "onHold": True,
    }
    assert_rows(
        clinical_full_decode(spark, folder), [("S1_clinical.json", 1, 0, document)]
    )


def test_out_of_range_timestamp_quarantines_only_its_batch(spark, tmp_path):
    descriptor_set = descriptor_pb2.FileDescriptorSet.FromString(
        ClinicalSchema.flat().descriptor_set
    )
    timestamp_pb2.DESCRIPTOR.CopyToProto(descriptor_set.file.add())
    descriptor_set.file[0].dependency.append(descriptor_set.file[1].name)
    descriptor_set.file[0].message_type[0].field.add(
        name="drawnAt",
        number=3,
        type="TYPE_MESSAGE",
        type_name=".google.protobuf.Timestamp",
    )

    def make_release(seq, seconds):
        drawn_at = encode_wire_field(
            3, timestamp_pb2.Timestamp(seconds=seconds).SerializeToString()
        )
        return message(
            seq,
            "clinical_release",
            encode_wire_field(1, encode_wire_field(1, b"S%d" % seq) + drawn_at),
        )

    rows = [
        make_release(1, 1_700_000_000),
        make_release(2, 1_700_000_000_000),
        make_release(3, 0),
    ]
    schema = ClinicalSchema(descriptor_set.SerializeToString(), "ClinicalBatch")
    output = f"{tmp_path}/out"
    landed_df = clinical_full_decode(
        spark, write_dataset(tmp_path, bus_messages=rows), output, schema
    )
    assert_rows(landed_df.select("seq"), [(1,), (3,)])
    assert_rows(
        QuarantineSink(spark, output).read().select("seq", "reason"),
        [(2, "bad_protobuf")],
    )


def test_reject_causes_match_brute_force(spark, tmp_path):
    libraries = [
        {"runs": [{"flowCellLanes": [1, 1.0, None, "2", [3]], "fastqs": {}}, 7]}
    ]
    multi_error_history = [
        {"sex": 1, "libraries": libraries, "libraries[]/runs": 5},
        {"sampleUuid": "x"},
        True,
    ]
    payloads = [(kind, data) for kind, data, _ in DECODE_CASES] + [
        ("sample_update", multi_error_history)
    ]
    rows = [message(seq, kind, data) for seq, (kind, data) in enumerate(payloads)]
    folder = write_dataset(tmp_path, bus_messages=rows)
    expected = list(EXPECTED["reject_causes"](get_model(folder)))
    assert "$[0].libraries[0].runs[0].flowCellLanes[1]" in {row[1] for row in expected}
    assert_rows(reject_causes(spark, folder), expected)


def test_supports_custom_uuid_field_names(spark, tmp_path):
    names = UuidNames("orderGuid", "specimen's guid", "donor.guid")
    sample_record = sample("S1") | {
        "specimen's guid": UUID.upper(),
        "donor.guid": UUID,
        "sampleUuid": "x",
    }
    files = {
        "R1_request.json": {"igoRequestId": "R1", "orderGuid": UUID},
        "S1_sample.json": sample_record,
    }
    folder = write_dataset(
        tmp_path,
        landed_files=[
            (len(k), "lab", k, NOON, NOON, json.dumps(v)) for k, v in files.items()
        ],
        bus_messages=[
            message(1, "sample_update", [sample_record]),
            message(
                2, "new_request", {"samples": [sample_record, {"donor.guid": "none"}]}
            ),
        ],
    )
    reassembled = json.loads(
        request_reassembly(spark, folder, uuid_names=names).first().body
    )
    assert list(reassembled.items())[0] == ("orderGuid", UUID)
    assert list(reassembled["samples"][0].items())[:2] == [
        (name, UUID) for name in names[1:]
    ]
    cause = (
        2,
        "$.samples[1].donor.guid",
        "new_request",
        "bad_uuid",
        "uuid",
        "text",
        "none",
    )
    assert_rows(reject_causes(spark, folder, uuid_names=names), [cause])
