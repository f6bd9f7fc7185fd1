"""Check that valid input is never rejected because of its size. All payloads are synthetic."""

import json

import pyarrow as pa
import pytest

from aliquot.catalog import JOBS
from aliquot.consumers import KINDS, Consumer
from aliquot.plans.messages import decode
from aliquot.plans.tables import identify_documents
from aliquot.sources import file_actions
from aliquot.sources.dataset import read_table
from aliquot.sources.landing import LandingZone
from tests.brute_force import EXPECTED
from tests.brute_force.model import get_model
from tests.builders import NOON, message, quote_payload, sample, write_dataset
from tests.compare import assert_rows

DEEPLY_NESTED_JSON = "[" * 100_000 + "]" * 100_000


@pytest.fixture(scope="module")
def huge_request_dir(tmp_path_factory):
    reports = [{"comments": 'a "b" é ' * 10_000}]
    samples = [sample(f"S{n}", qcReports=reports, novel=1) for n in range(400)]
    request = message(1, "new_request", {"igoRequestId": "R1", "samples": samples})
    return write_dataset(tmp_path_factory.mktemp("huge"), bus_messages=[request])


def test_huge_request_lands_all_files(spark, huge_request_dir):
    assert JOBS["bus_to_landing"](spark, huge_request_dir).count() == 401


def test_file_writer_batch_size_is_bounded(spark, tmp_path, monkeypatch):
    def check_batch_sizes(_action, _folders, _result_type, batches):
        for _, keys, bodies in batches:
            yield pa.array([bodies.nbytes < 4 * 2**20] * len(keys))

    monkeypatch.setattr(file_actions, "apply", check_batch_sizes)
    documents_df = spark.range(200, numPartitions=1).selectExpr(
        "'lab' AS destination",
        "string(id) AS object_key",
        "lpad(id, 100000, ' ') AS body",
    )
    assert LandingZone(spark, {"lab": str(tmp_path)}).put(documents_df) == 200


def test_feed_checks_include_huge_request(spark, huge_request_dir):
    unknown_fields_df = JOBS["unknown_field_census"](spark, huge_request_dir)
    assert_rows(unknown_fields_df, [("sample", "novel", 400, 1, NOON, NOON)])
    profile_df = JOBS["defaulted_field_profile"](spark, huge_request_dir)
    assert_rows(
        profile_df.where("field = 'qcReports'"),
        [("new_request", "qcReports", 0, 0, 0, 400)],
    )


def test_accepts_oversized_unknown_fields_and_rejects_invalid_fields_without_crashing(
    spark, tmp_path
):
    reason_by_fragment = {
        f'"deep": {DEEPLY_NESTED_JSON}': None,
        f'"{"n" * 60_000}": 1': None,
        f'"number": {"9" * 5_000}': None,
        f'"{"n" * 60_000}\\q": 1': "bad_json",
        f'"deep": {DEEPLY_NESTED_JSON[:-1]}': "bad_json",
        f'"sex": {DEEPLY_NESTED_JSON}': "bad_json",
        f'"sex": {"[" * 990}{"]" * 990}': "bad_json",
    }
    bodies = [f'{{{fragment}, "primaryId": "S1"}}' for fragment in reason_by_fragment]
    rows = [
        message(seq, "sample_update", quote_payload(f"[{body}]"))
        for seq, body in enumerate(bodies)
    ]
    folder = write_dataset(tmp_path, bus_messages=rows)

    decoded_df = decode(read_table(spark, folder, "bus_messages"))
    assert_rows(
        decoded_df.select("seq", "reason"), enumerate(reason_by_fragment.values())
    )
    unknown_fields_df = JOBS["unknown_field_census"](spark, folder)
    assert_rows(
        unknown_fields_df.selectExpr("left(field, 6)"),
        [("deep",), ("nnnnnn",), ("number",)],
    )
    profile_df = JOBS["defaulted_field_profile"](spark, folder).where(
        "field = 'primaryId'"
    )
    assert_rows(profile_df.select("n_filled"), [(3,)])
    causes_df = JOBS["reject_causes"](spark, folder).select("seq", "path")
    assert_rows(causes_df, [(3, ""), (4, ""), (5, ""), (6, "$[0].sex")])
    files_df = spark.createDataFrame(
        [("sample.json", b) for b in bodies[:3]], ["object_key", "body"]
    )
    assert_rows(identify_documents(files_df).select("IGO_PRIMARY_ID"), [("S1",)] * 3)


@pytest.mark.parametrize("name", ["route_by_subject", "message_log_scan"])
def test_supports_many_consumers(spark, tmp_path, name):
    subjects = [
        *(getattr(Consumer, kind) for kind in KINDS),
        *(f"site{n}.news" for n in range(15)),
    ]
    filters = [">", "lab.>", "*.news", "*.*.update", "site3.>", "nothing"]
    consumers = [
        (f"c{n}", filters[n % 6], *(subjects[(n + k * (n % 3)) % 20] for k in range(5)))
        for n in range(501)
    ]
    rows = [(seq, NOON, subjects[seq % 20], b"") for seq in range(45)]
    folder = write_dataset(tmp_path, bus_messages=rows, bus_consumers=consumers)
    assert_rows(JOBS[name](spark, folder), EXPECTED[name](get_model(folder)))
