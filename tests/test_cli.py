"""End-to-end tests that run the CLI commands in sequence, as a deployment would."""

import json
import os

from aliquot.cli import main
from aliquot.streaming.bus_service import DirectTableSink, QuarantineSink
from aliquot.streaming.table_load import TableLoader
from aliquot.workspace import get_shared_folder
from tests.builders import NOON, encode_clinical_batch, message, sample, write_dataset
from tests.compare import assert_rows


def test_direct_ingest_matches_land_then_load(spark, tmp_path):
    order_payload = message(
        1, "new_request", {"igoRequestId": "R1", "samples": [sample("S1")]}
    )[3]
    release_message = message(2, "clinical_release", encode_clinical_batch(("S1", "")))
    rows = [(1, NOON, "orders.placed", order_payload), release_message]
    source = (
        f"{write_dataset(tmp_path / 'data', bus_messages=rows)}/bus_messages.parquet"
    )
    lab_dir, clinical_dir, service_dir, tables_dir, direct_dir = (
        str(tmp_path / name) for name in "abcde"
    )
    subject_args = ["--new-request", "orders.placed"]

    main(
        [
            "land",
            source,
            service_dir,
            "--lab-folder",
            lab_dir,
            "--clinical-folder",
            clinical_dir,
            *subject_args,
        ]
    )
    main(["load", lab_dir, tables_dir])
    main(["ingest", source, direct_dir, *subject_args])

    assert os.listdir(clinical_dir) == ["S1_clinical.json"]
    for current_df in (
        TableLoader(spark, tables_dir).tables.current(),
        DirectTableSink(spark, direct_dir).read(),
    ):
        keys_df = current_df.select("IGO_REQUEST_ID", "IGO_PRIMARY_ID")
        assert_rows(keys_df, [("R1", None), ("R1", "S1")])


def test_lists_and_runs_job_by_name(spark, tmp_path, messy_dir, capsys):
    main(["jobs"])
    assert "duplicate_messages" in capsys.readouterr().out
    main(["run", "duplicate_messages", messy_dir, "--result", str(tmp_path / "result")])
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()


def test_run_cleans_up_shared_folder(spark, tmp_path, messy_dir):
    entries_before = set(os.listdir(get_shared_folder(spark)))
    for job in ("embedded_sample_drift", "rejects_replay"):
        main(["run", job, messy_dir, "--result", str(tmp_path / job)])
    assert set(os.listdir(get_shared_folder(spark))) == entries_before


def test_land_supports_custom_uuid_field_names(spark, tmp_path):
    uuid = "0f8fad5b-d9cb-469f-a165-70867728950e"
    updates = [
        sample("S1", tube=uuid.upper()),
        sample("S2", donor="?"),
        sample("S3", sex=1),
    ]
    rows = [
        message(seq, "sample_update", [update]) for seq, update in enumerate(updates)
    ]
    source = (
        f"{write_dataset(tmp_path / 'data', bus_messages=rows)}/bus_messages.parquet"
    )
    folder_args = [
        "--lab-folder",
        f"{tmp_path}/lab",
        "--clinical-folder",
        f"{tmp_path}/clinical",
    ]
    main(
        [
            "land",
            source,
            f"{tmp_path}/out",
            *folder_args,
            "--uuid-fields",
            "order",
            "tube",
            "donor",
        ]
    )

    assert json.loads((tmp_path / "lab" / "S1_sample.json").read_text())["tube"] == uuid
    rejects_df = QuarantineSink(spark, f"{tmp_path}/out").read()
    assert_rows(
        rejects_df.select("seq", "causes.path"),
        [(1, ["$[0].donor"]), (2, ["$[0].sex"])],
    )
