"""Tests that streaming results are independent of batching, input order, replays and restarts."""

import json
import os
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from aliquot.catalog import JOBS
from aliquot.cli import main
from aliquot.consumers import Consumer
from aliquot.schemas import INPUT_TABLES, SAMPLES
from aliquot.sources import stored
from aliquot.sources.dataset import read_table, stream_parquet
from aliquot.sources.landing import LandingZone, list_files, stream_files
from aliquot.streaming import bus_service, monitors
from aliquot.streaming.consumer import consume
from aliquot.streaming.lab_tables import LabTables
from aliquot.streaming.runner import append_to_table
from aliquot.streaming.table_load import TableLoader, archive_folder
from tests.brute_force import EXPECTED
from tests.brute_force.model import get_model
from tests.builders import encode_clinical_batch, message, sample, write_rows
from tests.compare import assert_rows
from tests.messy_data import generate_messy_tables

STREAMING_JOBS = [
    "bus_to_landing",
    "bus_to_silver",
    "message_log_scan",
    "bronze_append",
    "silver_requests",
    "silver_samples",
    "stream_write_bursts",
]


@pytest.fixture
def unmerged_parts(monkeypatch):
    """Set the small-part compaction threshold to zero so that tables have multiple parts."""
    monkeypatch.setattr(stored, "SMALL_PART_BYTES", 0)


def fail(*_arguments):
    raise RuntimeError("staged failure")


def write_and_stream_rows(spark, input_dir, name, rows, table="bus_messages"):
    write_rows(input_dir / f"{name}.parquet", table, rows)
    return stream_parquet(spark, str(input_dir), INPUT_TABLES[table])


def write_file_with_mtime(folder, name, body, mtime):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(body if isinstance(body, str) else json.dumps(body))
    os.utime(folder / name, (mtime, mtime))


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_job_resumes_across_out_of_order_batches(
    spark, tmp_path, messy_dir, unmerged_parts, name
):
    tables = generate_messy_tables()
    data = tmp_path / "data"
    output = str(tmp_path / "output")
    write_rows(data / "bus_consumers.parquet", "bus_consumers", tables["bus_consumers"])
    for part in range(3):
        for table in ("bus_messages", "landed_files"):
            write_rows(
                data / f"{table}.parquet" / f"{part}.parquet",
                table,
                tables[table][part::3],
            )
        JOBS[name](spark, str(data), output)
    assert_rows(
        JOBS[name](spark, str(data), output), EXPECTED[name](get_model(messy_dir))
    )


def test_sinks_share_consumer_and_recover_from_crash(
    spark, tmp_path, messy_dir, unmerged_parts, monkeypatch
):
    rows = generate_messy_tables()["bus_messages"]
    output = str(tmp_path / "output")
    sinks = {
        "resumable_ingest": bus_service.DocumentLog(spark, output),
        "message_outcomes": bus_service.OutcomeLog(spark, output),
        "stream_hourly_health": monitors.HourlyHealth(spark, output),
        "stream_release_latency": monitors.ReleaseLatency(spark, output),
        "stream_request_progress": monitors.RequestProgress(spark, output),
        "stream_update_recipients": monitors.UpdateRecipients(
            spark, output, read_table(spark, messy_dir, "stored_requests")
        ),
    }
    outbox = bus_service.NotificationOutbox(spark, output)

    def run_batch(part):
        stream = write_and_stream_rows(spark, tmp_path / "inbox", part, rows[part::3])
        consume(stream, output, list(sinks.values()), then=[outbox])

    run_batch(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged"
    ):
        patch.setattr(outbox, "write", fail)
        run_batch(1)
    run_batch(2)

    for name, sink in (sinks | {"notification_outbox": outbox}).items():
        assert_rows(sink.read(), EXPECTED[name](get_model(messy_dir)))


def test_message_is_marked_processed_only_after_files_are_written(
    spark, tmp_path, monkeypatch
):
    output = str(tmp_path / "output")
    folders = {name: str(tmp_path / name) for name in ("lab", "clinical")}
    samples = [sample("S1"), sample("../S2")]
    rows = [
        message(1, "new_request", {"igoRequestId": "R1", "samples": samples}),
        message(2, "clinical_release", encode_clinical_batch(("S1", "name"))),
        message(3, "sample_update", b"\xff"),
    ]
    stream = write_and_stream_rows(spark, tmp_path / "inbox", "first", rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged"
    ):
        patch.setattr(LandingZone, "put", fail)
        bus_service.land_messages(stream, folders, output)
    assert bus_service.OutcomeLog(spark, output).read().isEmpty()
    assert bus_service.NotificationOutbox(spark, output).read().isEmpty()

    bus_service.land_messages(stream, folders, output)
    assert sorted(os.listdir(folders["lab"])) == ["R1_request.json", "S1_sample.json"]
    assert os.listdir(folders["clinical"]) == ["S1_clinical.json"]
    assert not (tmp_path / "S2_sample.json").exists()
    unsafe_keys_df = bus_service.UnsafeKeyLog(spark, output).read()
    assert_rows(
        unsafe_keys_df.select("seq", "pos", "object_key"), [(1, 2, "../S2_sample.json")]
    )
    quarantined_df = bus_service.QuarantineSink(spark, output).read()
    assert_rows(
        quarantined_df.select("seq", "data", "reason"), [(3, b"\xff", "bad_quoting")]
    )
    assert_rows(
        bus_service.NotificationOutbox(spark, output).read().select("seq"), [(1,), (2,)]
    )


def test_stale_update_does_not_overwrite_file(spark, tmp_path):
    folders = {"lab": str(tmp_path / "lab")}
    output = str(tmp_path / "output")
    file = Path(folders["lab"], "S1_sample.json")

    def land_update(seq):
        update = message(seq, "sample_update", [sample("S1", sampleName=f"at {seq}")])
        stream = write_and_stream_rows(spark, tmp_path / "inbox", seq, [update])
        bus_service.land_messages(stream, folders, output)
        return json.loads(file.read_text())["sampleName"], file.stat().st_mtime_ns

    initial_state = land_update(5)
    assert land_update(4) == initial_state
    assert land_update(6)[0] == "at 6"


def test_consumer_receives_only_messages_matching_subject_filter(spark, tmp_path):
    rows = [
        message(1, "new_request", {"igoRequestId": "R1"}),
        message(2, "request_update", [{"igoRequestId": "R2"}]),
    ]
    stream = write_and_stream_rows(spark, tmp_path / "inbox", "all", rows)
    consumer = Consumer("revisions", "*.*.update")
    tables = bus_service.load_messages(stream, str(tmp_path / "output"), consumer)
    assert_rows(tables.read().select("IGO_REQUEST_ID"), [("R2",)])


def test_table_load_resumes_after_crash_between_bronze_and_silver(
    spark, tmp_path, messy_dir, monkeypatch
):
    rows = generate_messy_tables()["landed_files"]
    output = str(tmp_path / "tables")

    def run_batch(part):
        stream = write_and_stream_rows(
            spark, tmp_path / "inbox", part, rows[part::2], "landed_files"
        )
        TableLoader(spark, output).follow_versions(stream)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged"
    ):
        patch.setattr(LabTables, "upsert_silver", fail)
        run_batch(0)
    initial_parts = set(Path(output).glob("bronze_*/batch=0/*"))
    run_batch(1)

    assert (
        len(initial_parts) == 3
        and set(Path(output).glob("bronze_*/batch=0/*")) == initial_parts
    )
    expected = EXPECTED["table_load_restart"](get_model(messy_dir))
    assert_rows(TableLoader(spark, output).daily_totals(), expected)


def test_folder_stream_loads_one_row_per_file(spark, tmp_path):
    folder = tmp_path / "landing zone"
    multiline_json = json.dumps(sample("S1"), indent=2) + "\r\n"
    write_file_with_mtime(folder, "a%20+[é]_sample.json", multiline_json, 100)
    write_file_with_mtime(folder, "subsample.json", sample("S1"), 99)
    write_file_with_mtime(folder, "cut_request.json", '{"igoRequestId": "R1"', 100)
    write_file_with_mtime(folder, "notes.gz", "plain text", 100)
    write_file_with_mtime(folder, "*", "no pattern", 100)
    write_file_with_mtime(folder, "empty_sample.json", "", 100)
    write_file_with_mtime(folder, ".hidden_sample.json", sample("S9"), 100)
    loader = TableLoader(spark, str(tmp_path / "tables"))
    for _ in range(2):
        loader.follow_folder(str(folder))

    file_names = [
        "a%20+[é]_sample.json",
        "subsample.json",
        "cut_request.json",
        "notes.gz",
        "*",
    ]
    expected = [(name,) for name in file_names]
    assert_rows(loader.raw.read().select("inputFileName"), expected)
    assert loader.raw.read().select("ingestTime").distinct().count() == 1
    assert_rows(
        loader.tables.current().select("entity", "IGO_REQUEST_ID", "body"),
        [("sample", "R1", multiline_json), ("request", None, '{"igoRequestId": "R1"')],
    )
    archive_df = archive_folder(spark, str(folder), str(tmp_path / "archive"))
    assert_rows(archive_df.select("inputFileName"), expected)


def test_rescan_reloads_only_overwritten_files(spark, tmp_path, monkeypatch):
    folder = tmp_path / "landing"
    loader = TableLoader(spark, str(tmp_path / "tables"))

    def rescan():
        batch_df = loader.raw.read_batch(loader.rescan_folder(str(folder)))
        return sorted(row.inputFileName for row in batch_df.collect())

    for sample_id in ("S1", "S2", "S3"):
        write_file_with_mtime(
            folder, f"{sample_id}_sample.json", sample(sample_id), 100
        )
    assert len(rescan()) == 3

    write_file_with_mtime(folder, "S1_sample.json", sample("S1", "R2"), 200)
    write_file_with_mtime(folder, "S2_sample.json", sample("S2"), 200)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="staged"):
        patch.setattr(LabTables, "upsert_silver", fail)
        rescan()
    assert rescan() == ["S1_sample.json", "S2_sample.json"]
    assert rescan() == []

    assert loader.tables.bronze[SAMPLES].read().count() == 5
    keys_df = loader.tables.silver[SAMPLES].read().select(*SAMPLES.keys)
    assert_rows(keys_df, [("R1", "S1"), ("R2", "S1"), ("R1", "S2"), ("R1", "S3")])


def test_file_names_with_glob_characters_are_streamed_once(spark, tmp_path):
    folder = tmp_path / "landing"
    names = [f"{n}{'[1]' * (n < 20)}.json" for n in range(100)]
    for name in names:
        write_file_with_mtime(folder, name, name, 100)
    write_file_with_mtime(
        folder / "below", "elsewhere.json", "not directly in the folder", 100
    )
    streamed_df = append_to_table(
        stream_files(spark, str(folder)), str(tmp_path), "files"
    )
    assert_rows(streamed_df.select("object_key", "body"), zip(names, names))


def test_archive_checkpoint_has_no_per_file_entries(spark, tmp_path):
    folder = tmp_path / "landing"
    output = tmp_path / "archive"
    names = [f"S{n}_sample.json" for n in range(300)] + ["n" * 230]
    for name in names:
        write_file_with_mtime(folder, name, name, 100)
    for hidden_name in (".a", "_a", "a._COPYING_"):
        write_file_with_mtime(folder, hidden_name, "text", 100)
    archive_df = archive_folder(spark, str(folder), str(output))

    assert_rows(archive_df.select("inputFileName", "value"), zip(names, names))
    checkpoint_files = [
        file for file in (output / "checkpoint").rglob("*") if file.is_file()
    ]
    assert 0 < sum(file.stat().st_size for file in checkpoint_files) < 5_000
    with pytest.raises(FileNotFoundError):
        archive_folder(spark, str(tmp_path / "mistyped"), str(output))


def test_follow_folder_loads_each_file_name_once_despite_crash(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "landing"
    output = tmp_path / "tables"
    loader = TableLoader(spark, str(output))
    sample_ids = [f"S{n}" for n in range(100)]
    for sample_id in sample_ids:
        write_file_with_mtime(
            folder, f"{sample_id}_sample.json", sample(sample_id), 100
        )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged"
    ):
        patch.setattr(LabTables, "upsert_silver", fail)
        loader.follow_folder(str(folder), every="1 second")
    write_file_with_mtime(folder, "late_sample.json", sample("late"), 50)
    write_file_with_mtime(folder, "S1_sample.json", sample("overwritten"), 200)
    loader.follow_folder(str(folder))

    assert_rows(
        loader.raw.read_batch(1).select("inputFileName"), [("late_sample.json",)]
    )
    assert loader.tables.bronze[SAMPLES].read().count() == 101
    assert_rows(
        loader.tables.current().select("IGO_PRIMARY_ID"), zip([*sample_ids, "late"])
    )
    checkpoint_files = [
        file for file in (output / "checkpoint").rglob("*") if file.is_file()
    ]
    assert checkpoint_files and not any(
        b"_sample.json" in file.read_bytes() for file in checkpoint_files
    )


def test_watch_folder_upserts_overwritten_files_into_silver(spark, tmp_path):
    folder = tmp_path / "landing zone"
    output = str(tmp_path / "tables")
    loader = TableLoader(spark, output)
    observed_states = []
    changes = [
        ("S1_sample.json", sample("S1", sampleName="new"), 50),
        ("_hidden", "text", 60),
    ]

    def record_and_apply_change():
        name = loader.tables.silver[SAMPLES].read().first().IGO_SAMPLE_NAME
        observed_states.append((name, loader.raw.next_batch_id()))
        return bool(changes) and not write_file_with_mtime(folder, *changes.pop(0))

    write_file_with_mtime(folder, "S1_sample.json", sample("S1", sampleName="old"), 100)
    write_file_with_mtime(folder, "a._COPYING_", "text", 100)
    loader.watch_folder(str(folder), "1 second", goes_on=record_and_apply_change)
    TableLoader(spark, output).watch_folder(
        str(folder), "1 minute", goes_on=record_and_apply_change
    )

    assert observed_states == [("old", 1), ("new", 2), ("new", 2), ("new", 2)]
    paths = [
        (f"file:{folder}/{name}",) for name in ("a._COPYING_", *["S1_sample.json"] * 2)
    ]
    assert_rows(loader.raw.read().select("fullFilePath"), paths)


def test_load_uses_inventory_instead_of_listing_folder(spark, tmp_path):
    folder = tmp_path / "landing"
    inventory = f"{tmp_path}/inventory"
    output = f"{tmp_path}/tables"
    write_file_with_mtime(folder, "S1_sample.json", sample("S1"), 100)
    files_df = list_files(spark, str(folder))
    files_df.union(
        files_df.replace("S1_sample.json", "gone_sample.json")
    ).write.parquet(inventory)
    write_file_with_mtime(folder, "S2_sample.json", sample("S2"), 100)
    main(["load", str(folder), output, "--inventory", inventory])
    assert_rows(
        TableLoader(spark, output).tables.current().select("IGO_PRIMARY_ID"), [("S1",)]
    )


def test_published_views_reflect_loaded_data(
    spark, tmp_path, messy_dir, unmerged_parts, capsys
):
    rows = generate_messy_tables()["landed_files"]
    model = get_model(messy_dir)
    loader = TableLoader(spark, str(tmp_path / "the tables"), "published")
    reader = spark.newSession()
    assert reader.sql("SELECT * FROM published.silver_samples").isEmpty()
    for part in range(2):
        stream = write_and_stream_rows(
            spark, tmp_path / "inbox", part, rows[part::2], "landed_files"
        )
        loader.follow_versions(stream)

    assert (
        loader.tables.silver[SAMPLES].scan().count()
        > loader.tables.silver[SAMPLES].read().count()
    )
    for name in ("silver_samples", "silver_requests"):
        assert_rows(
            reader.sql(f"SELECT * FROM published.{name}"), EXPECTED[name](model)
        )
    assert reader.table("published.bronze_samples").count() == len(model.bronze_samples)
    assert [
        bool(view.description) for view in reader.catalog.listTables("published")
    ] == [True] * 5

    day = model.raw[0].date
    partition_df = reader.sql(
        f"SELECT value FROM published.bronze_raw WHERE ingestDate = '{day}'"
    )
    assert_rows(partition_df, [(row.body,) for row in model.raw if row.date == day])
    partition_df.explain()
    assert re.search(r"PartitionFilters: \[[^]]*ingestDate", capsys.readouterr().out)


def test_silver_samples_merge_is_idempotent(spark, tmp_path, messy_dir):
    JOBS["silver_samples_merge"](spark, messy_dir, str(tmp_path))
    rerun_df = JOBS["silver_samples_merge"](spark, messy_dir, str(tmp_path))
    expected = EXPECTED["silver_samples_merge"](get_model(messy_dir))
    assert_rows(rerun_df.drop("outcome"), [row[:-1] for row in expected])
    assert rerun_df.where("outcome = 'inserted'").isEmpty()
