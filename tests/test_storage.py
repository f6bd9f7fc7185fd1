"""Tests for stored tables, landing zones and the shared folder."""

import os
import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import raise_error

from aliquot.session import run_concurrently
from aliquot.sources import file_actions, stored
from aliquot.sources.landing import LandingZone, StagingZone
from aliquot.sources.stored import AppendTable, MergedTable
from aliquot.workspace import (
    SHARED_FOLDER_CONFIG_KEY,
    materialize,
    read_last_run,
    scratch,
    get_shared_folder,
    write_run,
)
from tests.compare import assert_rows

SCHEMA = "key string, version int, owner string"
DOCUMENTS_SCHEMA = "destination string, object_key string, body string"


@pytest.fixture
def table(spark, tmp_path):
    return MergedTable.latest(spark, str(tmp_path), SCHEMA, ["key"], ["version"])


def upsert(table, batch_id, *rows):
    table.upsert(table.spark.createDataFrame(rows, SCHEMA), batch_id)


def test_unwritten_table_is_empty(table):
    assert table.read().collect() == [] and table.read().columns == [
        "key",
        "version",
        "owner",
    ]


def test_append_is_idempotent_on_batch_replay(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 0, 1, 1, 7):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(log.read(), [(0,), (1,), (7,)])
    assert_rows(log.read_batch(1), [(1,)])
    with pytest.raises(ValueError, match="ahead"):
        log.append(spark.range(1), 0)


def test_failed_upsert_leaves_table_unchanged(table):
    upsert(table, 0, ("a", 1, "x"))
    failing_df = table.read().withColumn(
        "owner", raise_error("staged failure").cast("string")
    )
    with pytest.raises(Exception, match="staged failure"):
        table.upsert(failing_df, 1)
    assert_rows(table.read(), [("a", 1, "x")])

    upsert(table, 1, ("a", 2, "y"), (None, 1, "z"))
    assert_rows(table.read(), [("a", 2, "y"), (None, 1, "z")])
    assert_rows(table.read(before=1), [("a", 1, "x")])


def test_part_without_success_marker_is_ignored(table, tmp_path):
    upsert(table, 0, ("a", 1, "x"))
    uncommitted_dir = tmp_path / "batch=1" / "part=0-0"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(b"cut off")
    assert table.next_batch_id() == 1

    upsert(table, 1, ("b", 1, "y"))
    assert_rows(table.read(), [("a", 1, "x"), ("b", 1, "y")])
    assert table.unused_folders() == [str(uncommitted_dir)]


def test_small_batches_do_not_rewrite_large_table(spark, table, monkeypatch):
    monkeypatch.setattr(stored, "SMALL_PART_BYTES", 0)
    table.upsert(
        spark.range(5000).selectExpr("sha1(string(id)) key", "0 version", "'x' owner"),
        0,
    )
    large_part_files = set(table.scan().inputFiles())
    for batch_id in range(1, 13):
        upsert(table, batch_id, ("hot", batch_id, f"owner {batch_id}"))

    files = set(table.scan().inputFiles())
    assert (
        large_part_files < files and len({os.path.dirname(file) for file in files}) <= 5
    )
    assert table.read().count() == 5001
    owners_df = spark.createDataFrame([("owner 11",), ("owner 12",)], "owner string")
    assert_rows(table.search(owners_df, ["key"]), [("hot", 12, "owner 12")])
    assert_rows(table.search(owners_df.where("owner = 'owner 11'"), ["key"]), [])


class MarkerOnlyStorage(AppendTable):
    """AppendTable stub that writes only folders and _SUCCESS markers to run many batches fast."""

    def _load(self, parts):
        return [part.path for part in parts]

    def _store(self, df, path):
        os.makedirs(path)
        Path(path, "_SUCCESS").touch()


def test_compaction_bounds_part_count_over_many_batches(spark, tmp_path):
    log = MarkerOnlyStorage(spark, str(tmp_path), "id bigint")
    for batch_id in range(1_000):
        log.append(None, batch_id)
    assert len(log.read()) <= (stored.PARTS_PER_TIER - 1) * 4
    assert len(list(tmp_path.glob("*/*"))) <= len(log.read()) + stored.PARTS_PER_TIER


def test_compaction_preserves_all_rows_across_restarts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "PARTS_PER_TIER", 3)
    for batch_ids in (range(5), range(4, 14)):
        log = AppendTable(
            spark, str(tmp_path), "id bigint, parity bigint", partition_by=["parity"]
        )
        previous_run_parts = set(tmp_path.glob("*/*"))
        for batch_id in batch_ids:
            batch_df = spark.range(batch_id, batch_id + 1).selectExpr(
                "*", "id % 2 AS parity"
            )
            log.append(batch_df, batch_id)
    assert_rows(log.read(), [(n, n % 2) for n in range(14)])
    assert_rows(spark.sql(log.scan_sql()), [(n, n % 2) for n in range(14)])
    assert_rows(log.read_batch(13), [(13, 1)])
    assert len({Path(file).parents[1] for file in log.read().inputFiles()}) == 4
    assert previous_run_parts <= set(map(Path, log.unused_folders()))


def test_running_writer_retains_only_recent_snapshots(table, tmp_path):
    for batch_id in range(8):
        upsert(table, batch_id, ("a", batch_id, "x"))
    assert sorted(os.listdir(tmp_path)) == ["batch=5", "batch=6", "batch=7"]
    assert_rows(table.read(before=7), [("a", 6, "x")])
    with pytest.raises(ValueError, match="ahead"):
        upsert(table, 0, ("a", 0, "x"))


def test_read_last_run_returns_latest_successful_run(spark, tmp_path):
    for row_count in (1, 2):
        write_run(spark.range(row_count), str(tmp_path))
    with pytest.raises(Exception, match="staged failure"):
        write_run(
            spark.range(3).where(raise_error("staged failure").isNull()), str(tmp_path)
        )
    assert read_last_run(spark, str(tmp_path)).count() == 2


def test_landing_zone_rejects_path_traversal_and_unsafe_keys(spark, tmp_path):
    (tmp_path / "secret").write_text("outside")
    zone = LandingZone(spark, {"lab": str(tmp_path / "100% lab")})
    keys = [
        "../secret",
        str(tmp_path / "secret"),
        ".a",
        "_a",
        "a:b",
        "a\\b",
        "a\n",
        "",
        None,
    ]
    keys.append("é" * 101)
    rows = [("lab", key, "x") for key in keys] + [("other", "a", "x"), (None, "a", "x")]
    documents_df = spark.createDataFrame(
        [*rows, ("lab", "é" * 100, "größe")], DOCUMENTS_SCHEMA
    )

    assert zone.put(documents_df) == 1
    assert_rows(zone.with_body(documents_df).dropna(), [("lab", "é" * 100, "größe")])
    assert os.listdir(zone.folders["lab"]) == ["é" * 100]
    assert (tmp_path / "secret").read_text() == "outside"


def test_remote_store_calls_run_concurrently_and_preserve_order():
    barrier = threading.Barrier(3, timeout=10)

    def wait_and_get_basename(_file_system, path):
        barrier.wait()
        return os.path.basename(path)

    keys = ["c", None, "a", "b"]
    batches = [(pa.array(["lab"] * len(keys)), pa.array(keys))]
    results = file_actions.apply(
        wait_and_get_basename, {"lab": "mock:///lab"}, pa.string(), batches
    )
    assert [batch.to_pylist() for batch in results] == [keys]


def test_large_file_batch_is_read_in_bounded_chunks(tmp_path):
    bodies = {f"{n}.json": bytes([n]) * 100_000 for n in range(200)}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    batches = [(pa.array(["lab"] * 201), pa.array([*bodies, "missing.json"]))]
    chunks = list(
        file_actions.apply(
            file_actions.read, {"lab": str(tmp_path)}, pa.binary(), batches
        )
    )
    assert pa.concat_arrays(chunks).to_pylist() == [*bodies.values(), None]
    assert max(chunk.nbytes for chunk in chunks) < 2 * 2**20


def test_all_mounted_files_are_prefetched_before_first_read(tmp_path, monkeypatch):
    bodies = {
        "é.json": b"short",
        "empty.json": b"",
        "long.json": bytes(range(256)) * 1_000,
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    keys = [None, *bodies, "missing.json"]
    prefetched_fds = []
    prefetch_counts = set()
    real_read = os.read

    def read_spy(fd, length):
        prefetch_counts.add(len(prefetched_fds))
        return real_read(fd, length)

    batches = [(pa.array(["lab"] * len(keys)), pa.array(keys))]
    results = file_actions.apply(
        file_actions.read, {"lab": str(tmp_path)}, pa.binary(), batches
    )
    with monkeypatch.context() as patch:
        patch.setattr(os, "posix_fadvise", lambda fd, *_args: prefetched_fds.append(fd))
        patch.setattr(os, "read", read_spy)
        assert [batch.to_pylist() for batch in results] == [
            [None, *bodies.values(), None]
        ]
    assert prefetch_counts == {len(bodies)}
    for closed_fd in prefetched_fds:
        with pytest.raises(OSError):
            os.fstat(closed_fd)


def test_staging_zone_deletes_only_specified_files(spark):
    zone = StagingZone(spark)
    files = [("lab", "a", ""), ("lab", "b", ""), ("clinical", "a", "")]
    zone.put(spark.createDataFrame(files, DOCUMENTS_SCHEMA))
    keys = [("lab", key, None) for key in ("a", "a", "B", "gone", "../clinical/a")]
    assert [
        zone.delete(spark.createDataFrame(keys, DOCUMENTS_SCHEMA)) for _ in range(2)
    ] == [1, 0]
    assert [os.listdir(folder) for folder in zone.folders.values()] == [["b"], ["a"]]


def test_materialize_writes_to_shared_folder(spark):
    folder_uri = Path(spark.conf.get(SHARED_FOLDER_CONFIG_KEY)).as_uri()
    assert all(
        file.startswith(folder_uri) for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_deletes_only_data_materialized_in_its_scope(spark):
    retained_df = materialize(spark.range(3))
    with scratch(spark):
        (temp_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert temp_files and not any(
        os.path.exists(urlparse(file).path) for file in temp_files
    )
    assert retained_df.count() == 3


def test_cluster_requires_shared_folder_config():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_CONFIG_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
