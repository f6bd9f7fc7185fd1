import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from aliquot.llm import jobs
from aliquot.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df


def compute_shard_assignments(spark, *layouts):
    shards = [rendezvous_shard(col("id"), weights) for weights in layouts]
    return collect_rows(
        spark.range(20_000).select(shards).toDF(*map(str, range(len(layouts))))
    )


def assert_contiguous_slots(assigned):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(assigned.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        shard for (shard,) in compute_shard_assignments(spark, [1, 0, 3, 4])
    )
    assert counts == pytest.approx({0: 2_500, 2: 7_500, 3: 10_000}, rel=0.06)


def test_resharding_only_moves_keys_to_or_from_changed_shard(spark):
    rows = compute_shard_assignments(spark, [1] * 9, [1] * 10, [1, 1, 0, *[1] * 6])
    assert all(after_add in (before, 9) for before, after_add, _ in rows)
    assert sum(after_add == 9 for _, after_add, _ in rows) == pytest.approx(
        2_000, rel=0.1
    )
    assert all(
        (after_drain != before) == (before == 2) for before, _, after_drain in rows
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(col("id"), weights)


@pytest.mark.parametrize("key", ["doc_id", "source"])
def test_slots_are_contiguous_for_edge_cases_and_hot_key(spark, key):
    rows = EDGE_CASE_ROWS + [(n, "text") for n in range(300)]
    docs = make_documents_df(spark, rows).withColumns(
        {"shard": lit("old"), "part": lit("own")}
    )
    assigned = assign_shards(docs, [1, 2, 1], key)
    assert_rows(
        assigned.select("doc_id", "text", "part"), [(*row, "own") for row in rows]
    )
    assert_contiguous_slots(assigned)


def test_empty_table(spark):
    assert assign_shards(make_documents_df(spark, []), [1, 1]).count() == 0


def test_written_files_are_in_slot_order(spark, tmp_path):
    assigned = assign_shards(spark.range(500).toDF("doc_id"), [1, 1, 1])
    write_shards(assigned, str(tmp_path / "shards"), slots_per_task=50)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(stored.select(assigned.columns), collect_rows(assigned))
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_job_computes_sizes_checksums_and_shard_assignments(spark, lab_dir):
    result = jobs.document_shards(spark, lab_dir)
    texts = collect_rows(
        pq.read_table(f"{lab_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (n, len(text.encode()) + 16, zlib.crc32(text.encode())) for n, text in texts
    ]
    assert_rows(result.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_slots(result)
    assert result.where(
        "shard NOT BETWEEN 0 AND 39 OR grown_shard NOT IN (shard, 40)"
    ).isEmpty()
