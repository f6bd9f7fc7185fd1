from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, length

from aliquot.llm import jobs
from aliquot.llm.corpus import ascii_lower
from aliquot.llm.exact_dedup import find_exact_duplicates, md5_bytes
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def brute_force(rows, choose_keep_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for ids in groups.values():
        keep_id = choose_keep_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


def one_bit_hash(content):
    return length(content) % 2


@pytest.mark.parametrize(
    ("content_hash", "choose"), [(md5_bytes, min), (one_bit_hash, max)]
)
def test_groups_are_exact_even_if_hashes_collide(spark, content_hash, choose):
    rows = (
        EDGE_CASE_ROWS
        + [(n, f"text {n % 7}") for n in range(60)]
        + [(61, "TEXT 1"), (62, "text 1 ")]
    )
    groups = find_exact_duplicates(
        make_documents_df(spark, rows),
        keep_largest_id=choose is max,
        content_hash=content_hash,
    )
    assert_rows(groups.select(RESULT_COLUMNS), brute_force(rows, choose))


def test_ascii_lower_preserves_non_ascii_characters(spark):
    docs = make_documents_df(spark, [(1, "ABC Z"), (2, "ÉCOLE İK")])
    assert_rows(docs.select(ascii_lower(col("text"))), [("abc z",), ("École İk",)])


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_job_matches_sql(spark, lab_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{lab_dir}/documents.parquet").create_view("documents")
        expected = connection.execute(jobs.EXACT_COPIES_SQL).fetchall()
    assert_rows(jobs.exact_copies(spark, lab_dir), expected)
