import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from aliquot.llm.jobs import load_piece_model
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    replace_random_words,
)
from tests.llm.test_toxicity import example

BENCHMARK_TEXT = generate_text("benchmark", 30)
LABELLED_EXAMPLES = list(map(example, range(200)))
INJECTED_ROWS_BY_STAGE = {
    "toxicity": [
        (300, example(1_000)[1]),
        (None, example(1_004)[1]),
        (905, example(1_008)[1]),
    ],
    "exact_dedup": [
        (301, LABELLED_EXAMPLES[1][1]),
        (None, LABELLED_EXAMPLES[1][1].replace("a", "A")),
    ],
    "jaccard_join": [
        (302, replace_random_words(LABELLED_EXAMPLES[2][1], 0, 1)),
        (905, LABELLED_EXAMPLES[3][1] + " ba"),
    ],
    "decontamination": [
        (303, f"{generate_text(303, 50)} {BENCHMARK_TEXT.upper()}"),
        (None, BENCHMARK_TEXT),
    ],
}
EXTRA_DROPPED_ROWS_BY_STAGE = {
    "exact_dedup": [(902, ""), (None, None), (904, "The same row twice.")],
    "jaccard_join": [(904, "The same row twice.")],
}


def exclude_rows(rows, dropped_rows):
    rows = list(rows)
    for row in dropped_rows:
        rows.remove(row)
    return rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(
        *LABELLED_EXAMPLES, *EDGE_CASE_ROWS, *sum(INJECTED_ROWS_BY_STAGE.values(), [])
    )
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "labels": {
            "doc_id": range(200),
            "toxic": pa.array([1, 0, 0, 0] * 50, pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_TEXT]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_drops_expected_rows_and_preserves_others(
    spark, data_dir, name, stage
):
    clean_rows = LABELLED_EXAMPLES[1:4] + EDGE_CASE_ROWS
    docs = make_documents_df(spark, clean_rows + INJECTED_ROWS_BY_STAGE[name])
    filtered_docs = stage(spark, docs, data_dir)
    assert filtered_docs.dtypes == docs.dtypes
    expected = exclude_rows(clean_rows, EXTRA_DROPPED_ROWS_BY_STAGE.get(name, []))
    assert_rows(
        filtered_docs.select("doc_id", "text", "kept"),
        [(*row, "extra") for row in expected],
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert not stage(spark, make_documents_df(spark, []), data_dir).collect()


def test_pipeline_tokenizes_only_clean_documents(spark, data_dir):
    tokens = corpus_pipeline.run(spark, data_dir)
    clean_rows = [row for row in LABELLED_EXAMPLES if row[0] % 4] + exclude_rows(
        EDGE_CASE_ROWS, EXTRA_DROPPED_ROWS_BY_STAGE["exact_dedup"]
    )
    decoded = tokens.select("doc_id", load_piece_model(spark).decode("ids"))
    assert_rows(decoded, [(doc_id, text or "") for doc_id, text in clean_rows])
