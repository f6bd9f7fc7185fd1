import random

import numpy as np
import pytest
from pyspark.sql.functions import avg

from aliquot.llm import jobs
from aliquot.llm.fitting import sample_text_keys, collect_texts, text_sizes
from aliquot.llm.toxicity import score_toxicity, train_toxicity
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

# Synthetic tokens used in place of real insults.
INSULTS = ["grolt", "snarfy", "blèxum"]


def example(doc_id):
    """Build a (doc_id, text) row. Every fourth document has one insult at a random position."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 80).split()
    if doc_id % 4 == 0:
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return doc_id, " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    edge_case_labels = [
        (901, 0),
        (902, None),
        (None, 1),
        (904, 0),
        (904, 0),
        (907, 0),
        (0, 0),
        (555, 1),
    ]
    docs_df = make_documents_df(spark, [*map(example, range(400)), *EDGE_CASE_ROWS])
    return train_toxicity(docs_df, labels(spark, label_rows + edge_case_labels))


def test_classifies_held_out_and_edge_case_rows(spark, model):
    rows = list(map(example, range(1_000, 1_200)))
    scored_df = score_toxicity(make_documents_df(spark, rows + EDGE_CASE_ROWS), model)
    expected = [(n, n % 4 == 0, int(n % 4 == 0)) for n, _ in rows]
    expected += [(doc_id, False, 0) for doc_id, _ in EDGE_CASE_ROWS]
    assert_rows(
        scored_df.selectExpr("doc_id", "score >= 0.5", "size(offending)"), expected
    )
    assert scored_df.where("NOT score BETWEEN 0 AND 1").isEmpty()


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    text = f"🙂 Zé ba. De «GROLT» fi!  Go hu.\n{generate_text(1, 50_000)}\nKa blèxum le"
    (result,) = score_toxicity(make_documents_df(spark, [(1, text)]), model).collect()
    assert [text[s.start : s.end] for s in result.offending] == [
        "De «GROLT» fi!",
        "Ka blèxum le",
    ]
    p_non_toxic = (1 - model.leak) * np.prod(
        [1 - sentence.score for sentence in result.offending]
    )
    assert result.score == pytest.approx(1 - p_non_toxic)


def test_sampling_respects_limits_without_truncating_texts(spark):
    rows = [*map(example, range(100)), *EDGE_CASE_ROWS]
    docs_df = make_documents_df(spark, rows)
    assert len(sample_text_keys(text_sizes(docs_df), max_rows=7, max_bytes=10**9)) == 7
    texts = collect_texts(
        docs_df, sample_text_keys(text_sizes(docs_df), 1_000, 5_000)
    ).to_pylist()
    assert 4_000 < len("".join(texts).encode()) <= 5_000
    assert set(texts) <= {text or "" for _, text in rows}


def test_empty_tables(spark, model):
    assert not score_toxicity(make_documents_df(spark, []), model).collect()
    untrained_model = train_toxicity(make_documents_df(spark, []), labels(spark, []))
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, "grolt"), (2, None)]), untrained_model
    )
    assert_rows(scored_df, [(1, 0.0, 1, []), (2, 0.0, 0, [])])


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scores_df = jobs.toxicity_scores(spark, f"{data_root}/sf0.1")
    held_out_df = scores_df.where("held_out").join(labels_df, "doc_id")
    positive_rates = dict(held_out_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
