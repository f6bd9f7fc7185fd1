import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from aliquot.llm import buckets, jobs, suffix_tree
from aliquot.llm.suffix_tree import score_texts, train_suffix_tree
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)

END_TOKEN = " "


class ReferenceSuffixTree:
    """Dictionary-based reference model that scores each token by its longest retained context."""

    def __init__(self, texts, depth, least_count, min_divergence=0.01):
        self.depth = depth
        self.followers = defaultdict(Counter)
        self.retained = set()
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        frequent_contexts = (
            context for context, total in self.totals.items() if total >= least_count
        )
        for context in sorted(filter(None, frequent_contexts), key=len):
            if self.divergence(context) >= min_divergence:
                self.retained.add(context)

    def steps(self, text):
        tokens = [END_TOKEN, *split_words(text), END_TOKEN]
        for position in range(1, len(tokens)):
            yield tuple(tokens[max(0, position - self.depth) : position]), tokens[
                position
            ]

    def smoothed(self, context, token, held_out_count=0):
        counts = self.followers[context]
        total = self.totals[context]
        discounted_count = max(counts[token] - held_out_count - 1, 0)
        backoff_mass = 2 * len(counts) * self.p(context[1:], token)
        return (discounted_count + backoff_mass) / (
            total - held_out_count + len(counts)
        )

    def p(self, history, token):
        if not history:
            return (self.followers[()][token] + 1) / (
                self.totals[()] + len(self.followers[()]) + 1
            )
        if history in self.retained:
            return self.smoothed(history, token)
        return self.p(history[1:], token)

    def divergence(self, context):
        gains = (
            count
            * math.log(
                self.smoothed(context, token, count > 1) / self.p(context[1:], token)
            )
            for token, count in self.followers[context].items()
        )
        return sum(gains) / self.totals[context]

    def score(self, text):
        steps = list(self.steps(text))
        return (
            len(steps),
            sum(token in self.followers[()] for _, token in steps),
            sum(math.log10(self.p((), token)) for _, token in steps),
            sum(math.log10(self.p(*step)) for step in steps),
        )


def phrased(seed):
    rng = random.Random(seed)
    phrases = [
        "the old red fox",
        "a big red hen",
        "The big red barn",
        "an old red",
        "fox",
        "hen",
    ]
    parts = (rng.choice([*phrases, generate_text(rng.random(), 2)]) for _ in range(12))
    return " ".join(parts)


@pytest.fixture(scope="module")
def training():
    return [(n, phrased(n)) for n in range(150)] + EDGE_CASE_ROWS[:-2]


@pytest.fixture(scope="module")
def tree(spark, training):
    return train_suffix_tree(make_documents_df(spark, training), min_count=5)


@pytest.mark.parametrize("common_share", [0.0, 0.003, 1.0])
def test_scores_match_reference_model(spark, training, tree, common_share):
    reference = ReferenceSuffixTree(
        [text for _, text in training], depth=3, least_count=5
    )
    assert {("old", "red"), ("the", "big", "red")} <= reference.retained
    contexts = tree.entries.where("is_context")
    assert (
        len(reference.retained)
        == contexts.where("backoff != 0").count()
        < contexts.count()
    )
    rows = [(n, phrased(n)) for n in range(130, 170)] + EDGE_CASE_ROWS
    scores = score_texts(make_documents_df(spark, rows), tree, common_share)
    assert_rows(scores, [(doc_id, *reference.score(text)) for doc_id, text in rows])


@pytest.mark.parametrize("screen_is_full", [False, True])
def test_learns_contexts_with_low_relative_frequency(
    spark, monkeypatch, screen_is_full
):
    if screen_is_full:
        monkeypatch.setattr(suffix_tree, "SCREEN_ADDRESS_BITS", 1)
    rare_texts = ["one small grey owl", "two small grey mice"]
    texts = [
        *rare_texts * 20,
        *["nearly enough"] * 19,
        *map(phrased, range(150)),
        "la " * 500_000,
    ]
    reference = ReferenceSuffixTree(texts, depth=3, least_count=20)
    assert {("one",), ("one", "small"), ("one", "small", "grey")} <= reference.retained
    tree = train_suffix_tree(make_documents_df(spark, list(enumerate(texts))))
    rows = list(
        enumerate([*rare_texts, "one small grey mice", "nearly enough", phrased(1)])
    )
    scores = score_texts(make_documents_df(spark, rows), tree, common_share=1e-4)
    assert_rows(scores, [(doc_id, *reference.score(text)) for doc_id, text in rows])


def test_scores_are_independent_of_partitioning_and_batch_size(
    spark, training, monkeypatch, settings
):
    monkeypatch.setattr(buckets, "BUCKET_SIZE", 400)
    monkeypatch.setattr(suffix_tree, "HOT_COUNT", 200)
    monkeypatch.setattr(suffix_tree, "MIN_SHARE_BYTES", 8_000)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = training[:150]
    reference = ReferenceSuffixTree([text for _, text in rows], depth=3, least_count=5)
    tree = train_suffix_tree(make_documents_df(spark, rows), min_count=5)
    scores = score_texts(
        make_documents_df(spark, rows + rows[:9]), tree, common_share=0.02
    )
    assert_rows(
        scores, [(doc_id, *reference.score(text)) for doc_id, text in rows + rows[:9]]
    )


def count_shuffle_write_records(spark, job_group):
    tracker = spark.sparkContext.statusTracker()
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo,
        {stage_id for job in job_infos for stage_id in job.stageIds},
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in stage_ids
    )


def test_shuffles_far_fewer_records_than_tokens(spark):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(300)]
    docs = make_documents_df(
        spark, [(n, " ".join(rng.choices(words, k=10_000))) for n in range(30)]
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "likelihoods")
    try:
        tree = train_suffix_tree(docs, max_depth=1, min_divergence=-1)
        assert len(score_texts(docs, tree, common_share=1e-3).collect()) == 30
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < count_shuffle_write_records(spark, "likelihoods") < tree.n_tokens / 10


def test_probabilities_sum_to_one_for_each_context(training):
    reference = ReferenceSuffixTree(
        [text for _, text in training], depth=3, least_count=5
    )
    for context in reference.retained:
        tokens = [*reference.followers[()], "unseen"]
        assert sum(reference.p(context, token) for token in tokens) == pytest.approx(1)


def test_empty_tables(spark, tree):
    assert not score_texts(make_documents_df(spark, []), tree).collect()
    empty_tree = train_suffix_tree(make_documents_df(spark, []))
    assert_rows(
        score_texts(make_documents_df(spark, [(1, "a b")]), empty_tree),
        [(1, 3, 0, 0.0, 0.0)],
    )


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, lab_dir
):
    result = jobs.text_likelihoods(spark, lab_dir).toArrow()
    scores = result.to_pandas().set_index("doc_id")
    texts = collect_rows(
        pq.read_table(f"{lab_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    reference = ReferenceSuffixTree(
        [text for n, text in texts if not scores.held_out[n]], 0, least_count=1
    )
    expected = [
        (n, *reference.score(text)[:3], reference.totals[()]) for n, text in texts
    ]
    columns = ["doc_id", "n_tokens", "n_known", "base_score", "train_tokens"]
    assert_rows(result.select(columns), expected)
    held_out = scores[scores.held_out]
    assert (
        100 < len(held_out) < 200 and held_out.score.sum() > held_out.base_score.sum()
    )
