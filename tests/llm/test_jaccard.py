import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aliquot.llm import jaccard, jobs
from aliquot.llm.count_tree import CountTree
from aliquot.llm.jaccard import (
    SimilarityConfig,
    find_near_duplicates,
    shingle_sets,
    find_similar_pairs,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    replace_random_words,
    split_words,
)

SMALL_TILES = SimilarityConfig(tile_shingles=2_000)


def shingles(text):
    words = split_words(text)
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def links(sets):
    for (left, left_set), (right, right_set) in combinations(enumerate(sets), 2):
        if left_set and 4 * max(len(left_set), len(right_set)) <= 5 * min(
            len(left_set), len(right_set)
        ):
            overlap = len(left_set & right_set)
            if 100 * overlap >= 80 * (len(left_set) + len(right_set) - overlap):
                yield left, right


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    labels = np.arange(len(rows))
    for left, right in links(sets):
        labels[labels == labels[right]] = labels[left]
    for (doc_id, _), shingle_set, label in zip(rows, sets, labels):
        ids = {rows[n][0] for n in np.flatnonzero(labels == label)} - {None}
        yield doc_id, len(shingle_set), min(ids, default=None)


def make_near_duplicate_corpus():
    """Build near-duplicates above and below the threshold, chains, boilerplate and short texts."""
    rng, texts = random.Random(3), []
    for seed, size in enumerate([3, 5, 9, 14, 30, 60, 60, 150, 150, 600]):
        base = generate_text(seed, size)
        texts += [
            replace_random_words(base, n, rng.randint(0, 1 + size // 45))
            for n in range(25)
        ]
        texts += [
            base.upper(),
            *(
                " ".join(base.split()[:-n_dropped])
                for n_dropped in range(1, size // 3, 3)
            ),
        ]
    chain_words = generate_text("chain", 400).split()
    boundary_words = generate_text("exact", 104).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    texts += [
        f"{generate_text('boilerplate', 80)} {generate_text(n, rng.randint(5, 60))}"
        for n in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SMALL_TILES])
def test_components_match_brute_force(spark, similarity):
    rows = (
        make_near_duplicate_corpus()
        + EDGE_CASE_ROWS
        + [(909, EDGE_CASE_ROWS[-2][1] + " and a little more")]
    )
    groups = find_near_duplicates(make_documents_df(spark, rows), similarity)
    assert_rows(
        groups.select("doc_id", "n_shingles", "component_id"), brute_force(rows)
    )
    assert groups.where("kept != (doc_id <=> component_id)").isEmpty()


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = make_near_duplicate_corpus()
    pairs, members = find_similar_pairs(make_documents_df(spark, rows), SMALL_TILES)
    digests = dict(collect_rows(members.drop("n_shingles")))
    sets = [shingles(t) for _, t in rows]
    non_identical_pairs = ((a, b) for a, b in links(sets) if sets[a] != sets[b])
    expected = {tuple(sorted([digests[a], digests[b]])) for a, b in non_identical_pairs}
    assert_rows(pairs, expected)


def test_search_cost_is_linear_for_near_duplicate_and_templated_documents(
    spark, monkeypatch
):
    original_search, row_counts = jaccard._search, []

    def counting_search(df, *args):
        row_counts.append(df.count())
        return original_search(df, *args)

    monkeypatch.setattr(jaccard, "_search", counting_search)
    templated = [
        f"{generate_text('template', 140)} {generate_text(n, 60)}" for n in range(1_000)
    ]
    near_duplicates = [
        replace_random_words(generate_text("base", 200), n, 1) for n in range(1_000)
    ]
    docs = make_documents_df(spark, list(enumerate(templated + near_duplicates)))
    groups = find_near_duplicates(docs, SimilarityConfig(tile_shingles=10_000))
    assert_rows(
        groups.select("doc_id", "component_id"),
        [(n, min(n, 1_000)) for n in range(2_000)],
    )
    assert sum(row_counts) < 20 * len(near_duplicates)


class CountingTree(CountTree):
    verified = 0

    def _verify(self, left, right):
        self.verified += 1
        return super()._verify(left, right)


def test_tree_skips_verification_of_dissimilar_and_redundant_pairs():
    dissimilar = [
        f"{generate_text('shared', 100)} {generate_text(n, 100)}" for n in range(300)
    ]
    near_duplicates = [
        replace_random_words(generate_text("base", 200), n, 1) for n in range(300)
    ]
    tree = CountingTree(
        shingle_sets(pa.array(dissimilar + near_duplicates), 5), 80, 256
    )
    indices = np.arange(600)
    assert len(list(tree.search(indices, indices, indices, spanning=True))) == 299
    assert tree.verified == 299


def test_empty_table(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, lab_dir):
    rows = collect_rows(
        pq.read_table(f"{lab_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    groups = jobs.near_copies(spark, lab_dir)
    assert_rows(
        groups.select("doc_id", "n_shingles", "component_id"), brute_force(rows)
    )
