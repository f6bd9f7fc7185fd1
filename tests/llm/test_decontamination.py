import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from aliquot.llm import jobs
from aliquot.llm.decontamination import find_benchmark_matches, summarize_contamination
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance to any substring of the text, using the full DP matrix."""
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        next_row = row + 1
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + (text_chars != char))
        row = np.minimum.accumulate(next_row - offsets) + offsets
    return int(row.min())


def min_excerpt_edit_distance(item, text, size=80):
    """Return the lowest ``min_substring_edit_distance`` over item excerpts of length ``size``."""
    if len(item) < size:
        return size
    excerpts = np.lib.stride_tricks.sliding_window_view(list(map(ord, item)), size)
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    rows = np.zeros((len(excerpts), len(offsets)), np.int16)
    for column in excerpts.T:
        next_rows = rows + 1
        next_rows[:, 1:] = np.minimum(
            next_rows[:, 1:], rows[:, :-1] + (code_points != column[:, None])
        )
        rows = np.minimum.accumulate(next_rows - offsets, axis=1) + offsets
    return int(rows.min())


def corrupt_text(text, rng, n_edits):
    """Apply random edits, often all insertions or all deletions so that the offset accumulates."""
    chars = list(text)
    edit_types = rng.choice([["", "q", "qq"], [""], ["qq"]])
    for position in rng.sample(range(len(chars)), n_edits):
        edit = rng.choice(edit_types)
        chars[position] = chars[position] + "q" if edit == "qq" else edit
    return "".join(chars)


@pytest.mark.parametrize("error_rate", [0.0, 0.1, 0.25])
def test_matches_agree_with_full_alignment(spark, error_rate):
    rng = random.Random(1)
    items = [
        (n, normalize_text(generate_text(n, size)))
        for n, size in enumerate([2, 3, 5, 8, 12, 20, 25])
    ]
    rows = []
    for doc_id in range(140):
        item = items[doc_id % len(items)][1]
        n_edits = max(0, int(len(item) * error_rate) + rng.randint(-1, 2))
        prefix, suffix = (
            generate_text(rng.random(), rng.choice([0, 30])) for _ in range(2)
        )
        rows.append(
            (
                doc_id,
                normalize_text(f"{prefix} {corrupt_text(item, rng, n_edits)} {suffix}"),
            )
        )
    distances = [
        (d, i, min_substring_edit_distance(item, text))
        for d, text in rows
        for i, item in items
    ]
    expected = [
        row for row in distances if row[2] <= len(items[row[1]][1]) * error_rate + 1e-9
    ]
    assert 40 < len(expected) < 135
    unmatched_pairs = [row[:2] for row in distances if row not in expected]
    excerpt_distances = [
        (d, i, min_excerpt_edit_distance(items[i][1], rows[d][1]))
        for d, i in unmatched_pairs
    ]
    expected += [row for row in excerpt_distances if row[2] <= 80 * error_rate]
    matches = find_benchmark_matches(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        error_rate,
        200,
        1,
        passages_per_block=4,
    )
    assert_rows(matches.select("doc_id", "item_id", "edits"), expected)


def test_handles_edge_cases_and_reformatted_or_partial_quotes(spark):
    short_item = "What is the capital of the moon, and why?"
    long_item = generate_text("item", 200)
    reformatted = "WHAT is  the\ncapital of the «moon» and why"
    contaminated_rows = [
        (1, f"🙂 İ... {reformatted}!"),
        (2, f"{generate_text(2, 100_000)} {long_item[300:750]}"),
        (None, short_item),
        (905, short_item),
    ]
    fragment_rows = [(3, short_item[:20]), (3, short_item[20:]), (4, "Yes")]
    items = [
        (7, short_item),
        (7, short_item),
        (None, long_item),
        (8, None),
        (9, ""),
        (10, "Yes"),
    ]
    docs = make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows + fragment_rows)
    result = summarize_contamination(
        docs, find_benchmark_matches(docs, make_benchmark_df(spark, items))
    )
    expected = [(n, False, 0) for n, _ in EDGE_CASE_ROWS + fragment_rows] + [
        (n, True, 1) for n, _ in contaminated_rows
    ]
    assert_rows(result.select("doc_id", "contaminated", "n_items"), expected)
    hit = result.where("doc_id = 1").first()
    assert (contaminated_rows[0][1][hit.start : hit.end], hit.item_id, hit.edits) == (
        reformatted,
        7,
        0,
    )


def test_finds_excerpts_at_any_item_offset(spark):
    item = normalize_text(generate_text("item", 250))[:999] + "a"
    excerpts = [(start, item[start : start + 300]) for start in range(0, 701, 7)]
    rows = [
        (start, f"{generate_text(start, 20)} {text} {generate_text(-start, 20)}")
        for start, text in excerpts
    ]
    docs = make_documents_df(spark, [*rows, (-1, item[500:560])])
    matches = find_benchmark_matches(docs, make_benchmark_df(spark, [(1, item)]))
    assert_rows(
        matches.select("doc_id").distinct(), [(start,) for start, _ in excerpts]
    )


def test_finds_all_minimum_length_excerpts_with_correct_spans(spark):
    items = [
        (size, normalize_text(generate_text(size, 150)).replace(" ", "x")[:size])
        for size in (190, 201, 450)
    ]
    excerpts = [
        (size, item[start : start + 80])
        for size, item in items
        for start in range(size - 79)
    ]
    rows = [
        (n, f"{'0' * (n % 30)}{excerpt}{'0' * (n % 7)}")
        for n, (_, excerpt) in enumerate(excerpts)
    ]
    docs = make_documents_df(spark, rows)
    result = summarize_contamination(
        docs, find_benchmark_matches(docs, make_benchmark_df(spark, items))
    )
    expected = [
        (n, True, 1, item_id, n % 30, n % 30 + 80, 0)
        for n, (item_id, _) in enumerate(excerpts)
    ]
    assert_rows(result, expected)


def test_edited_excerpt_matches_agree_with_full_alignment(spark):
    rng = random.Random(2)
    item = normalize_text(generate_text("item", 40))
    starts = range(len(item) - 80)
    excerpts = [
        corrupt_text(item[start : start + 80], rng, rng.randint(6, 11))
        for start in starts
    ]
    rows = [
        (n, normalize_text(f"{generate_text(n, n % 3)} {text} {generate_text(-n, 3)}"))
        for n, text in enumerate(excerpts)
    ]
    distances = [(n, min_excerpt_edit_distance(item, text)) for n, text in rows]
    expected = [row for row in distances if row[1] <= 8]
    assert 20 < len(expected) < len(rows) - 20
    matches = find_benchmark_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(1, item)])
    )
    assert_rows(matches.groupBy("doc_id").min("edits"), expected)


def test_repetitive_text_gives_one_match(spark):
    docs = make_documents_df(spark, [(1, "a" * 30_000)])
    matches = find_benchmark_matches(docs, make_benchmark_df(spark, [(2, "a" * 90)]))
    assert_rows(matches.select("doc_id", "item_id", "start", "edits"), [(1, 2, 0, 0)])


def test_empty_tables(spark):
    docs = make_documents_df(spark, [(1, generate_text(1, 30))])
    empty_docs = make_documents_df(spark, [])
    assert find_benchmark_matches(
        empty_docs, make_benchmark_df(spark, [(1, generate_text(1, 30))])
    ).isEmpty()
    result = summarize_contamination(
        docs, find_benchmark_matches(docs, make_benchmark_df(spark, []))
    )
    assert_rows(result, [(1, False, 0, None, None, None, None)])


def test_job_flags_documents_containing_benchmark_items(spark, lab_dir):
    items = pq.read_table(f"{lab_dir}/benchmark.parquet")["text"].to_pylist()
    texts = collect_rows(
        pq.read_table(f"{lab_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    result = jobs.benchmark_contamination(spark, lab_dir)
    assert_rows(result.select("doc_id", "contaminated"), expected)
