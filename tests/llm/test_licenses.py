import pyarrow.parquet as pq
import pytest

from aliquot.llm import jobs
from aliquot.llm.licenses import scan_licenses, train_license_model
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

# Synthetic notices and ordinary sentences, all worded differently from the model's templates.
HELD_OUT = {
    "Our parser is provided under an MIT license, see the file COPYING.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this "
    "software and associated documentation files, to deal\n# in the Software.": "MIT",
    "You may use this under the Apache License (version 2.0).": "Apache",
    "You can share it under version 2 of the GNU General Public License.": "GPL",
    "Covered by the GNU Lesser General Public License, version 3.": "LGPL",
    "Covered by the GNU Affero General Public License, version 3.": "AGPL",
    "Photos: CC BY-SA 3.0.": "CC-BY-SA",
    "Shared under CC BY-NC 2.0.": "CC-BY-NC",
    "Shared under CC BY 4.0.": "CC-BY",
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "This work is licensed under the Eclipse Public License 2.0.": "unknown",
    "Released under the Frobnitz Community License.": "unknown",
    "She lost her driving license under the sofa.": "none",
    "The general public reserved all the seats at MIT.": "none",
    "Er kommt mit der Bahn und mit dem Rad.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(n, 40)} mit the of.\nReleased under the MIT License.")
        for n in range(50)
    ]
    return train_license_model(make_documents_df(spark, rows + EDGE_CASE_ROWS[:-2]))


def test_classifies_and_locates_held_out_notices(spark, model):
    texts = [
        f"🙂 {generate_text(n, 30)}.\n{notice}\n{generate_text(n, 9)}"
        for n, notice in enumerate(HELD_OUT)
    ]
    results = sorted(
        scan_licenses(make_documents_df(spark, list(enumerate(texts))), model).collect()
    )
    assert {notice: row.license for notice, row in zip(HELD_OUT, results)} == HELD_OUT
    for text, notice, row in zip(texts, HELD_OUT, results):
        assert [text[n.start : n.end] for n in row.notices] == [notice] * (
            row.license != "none"
        )


def test_license_is_unknown_without_template_match(spark, model):
    docs = make_documents_df(spark, [(1, list(HELD_OUT)[1])])
    (row,) = scan_licenses(docs, model, min_similarity=1.0).collect()
    assert (row.license, row.notices[0].predicted) == ("unknown", "MIT")


def test_handles_edge_cases_and_multiple_notices(spark, model):
    multi_notice_text = f"All rights reserved.\r\n{generate_text(1, 100_000)}\n\nReleased under the MIT License."
    scanned = scan_licenses(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, multi_notice_text)]), model
    )
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS] + [
        (1, ["MIT", "proprietary"])
    ]
    assert_rows(scanned.select("doc_id", "families"), expected)


def test_empty_table(spark):
    empty_corpus_model = train_license_model(make_documents_df(spark, []))
    assert not scan_licenses(make_documents_df(spark, []), empty_corpus_model).collect()
    docs = make_documents_df(spark, [(1, "Licensed under Apache-2.0."), (2, "")])
    scanned = scan_licenses(docs, empty_corpus_model)
    assert_rows(scanned.select("doc_id", "license"), [(1, "Apache"), (2, "none")])


def test_job_finds_all_notices_without_false_positives(spark, lab_dir):
    license_markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    texts = collect_rows(
        pq.read_table(f"{lab_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (n, [family for family, marker in license_markers.items() if marker in text])
        for n, text in texts
    ]
    assert_rows(
        jobs.document_licenses(spark, lab_dir).select("doc_id", "families"), expected
    )
