"""End-to-end tests for the corpus pipeline stages. The toxic term is a made-up placeholder."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kerbcount.llm.queries import resolve_tokenizer_file
from kerbcount.llm.tables import documents
from kerbcount.sources.storage import store
from tests.llm.support import (
    document_table,
    label_table,
    plan_of,
    prose,
    sorted_rows,
    with_conflicting_columns,
)

SHARED_PASSAGE = prose("passage", 60)
BASE_DOCS = [
    (i, prose(i, 80) + " zorg" * (i % 5 == 0), "en", f"s{i % 3}", 1) for i in range(150)
]
SPECIAL_CASE_DOCS = [
    (200, f"{prose(200, 100)} zorg"),
    (201, BASE_DOCS[1][1].replace(" ", "\n")),
    (202, f"{prose(202, 100)}\n{SHARED_PASSAGE}"),
    (203, f"{SHARED_PASSAGE}\n{prose(203, 100)}"),
    (204, SHARED_PASSAGE),
    *[(205, prose(205, 20_000))] * 2,
    (206, None),
    (207, ""),
    (None, prose("nameless", 30)),
]


def write_corpus(data_dir, rows, label_rows):
    pq.write_table(document_table(rows), data_dir / "documents.parquet")
    pq.write_table(label_table(label_rows), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("corpus")
    label_rows = [(i, 1, int(i % 5 == 0)) for i in range(120)]
    data_dir = write_corpus(tmp_dir, BASE_DOCS + SPECIAL_CASE_DOCS, label_rows)
    docs_df = documents(spark, data_dir)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == documents(spark, data_dir).dtypes
        result_df = stage(spark, with_conflicting_columns(docs_df), data_dir)
        assert plan_of(result_df).count("ArrowEvalPython [cut_words") <= 1
        docs_df = store(result_df, str(tmp_dir / name))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def ids(rows):
    return Counter(row[0] for row in rows)


def test_drops_labeled_and_unlabeled_toxic_documents(results):
    assert set(ids(BASE_DOCS + SPECIAL_CASE_DOCS) - ids(results["toxicity"])) == {
        *range(0, 150, 5),
        200,
    }


def test_keeps_one_document_per_near_duplicate_cluster(results):
    assert ids(results["toxicity"]) - ids(results["simhash_near_dedup"]) == {
        201: 1,
        205: 1,
        207: 1,
    }


def test_removes_repeated_passages_and_preserves_other_documents(results):
    before = set(results["simhash_near_dedup"])
    after = set(results["substring_dedup"])
    assert set(ids(before - after)) == {203, 204}
    assert after - before == {(203, prose(203, 100), None, None, len(prose(203, 100)))}


def test_mixing_increases_word_count_by_50_percent(results):
    def count_words(rows):
        return sum(len((row.text or "").split()) for row in rows)

    mixed = results["source_mixing"]
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(results["substring_dedup"]), rel=0.002
    )
    assert all(row.n_chars == len(row.text) for row in mixed)


def test_encodes_every_mixed_row(results):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file())
    expected = [
        (row.doc_id, tokenizer.encode(row.text).ids) for row in results["source_mixing"]
    ]
    actual = [(row.doc_id, row.ids) for row in results["bpe_encoding"]]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
