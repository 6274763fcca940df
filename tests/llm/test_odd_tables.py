"""Every corpus job over tables with odd rows, and over empty ones."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ledgerline.llm import (
    language_id, license_scan, mixing, personal_data, quality_model, quality_rules, simhash, token_counts, tokenizer_alignment,
    tokens, toxicity, vector_dedup,
)

# Extra columns carry names that the operators use themselves.
DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, row string, size long, hash long, "
             "id long, words string, found string, score double, node long")
JOBS = [license_scan.document_licences, language_id.document_languages, token_counts.document_token_counts,
        toxicity.document_toxicity, mixing.document_mix, quality_model.document_ratings, tokens.document_round_trips,
        simhash.document_near_duplicates, quality_rules.document_quality,
        personal_data.document_personal_data, tokenizer_alignment.document_alignments]


def _document(number, text, lang="en", source="a"):
    return (number, text, lang, source, None, "r", 1, 2, 3, "w", "f", 0.5, 4)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder of odd tables and one of empty ones."""
    texts = [None, "", " \n\t ", "12 34 !!", "one", "word " * 30_000, "plain words of a text\nplain words of a text", "K İ  x",
             "the same text twice", "the same text twice"]
    rows = [_document(i, text, None if i == 4 else "en", None if i % 4 == 0 else "s") for i, text in enumerate(texts)]
    made = {}
    for name, docs in (("odd", [*rows, rows[6], rows[0]]), ("empty", [])):
        folder = made[name] = str(tmp_path_factory.mktemp(name))
        spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
        labels = [(4, 1, 0), (5, 0, 1), (6, None, None)] if docs else []
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return made


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_odd_rows_each_get_a_result_and_empty_tables_none(spark, folders, job):
    found = job(spark, folders["odd"]).collect()
    assert sorted(r.doc_id for r in found) == [0, 0, 1, 2, 3, 4, 5, 6, 6, 7, 8, 9]
    assert job(spark, folders["empty"]).count() == 0


def test_the_pipeline_keeps_the_columns_and_runs_on_an_empty_table(spark, folders):
    docs = spark.read.parquet(f"{folders['odd']}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folders["odd"]).columns == docs.columns
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1), (6, [0.0, 0.0], 1),
            (7, [1.0, None], 1), (8, [nan, 1.0], 1), (9, [inf, 1.0], 1), (10, [], 1), (11, [1.0, 0.0, 0.0], 1), (2, [2.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.link_vectors(table).collect()}
    assert found[1] == (1, 1, True) and found[2] == (1, 1, False)
    assert all(found[i] == (0, i, True) for i in range(3, 12))
    assert vector_dedup.link_vectors(table.limit(0)).count() == 0
