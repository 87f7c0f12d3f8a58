"""The corpus jobs and the pipeline on whole folders of small tables, empty and odd ones too.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from lapselens.llm import jobs

SCHEMAS = {
    "documents": "doc_id long, source string, lang string, text string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
JOBS = [
    jobs.pack_corpus, jobs.dedupe_corpus_lines, jobs.shard_corpus, jobs.identify_languages, jobs.replace_personal_data,
    jobs.group_near_duplicates, jobs.nearest_vectors, jobs.find_benchmark_leaks, jobs.archive_pages, jobs.find_secrets,
    jobs.find_phrases, jobs.tokenize_corpus,
]


def write_tables(spark, folder, **rows) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty") / "tables")


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_language_is_undetermined_without_any_label(spark, tmp_path):
    tables = write_tables(spark, tmp_path / "tables", documents=[(1, "web", None, "some words", 10), (2, None, None, None, None)])
    found = {r.doc_id: (r.lang_pred, r.score) for r in jobs.identify_languages(spark, tables).collect()}
    assert found == {1: ("und", 0.0), 2: ("und", 0.0)}
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, tables).collect()] == [1]


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(8)

    def text(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    item, copied = text(30), text(120)
    clean = {i: text(80) for i in range(10, 30)}
    edited = copied.split()
    edited[60] = "changed"
    rows = [(i, "web", "en" if i % 2 else None, t, len(t)) for i, t in clean.items()]
    rows += [
        (1, "web", "en", copied, len(copied)), (2, "web", "en", copied, len(copied)),
        (3, "web", None, " ".join(edited), 0), (4, None, "en", f"{text(20)} {item} {text(20)}", 0),
        (5, "web", "en", None, None), (6, "web", "en", "", 0), (7, "web", "en", "12 34 !", 7),
        rows[0],  # a repeated row
        *((i, "web", "en", "One line that all of these documents share, and nothing else.", 0) for i in range(40, 48)),
    ]
    tables = write_tables(spark, tmp_path / "tables", documents=rows, benchmark=[(1, item), (2, None)])
    packed = corpus_pipeline.run(spark, tables).collect()
    assert sorted((r.doc_id, r.piece) for r in packed) == [(i, 0) for i in [1, *clean, 47]]
