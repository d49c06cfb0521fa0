"""Per-stage and end-to-end pipeline tests, plus job tests on empty and minimal inputs."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from casewise import cli
from casewise.llm import jobs
from casewise.llm.corpus import SCHEMAS
from casewise.storage import materialize
from tests.comparison import assert_same_rows
from tests.llm import brute_force, made_up
from tests.made_up import write_tables

TABLES = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

JOBS = [
    jobs.license_report,
    jobs.packed_pieces,
    jobs.source_mix,
    jobs.approximate_neighbours,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.shared_line_report,
    jobs.near_duplicate_report,
    jobs.exact_neighbours,
    jobs.toxicity_scores,
    corpus_pipeline.run,
]

FOOTER = "This made-up footer stands below each of the first ten pages"


def make_test_documents():
    """Build clean documents (IDs 0-59), a synthetic toxic one, and exact and near duplicates."""
    rng = random.Random(1)
    texts = [
        made_up.random_prose(rng, 80) + f"\n{FOOTER}" * (i < 10) for i in range(59)
    ]
    texts.append(made_up.random_prose(rng, 3000))
    texts += ["you stupid idiot, you m0ron", texts[20], texts[59] + " postscript"]
    return [(i, text, "xx", f"s{i % 3}", len(text)) for i, text in enumerate(texts)]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = make_test_documents()
    data_dir = write_tables(
        tmp_path / "in", {"documents": rows, "labels": []}, schemas=TABLES
    )

    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()

    tables = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == list(TABLES["documents"]) for table in tables)
    non_toxic, line_deduped, doc_deduped, mixed = (
        sorted(tuple(row.values()) for row in table.to_pylist()) for table in tables
    )
    assert non_toxic == rows[:60] + rows[61:]
    assert [row[0] for row in line_deduped if FOOTER in row[1]] == [9]
    assert line_deduped[9:] == non_toxic[9:] and all(
        row[4] == len(row[1]) for row in line_deduped
    )
    assert doc_deduped == line_deduped[:60]
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(row[1].split()) for row in table) for table in (doc_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=1600)
    packed_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert packed_counts == Counter(row[0] for row in mixed)


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, sample):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in made_up.make_edge_case_rows()
    ]
    docs_df = made_up.documents(spark, rows, SCHEMAS["documents"])
    input_columns = docs_df.columns

    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, sample))

    assert docs_df.filter("doc_id = 9223372036854775807").count() > 50


def test_cli_discovers_exactly_the_expected_jobs():
    assert {*cli.discover_jobs([jobs]).values(), corpus_pipeline.run} == set(JOBS)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, dict.fromkeys(TABLES, []), schemas=TABLES)
    assert job(spark, data_dir).collect() == []


@pytest.mark.parametrize("job", [jobs.approximate_neighbours, jobs.exact_neighbours])
def test_query_returns_all_candidates_when_fewer_than_k(spark, tmp_path, job):
    vectors = [(0, [1.0]), (1, [-1.0]), (2, [0.5]), (3, None)]
    data_dir = write_tables(tmp_path, {"embeddings": vectors}, schemas=TABLES)

    assert sorted(row[:3] for row in job(spark, data_dir).collect()) == [
        (0, 1, 2),
        (0, 2, 1),
    ]


@pytest.mark.parametrize(
    ("job", "folds", "fold"),
    [(jobs.quality_scores, 4, 2), (jobs.toxicity_scores, 5, 0)],
)
def test_scores_are_independent_of_held_out_labels_source_and_language(
    spark, sample, tmp_path, job, folds, fold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    texts = brute_force.read_rows(sample, "documents", "doc_id", "text")
    labels = brute_force.read_rows(sample, "labels", *TABLES["labels"])
    modified_tables = {
        "documents": [(*row, "xx", "other", 0) for row in texts],
        "labels": [
            (key, *(flag ^ is_held_out(key) for flag in flags))
            for key, *flags in labels
        ],
    }

    report = job(spark, sample).collect()

    assert all(row.held_out == is_held_out(row.doc_id) for row in report)
    assert_same_rows(
        job(spark, write_tables(tmp_path, modified_tables, schemas=TABLES)).collect(),
        report,
    )
