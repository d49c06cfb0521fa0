"""Tests for shutdown, failure recovery and restart of the streaming jobs."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from casewise.plans import ingest, ingest_sql, visits, visits_sql
from casewise.sources import tables as table_readers
from casewise.storage import Folder, create_local_dataframe
from casewise.streaming import (
    arrivals,
    final_results_sql,
    monitoring,
    prediction,
    training,
)
from casewise.streaming.sinks import UpsertTable, RetentionPolicy, list_batch_ids
from tests import made_up
from tests.comparison import assert_matches_sql, assert_same_rows

# Maps each job to its streaming source table and the reference SQL for its final result.
STREAMS = {
    arrivals.stream_csv_ingest: ("case_lines", final_results_sql.FILE_LINE_COUNTS),
    prediction.stream_score_cases: ("case_lines", final_results_sql.CASE_PREDICTIONS),
    prediction.stream_score_visits: (
        "symptom_reports",
        final_results_sql.VISIT_PREDICTIONS,
    ),
    training.stream_naive_bayes_update: (
        "case_records",
        final_results_sql.MODEL_PARAMETERS,
    ),
    monitoring.stream_daily_metrics: ("triage_calls", final_results_sql.DAILY_METRICS),
}
JOBS_WITH_OWN_SINK = [
    job for job in STREAMS if job is not prediction.stream_score_cases
]


def write_stream_inputs(job, data_dir, parts) -> str:
    """Write the given part files of the job's streaming source, and all static tables in full."""
    tables = made_up.make_edge_case_tables()
    schemas = made_up.SCHEMAS
    if job is prediction.stream_score_cases:
        tables = made_up.make_full_width_tables()
        schemas = made_up.FULL_WIDTH_SCHEMAS
    source_table = STREAMS[job][0]
    made_up.write_tables(
        data_dir, {source_table: tables.pop(source_table)}, parts, schemas
    )
    return made_up.write_tables(data_dir, tables, schemas=schemas)


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(table_readers, "FILES_PER_BATCH", 1)


@pytest.mark.parametrize("job", STREAMS)
def test_resumed_job_matches_single_run_over_full_input(spark, tmp_path, job):
    job(spark, write_stream_inputs(job, tmp_path / "in", [2]), tmp_path / "out")
    data_dir = write_stream_inputs(job, tmp_path / "in", [1, 0])
    job(spark, data_dir, tmp_path / "out")

    rerun_result = job(spark, data_dir, tmp_path / "out")

    assert_matches_sql(rerun_result, STREAMS[job][1], data_dir)


@pytest.mark.parametrize("job", JOBS_WITH_OWN_SINK)
def test_retry_of_partially_written_batch_is_idempotent(
    spark, tmp_path, monkeypatch, job
):
    data_dir = write_stream_inputs(job, tmp_path / "in", range(3))
    original_publish = Folder.publish_as

    def fail_after_publishing(staging, target):
        original_publish(staging, target)
        if target.path.endswith("=1"):
            raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish_as", fail_after_publishing)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            job(spark, data_dir, tmp_path / "out")
    result = job(spark, data_dir, tmp_path / "out")

    assert_matches_sql(result, STREAMS[job][1], data_dir)
    if job is arrivals.stream_csv_ingest:
        for name in ("accepted", "rejected"):
            lines_df = spark.read.parquet(str(tmp_path / "out" / name)).select(
                "line_id"
            )
            reported_count = sum(row[f"{name}_lines"] for row in result.collect())
            assert lines_df.count() == lines_df.distinct().count() == reported_count


def test_job_with_trigger_interval_ingests_new_files_while_running(spark, tmp_path):
    job = monitoring.stream_daily_metrics
    source_dir = tmp_path / "in" / "triage_calls.parquet"
    data_dir = write_stream_inputs(job, tmp_path / "in", [0, 1])
    write_stream_inputs(job, tmp_path / "later", [2])
    (new_file,) = (tmp_path / "later" / source_dir.name).iterdir()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, data_dir, tmp_path / "out", every="100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (source_dir / new_file.name).hardlink_to(new_file)
            time.sleep(0.5)
            query.processAllAvailable()
        finally:
            query.stop()

    assert_matches_sql(future.result(), final_results_sql.DAILY_METRICS, data_dir)


def test_restarted_job_scores_with_saved_model(spark, odd_full_width, tmp_path):
    job = prediction.stream_score_cases
    data_dir = tmp_path / "in"
    job(spark, write_stream_inputs(job, data_dir, [0]), tmp_path / "out")
    write_stream_inputs(job, data_dir, [1, 2])
    made_up.write_tables(data_dir, {"case_records": []})

    result = job(spark, data_dir, tmp_path / "out")

    assert_matches_sql(result, final_results_sql.CASE_PREDICTIONS, odd_full_width)


def test_scoring_raises_on_feature_mismatch(spark, odd):
    with pytest.raises(ValueError, match="15 features"):
        prediction.stream_score_cases(spark, odd)


def test_streaming_model_matches_batch_model_on_visits(spark, odd, tmp_path):
    training.stream_naive_bayes_update(spark, odd, tmp_path)

    result = visits.score_new_visits(
        spark, odd, model_dir=tmp_path / "models" / "version=2"
    )

    assert_matches_sql(result, visits_sql.SCORE_NEW_VISITS, odd)


@pytest.mark.parametrize(
    "header", [None, made_up.HEADER], ids=["by position", "declared"]
)
def test_typed_table_is_independent_of_header_arrival_order(spark, tmp_path, header):
    lines = [
        made_up.HEADER,
        made_up.make_csv_line("flu", {1: "1"}),
        made_up.make_csv_line("cold", {9: "2"}),
    ]
    tables = {
        "case_lines": [(i, "a.csv", i, line) for i, line in enumerate(lines, start=1)]
    }

    for parts, output in [([1], "resumed"), ([0, 2], "resumed"), ([], "at_once")]:
        data_dir = made_up.write_tables(tmp_path / "in", tables, parts)
        arrivals.stream_csv_ingest(spark, data_dir, tmp_path / output, header=header)

    resumed_df, single_run_df = (
        spark.read.parquet(f"{tmp_path}/{output}/accepted", mergeSchema=True).drop(
            "batch"
        )
        for output in ("resumed", "at_once")
    )
    assert resumed_df.columns == single_run_df.columns
    assert resumed_df.columns[2] == ("sign_1" if header else "symptom_1")
    assert_same_rows(resumed_df.collect(), single_run_df.collect())
    with pytest.raises(ValueError, match="another header"):
        arrivals.stream_csv_ingest(
            spark, data_dir, tmp_path / output, header=made_up.HEADER + "x"
        )


@pytest.mark.parametrize(
    "header", ["a,b\nc,d\r", "x" * 200_000], ids=["line break", "huge"]
)
def test_malformed_header_does_not_fail_jobs_that_skip_it(spark, tmp_path, header):
    lines = [
        (1, "a.csv", 1, header),
        (2, "a.csv", 2, made_up.make_csv_line("flu", {1: "1"})),
    ]
    data_dir = made_up.write_tables(tmp_path, {"case_lines": lines})

    assert_matches_sql(
        ingest.csv_ingest(spark, data_dir), ingest_sql.CSV_INGEST, data_dir
    )
    assert arrivals.stream_csv_ingest(spark, data_dir).collect() == [
        ("a.csv", 1, 1, 0, 1)
    ]


def test_retains_configured_number_of_older_model_versions(spark, odd, tmp_path):
    training.stream_naive_bayes_update(spark, odd, tmp_path, keep_batches=1)
    assert list_batch_ids(Folder(spark, str(tmp_path / "models")), "version") == [1, 2]


def test_small_upserts_are_compacted_without_rewriting_base_data(spark, tmp_path):
    schema = "key bigint, value bigint"
    folder = Folder(spark, str(tmp_path))
    table = UpsertTable(folder, schema, ["key"], RetentionPolicy(keep_batches=2))
    table.upsert(
        spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value"), 0
    )

    for batch_id in range(1, 21):
        table.upsert(
            create_local_dataframe(spark, [(batch_id % 7, batch_id)], schema), batch_id
        )
        assert (
            "from=0_through=0" in folder.child_names()
            and len(folder.child_names()) < 10
        )

    assert folder / "from=0_through=0" not in table.superseded()
    assert table.read().count() == 20_000
    assert dict(table.read().filter("key < 7").collect()) == {
        i % 7: i for i in range(1, 21)
    }


def test_retention_does_not_delete_output_from_previous_runs(spark, tmp_path):
    schema = "key int, value int"
    folder = Folder(spark, str(tmp_path))
    for batch_id in range(4):
        table = UpsertTable(folder, schema, ["key"], RetentionPolicy(keep_batches=0))
        table.upsert(create_local_dataframe(spark, [(1, batch_id)], schema), batch_id)

    assert len(folder.child_names()) == 4 and table.superseded()
    for superseded_folder in table.superseded():
        superseded_folder.remove()
    assert table.read().collect() == [(1, 3)]


def test_upsert_table_returns_latest_row_per_key(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(Folder(spark, str(tmp_path)), schema, ["key"])
    batches = [{1: 10, 2: 20}, {2: 21}, {2: None, 3: 30}, {1: 11}, {}, {3: 31}]

    latest_by_key = {}
    assert table.read().collect() == []
    for batch_id, changes in enumerate(batches):
        table.upsert(spark.createDataFrame(list(changes.items()), schema), batch_id)
        latest_by_key |= changes
        assert_same_rows(table.read().collect(), list(latest_by_key.items()))
