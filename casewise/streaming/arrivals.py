"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from casewise.functions.expressions import to_aliased_columns, sums
from casewise.operators.preparation.csv_parsing import (
    CsvLayout,
    get_accepted_cases,
    parse_header,
    validate_lines,
    get_rejected_lines,
)
from casewise.sources.exports import EXPORT_SYMPTOM_COUNT, resolve_export_layout
from casewise.sources.tables import stream_table
from casewise.storage import (
    Folder,
    cached,
    create_local_dataframe,
    resolve_output_folder,
)
from casewise.streaming.sinks import AppendTable, create_if_absent, run_stream

_LINE_COUNT_AGGREGATES = {
    "data_lines": "count(*)",
    "accepted_lines": "count_if(verdict = 'ok')",
    "rejected_lines": "count_if(verdict <> 'ok')",
    "present_symptoms": "coalesce(sum(array_size(feature_indices)), 0)",
}


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    header: str | None = None,
) -> DataFrame:
    """Split incoming lines into valid and invalid records and return line counts per file.

    Appends to ``accepted`` (typed, wide format), ``rejected`` (text and reason) and ``tallies``.
    The query is stateless: each file's totals are the sum of its per-batch counts.

    A file's header line may arrive long after its data, so it is never used for column names.
    Names come from the ``header`` argument, or from column positions if it is omitted.
    """
    output = resolve_output_folder(spark, output_dir)
    layout = _resolve_stream_layout(header, output)
    accepted_table, rejected_table, counts_table = (
        AppendTable(output / name) for name in ("accepted", "rejected", "tallies")
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_lines(batch_df, layout)
        with cached(validated_df):
            rejected_table.append(get_rejected_lines(validated_df), batch_id)
            accepted_table.append(
                get_accepted_cases(validated_df, layout).to_wide("line_id", "disease"),
                batch_id,
            )
            counts_table.append(
                validated_df.groupBy("file_name").agg(
                    *to_aliased_columns(**_LINE_COUNT_AGGREGATES)
                ),
                batch_id,
            )

    lines_df = stream_table(spark, data_dir, "case_lines")
    run_stream(lines_df.writeStream.foreachBatch(ingest_batch), output, every)
    schema = ", ".join(
        ["file_name string", *(f"{name} bigint" for name in _LINE_COUNT_AGGREGATES)]
    )
    return (
        counts_table.read(schema)
        .groupBy("file_name")
        .agg(*sums(*_LINE_COUNT_AGGREGATES))
    )


def _resolve_stream_layout(header: str | None, output: Folder) -> CsvLayout:
    """Resolve the CSV layout, which must match previous runs so that all batches share a schema."""
    if header is not None and len(parse_header(header)) != EXPORT_SYMPTOM_COUNT + 1:
        raise ValueError(
            f"the header must name the disease and {EXPORT_SYMPTOM_COUNT} symptoms"
        )
    header_df = create_local_dataframe(output.spark, [(header,)], "header string")
    if not create_if_absent(output, "header", lambda folder: folder.write(header_df)):
        (stored_header,) = (output / "header").read(header_df.schema).first()
        if resolve_export_layout(stored_header) != resolve_export_layout(header):
            raise ValueError(f"{output.path} was started with another header")
    return resolve_export_layout(header)
