"""Monitor classifier performance from a stream of logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from casewise.operators.evaluation.metrics import accuracy_and_f1, confusion_counts
from casewise.sources.tables import stream_table
from casewise.storage import Folder, cached, resolve_output_folder
from casewise.streaming.sinks import (
    RETENTION_BATCHES,
    UpsertTable,
    RetentionPolicy,
    run_stream,
)

_TOOL_DAY_KEYS = ["tool_name", "call_day"]
_CONFUSION_KEYS = [*_TOOL_DAY_KEYS, "actual", "predicted"]
_COUNTS_SCHEMA = (
    "tool_name string, call_day date, actual int, predicted int, cases bigint"
)
_METRICS_SCHEMA = (
    "tool_name string, call_day date, judged_calls bigint, right_calls bigint, accuracy double, "
    "weighted_f1 double"
)


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    keep_batches: int = RETENTION_BATCHES,
) -> DataFrame:
    """Upsert accuracy and weighted F1 per tool and day into ``daily_metrics``.

    The query state holds confusion counts per tool and day, mirrored in the ``confusion`` table.
    Each batch recomputes only the affected days, regardless of how late the data arrives.
    """
    output = resolve_output_folder(spark, output_dir)
    confusion_table = UpsertTable(
        output / "confusion",
        _COUNTS_SCHEMA,
        _CONFUSION_KEYS,
        RetentionPolicy(keep_batches),
    )
    metrics_table = daily_metrics(output, keep_batches)

    def upsert_metrics(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            confusion_table.upsert(batch_df, batch_id)
            affected_df = confusion_table.read().join(
                batch_df.select(*_TOOL_DAY_KEYS).distinct(), _TOOL_DAY_KEYS
            )
            metrics_df = accuracy_and_f1(
                affected_df, _TOOL_DAY_KEYS
            ).withColumnsRenamed(
                {"cases": "judged_calls", "right_cases": "right_calls"}
            )
            metrics_table.upsert(metrics_df, batch_id)

    calls_df = stream_table(spark, data_dir, "triage_calls").filter(
        "called_at IS NOT NULL"
    )
    dated_calls_df = calls_df.selectExpr("*", "date(called_at) AS call_day")
    counts_df = confusion_counts(
        dated_calls_df, "confirmed_class", "called_class", _TOOL_DAY_KEYS
    )
    run_stream(
        counts_df.writeStream.outputMode("update").foreachBatch(upsert_metrics),
        output,
        every,
    )
    return metrics_table.read()


def daily_metrics(output: Folder, keep_batches: int = RETENTION_BATCHES) -> UpsertTable:
    """Return the metrics table that :func:`stream_daily_metrics` maintains under ``output``."""
    return UpsertTable(
        output / "daily_metrics",
        _METRICS_SCHEMA,
        _TOOL_DAY_KEYS,
        RetentionPolicy(keep_batches),
    )
