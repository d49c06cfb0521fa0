"""Score incoming cases and visits with a naive Bayes model of the most frequent diseases.

The first run trains the model on ``case_records`` and stores it as ``model``. Later runs load it,
so all rows of an output table come from the same model.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casewise.functions.expressions import name_at, to_aliased_columns
from casewise.operators.features.totals import top_class_sums
from casewise.operators.models import naive_bayes
from casewise.operators.models.linear import LinearModel
from casewise.operators.models.scoring import with_probabilities
from casewise.operators.preparation.cases import Cases
from casewise.operators.preparation.csv_parsing import (
    get_accepted_cases,
    validate_lines,
)
from casewise.operators.preparation.encoding import HAS_KNOWN_VISIT, PRESENT_FEATURES
from casewise.plans.inputs import symptom_catalog
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.sources.exports import resolve_export_layout
from casewise.sources.models import StoredModel
from casewise.sources.records import read_record_source
from casewise.sources.tables import stream_table
from casewise.storage import Folder, create_local_dataframe, resolve_output_folder
from casewise.streaming.sinks import (
    RETENTION_BATCHES,
    UpsertTable,
    RetentionPolicy,
    create_if_absent,
    run_stream,
)

_PREDICTION_SCHEMA = "predicted_disease string, probability double"
_CASE_PREDICTIONS_SCHEMA = f"line_id bigint, {_PREDICTION_SCHEMA}"
_VISIT_PREDICTIONS_SCHEMA = (
    f"visit_id bigint, symptom_count int, last_report_day date, {_PREDICTION_SCHEMA}"
)


def stream_score_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict the disease for each incoming CSV line and append the result to ``predictions``."""
    output = resolve_output_folder(spark, output_dir)
    predictor = _load_or_train_predictor(data_dir, output, recipe)
    if predictor is None:
        return create_local_dataframe(spark, [], _CASE_PREDICTIONS_SCHEMA)

    layout = resolve_export_layout()
    if len(predictor.features) != len(layout.features):
        raise ValueError(
            f"the model has {len(predictor.features)} features, a line {len(layout.features)}"
        )
    validated_df = validate_lines(
        stream_table(spark, data_dir, "case_lines"), layout, need_disease=False
    )
    predictions_df = predictor.answer(
        get_accepted_cases(validated_df, layout).rows, "line_id"
    )
    table = output / "predictions"
    run_stream(
        predictions_df.writeStream.format("parquet").option("path", table.path),
        output,
        every,
    )
    return table.read(_CASE_PREDICTIONS_SCHEMA)


def stream_score_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
    keep_batches: int = RETENTION_BATCHES,
) -> DataFrame:
    """Upsert each visit's predicted disease into ``visits`` as its symptom reports arrive.

    The state per visit is its symptom set and latest report date, so duplicate and late reports
    need no special handling. There is no watermark because late reports must never be dropped.
    """
    output = resolve_output_folder(spark, output_dir)
    table = get_visit_predictions_table(output, keep_batches)
    predictor = _load_or_train_predictor(data_dir, output, recipe)
    if predictor is None:
        return table.read()

    def upsert_predictions(batch_df: DataFrame, batch_id: int) -> None:
        features_df = Cases(batch_df, "visit_id", predictor.features).presence().rows
        features_df = features_df.selectExpr(
            "*", "size(feature_indices) AS symptom_count"
        )
        predictions_df = predictor.answer(
            features_df, "visit_id", "symptom_count", "last_report_day"
        )
        table.upsert(predictions_df, batch_id)

    catalog = symptom_catalog(spark, data_dir).in_order_of(predictor.features)
    visits_df = (
        catalog.match(
            stream_table(spark, data_dir, "symptom_reports").filter(HAS_KNOWN_VISIT)
        )
        .groupBy("visit_id")
        .agg(
            *to_aliased_columns(
                feature_indices=PRESENT_FEATURES,
                last_report_day="max(date(reported_at))",
            )
        )
    )
    writer = visits_df.writeStream.outputMode("update").foreachBatch(upsert_predictions)
    run_stream(writer, output, every, large_state=True)
    return table.read()


def get_visit_predictions_table(
    output: Folder, keep_batches: int = RETENTION_BATCHES
) -> UpsertTable:
    """Return the predictions table that :func:`stream_score_visits` maintains under ``output``."""
    return UpsertTable(
        output / "visits",
        _VISIT_PREDICTIONS_SCHEMA,
        ["visit_id"],
        RetentionPolicy(keep_batches),
    )


@dataclass(frozen=True)
class _Predictor:
    model: LinearModel
    diseases: list[str]
    features: tuple[str, ...]

    def answer(self, rows: DataFrame, *keep: str) -> DataFrame:
        return with_probabilities(rows, self.model).select(
            *keep,
            name_at(self.diseases, "predicted_index").alias("predicted_disease"),
            *to_aliased_columns(probability="probabilities[predicted_index]"),
        )


def _load_or_train_predictor(
    data_dir: str, output: Folder, recipe: Recipe
) -> _Predictor | None:
    """Load the stored model, training it if missing. Return None if there is no data to train on."""
    if not (output / "model").exists():
        source = read_record_source(output.spark, data_dir)
        diseases, totals = top_class_sums(source, recipe.class_limit)
        if not diseases:
            return None
        fitted_model = naive_bayes.fit_from_sums(totals, recipe.smoothing)
        model = StoredModel.from_linear(
            output.spark, fitted_model, diseases, source.features
        )
        create_if_absent(output, "model", model.save)
    stored_model = StoredModel.load(output / "model")
    return _Predictor(*stored_model.to_linear(), stored_model.features)
