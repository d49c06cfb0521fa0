"""Incremental model training on a stream of labelled cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.features.totals import class_totals, feature_sums
from casewise.operators.models import naive_bayes
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.sources.models import StoredModel
from casewise.sources.records import read_record_source
from casewise.sources.tables import stream_table
from casewise.storage import cached, create_local_dataframe, resolve_output_folder
from casewise.streaming.sinks import (
    RETENTION_BATCHES,
    RetentionPolicy,
    list_batch_ids,
    consume_batch,
    create_if_absent,
    run_stream,
)

_TOTALS_SCHEMA = "disease string, train_rows bigint, sums map<int, bigint>"


def stream_naive_bayes_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
    keep_batches: int = RETENTION_BATCHES,
) -> DataFrame:
    """Incrementally train naive Bayes for all diseases, matching a full refit on all cases so far.

    The query state holds feature sums per disease, so each case is read only once. After each
    batch the model is saved to ``models/version=N`` for use by
    :func:`casewise.plans.visits.score_new_visits`. Returns the latest model's parameters for the
    symptoms observed with each disease. Each run retains ``keep_batches`` of its older versions.
    """
    output = resolve_output_folder(spark, output_dir)
    models_folder = output / "models"
    retention = RetentionPolicy(keep_batches)
    cases = read_record_source(spark, data_dir, reader=stream_table).cases().clean()

    def publish_model(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = class_totals(batch_df, ["disease"])
        with cached(totals_df):
            classes_df = naive_bayes.build_model_table(
                totals_df, len(cases.features), recipe.smoothing
            )
            model = StoredModel(classes_df, cases.features)
            if create_if_absent(
                models_folder, name := f"version={batch_id}", model.save
            ):
                retention.record(
                    batch_id,
                    models_folder / name,
                    [models_folder / f"version={batch_id - 1}"],
                )
            else:
                consume_batch(totals_df)

    # New cases shift the priors of all diseases, so each version is a complete model.
    sums_df = feature_sums(cases.rows, ["disease"])
    run_stream(
        sums_df.writeStream.outputMode("complete").foreachBatch(publish_model),
        output,
        every,
    )

    if versions := list_batch_ids(models_folder, "version"):
        totals_df = StoredModel.load(models_folder / f"version={versions[-1]}").classes
    else:
        totals_df = create_local_dataframe(spark, [], _TOTALS_SCHEMA)
    parameters_df = naive_bayes.build_parameter_table(
        totals_df, cases.features, recipe.smoothing
    )
    return parameters_df.withColumn("feature_sum", F.col("feature_sum").cast("bigint"))
