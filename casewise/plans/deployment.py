"""Jobs that export a classifier as an MLlib model for use in other Spark applications."""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.text import make_unique_column_names
from casewise.operators.models.stock_models import fit_stock_model
from casewise.operators.preparation.cases import Cases, CaseSource
from casewise.operators.preparation.cleaning import (
    cast_to_double,
    find_all_null_columns,
    get_numeric_columns,
)
from casewise.operators.preparation.trimming import prepare_cases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.sources.exports import read_typed_csv
from casewise.sources.records import read_record_source
from casewise.sources.tables import IGNORED_COLUMN
from casewise.storage import Folder, resolve_output_folder

log = logging.getLogger(__name__)


def export_mllib_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "naive_bayes",
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Train a classifier of the most frequent diseases in ``case_records`` and save it as ``model``.

    Returns the reloaded model's predictions for the test cases in ``held_out``.
    """
    output = resolve_output_folder(spark, output_dir)
    return export_model(read_record_source(spark, data_dir), model_name, output, recipe)


def export_model_from_csv(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    model_name: str = "naive_bayes",
    recipe: Recipe = DEFAULT_CONFIG,
    ignored_columns: Sequence[str] = (),
) -> DataFrame:
    """Save a classifier of the most frequent diseases in CSV files of unknown schema as ``model``.

    The first column is the label. All others except ``ignored_columns`` are cast to double. A
    non-numeric value invalidates its row, not its column. A column is dropped, with a warning, only
    if it has no numeric values. Row IDs are assigned in read order, so the split is reproducible
    only for the same files and settings.
    """
    df = read_typed_csv(spark, path, infer=False)
    label_col = df.columns[0]
    excluded_cols = [
        label_col,
        "case_id",
        "disease",
        IGNORED_COLUMN,
        *make_unique_column_names(ignored_columns),
    ]
    df = cast_to_double(df, [name for name in df.columns if name not in excluded_cols])
    if all_null_cols := find_all_null_columns(df.drop(*excluded_cols)):
        log.warning(
            "left out, because they hold no number: %s", ", ".join(all_null_cols)
        )
    feature_cols = get_numeric_columns(df, exclude=all_null_cols)
    df = df.withColumns(
        {"disease": F.col(label_col), "case_id": F.monotonically_increasing_id()}
    )
    source = CaseSource.from_wide(df, "case_id", feature_cols)
    return export_model(
        source, model_name, resolve_output_folder(spark, output_dir), recipe
    )


def export_model(
    source: CaseSource, model_name: str, output: Folder, recipe: Recipe
) -> DataFrame:
    """Prepare the cases, fit and save a model, then reload it and predict on the test set."""
    prepared = prepare_cases(source, recipe).with_plain_names()
    if not prepared.train_rows:
        return prepared.rows.limit(0).selectExpr(
            prepared.key, "disease", "disease AS predicted_disease"
        )

    model_path = (output / "model").path
    fit_stock_model(prepared, model_name, recipe).save(model_path)
    test_df = Cases(prepared.test, prepared.key, prepared.features).to_wide(
        prepared.key, "disease"
    )
    predictions_df = PipelineModel.load(model_path).transform(
        (output / "held_out").write(test_df)
    )
    return predictions_df.select(prepared.key, "disease", "predicted_disease")
