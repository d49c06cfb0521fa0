"""Jobs that clean, reshape, index, filter and split the typed table of cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.expressions import constant_array, name_at
from casewise.functions.sparse import explode_features
from casewise.operators.preparation.classes import (
    apply_class_index,
    count_by_class,
    build_class_index,
)
from casewise.operators.preparation.cleaning import fill_missing
from casewise.operators.preparation.splitting import split_at_random, split_by_key
from casewise.plans.inputs import kept_cases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.sources.records import read_records
from casewise.sources.tables import read_table
from casewise.storage import resolve_output_folder


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse vector of doubles for each labelled case with no null features."""
    cases = read_records(spark, data_dir).complete()
    return cases.rows.selectExpr(
        "case_id",
        "disease",
        f"{len(cases.features)} AS vector_size",
        "feature_indices",
        "cast(feature_values AS array<double>) AS feature_values",
    )


def symptoms_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot symptoms to one row per non-zero value.

    Nulls are preserved because an unrecorded symptom is not necessarily absent.
    """
    cases = read_records(spark, data_dir)
    return cases.rows.select("case_id", explode_features()).select(
        "case_id",
        name_at(cases.features, "feature_no").alias("symptom_column"),
        F.col("feature_value").alias("symptom_value"),
    )


def fill_missing_symptoms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute null symptoms as absent, keeping every case, and report the filled columns.

    Writes ``filled_cases``, the wide table without null features.
    """
    filled_cases = fill_missing(read_records(spark, data_dir)).materialized()
    (resolve_output_folder(spark, output_dir) / "filled_cases").write(
        filled_cases.to_wide("case_id", "disease")
    )
    return filled_cases.rows.selectExpr(
        "case_id",
        "disease",
        "filled_columns",
        "size(filter(feature_values, value -> value > 0)) AS symptom_count",
        "aggregate(feature_values, 0L, (total, value) -> total + value) AS value_sum",
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all diseases by frequency, with their individual and cumulative share of cases."""
    counts_df = count_by_class(read_table(spark, data_dir, "case_records"))
    return build_class_index(counts_df).selectExpr(
        "disease",
        "class_index",
        "case_count",
        "case_count / total_cases AS case_share",
        "running_cases / total_cases AS cumulative_share",
    )


def label_index_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each visit's disease with the index of the labelled cases, flagging unseen labels."""
    class_index_df = build_class_index(
        count_by_class(read_table(spark, data_dir, "case_records"))
    )
    visits_df = read_table(spark, data_dir, "visits")
    indexed_df = apply_class_index(visits_df, class_index_df, key="visit_id")
    return indexed_df.select("visit_id", "disease", "label_status", "class_index")


def trim_to_top_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the clean cases of the most frequent diseases, with contiguous class indices.

    Writes ``kept_cases`` in the same wide format as the input.
    """
    cases = kept_cases(spark, data_dir, recipe)
    (resolve_output_folder(spark, output_dir) / "kept_cases").write(
        cases.to_wide("case_id", "disease")
    )
    class_sizes = constant_array(
        (class_info.rows for class_info in cases.classes), "bigint"
    )
    class_rows = F.get(class_sizes, "class_index").alias("class_rows")
    return cases.rows.select("case_id", "disease", "class_index", class_rows)


def random_split(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Assign every case to 'train' or 'test' with a seeded random split that needs no key."""
    cases_df = read_table(spark, data_dir, "case_records").select("case_id", "disease")
    return split_at_random(cases_df, recipe).drop("split_bucket")


def keyed_split(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Assign every case to 'train' or 'test' deterministically by hashing its ID."""
    cases_df = read_table(spark, data_dir, "case_records").select("case_id", "disease")
    return split_by_key(cases_df, "case_id", recipe)
