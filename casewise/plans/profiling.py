"""Jobs that profile the labelled cases before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.features.profile import symptom_rates, table_sizes
from casewise.operators.features.sketches import estimate_distinct_patterns
from casewise.operators.preparation.cleaning import profile_missing_values
from casewise.plans.inputs import load_clean_cases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.sources.records import read_records, get_symptom_columns
from casewise.sources.tables import IGNORED_COLUMN, read_table
from casewise.storage import materialize


def dataset_profile(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row of dataset sizes: raw, cleaned, and filtered to the top classes."""
    symptom_columns = get_symptom_columns(read_table(spark, data_dir, "case_records"))
    cases = read_records(spark, data_dir)
    sizes_df = table_sizes(cases, recipe.class_limit)
    return sizes_df.select(
        "raw_rows",
        F.lit(len(symptom_columns)).alias("raw_symptoms"),
        F.lit(len(cases.features)).alias("used_features"),
        *sizes_df.drop("raw_rows").columns,
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column, count nulls, negative values and cases where it is the only null column."""
    return profile_missing_values(
        read_records(spark, data_dir, keep_stray=True), ignored=[IGNORED_COLUMN]
    )


def disease_symptom_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence and mean severity of each symptom per disease.

    ``lift`` compares the symptom's prevalence in the disease with that in all clean cases.
    """
    return symptom_rates(load_clean_cases(spark, data_dir))


def approx_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symptom vectors per disease."""
    return materialize(estimate_distinct_patterns(load_clean_cases(spark, data_dir)))
