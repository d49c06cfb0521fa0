"""Input loaders shared across jobs."""

from pyspark.sql import SparkSession

from casewise.operators.preparation.cases import Cases
from casewise.operators.preparation.encoding import Catalog
from casewise.operators.preparation.trimming import PreparedCases, prepare_cases
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.sources.records import read_records, read_record_source
from casewise.sources.tables import IGNORED_COLUMN, read_table


def load_clean_cases(spark: SparkSession, data_dir: str) -> Cases:
    """Load cases with a disease label and no null or negative features. Duplicates are kept."""
    return read_records(spark, data_dir).clean()


def kept_cases(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> PreparedCases:
    """Load clean cases of the most frequent diseases, index their labels and split them by key."""
    return prepare_cases(read_record_source(spark, data_dir), recipe)


def symptom_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Load the catalog of known symptom terms. The ignored column's term is never matched."""
    return Catalog.from_table(
        read_table(spark, data_dir, "symptom_catalog"), [IGNORED_COLUMN]
    )
