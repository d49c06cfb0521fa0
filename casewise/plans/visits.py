"""Jobs on visits, whose symptoms arrive as free-text reports rather than as columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions.expressions import name_at
from casewise.operators.evaluation.holdout import class_report, compute_confusion_matrix
from casewise.operators.features.sketches import frequent_items
from casewise.operators.features.totals import disease_totals, top_class_sums
from casewise.operators.models import naive_bayes
from casewise.operators.models.ranking import predict_top_classes
from casewise.operators.models.scoring import with_prediction
from casewise.operators.preparation.cases import Cases, CaseSource
from casewise.operators.preparation.classes import filter_to_classes
from casewise.operators.preparation.encoding import (
    encode_visits,
    prefilter_reports,
    extract_reported_terms,
    vocabulary,
)
from casewise.operators.preparation.trimming import prepare_cases
from casewise.plans.inputs import load_clean_cases, symptom_catalog
from casewise.recipe import DEFAULT_CONFIG, Recipe
from casewise.sources.models import StoredModel
from casewise.sources.records import read_record_source
from casewise.sources.tables import read_table
from casewise.storage import Folder, materialize, resolve_output_folder

VOCABULARY_SIZE = 376
MIN_TERM_SUPPORT = 0.005
TERM_SUPPORT_ERROR = 0.001
SUGGESTIONS = 3

# Log scores are rounded to this many decimals for ranking; ties are broken by disease name.
SUGGESTION_DECIMALS = 8


def symptom_vocabulary(
    spark: SparkSession, data_dir: str, top: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build the symptom vocabulary from the terms reported in the most visits."""
    return vocabulary(read_table(spark, data_dir, "symptom_reports"), top)


def approx_frequent_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms in at least 0.5% of reports without counting every rare spelling."""
    terms_df = extract_reported_terms(read_table(spark, data_dir, "symptom_reports"))
    return frequent_items(terms_df, "term", MIN_TERM_SUPPORT, TERM_SUPPORT_ERROR)


def encode_symptom_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the matched symptoms and the number of unmatched reports for each visit.

    Writes ``encoded_visits``, with a 0/1 indicator column for each symptom.
    """
    visits_df, reports_df = (
        read_table(spark, data_dir, name) for name in ("visits", "symptom_reports")
    )
    encoded_visits = encode_visits(
        visits_df, reports_df, symptom_catalog(spark, data_dir)
    ).materialized()
    output_folder = resolve_output_folder(spark, output_dir)
    (output_folder / "encoded_visits").write(
        encoded_visits.to_wide("visit_id", "disease")
    )
    symptom_names = F.transform(
        "feature_indices", lambda index: name_at(encoded_visits.features, index)
    )
    return encoded_visits.rows.select(
        "visit_id",
        "disease",
        symptom_names.alias("present_symptoms"),
        "unmatched_reports",
    )


def train_from_reports(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Train and evaluate naive Bayes on the confirmed visits of the most frequent diseases."""
    confirmed_df = read_table(spark, data_dir, "visits").filter("disease IS NOT NULL")
    cases = prepare_cases(_build_visit_source(confirmed_df, data_dir), recipe)
    predictions_df = None
    if cases.train_rows:
        predictions_df = with_prediction(
            cases.test, naive_bayes.fit(cases, recipe.smoothing)
        )
    return class_report(
        cases, compute_confusion_matrix(cases, predictions_df), recipe.class_limit
    )


def validate_on_visits(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_CONFIG
) -> DataFrame:
    """Compute naive Bayes accuracy by clinic and month on confirmed visits of modelled diseases."""
    source = read_record_source(spark, data_dir)
    diseases, totals = top_class_sums(source, recipe.class_limit)
    visits_df = filter_to_classes(read_table(spark, data_dir, "visits"), diseases)
    encoded_visits = _build_visit_source(visits_df, data_dir, source.features).cases()
    return (
        with_prediction(
            encoded_visits.rows, naive_bayes.fit_from_sums(totals, recipe.smoothing)
        )
        .groupBy(
            "clinic", F.trunc(F.to_date("arrived_at"), "month").alias("visit_month")
        )
        .agg(
            F.count("*").alias("visit_count"),
            F.count_if(F.col("predicted_index") == F.col("class_index")).alias(
                "correct_visits"
            ),
        )
        .withColumn("accuracy", F.col("correct_visits") / F.col("visit_count"))
    )


def score_new_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    top: int = SUGGESTIONS,
    recipe: Recipe = DEFAULT_CONFIG,
) -> DataFrame:
    """Predict the most likely diseases for each undiagnosed visit and write ``predictions``.

    Scores with the model saved in ``model_dir``. If none is given, naive Bayes is first trained on
    all clean cases of all diseases and saved as ``model``.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    model_folder = (
        output_folder / "model" if model_dir is None else Folder(spark, str(model_dir))
    )
    if model_dir is None:
        _train_on_all_diseases(spark, data_dir, recipe).save(model_folder)

    model = StoredModel.load(model_folder)
    undiagnosed_df = read_table(spark, data_dir, "visits").filter("disease IS NULL")
    encoded_visits = _build_visit_source(
        undiagnosed_df, data_dir, model.features
    ).cases()
    ranked_df = predict_top_classes(
        encoded_visits,
        model.classes,
        "disease",
        places=top,
        decimals=SUGGESTION_DECIMALS,
    )
    return (output_folder / "predictions").write(ranked_df.drop("tie_order"))


def _train_on_all_diseases(
    spark: SparkSession, data_dir: str, recipe: Recipe
) -> StoredModel:
    cases = load_clean_cases(spark, data_dir)
    totals_df = materialize(disease_totals(cases.rows))
    model_df = naive_bayes.build_model_table(
        totals_df, len(cases.features), recipe.smoothing
    )
    return StoredModel(
        model_df.select("disease", "intercept", "weights"), cases.features
    )


def _build_visit_source(
    visits: DataFrame, data_dir: str, features: Sequence[str] | None = None
) -> CaseSource:
    """Build a source that encodes visits in the given feature order, or catalog order by default."""
    catalog = symptom_catalog(visits.sparkSession, data_dir)
    if features is not None:
        catalog = catalog.in_order_of(features)
    reports_df = read_table(visits.sparkSession, data_dir, "symptom_reports")

    def encode(df: DataFrame) -> Cases:
        return encode_visits(df, prefilter_reports(reports_df, df), catalog)

    return CaseSource(visits, catalog.features, encode)
