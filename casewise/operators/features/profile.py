"""Data profiling for case tables: row counts and per-disease symptom statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.expressions import constant_array, name_at
from casewise.functions.sparse import CASE_MARKER
from casewise.operators.features.totals import feature_sums
from casewise.operators.preparation.cases import IS_CLEAN, Cases
from casewise.storage import collect_summary, materialize


def table_sizes(cases: Cases, class_limit: int) -> DataFrame:
    """Return a one-row summary of row and disease counts for the raw, clean and trimmed data."""
    symptom_count = F.when(F.expr(IS_CLEAN), F.size("feature_indices"))
    per_disease_df = materialize(
        cases.rows.groupBy("disease").agg(
            F.count("*").alias("raw"),
            F.count(symptom_count).alias("clean"),
            F.sum(symptom_count).alias("symptoms"),
        )
    )
    top_df = (
        per_disease_df.select(F.col("clean").alias("kept"))
        .orderBy(F.desc("kept"))
        .limit(class_limit)
    )
    return per_disease_df.unionByName(top_df, allowMissingColumns=True).selectExpr(
        "coalesce(sum(raw), 0) AS raw_rows",
        "count(disease) AS raw_diseases",
        "coalesce(sum(clean), 0) AS clean_rows",
        "count_if(clean > 0) AS clean_diseases",
        "coalesce(sum(kept), 0) AS kept_rows",
        "count_if(kept > 0) AS kept_diseases",
        "try_divide(sum(symptoms), sum(clean)) AS mean_symptoms",
    )


def symptom_rates(clean_cases: Cases) -> DataFrame:
    """Compute prevalence, mean severity and lift for each observed disease-symptom pair."""
    sums_df = materialize(feature_sums(clean_cases.rows, ["disease"]))
    totals = dict(collect_summary(sums_df.groupBy("feature_no").sum("cells")))
    base_rates = (
        totals.get(i, 0) / totals.get(CASE_MARKER, 1)
        for i in range(len(clean_cases.features))
    )

    # Each window partition has at most one row per feature; its marker row holds the case count.
    is_marker = F.col("feature_no") == CASE_MARKER
    disease_rows = F.max(F.when(is_marker, F.col("cells"))).over(
        Window.partitionBy("disease")
    )
    prevalence = F.col("cells") / F.col("disease_rows")
    return (
        sums_df.withColumn("disease_rows", disease_rows)
        .filter(~is_marker)
        .select(
            "disease",
            name_at(clean_cases.features, "feature_no").alias("symptom_column"),
            "disease_rows",
            F.col("cells").alias("present_rows"),
            prevalence.alias("prevalence"),
            (F.col("feature_sum") / F.col("cells")).alias("mean_severity"),
            (
                prevalence / F.get(constant_array(base_rates, "double"), "feature_no")
            ).alias("lift"),
        )
    )
