"""The three classifiers as MLlib pipelines that predict a disease name from a wide table.

The pipelines use only built-in stages, so any Spark application, in any language, can load and
apply them without this package.
"""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler

from casewise.operators.models.training_set import materialize_vectors
from casewise.operators.models.tree import validate_max_bins
from casewise.operators.preparation.trimming import PreparedCases
from casewise.recipe import DEFAULT_CONFIG, Recipe


def fit_stock_model(
    prepared: PreparedCases, model_name: str, config: Recipe = DEFAULT_CONFIG
) -> PipelineModel:
    """Fit a pipeline that assembles the features, classifies, and outputs ``predicted_disease``.

    Only diseases with training rows are indexed, because MLlib's naive Bayes predicts wrong labels
    if the indices are not contiguous. The model needs no ``disease`` column and ignores it if present.
    """
    diseases = [
        class_info.disease for class_info in prepared.classes if class_info.train_rows
    ]
    vectors = materialize_vectors(prepared.train, len(prepared.features), "disease")
    pipeline = Pipeline(
        stages=[
            StringIndexerModel.from_labels(diseases, "disease", "label"),
            _build_estimator(prepared, model_name, config),
            IndexToString(
                inputCol="prediction", outputCol="predicted_disease", labels=diseases
            ),
        ]
    )
    _, classifier, label_converter = pipeline.fit(vectors).stages
    assembler = VectorAssembler(inputCols=list(prepared.features), outputCol="features")
    return PipelineModel([assembler, classifier, label_converter])


def _build_estimator(
    prepared: PreparedCases, model_name: str, config: Recipe
) -> Estimator:
    if model_name == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=config.smoothing)
    if model_name == "decision_tree":
        max_bins = validate_max_bins(prepared, config)
        return DecisionTreeClassifier(
            maxDepth=config.max_depth, maxBins=max_bins, seed=config.seed
        )
    if model_name == "logistic_regression":
        return LogisticRegression(
            family="multinomial",
            regParam=config.strength,
            elasticNetParam=config.l1_share,
            maxIter=config.max_iterations,
        )
    raise ValueError(f"unknown classifier {model_name!r}")
