"""Training set preparation for iterative learning algorithms."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from casewise.functions.sparse import sparse_vector_struct
from casewise.storage import create_temp_folder

# On large data, MLlib picks tree thresholds from a row sample and attributes any missing sample
# weight to zeros. One sampled row with a very large weight would hide the zeros of its features.
MAX_WEIGHT = 100_000


def deduplicate_with_weights(rows: DataFrame, max_partitions: int) -> DataFrame:
    """Deduplicate on ``class_index`` and features, storing each group's row count as ``weight``.

    Duplicates are common, and more so as the data grows. Merging them costs one aggregation,
    leaves the fitted model unchanged, and shrinks every later pass. The result is repartitioned
    evenly across the cluster, into at most ``max_partitions`` partitions.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_count = min(
        max_partitions, max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    )
    return (
        rows.groupBy("class_index", "feature_indices", "feature_values")
        .agg(F.count("*").cast("double").alias("weight"))
        .repartition(partition_count)
    )


def build_mllib_training_set(
    cases: DataFrame, class_count: int, feature_count: int
) -> DataFrame:
    """Materialize :func:`deduplicate_with_weights` output as ``label``, ``features`` and ``weight``.

    If a case's weight exceeds ``MAX_WEIGHT``, it is split across several rows.
    """
    remaining_weights = F.sequence(
        F.col("weight").cast("bigint"), F.lit(1), F.lit(-MAX_WEIGHT)
    )
    # Providing the class count as metadata saves MLlib a pass to infer it.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(class_count, 2)}}
    rows = cases.withColumn("weight_left", F.explode(remaining_weights)).withColumns(
        {
            "label": F.col("class_index").cast("double"),
            "weight": F.least("weight_left", F.lit(MAX_WEIGHT)).cast("double"),
        }
    )
    return materialize_vectors(rows, feature_count, "label", "weight").withMetadata(
        "label", label_metadata
    )


def materialize_vectors(
    rows: DataFrame, feature_count: int, *keep_cols: str
) -> DataFrame:
    """Materialize ``keep_cols`` and an MLlib ``features`` vector column to a temporary table.

    The sparse arrays are written in the vector's struct layout and read back as ``VectorUDT``.
    """
    folder = create_temp_folder(rows.sparkSession) / "vectors"
    folder.write(
        rows.select(*keep_cols, sparse_vector_struct(feature_count).alias("features"))
    )
    vector_metadata = {"ml_attr": {"num_attrs": feature_count}}
    features_field = StructField("features", VectorUDT(), metadata=vector_metadata)
    return folder.read(StructType([*rows.select(*keep_cols).schema, features_field]))
