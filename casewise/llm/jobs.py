"""Jobs that run each operator with production settings on the tables in a directory.

The directory contains ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``) and
``embeddings``, each stored as ``NAME.parquet``. The jobs report on every row, with texts and token
ids represented by checksums.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.corpus import in_fold, read_corpus_table
from casewise.llm.language_model import fit_language_model
from casewise.llm.license_templates import KEY_PHRASES, NOTICES
from casewise.llm.licenses import distinct_labels, scan_licenses
from casewise.llm.line_dedup import deduplicate_lines
from casewise.llm.mixing import MixRecipe, plan_mix
from casewise.llm.multi_index import approximate_top_k
from casewise.llm.packing import pack_documents
from casewise.llm.quality import fit_quality, score_quality
from casewise.llm.simhash import find_near_duplicate_groups
from casewise.llm.threshold_search import exact_top_k
from casewise.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

LINE_DEDUP_PARAMS = {"min_length": 40, "min_documents": 5}
NEAR_DEDUP_PARAMS = {"shingle_words": 3, "max_distance": 3}
MIX_RECIPE = MixRecipe(weights=(5, 2, 1), budget=1.5, max_epochs=2)

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
CONTEXT_LENGTH = 2048

TOP_K = 20
QUERY_STRIDE = 20

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5

# The fold held out from each model's training data for evaluation.
QUALITY_HELD_OUT = {"fold": 2, "folds": 4}
LANGUAGE_HELD_OUT = {"fold": 2, "folds": 7}
TOXICITY_HELD_OUT = {"fold": 0, "folds": 5}


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document mentions or quotes.

    The ``base`` columns, ``first_word`` and ``last_word`` cover key phrase matches only.
    """
    scanned = scan_licenses(_documents(spark, data_dir), KEY_PHRASES + NOTICES)
    key_spans = F.filter("spans", lambda span: span["template"] < len(KEY_PHRASES))
    return scanned.withColumn("key_spans", key_spans).select(
        "doc_id",
        "n_words",
        F.size("key_spans").cast("bigint").alias("n_base"),
        F.array_min("key_spans.start").alias("first_word"),
        F.array_max("key_spans.start").alias("last_word"),
        F.array_join(distinct_labels(F.col("key_spans")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return pack_with_checksums(_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the data mix, along with its source's target."""
    plan = plan_mix(_documents(spark, data_dir), MIX_RECIPE)
    placement_counts = plan.placements.groupBy("row_key").count()
    return (
        plan.documents.join(placement_counts, "row_key", "left")
        .withColumn("repeat_no", F.explode(F.sequence(F.lit(1), "repeats")))
        .select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.coalesce("count", F.lit(0))).alias("taken"),
        )
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours of every 20th vector using an inverted multi-index."""
    vectors, queries = _read_vectors_and_queries(spark, data_dir)
    return approximate_top_k(vectors, queries, TOP_K)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top-k neighbours of every 20th vector by integer-quantized inner product."""
    vectors, queries = _read_vectors_and_queries(spark, data_dir)
    return exact_top_k(vectors, queries, TOP_K, scale=64)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using rules fit to the labels."""
    docs = _documents(spark, data_dir)
    held_out = in_fold(**QUALITY_HELD_OUT)
    model = fit_quality(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _to_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model and a unigram baseline."""
    held_out = in_fold(**LANGUAGE_HELD_OUT)
    model = fit_language_model(_documents(spark, data_dir), ~held_out, order=3)
    return model.scores().select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate lines dropped per document and a checksum of the remaining text."""
    deduplicated = deduplicate_lines(_documents(spark, data_dir), **LINE_DEDUP_PARAMS)
    checksum = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", checksum)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _documents(spark, data_dir), **NEAR_DEDUP_PARAMS
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, using a lexicon fit to the labels."""
    scored = score_toxicity(
        _documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _to_predictions(scored, in_fold(**TOXICITY_HELD_OUT), TOXICITY_THRESHOLD)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    labels = _read_labels(spark, data_dir, "toxic").filter(
        ~in_fold(**TOXICITY_HELD_OUT)
    )
    return fit_toxicity(_documents(spark, data_dir), labels)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and add token id checksums. The tokenizer path defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    chunks = pack_documents(
        docs, os.path.join(tokenizer_dir, TOKENIZER_FILE), EOS_TOKEN_ID, CONTEXT_LENGTH
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy_no",
        "token_ids",
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", F.col(column).alias("label"))


def _read_vectors_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)


def _to_predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
