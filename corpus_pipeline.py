"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its
result is written to Parquet, so losing an executor never forces an earlier stage to be recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm import jobs
from casewise.llm.corpus import read_corpus_table
from casewise.llm.line_dedup import drop_duplicate_lines
from casewise.llm.mixing import mix_sources
from casewise.llm.simhash import drop_near_duplicates
from casewise.llm.toxicity import drop_toxic
from casewise.session import build_session
from casewise.storage import Folder, create_temp_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(
        docs, jobs.train_toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop boilerplate lines and recompute ``n_chars``. Documents are kept even if left empty."""
    return drop_duplicate_lines(docs, **jobs.LINE_DEDUP_PARAMS).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, **jobs.NEAR_DEDUP_PARAMS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the source mixture into shuffled shards, with one row per sampled document copy.

    Copies keep their document ID. Documents without words are excluded; null is a separate source.
    """
    return mix_sources(docs, jobs.MIX_RECIPE).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed chunks with token IDs. ``copy_no`` distinguishes document copies."""
    return jobs.pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes to its own subdirectory of ``output_dir`` (by default, a temporary directory).
    """
    folder = Folder(spark, output_dir) if output_dir else create_temp_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (folder / name).write(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir)
