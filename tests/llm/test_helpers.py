import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from casewise.llm import arrays
from casewise.llm.corpus import bounded_sample, sample_training_labels
from casewise.llm.spreading import ShardLayout, bucket_key, salted_join
from casewise.storage import create_local_dataframe, materialize_bucketed
from tests.comparison import assert_same_rows
from tests.llm import brute_force, made_up


def test_word_hashes_match_iff_words_are_equal(monkeypatch):
    monkeypatch.setattr(arrays, "RUN_BYTES", 200)
    rng = random.Random(1)
    texts = [text or "" for _, text in made_up.make_edge_case_rows()]
    texts += ["".join(rng.choices("aaaaaaAAb\x00 ", k=300)) for _ in range(200)]

    hashes, counts = arrays.hash_words(pa.array(texts))

    words = [word for text in texts for word in brute_force.tokenize(text)]
    assert list(counts) == [len(brute_force.tokenize(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_skewed_bucket_is_split_across_balanced_shards():
    sizes = np.array([5, 0, 9000, 30, 965])
    buckets = np.repeat(np.arange(5), sizes)
    layout = ShardLayout.of(sizes, largest_shard=1000)

    shards = layout.shard_of(
        buckets, np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
    )

    assert 900 < min(np.bincount(shards)) <= max(np.bincount(shards)) < 1100
    first_shard, n_shards = layout.shards_holding(buckets)
    assert ((first_shard <= shards) & (shards < first_shard + n_shards)).all()


def test_materialize_bucketed_balances_buckets_and_leaves_no_persistent_table(spark):
    parts_df = spark.range(30, numPartitions=1).withColumn(
        "key", bucket_key(F.col("id"), 10)
    )

    bucketed_df = materialize_bucketed(parts_df, "key", 10)

    grouped_df = bucketed_df.groupBy("key").agg(F.max("id").alias("part"))
    assignments = grouped_df.select("part", F.spark_partition_id()).collect()
    assert_same_rows(assignments, [(part, part % 10) for part in range(30)])
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    keys = ["hot"] * 900 + ["cold", "unknown", None]
    skewed_df = create_local_dataframe(
        session, enumerate(keys), "id int, key string"
    ).repartition(2)
    lookup_df = create_local_dataframe(
        session, [("hot", 900), ("cold", 1)], "key string, n_rows bigint"
    )

    joined_df = salted_join(skewed_df, lookup_df, "key", "id")

    ids, partition_ids = zip(
        *joined_df.selectExpr("id", "spark_partition_id()").collect()
    )
    assert sorted(ids) == list(range(901))
    assert max(Counter(partition_ids).values()) < 400


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(
            spark.range(5000, numPartitions=n_partitions), "id", 100
        ).collect()
        for n_partitions in (1, 7)
    )
    assert len(first) == 100 and first == second
    assert bounded_sample(spark.range(100), "id", 100).count() == 100


def test_sample_training_labels_drops_invalid_rows_and_deduplicates(spark):
    labels = [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (4, 2), (None, 1)]
    labels_df = create_local_dataframe(spark, labels, "doc_id bigint, label int")
    assert_same_rows(sample_training_labels(labels_df, 10).collect(), [(1, 1), (2, 0)])
