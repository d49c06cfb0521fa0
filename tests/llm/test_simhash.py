import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from casewise.llm import golay, jobs, simhash
from casewise.llm.components import EDGE_SCHEMA, connected_components
from casewise.llm.corpus import read_corpus_table
from casewise.storage import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm import brute_force, made_up


def unsigned_fingerprint(text, shingle_size=3):
    words = brute_force.tokenize(text)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def expected_groups(rows):
    fingerprints = [unsigned_fingerprint(text) for _, text in rows]
    roots = brute_force.find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    members = [
        (doc_id, roots[fingerprint])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    for (doc_id, root), fingerprint in zip(members, fingerprints):
        ids = [
            other_id
            for other_id, other_root in members
            if other_root == root and other_id is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    base_words = made_up.random_prose(rng, 600).split()
    texts = [made_up.random_prose(rng, 80) for _ in range(20)] + [
        "the same text again"
    ] * 40
    for _ in range(40):
        position = rng.randrange(len(base_words))
        texts.append(
            " ".join([*base_words[:position], "changed", *base_words[position + 1 :]])
        )
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, "the same text again"),
        *made_up.make_edge_case_rows(),
    ]


def test_finds_exactly_the_codewords_within_hamming_distance_four():
    shifted = np.arange(1 << golay.INDEX_BITS) << golay.CHECK_BITS
    codewords = shifted | golay.compute_syndromes(shifted)
    words = np.random.default_rng(0).integers(1 << golay.WORD_BITS, size=500)

    word_indices, codeword_indices = golay.find_nearby_codewords(words)

    assert sorted(set(np.bitwise_count(codewords))) == [0, 7, 8, 11, 12, 15, 16, 23]
    is_nearby = np.bitwise_count(words[:, None] ^ codewords) <= 4
    assert sorted(zip(word_indices, codeword_indices)) == list(
        zip(*np.nonzero(is_nearby))
    )
    assert set(np.bincount(word_indices)) == {1, 6}


@pytest.mark.parametrize("original", [0, -1, 0x0123456789ABCDEF, -0x3C5A96F00F1E2D4B])
def test_fingerprints_within_three_bit_flips_share_a_key(original):
    bit_flips = [
        bits for weight in range(4) for bits in combinations(range(64), weight)
    ]
    variants = np.array(
        [
            original ^ to_signed_int64(sum(1 << bit for bit in bits))
            for bits in bit_flips
        ]
    )

    variant_indices, keys = golay.fuzzy_keys(variants)

    assert len(set(variant_indices[np.isin(keys, keys[variant_indices == 0])])) == len(
        bit_flips
    )


def test_key_collisions_are_rare_for_unrelated_fingerprints():
    _, keys = golay.fuzzy_keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, size=10_000)
    )
    assert len(keys) - len(set(keys)) < 20


def test_groups_match_brute_force(spark, rows):
    result = simhash.find_near_duplicate_groups(
        made_up.documents(spark, rows)
    ).collect()

    expected = [
        (doc_id, to_signed_int64(fingerprint), group)
        for doc_id, fingerprint, group in expected_groups(rows)
    ]
    assert_same_rows(result, expected)
    assert max(Counter(group for _, group in {row[1:] for row in result}).values()) > 5


def test_deduplication_keeps_one_full_row_per_group(spark, rows):
    docs = made_up.documents(spark, rows)

    deduplicated_df = simhash.drop_near_duplicates(docs)

    expected = {
        row
        for row, (doc_id, _, group) in zip(rows, expected_groups(rows))
        if doc_id == group
    }
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), list(expected))


def test_deduplication_shuffles_texts_once(spark, sample, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    simhash.drop_near_duplicates(
        read_corpus_table(session, sample, "documents")
    ).explain()

    assert capsys.readouterr().out.count("Exchange") == 2


@pytest.mark.parametrize("max_distance", [1, 3])
def test_tiling_skewed_buckets_preserves_connected_components(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "KEYS_PER_TASK", 3000)
    rng = random.Random(4)
    set_bits = (rng.sample(range(44, 64), 3 + i % 4) for i in range(200))
    fingerprints = {to_signed_int64(sum(1 << bit for bit in bits)) for bits in set_bits}
    df = create_local_dataframe(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )

    edges = simhash.link_fingerprints(df, max_distance, slice_size=4).collect()

    expected = brute_force.find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert brute_force.find_connected_components(fingerprints, edges) == expected


def test_connected_components_handles_chain_and_star_graphs_with_small_tasks(spark):
    rng = random.Random(6)
    chain = rng.sample(range(-60, 60), 120)
    star_edges = [(500, node) for node in range(400, 600) if node != 500]
    pairs = [*zip(chain, chain[1:]), *star_edges, (7000, 900)]
    edges_df = create_local_dataframe(
        spark, [(max(pair), min(pair)) for pair in pairs * 2], EDGE_SCHEMA
    )

    result = connected_components(edges_df, links_per_task=50).collect()

    roots = brute_force.find_connected_components(
        {node for pair in pairs for node in pair}, pairs
    )
    assert sorted(result) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_groups(made_up.documents(spark, []), max_distance=4)


def test_report_matches_brute_force(spark, sample):
    groups = expected_groups(
        brute_force.read_rows(sample, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group) for doc_id, fingerprint, group in groups
    ]
    assert_same_rows(jobs.near_duplicate_report(spark, sample).collect(), expected)
