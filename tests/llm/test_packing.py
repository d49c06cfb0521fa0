import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from casewise.llm import bm25, jobs, packing
from casewise.llm.tokenization import broadcast_encoder
from casewise.storage import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm import brute_force, made_up


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def assemble_sequences(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, tokenizer_file, name):
    rng = random.Random(1)
    fragments = [*" \n\t\r  'aZ9é.漢\U0001f600́", "'s", "'ll", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        "".join(chr(rng.randrange(0xD000)) for _ in range(50)) for _ in range(300)
    ]
    texts += [*made_up.EDGE_CASE_TEXTS[1:], " " * 1_100_000 + "end"]
    path = str(Path(tokenizer_file).with_name(name))

    encode = broadcast_encoder(spark, path)
    tokenizer = Tokenizer.from_file(path)

    for text in texts:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_shard_bm25_scores_use_corpus_wide_statistics(spark):
    rng = random.Random(2)
    texts = ["", *(made_up.random_prose(rng, rng.randint(1, 15)) for _ in range(79))]
    statistics = packing.compute_corpus_statistics(
        made_up.documents(spark, list(enumerate(texts)))
    )

    shard = pa.chunked_array([texts[:50]])
    index = bm25.ShardIndex(shard, statistics.slot_weights, statistics.mean_length)

    term_freqs = [Counter(brute_force.tokenize(text)) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def score_term(term, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return idf * 2.2 * tf[term] / (tf[term] + length_norm)

    for seed in range(50):
        expected = [
            sum(score_term(term, tf) for term in term_freqs[seed])
            for tf in term_freqs[:50]
        ]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-5)


def test_top_unused_neighbours_fill_window_and_overflow_seeds_next_window():
    scores = {0: [9, 1, 5, 5, 0], 3: [9, 2, 9, 9, 3]}
    sizes = np.array([4, 2, 3, 5, 6])
    first_copies = np.zeros(5, int)

    pieces = packing.fill_windows(
        sizes, first_copies, lambda seed: np.array(scores[seed]), 10
    )

    assert list(pieces) == [
        (0, 0, 4),
        (2, 0, 3),
        (3, 0, 3),
        (3, 3, 2),
        (4, 0, 6),
        (1, 0, 2),
    ]


def test_packing_round_trips_edge_case_documents_across_shards(
    spark, tokenizer_file, encode
):
    rng = random.Random(3)
    rows = [
        (i, made_up.random_prose(rng, 60) if i % 3 else "a hot copy")
        for i in range(150)
    ]
    rows += made_up.make_edge_case_rows()

    docs_df = made_up.documents(spark, rows)
    pieces = packing.pack_documents(
        docs_df, tokenizer_file, 1, 256, shard_bytes=20_000
    ).collect()

    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = reconstructed[piece.doc_id, piece.doc_tokens, piece.copy_no]
        assert (
            piece.start == len(ids)
            and piece.length == len(decode_token_ids(piece.token_ids)) > 0
        )
        ids += decode_token_ids(piece.token_ids)
    expected = Counter(
        (doc_id, len(ids := encode(text)), *ids) for doc_id, text in rows
    )
    assert Counter((*key[:2], *ids) for key, ids in reconstructed.items()) == expected

    lengths = {
        seq_id: sum(piece.length for piece in seq)
        for seq_id, seq in assemble_sequences(pieces).items()
    }
    shards = {seq_id >> packing.SEQUENCE_BITS for seq_id in lengths}
    assert max(lengths.values()) == 256
    assert sum(length < 256 for length in lengths.values()) <= len(shards) > 3


def test_packing_groups_by_topic_and_separates_duplicates(spark, tokenizer_file):
    rng = random.Random(4)
    topics = [
        [f"{made_up.random_word(rng)}{topic}" for _ in range(30)] for topic in "abcde"
    ]
    rows = [(i, " ".join(rng.choices(topics[i % 5], k=10))) for i in range(200)] * 2

    pieces_df = packing.pack_documents(
        made_up.documents(spark, rows), tokenizer_file, 1, 128
    )

    seq_doc_ids = [
        [piece.doc_id for piece in seq]
        for seq in assemble_sequences(pieces_df.collect()).values()
    ]
    assert sum(len({i % 5 for i in ids}) == 1 for ids in seq_doc_ids) > 0.9 * len(
        seq_doc_ids
    )
    assert sum(len(set(ids)) < len(ids) for ids in seq_doc_ids) <= 1


def test_packing_is_independent_of_row_order(spark, tokenizer_file):
    rows = [(i, f"tied text {i % 7}") for i in range(90)]

    first, second = (
        packing.pack_documents(
            docs_df, tokenizer_file, 1, 16, shard_bytes=5000
        ).collect()
        for docs_df in (
            made_up.documents(spark, rows),
            create_local_dataframe(spark, rows[::-1], "doc_id bigint, text string"),
        )
    )

    assert_same_rows(first, second)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [(1, 2, [7]), (1, 0, [5, 6]), (2, 0, [70_000, 2, 3, 4])]
    rows = [
        (seq_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for seq_id, offset, ids in pieces
    ]
    schema = "sequence_id bigint, offset bigint, length bigint, token_ids binary"

    result = packing.assemble_sequences(
        create_local_dataframe(spark, rows, schema), 300, window=6
    ).collect()

    assert sorted(
        (seq_id, length, decode_token_ids(data)) for seq_id, length, data in result
    ) == [
        (1, 3, [5, 6, 7, 300, 300, 300]),
        (2, 4, [70_000, 2, 3, 4]),
    ]


def test_report_checksums_match_reference_token_ids(spark, sample, encode):
    rows = brute_force.read_rows(sample, "documents", "doc_id", "text")
    token_ids = {doc_id: np.array(encode(text), "<u4") for doc_id, text in rows}

    pieces = jobs.packed_pieces(spark, sample).collect()

    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len(assemble_sequences(pieces)) == math.ceil(total_tokens / 2048)
