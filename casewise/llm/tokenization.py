"""Encode text to token ids on executors using a ``tokenizers`` file."""

import json
from collections.abc import Callable

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Split pattern of the byte-level pre-tokenizer. The group avoids backtracking for most matches.
BYTE_LEVEL_SPLIT = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in a byte-level vocabulary. The rest are mapped from U+0100 upwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[str], np.ndarray]:
    """Return an executor-side function that encodes a full text without adding special tokens.

    The file is read on the driver and broadcast, so executors need no local copy. Plain byte-level
    BPE runs on ``tiktoken``, which produces the same ids about nine times as fast.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    tiktoken_bc = spark.sparkContext.broadcast(
        _to_tiktoken_encoding(json.loads(tokenizer.to_str()))
    )

    def encode_fallback(text: str) -> np.ndarray:
        return np.array(
            tokenizer_bc.value.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def encode(text: str) -> np.ndarray:
        try:
            return tiktoken_bc.value.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million spaces.
            return encode_fallback(text)

    return encode if tiktoken_bc.value else encode_fallback


def _to_tiktoken_encoding(spec: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer spec to an equivalent ``tiktoken`` encoding, or None if unsupported."""
    if not _is_plain_byte_level_bpe(spec):
        return None
    non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    to_latin_1 = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(to_latin_1).encode("latin-1"): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _is_plain_byte_level_bpe(spec: dict) -> bool:
    """Return whether the tokenizer only splits and merges, with ids increasing in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return False
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer["add_prefix_space"],
        model["dropout"],
    ]
    unsupported_options += [
        model["continuing_subword_prefix"],
        model["end_of_word_suffix"],
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [token["single_word"], token["lstrip"], token["rstrip"]]
    merge_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in spec["added_tokens"]
    }
    return (
        not any(unsupported_options)
        and merge_ids == sorted(set(merge_ids))
        and len(regular_tokens) == 256 + len(merge_ids)
    )
