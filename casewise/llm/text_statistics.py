"""Language-agnostic statistics for distinguishing prose from low-quality text."""

import unicodedata
from collections import Counter
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from casewise.llm.corpus import make_text_udf, text_or_empty

SENTENCE_ENDS = tuple(".!?…。\"'”")
PROSE_PUNCTUATION = ".,;:?'\"()-–—’“”«»¿、。"

# Count distinct words per segment of this length; otherwise every long text would look repetitive.
SEGMENT_WORDS = 200

LOWER, UPPER, DIGIT, SPACE, MARK, SYMBOL = range(6)


class TextStatistics(NamedTuple):
    """Text quality metrics, all 0 for a text with no words. Character ratios exclude whitespace."""

    n_words: float = 0.0
    mean_word_length: float = 0.0
    words_per_line: float = 0.0
    letter_share: float = 0.0
    capital_share: float = 0.0
    digit_share: float = 0.0
    punctuation_share: float = 0.0
    symbol_share: float = 0.0
    plain_word_share: float = 0.0
    distinct_word_share: float = 0.0
    top_word_share: float = 0.0
    stutter_share: float = 0.0
    repeated_trigram_share: float = 0.0
    repeated_line_share: float = 0.0
    finished_line_share: float = 0.0


STATISTICS = TextStatistics._fields


def _classify_character(character: str) -> int:
    if character.isupper():
        return UPPER
    if unicodedata.category(character)[0] in "LM":
        return LOWER
    if character.isdigit():
        return DIGIT
    if character.isspace():
        return SPACE
    return MARK if character in PROSE_PUNCTUATION else SYMBOL


# Code points beyond the Basic Multilingual Plane are clipped to its last entry, which is a symbol.
_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code_point)) for code_point in range(0x10000)], np.uint8
)


def measure(text: str) -> TextStatistics:
    words = text.split()
    if not words:
        return TextStatistics()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    class_counts = np.bincount(
        _CHARACTER_CLASSES.take(code_points, mode="clip"), minlength=SYMBOL + 1
    ).tolist()
    non_space_count = len(text) - class_counts[SPACE]
    lines = [stripped for line in text.split("\n") if (stripped := line.strip())]
    segments = (
        words[i : i + SEGMENT_WORDS] for i in range(0, len(words), SEGMENT_WORDS)
    )
    num_trigrams = max(len(words) - 2, 0)
    num_distinct_trigrams = len(set(zip(words, words[1:], words[2:])))
    return TextStatistics(
        n_words=len(words),
        mean_word_length=non_space_count / len(words),
        words_per_line=len(words) / len(lines),
        letter_share=(class_counts[LOWER] + class_counts[UPPER]) / non_space_count,
        capital_share=class_counts[UPPER] / non_space_count,
        digit_share=class_counts[DIGIT] / non_space_count,
        punctuation_share=class_counts[MARK] / non_space_count,
        symbol_share=class_counts[SYMBOL] / non_space_count,
        plain_word_share=sum(map(str.isalpha, words)) / len(words),
        distinct_word_share=sum(len(set(segment)) for segment in segments) / len(words),
        top_word_share=max(Counter(words).values()) / len(words),
        stutter_share=sum(map(eq, words, words[1:])) / len(words),
        repeated_trigram_share=(num_trigrams - num_distinct_trigrams)
        / max(num_trigrams, 1),
        repeated_line_share=1 - len(set(lines)) / len(lines),
        finished_line_share=sum(line.endswith(SENTENCE_ENDS) for line in lines)
        / len(lines),
    )


def compute_text_statistics(docs_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each document's ``keep_cols`` plus one column per metric in ``STATISTICS``."""
    stats = make_text_udf(measure, ", ".join(f"{name} double" for name in STATISTICS))(
        text_or_empty()
    )
    return docs_df.select(*keep_cols, stats.alias("measured")).select(
        *keep_cols, "measured.*"
    )
