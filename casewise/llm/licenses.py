"""Detect licence notices in documents, including reflowed, shortened or filled-in variants."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.corpus import make_text_udf, text_or_empty
from casewise.llm.license_templates import KEY_PHRASES, NOTICES
from casewise.llm.suffix_automaton import Match, SuffixAutomaton

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
_WORD_BYTES = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower())

_SCAN_TYPE = (
    "n_words bigint, spans array<struct<"
    "start: bigint, end: bigint, template: int, label: string, coverage: double>>"
)


@dataclass
class Span:
    """A word range from ``start`` to ``end`` that matches ``covered`` template words in order."""

    start: int
    end: int
    template_end: int
    covered: int


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_BYTES).split()


def chain_matches(matches: Sequence[Match], max_gap: int) -> Iterator[Span]:
    """Merge a template's matches that are in template order and at most ``max_gap`` words apart."""
    span = None
    for start, end, template_ends in matches:
        if (
            span
            and start - span.end <= max_gap
            and template_ends[-1] > span.template_end
        ):
            template_end = next(pos for pos in template_ends if pos > span.template_end)
            span.covered += min(
                end - max(start, span.end), template_end - span.template_end
            )
            span.end, span.template_end = end, template_end
        elif not (span and start < span.end and end - start < span.covered):
            if span:
                yield span
            span = Span(start, end, template_ends[0], end - start)
    if span:
        yield span


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = KEY_PHRASES + NOTICES,
    min_match: int = 6,
    max_gap: int = 12,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``spans``, ``labels`` and ``score`` per document.

    ``templates`` are (label, text) pairs. Matches of at least ``min_match`` words are chained
    across gaps of up to ``max_gap`` words. Templates shorter than ``min_match`` must match in full,
    and each occurrence is a span. A span has zero-based ``start`` and ``end`` word offsets, the
    ``template`` index, its ``label``, and ``coverage``, the fraction of the template matched.

    ``labels`` holds the sorted, distinct labels of spans that reach ``min_coverage``. ``score`` is
    the maximum span coverage, or 0 if there are no spans, as for null and empty texts.
    """
    if min_match < 1:
        raise ValueError("min_match must be at least 1")
    labels = [label for label, _ in templates]
    template_words = [tokenize_words(template.encode()) for _, template in templates]
    automaton = SuffixAutomaton(template_words, min_match)

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = tokenize_words(text)
        return len(words), sorted(
            (
                span.start,
                span.end,
                index,
                labels[index],
                span.covered / len(template_words[index]),
            )
            for index, matches in automaton.maximal_matches(words).items()
            for span in chain_matches(matches, max_gap)
        )

    scan_result = make_text_udf(scan_text, _SCAN_TYPE)(text_or_empty().cast("binary"))
    scanned = docs.select("doc_id", scan_result.alias("found")).select(
        "doc_id", "found.*"
    )
    qualifying_spans = F.filter("spans", lambda span: span["coverage"] >= min_coverage)
    score = F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))
    return scanned.withColumns(
        {"labels": distinct_labels(qualifying_spans), "score": score}
    )


def distinct_labels(spans: Column) -> Column:
    """Return the sorted, distinct labels from an array of spans."""
    return F.sort_array(F.array_distinct(spans["label"]))
