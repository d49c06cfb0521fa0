import random
import re

import pytest

from casewise.llm import jobs
from casewise.llm.license_templates import KEY_PHRASES, NOTICES
from casewise.llm.licenses import scan_licenses
from casewise.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_same_rows
from tests.llm import brute_force, made_up
from tests.made_up import write_rows

MIT = max((notice for label, notice in NOTICES if label == "mit"), key=len).split()


def find_match_ends(template, pattern):
    return [
        end
        for end in range(len(pattern), len(template) + 1)
        if template[:end].endswith(pattern)
    ]


def expected_key_phrase_stats(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute_force.lower(text))
    matches = [
        (pos, label)
        for label, phrase in KEY_PHRASES
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


@pytest.mark.parametrize("seed", range(40))
def test_suffix_automaton_matches_brute_force(seed):
    rng = random.Random(seed)
    templates = ["".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(4)]
    templates += ["", templates[0], templates[1][1:]]
    text = "".join(rng.choices("abcabcabcx", k=80))

    automaton = SuffixAutomaton(templates, min_match=3)

    lengths = {pos: length for pos, length, _ in automaton.matching_statistics(text)}
    for end in range(1, len(text) + 1):
        start = next(
            pos for pos in range(end + 1) if any(text[pos:end] in t for t in templates)
        )
        assert lengths.get(end - 1, 0) == end - start
    matches = automaton.maximal_matches(text)
    for template_id, template in enumerate(templates):
        expected = [
            (start, end, find_match_ends(template, text[start:end]))
            for start in range(len(text))
            for end in range(start + max(min(3, len(template)), 1), len(text) + 1)
            if text[start:end] in template
            if start == 0 or text[start - 1 : end] not in template
            if end == len(text) or text[start : end + 1] not in template
        ]
        assert matches.get(template_id, []) == expected


def test_matches_chain_across_edits_but_not_large_gaps_or_reordering(spark):
    # The notice is deliberately altered: commented out, edited, split, reordered and truncated.
    filler = made_up.random_prose(random.Random(1), 50).split()
    texts = [
        ["/*", *(f"{word.upper()}\n *" for word in MIT)],
        [*filler, *MIT[:20], "kindly", "note", *MIT[24:], *filler],
        [*MIT[:30], *filler, *MIT[30:60], *filler, *MIT[60:]],
        [*MIT[60:], *MIT[30:60], *MIT[:30]],
        MIT[:5],
        MIT + MIT,
    ]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]

    complete, edited, fragmented, reordered, truncated, duplicated = sorted(
        scan_licenses(
            made_up.documents(spark, rows), [("mit", " ".join(MIT))]
        ).collect()
    )

    assert (complete.labels, complete.score) == (["mit"], 1.0)
    (span,) = edited.spans
    assert (span.start, span.end) == (50, edited.n_words - 50)
    assert span.coverage == pytest.approx(
        1 - 4 / complete.n_words
    ) and edited.labels == ["mit"]
    for row in (fragmented, reordered):
        assert (len(row.spans), row.labels) == (3, [])
        assert 0.3 < row.score < 0.4
    assert (truncated.spans, truncated.score) == ([], 0.0)
    assert [span.coverage for span in duplicated.spans] == [1.0, 1.0]


def test_every_template_matches_its_own_text(spark):
    rows = [(i, notice) for i, (_, notice) in enumerate(NOTICES)]

    result = sorted(scan_licenses(made_up.documents(spark, rows)).collect())

    assert all(
        label in row.labels and row.score == 1
        for row, (label, _) in zip(result, NOTICES)
    )


def test_reports_all_overlapping_matches_of_short_template(spark):
    docs_df = made_up.documents(spark, [(1, "ho ho ho ho")])
    (row,) = scan_licenses(docs_df, [("laugh", "ho ho")]).collect()
    assert [span.start for span in row.spans] == [0, 1, 2]


def test_report_matches_brute_force_on_sample_and_edge_cases(spark, sample, tmp_path):
    rows = (
        brute_force.read_rows(sample, "documents", "doc_id", "text")
        + made_up.make_edge_case_rows()
    )
    rows += [
        (-1, "CC-BY cc cc_by CC\nBY, All rights; RESERVED!"),
        (-2, "all rights reservedé cc by general public licenses all all rights"),
        (-3, "Under the GNU Lesser General Public License or the MIT license."),
    ]
    write_rows(
        tmp_path / "documents.parquet", {"doc_id": "int64", "text": "string"}, rows
    )

    report = jobs.license_report(spark, str(tmp_path)).collect()

    assert_same_rows(
        [row[:6] for row in report], [expected_key_phrase_stats(*row) for row in rows]
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1.0 if row.labels else 0.0)
    assert next(row.labels for row in report if row.doc_id == -3) == "gpl,lgpl,mit"
