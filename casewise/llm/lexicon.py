"""Match a weighted lexicon of words and phrases against potentially obfuscated text."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Cyrillic and Greek homoglyphs of Latin letters, uppercase before lowercase.
HOMOGLYPHS = str.maketrans(
    "АВЕЅІЈКМНОРСТУХ" "асԁеһіјкӏморԛѕԝху" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "αεικνορτυχ",
    "ABESIJKMHOPCTYX" "acdehijklmopqswxy" "ABEZHIKMNOPTYX" "aeikvoptux",
)

# Leetspeak substitutions: digits and symbols used in place of letters.
DIGIT_LETTERS = str.maketrans("0134578", "oieastb")
SIGN_LETTERS = str.maketrans("@$!", "asi")

# Match one or two of @ and $ next to a letter, or ! between letters; otherwise they are punctuation.
_SIGNS_IN_WORDS = re.compile(
    r"[@$!](?:(?<=\w[@$])[@$]?(?![@$])|(?<=[@$])(?<![@$].)[@$]?(?=\w)|(?<=\w!)(?=\w))"
)


class _CharacterNormalizationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf":
            normalized = ""
        elif category[0] in "LMN":
            normalized = (
                character.translate(HOMOGLYPHS).casefold().translate(HOMOGLYPHS)
            )
        else:
            normalized = " "
        self[code_point] = normalized.translate(DIGIT_LETTERS)
        return self[code_point]


_NORMALIZATION_TABLE = _CharacterNormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into normalized words.

    Normalizes case, styled and full-width letters, homoglyphs and leetspeak, and removes invisible
    characters. Accents are preserved because they distinguish words in most languages.
    """
    text = unicodedata.normalize("NFKC", text)
    text = _SIGNS_IN_WORDS.sub(lambda match: match[0].translate(SIGN_LETTERS), text)
    return text.translate(_NORMALIZATION_TABLE).split()


def normalize_phrase(phrase: str) -> str:
    return " ".join(normalize_words(phrase))


class LexiconMatcher:
    """Whole-word matcher using one Aho-Corasick automaton for all terms and exception phrases."""

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str]):
        entries = [*sorted(weights.items()), *((phrase, None) for phrase in exceptions)]
        # "1" normalizes to "i" but can also mean "l". Exact spellings go last to override variants.
        patterns = [
            (normalize_phrase(term).replace("l", "i"), term, weight)
            for term, weight in entries
        ]
        patterns += [(normalize_phrase(term), term, weight) for term, weight in entries]
        self._automaton = ahocorasick.Automaton()
        for pattern, term, weight in patterns:
            if pattern:
                self._automaton.add_word(f" {pattern} ", (len(pattern), term, weight))
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[int, float, list[str]]:
        """Return the word count, the total weight of all matches, and the distinct matched terms.

        Matches fully covered by exception phrases are ignored.
        """
        words = normalize_words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        hits, exception_offsets = [], set()
        for end, (length, term, weight) in matches:
            if weight is None:
                exception_offsets.update(range(end - length, end))
            else:
                hits.append((range(end - length, end), term, weight))
        valid_hits = [
            (term, weight)
            for span, term, weight in hits
            if not exception_offsets.issuperset(span)
        ]
        terms = sorted({term for term, _ in valid_hits})
        return len(words), sum((weight for _, weight in valid_hits), 0.0), terms
