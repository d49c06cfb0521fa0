"""A generalised suffix automaton that indexes all contiguous word sequences in the templates."""

from collections.abc import Hashable, Iterator, Sequence
from itertools import compress
from typing import NamedTuple

ROOT = 0


class Match(NamedTuple):
    """A word span ``[start, end)`` in a text and the end offsets of its matches in a template."""

    start: int
    end: int
    template_ends: list[int]


class SuffixAutomaton:
    """Finds a text's longest matches against multiple templates in a single pass.

    A match is reported if it has at least ``min_match`` words or covers an entire shorter template.
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]], min_match: int):
        self._moves = [{}]
        self._links = [None]
        self._lengths = [0]
        for template in templates:
            state = ROOT
            for word in template:
                state = self._extend(state, word)
        self._needed = [min(min_match, len(template)) for template in templates]
        self._places = self._locate(templates)

    def matching_statistics(
        self, words: Sequence[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(position, length, state)`` for the longest match ending at each known word."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state, length, prev_pos = ROOT, 0, -1
        for pos in compress(
            range(len(words)), map(transitions[ROOT].__contains__, words)
        ):
            if pos != prev_pos + 1:
                state, length = ROOT, 0
            while words[pos] not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][words[pos]]
            length = length + 1
            prev_pos = pos
            yield pos, length, state

    def maximal_matches(self, words: Sequence[Hashable]) -> dict[int, list[Match]]:
        """Return the matches that cannot be extended, keyed by template index, in text order."""
        matches_by_template = {}
        for pos, length, state in self.matching_statistics(words):
            for template_idx, (max_length, template_ends) in self._places[
                state
            ].items():
                if (match_length := min(length, max_length)) >= self._needed[
                    template_idx
                ]:
                    matches = matches_by_template.setdefault(template_idx, [])
                    if matches and matches[-1].start == pos + 1 - match_length:
                        matches.pop()
                    matches.append(
                        Match(pos + 1 - match_length, pos + 1, template_ends)
                    )
        return matches_by_template

    def _new_state(self, transitions: dict, link: int, length: int) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _extend(self, last: int, word: Hashable) -> int:
        """Extend the template prefix at state ``last`` by one word and return its state."""
        if word in self._moves[last]:
            return self._exact_target(last, word)
        new_state = self._new_state({}, ROOT, self._lengths[last] + 1)
        while last is not None and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._links[last]
        if last is not None:
            self._links[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, state: int, word: Hashable) -> int:
        """Return a transition's target state, cloning it if it also represents longer sequences."""
        target = self._moves[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._new_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state is not None and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _locate(self, templates: Sequence[Sequence[Hashable]]) -> list[dict]:
        """Index the length and end offsets of each state's longest suffix in each template."""
        occurrences = [{} for _ in self._moves]
        for template_idx, template in enumerate(templates):
            prefix_state = ROOT
            for end, word in enumerate(template, start=1):
                state = prefix_state = self._moves[prefix_state][word]
                while self._lengths[state] >= self._needed[template_idx]:
                    occurrences[state].setdefault(
                        template_idx, (self._lengths[state], [])
                    )[1].append(end)
                    state = self._links[state]
        for state in sorted(range(1, len(occurrences)), key=self._lengths.__getitem__):
            occurrences[state] = occurrences[self._links[state]] | occurrences[state]
        return occurrences
