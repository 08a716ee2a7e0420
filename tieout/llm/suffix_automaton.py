"""A generalised suffix automaton over sequences of word ids.

It accepts every substring of the indexed sequences, using at most two states per word (Blumer et al.,
"Complete Inverted Files for Efficient Text Retrieval and Analysis", 1987).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Suffix automaton rooted at state 0, the empty sequence. Each state represents the suffixes of a substring
    of ``longest`` words that are longer than the longest substring of its suffix ``link``.
    """

    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning one if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: Iterable[int]) -> None:
        """Add a sequence so that the automaton accepts all of its substrings."""
        last = 0
        for word in words:
            if word in self.moves[last]:
                last = self._exact_successor(last, word)
                continue
            state = last
            last = self._new_state({}, 0, self.longest[last] + 1)
            while state >= 0 and word not in self.moves[state]:
                self.moves[state][word] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._exact_successor(state, word)

    def matches(
        self, words: Iterable[int], max_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word, capped at ``max_length`` words."""
        transitions = self.moves
        suffix_links = self.link
        longest = self.longest
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                length = longest[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = min(length + 1, max_length)
                if longest[suffix_links[state]] >= length:
                    state = suffix_links[state]
            yield state, length
