"""A generalised suffix automaton that accepts every substring of multiple token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton with integer states, where 0 is the empty string (Blumer et al., 1987).

    A state represents the substrings that share the same end positions. ``ends[state]`` lists those
    positions as ``(sequence index, exclusive end offset)``.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state:
                    self.ends[state].append((index, end))
                    state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def suffixes(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the given match, then each shorter match reached by following suffix links."""
        while state:
            yield state, length
            state = self._link[state]
            length = self._longest[state]

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._solid_target(state, token)
        new_state = self._add_state(self._longest[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return the next state for ``token``, cloning it if it also represents longer strings."""
        target = self._moves[state][token]
        max_length = self._longest[state] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._add_state(
            max_length, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone
