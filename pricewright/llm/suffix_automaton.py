"""Suffix automaton over word sequences (Blumer et al., 1985), with matching statistics."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts exactly the contiguous word sequences in its reference passages.

    State 0 is the initial state. ``edges[s]`` maps a word to the next state, ``lengths[s]`` is the
    length of the longest sequence that ends in state ``s``, and ``links[s]`` is its suffix link.
    """

    edges: list[dict]
    links: list[int]
    lengths: list[int]

    @classmethod
    def of(cls, passages: Iterable[Iterable[Hashable]]) -> SuffixAutomaton:
        """Build the automaton in linear time.

        A ``None`` sentinel terminates each passage so that matches cannot cross passages.
        """
        edges, links, lengths, last = [{}], [-1], [0], 0
        for word in (word for passage in passages for word in (*passage, None)):
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = links[last] = edges[state][word]
            if lengths[target] > lengths[state] + 1:
                clone = len(edges)
                edges.append(edges[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                links[target] = links[last] = clone
                while state >= 0 and edges[state][word] == target:
                    edges[state][word] = clone
                    state = links[state]
        return cls(edges, links, lengths)

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return the length of the longest match ending at each word."""
        edges, links, lengths = self
        state, length, match_lengths = 0, 0, []
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                length = lengths[state]
            state = edges[state].get(word, 0)
            length = length + 1 if state else 0
            match_lengths.append(length)
        return match_lengths
