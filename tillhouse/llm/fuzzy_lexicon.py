"""Fuzzy dictionary lookup using Levenshtein automata intersected with a trie.

Each state of the product automaton is the set of trie nodes reachable from the input read so far,
each paired with its minimum edit distance. The automaton is compiled to a DFA once, so a lookup
costs one transition per character regardless of the number of terms, and most words are rejected
after a few characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

_CODE_POINT_BITS = 21
_DEAD, _START = 0, 1


@dataclass(frozen=True, order=True)
class Term:
    """A lowercase dictionary term. If `stem` is set, it also matches as a prefix."""

    text: str
    stem: bool = False

    @property
    def edit_budget(self) -> int:
        """Maximum edit distance allowed: from 0 for short terms up to 2 for long non-stem terms."""
        return 0 if len(self.text) < 4 else 1 if len(self.text) < 9 or self.stem else 2


@dataclass(eq=False)
class _TrieNode:
    budget: int = 0  # maximum edit budget of the terms in this subtree
    children: dict[str, _TrieNode] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    any_ending: _TrieNode | None = (
        None  # self-looping wildcard node entered after a complete stem
    )


_State = frozenset[tuple[_TrieNode, int]]


class FuzzyLexicon:
    """Vectorized matcher that finds each word's closest term within that term's edit budget."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self.terms = tuple(terms)
        states: list[_State] = [
            frozenset(),
            _epsilon_closure([(_build_trie(self.terms), 0)]),
        ]
        state_ids = {state: state_id for state_id, state in enumerate(states)}

        def intern_state(state: _State) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        transitions, default_transitions = {}, []
        for state_id, state in enumerate(states):
            default_transitions.append(intern_state(_next_state(state, None)))
            for char in sorted({char for node, _ in state for char in node.children}):
                transitions[state_id << _CODE_POINT_BITS | ord(char)] = intern_state(
                    _next_state(state, char)
                )
        transitions[np.iinfo(np.int64).max] = _DEAD
        self._moves = np.fromiter(transitions, np.int64)
        self._targets = np.fromiter(transitions.values(), np.int64)
        self._otherwise = np.array(default_transitions, np.int64)
        self._edits, self._term = np.array(
            [self._accepted(state) for state in states]
        ).T

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up the words `code_points[start:end]`, which must all be non-empty.

        Returns the indices of the matching words, the indices of their terms, and the edit
        distances. Ties are resolved in favour of the earliest term.
        """
        final_states = np.full(len(starts), _DEAD)
        active = np.arange(len(starts))
        offsets = starts
        states = np.full(len(starts), _START)
        while len(active):
            keys = states << _CODE_POINT_BITS | code_points[offsets]
            idx = np.searchsorted(self._moves, keys)
            states = np.where(
                self._moves[idx] == keys, self._targets[idx], self._otherwise[states]
            )
            offsets = offsets + 1
            at_end = offsets == ends[active]
            final_states[active[at_end]] = states[at_end]
            remaining = np.flatnonzero(~at_end & (states != _DEAD))
            active = active[remaining]
            offsets = offsets[remaining]
            states = states[remaining]
        matched = np.flatnonzero(self._term[final_states] >= 0)
        return (
            matched,
            self._term[final_states[matched]],
            self._edits[final_states[matched]],
        )

    def _accepted(self, state: _State) -> tuple[int, int]:
        candidates = (
            (edits, term_idx) for node, edits in state for term_idx in node.terms
        )
        return min(
            (x for x in candidates if x[0] <= self.terms[x[1]].edit_budget),
            default=(0, -1),
        )


def _build_trie(terms: Sequence[Term]) -> _TrieNode:
    root = _TrieNode()
    for term_idx, term in enumerate(terms):
        path = [root]
        for char in term.text:
            path.append(path[-1].children.setdefault(char, _TrieNode()))
        if term.stem:
            wildcard = path[-1].any_ending or _TrieNode()
            path[-1].any_ending = wildcard.any_ending = wildcard
            path.append(wildcard)
        path[-1].terms.append(term_idx)
        for node in path:
            node.budget = max(node.budget, term.edit_budget)
    return root


def _next_state(state: _State, char: str | None) -> _State:
    """Return the state after consuming `char`; None means any character with no outgoing edge."""
    successors = []
    for node, edits in state:
        successors.append((node, edits + (node.any_ending is not node)))
        successors += [
            (child, edits + (label != char)) for label, child in node.children.items()
        ]
    return _epsilon_closure(successors)


def _epsilon_closure(stack: list[tuple[_TrieNode, int]]) -> _State:
    """Add the nodes reachable without consuming input, through deletions or a completed stem."""
    min_edits: dict[_TrieNode, int] = {}
    while stack:
        node, edits = stack.pop()
        if edits < min_edits.get(node, node.budget + 1):
            min_edits[node] = edits
            if edits < node.budget:
                stack += [(child, edits + 1) for child in node.children.values()]
            if node.any_ending:
                stack.append((node.any_ending, edits))
    return frozenset(min_edits.items())
