"""Fuzzy matching of words against a lexicon within a bounded edit distance."""

from collections.abc import Iterable
from dataclasses import dataclass

# Pairs of a trie node and the minimum edit distance between its prefix and the input consumed so far.
_State = frozenset[tuple[int, int]]


@dataclass(frozen=True, order=True)
class Match:
    """The closest term and its Levenshtein distance (insertions, deletions and substitutions)."""

    edits: int
    term: str


def max_edit_distance(term: str) -> int:
    """Return a term's edit limit. Short terms must match exactly, as their near matches are mostly ordinary words."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """The intersection of a trie of terms with the Levenshtein automata of those terms.

    The DFA is built lazily: each transition is computed from the trie on first use and cached. After that, matching
    costs one lookup per character, and most words are rejected after three or four.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._allowance = [0]
        self._terms: dict[int, str] = {}
        for term in terms:
            self._insert(term)
        self._alphabet = {symbol for children in self._children for symbol in children}
        self._start = self._settled([(0, 0)])
        self._states = {self._start: self._start}
        self._transitions: dict[tuple[_State, str], _State] = {}

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit limit of ``word``, or None. Ties are broken by code point order."""
        state = self._start
        for character in word:
            # Map all unknown characters to one symbol, so the cache size is bounded by the lexicon, not the input.
            symbol = character if character in self._alphabet else ""
            next_state = self._transitions.get((state, symbol))
            state = self._advance(state, symbol) if next_state is None else next_state
            if not state:
                return None
        candidates = [
            Match(edits, self._terms[node])
            for node, edits in state
            if node in self._terms
        ]
        return min(
            (
                match
                for match in candidates
                if match.edits <= max_edit_distance(match.term)
            ),
            default=None,
        )

    def _insert(self, term: str) -> None:
        path = [0]
        for character in term:
            path.append(
                self._children[path[-1]].setdefault(character, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._allowance.append(0)
        for node in path:
            self._allowance[node] = max(self._allowance[node], max_edit_distance(term))
        self._terms[path[-1]] = term

    def _advance(self, state: _State, character: str) -> _State:
        """Compute and cache the next state, consuming ``character`` as an insertion, match or substitution."""
        moves = [(node, edits + 1) for node, edits in state]
        for node, edits in state:
            moves.extend(
                (child, edits + (symbol != character))
                for symbol, child in self._children[node].items()
            )
        next_state = self._settled(moves)
        self._transitions[state, character] = next_state = self._states.setdefault(
            next_state, next_state
        )
        return next_state

    def _settled(self, moves: list[tuple[int, int]]) -> _State:
        """Return the epsilon closure over deletions, keeping each node's lowest cost within its subtree's edit limit."""
        min_edits: dict[int, int] = {}
        while moves:
            node, edits = moves.pop()
            if edits < min_edits.get(node, self._allowance[node] + 1):
                min_edits[node] = edits
                moves.extend(
                    (child, edits + 1) for child in self._children[node].values()
                )
        return frozenset(min_edits.items())
