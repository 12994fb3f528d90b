"""Fuzzy matching of words against a lexicon.

The lexicon is stored as a trie. Its product with the Levenshtein automaton (Schulz and Mihov, "Fast String Correction
with Levenshtein Automata", 2002) is determinized lazily, so matching costs one lookup per character regardless of
lexicon size, and most words are rejected after two or three characters.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Suffix that marks a term as a stem, which matches any word with that prefix.
STEM_MARKER = "-"

# Soft hyphen and zero-width characters, which can appear inside a word without being rendered.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Combining accents.
COMBINING_MARKS = "\u0300-\u036f"

# Alphanumeric tokens, including the marks and symbols that can be used to obfuscate them.
WORD_PATTERN = re.compile(
    rf"[$@]?[^\W_]++(?:[$@!*{COMBINING_MARKS}{INVISIBLE_CHARS}]++[^\W_]++)*+[{COMBINING_MARKS}]*+"
)

# Maps leetspeak digits and symbols to letters, and removes invisible characters.
DEOBFUSCATION_TABLE = str.maketrans("013457$@!", "oieastsai", INVISIBLE_CHARS)
REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")

# The DFA cache is cleared once it exceeds this many transitions.
MAX_TRANSITIONS = 200_000


def plain_form(word: str) -> str:
    """Normalize a word: lowercase it, undo leetspeak, and collapse runs of three or more equal characters to one."""
    word = unicodedata.normalize("NFKC", word).lower()
    if not word.isalpha() and not word.isdigit():
        word = word.translate(DEOBFUSCATION_TABLE)
    return REPEATED_CHAR_PATTERN.sub(r"\1", word)


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms and stems must match exactly to avoid false positives."""
    return (
        0 if term.endswith(STEM_MARKER) or len(term) < 5 else 1 if len(term) < 9 else 2
    )


class Match(NamedTuple):
    edits: int
    term: str


@dataclass(eq=False)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    stem: _TrieNode | None = None
    most_edits: int = 0


class _NfaState(NamedTuple):
    """A trie node, the number of edits used to reach it, and the pending character (``owed``) of a transposition."""

    node: _TrieNode
    edits: int
    owed: str = ""


@dataclass(eq=False)
class _DfaState:
    positions: frozenset[_NfaState]
    match: Match | None
    transitions: dict[str, _DfaState] = field(default_factory=dict)


def _successors(state: _NfaState, char: str, allow_edits: bool) -> Iterator[_NfaState]:
    node, edits, pending_char = state
    if pending_char:
        if char == pending_char:
            yield _NfaState(node, edits)
        return
    if node.stem is node:
        yield state
    if char in node.children:
        yield _NfaState(node.children[char], edits)
    if allow_edits and edits < node.most_edits:
        yield _NfaState(node, edits + 1)
        for expected, child in node.children.items():
            yield _NfaState(child, edits + 1)
            if char in child.children:
                yield _NfaState(child.children[char], edits + 1, expected)


def _epsilon_closure(state: _NfaState) -> Iterator[_NfaState]:
    """Yield the state and those reachable without input (deletions and stems), within each subtree's edit limit."""
    node, edits, pending_char = state
    if edits <= node.most_edits:
        yield state
        if node.stem and not edits:
            yield _NfaState(node.stem, 0)
        if not pending_char:
            for child in node.children.values():
                yield from _epsilon_closure(_NfaState(child, edits + 1))


class LexiconAutomaton:
    """Matches a word to the closest term within `allowed_edits`. The first character must match exactly.

    An edit is an insertion, deletion, substitution or adjacent transposition. Matches are ranked by fewest edits, then
    by longest term.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        for term in terms:
            self._insert(term)
        self._forget()

    def _insert(self, term: str) -> None:
        node = self._root
        for char in term.removesuffix(STEM_MARKER):
            node = node.children.setdefault(char, _TrieNode())
            node.most_edits = max(node.most_edits, allowed_edits(term))
        if term.endswith(STEM_MARKER):
            node.stem = _TrieNode(term=term)
            node.stem.stem = node.stem
        else:
            node.term = term

    def _forget(self) -> None:
        self._start = _DfaState(frozenset({_NfaState(self._root, 0)}), None)
        self._states: dict[frozenset[_NfaState], _DfaState] = {}
        self._transitions = 0

    def _follow(self, state: _DfaState, char: str) -> _DfaState:
        successors = (
            dst
            for src in state.positions
            for dst in _successors(src, char, state is not self._start)
        )
        nfa_states = frozenset(
            reachable
            for successor in successors
            for reachable in _epsilon_closure(successor)
        )
        if nfa_states not in self._states:
            matches = (
                Match(edits, node.term)
                for node, edits, pending_char in nfa_states
                if node.term and not pending_char and edits <= allowed_edits(node.term)
            )
            best_match = min(
                matches,
                key=lambda match: (match.edits, -len(match.term), match.term),
                default=None,
            )
            self._states[nfa_states] = _DfaState(nfa_states, best_match)
        self._transitions += 1
        return state.transitions.setdefault(char, self._states[nfa_states])

    def match(self, word: str) -> Match | None:
        if self._transitions > MAX_TRANSITIONS:
            self._forget()
        state = self._start
        for char in word:
            state = state.transitions.get(char) or self._follow(state, char)
            if not state.positions:
                return None
        return state.match
