"""Deterministic finite automaton (DFA) for a BPE merge list (Berglund, Martens and van der Merwe, CIAA 2024).

Its arcs are labelled with tokens, and it accepts exactly the token sequences that the merges can produce.
Construction starts from one state with a self-loop for each base symbol. Each merge `u v -> w` then

1. adds an arc `w` alongside every arc `u`, pointing to the target state of `v`, and
2. redirects the arcs `u` to a new copy of their target state that has no arc `v` (nor `w`, if `u` is `v`).

All arcs with the same label share a target state, so the transition table only records which arcs are missing.
Its columns are ordered so that a token is adjacent to the tokens later derived from it. Each merge then removes
one contiguous run of columns, so a table with billions of cells fits in a few megabytes when stored as runs.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from orderloom.llm.ragged import list_sums, lengths_to_offsets

NO_TOKEN = -1
MIN_VECTORIZED_WORDS = 16

Merge = tuple[int, int, int]
SymbolSequence = tuple[int, ...]


@dataclass(frozen=True)
class LabelTrie:
    """Trie for prefix-matching arc labels against the input. Its table rows overlap to save space."""

    row_start: np.ndarray
    cells: np.ndarray
    parent: np.ndarray
    longest_label: np.ndarray
    shorter_label: np.ndarray

    @classmethod
    def of(
        cls,
        token_symbols: Mapping[int, SymbolSequence],
        symbol_count: int,
        token_count: int,
    ) -> LabelTrie:
        children: list[dict[int, int]] = [{}]
        parent, label_by_node = [NO_TOKEN], {}
        for token, symbols in token_symbols.items():
            node = 0
            for symbol in symbols:
                if symbol not in children[node]:
                    children[node][symbol] = len(children)
                    children.append({})
                    parent.append(node)
                node = children[node][symbol]
            label_by_node[node] = token
        padding = [0] * (symbol_count + 1)
        cells, row_start, longest = list(padding), [], [NO_TOKEN]
        for row in children:
            first, last = min(row, default=0), max(row, default=-1)
            row_start.append(len(cells) - first)
            cells += [row.get(symbol, 0) for symbol in range(first, last + 1)]
        for node in range(1, len(children)):
            longest.append(label_by_node.get(node, longest[parent[node]]))
        shorter = np.full(token_count + 1, NO_TOKEN)
        shorter[list(label_by_node.values())] = [
            longest[parent[node]] for node in label_by_node
        ]
        return cls(
            *(
                np.array(table, np.int32)
                for table in (row_start, cells + padding, parent, longest, shorter)
            )
        )

    def longest_at(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest label starting at each position. The last symbol must not occur in any label."""
        deepest = np.zeros(len(symbols), np.int32)
        pos = np.arange(len(symbols))
        node = deepest.copy()
        depth = 0
        while len(pos):
            child = self.cells[self.row_start[node] + symbols[depth:][pos]]
            matched = np.flatnonzero(self.parent[child] == node)
            pos = pos[matched]
            node = child[matched]
            depth = depth + 1
            deepest[pos] = node
        return self.longest_label[deepest]


@dataclass(frozen=True)
class TokenAutomaton:
    """BPE tokenization DFA. Token-indexed arrays have an extra entry for `NO_TOKEN`, which targets the start state."""

    target_row: np.ndarray
    column: np.ndarray
    missing_runs: np.ndarray
    label_length: np.ndarray
    labels: LabelTrie
    stop_symbol: int

    @classmethod
    def compile(
        cls, alphabet: Sequence[int], merges: Sequence[Merge]
    ) -> TokenAutomaton:
        """Build the automaton from (left, right, merged) triples, where symbol s maps to token `alphabet[s]`."""
        token_symbols = _expand_tokens(alphabet, merges)
        width = max(token_symbols) + 1
        column, run_lengths = _arrange_columns(alphabet, merges, width)
        rows = [array("i")]
        target = dict.fromkeys(alphabet, 0)
        for (left, right, merged), run_length in zip(merges, run_lengths):
            can_merge = (
                left in target
                and right in target
                and bisect_right(rows[target[left]], column[right]) % 2 == 0
            )
            if can_merge:
                target[merged] = target[right]
                rows.append(
                    _merge_run(
                        rows[target[left]], column[right], column[right] + run_length
                    )
                )
                target[left] = len(rows) - 1

        cell_type = np.min_scalar_type(len(rows) * width)
        target_row = np.zeros(width + 1, cell_type)
        label_length = np.zeros(width + 1, np.int32)
        target_row[list(target)] = [state * width for state in target.values()]
        label_length[list(target)] = [len(token_symbols[token]) for token in target]
        runs = [
            np.array(rows[state], cell_type) + state * width
            for state in sorted(set(target.values()))
        ]
        labels = LabelTrie.of(
            {token: token_symbols[token] for token in target}, len(alphabet), width
        )
        return cls(
            target_row,
            np.array(column, cell_type),
            np.concatenate(runs),
            label_length,
            labels,
            len(alphabet),
        )

    def has_arc(self, prev_token: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether the target state of `prev_token` has an outgoing arc labelled `token`."""
        return (
            np.searchsorted(
                self.missing_runs,
                self.target_row[prev_token] + self.column[token],
                "right",
            )
            & 1
            == 0
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and offsets for a batch of words by finding each word's unique accepting path.

        The search is vectorized across words, trying the longest label first and backtracking at dead ends. Only
        one path can reach a position, so no position is entered twice and the runtime is linear in word length.
        """
        symbols = np.insert(symbols, offsets[1:], self.stop_symbol)
        offsets = offsets + np.arange(len(offsets))
        longest = self.labels.longest_at(symbols)
        outgoing, incoming = np.full((2, len(symbols)), NO_TOKEN, np.int32)
        pos = offsets[:-1]
        arc = longest[pos]
        while (
            len(unfinished := np.flatnonzero(symbols[pos] != self.stop_symbol))
            > MIN_VECTORIZED_WORDS
        ):
            pos, arc = pos[unfinished], arc[unfinished]
            prev_token = incoming[pos]
            backtrack = arc == NO_TOKEN
            advance = self.has_arc(prev_token, arc) & ~backtrack
            outgoing[pos] = np.where(advance, arc, NO_TOKEN)
            arc = np.where(backtrack, prev_token, arc)
            pos = pos + self.label_length[arc] * (advance.view(np.int8) - backtrack)
            incoming[pos[advance]] = arc[advance]
            arc = np.where(advance, longest[pos], self.labels.shorter_label[arc])
        for word_idx in unfinished:
            self._walk(
                int(pos[word_idx]),
                int(arc[word_idx]),
                symbols,
                longest,
                outgoing,
                incoming,
            )
        on_path = outgoing != NO_TOKEN
        return outgoing[on_path], lengths_to_offsets(list_sums(on_path, offsets))

    def _walk(self, pos: int, arc: int, *position_arrays: np.ndarray) -> None:
        """Finish one word with a scalar version of `encode`, avoiding NumPy overhead for a single long word."""
        symbols, longest, outgoing, incoming = map(memoryview, position_arrays)
        tables = (
            self.target_row,
            self.column,
            self.missing_runs,
            self.label_length,
            self.labels.shorter_label,
        )
        target_row, column, missing_runs, length, shorter = map(memoryview, tables)
        while symbols[pos] != self.stop_symbol:
            prev_token = incoming[pos]
            if arc == NO_TOKEN:
                outgoing[pos] = NO_TOKEN
                pos = pos - length[prev_token]
                arc = shorter[prev_token]
            elif bisect_right(missing_runs, target_row[prev_token] + column[arc]) % 2:
                arc = shorter[arc]
            else:
                outgoing[pos] = incoming[pos + length[arc]] = arc
                pos += length[arc]
                arc = longest[pos]


def _expand_tokens(
    alphabet: Sequence[int], merges: Sequence[Merge]
) -> dict[int, SymbolSequence]:
    token_symbols = {token: (symbol,) for symbol, token in enumerate(alphabet)}
    for left, right, merged in merges:
        if (
            left not in token_symbols
            or right not in token_symbols
            or merged in token_symbols
        ):
            raise ValueError(
                f"the merge of {left} and {right} does not make a new token from two earlier ones"
            )
        token_symbols[merged] = token_symbols[left] + token_symbols[right]
    return token_symbols


def _arrange_columns(
    alphabet: Sequence[int], merges: Sequence[Merge], width: int
) -> tuple[list[int], list[int]]:
    """Return each token's column and, per merge, the column count of its right token and its later descendants.

    A merged token is a child of its left token. Columns are assigned in preorder, newest child first.
    """
    subtree_size = [1] * width
    column = [0] * (width + 1)
    run_lengths = []
    for left, right, merged in reversed(merges):
        column[merged] = subtree_size[left]
        subtree_size[left] += subtree_size[merged]
        run_lengths.append(subtree_size[right])
    for token, start in zip(
        alphabet,
        lengths_to_offsets([subtree_size[token] for token in alphabet]).tolist(),
    ):
        column[token] = start
    for left, _, merged in merges:
        column[merged] += column[left]
    return column, run_lengths[::-1]


def _merge_run(boundaries: array, start: int, end: int) -> array:
    """Return a copy of a row's sorted run boundaries with the interval [start, end) merged in."""
    lo = bisect_left(boundaries, start)
    hi = bisect_right(boundaries, end)
    new_boundaries = [
        boundary for boundary, idx in ((start, lo), (end, hi)) if idx % 2 == 0
    ]
    return boundaries[:lo] + array("i", new_boundaries) + boundaries[hi:]
