"""A deterministic finite automaton (DFA) that accepts exactly the token sequences a list of BPE merges produces.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from one state with a self-loop for
every symbol. Each merge of ``u`` and ``v`` then adds arcs labelled ``uv`` alongside those labelled ``u``, pointing
to the target of ``v``, and redirects the arcs labelled ``u`` to a copy of their target that has no arc ``v``.

All arcs with the same label lead to one state, so the table only stores a target per token and the missing arcs per
state. A state that lacks ``v`` also lacks every token that later merges form by extending ``v``. Columns are ordered
to make those tokens contiguous, so a merge removes one column range, and a state is a short list of range boundaries.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import to_list_array

Merge = tuple[int, int, int]

_NONE = -1
# With fewer words than this remaining, a vectorised step costs more than encoding each word separately.
_FEW_WORDS = 8


class TokenAutomaton(NamedTuple):
    """Transition tables over token ids. A symbol is a base token, one that no merge produces."""

    # Per token: its column, and the offset of its target state's row in the flattened transition table.
    columns: np.ndarray
    targets: np.ndarray
    # Sorted range boundaries. A cell preceded by an odd number of them has no arc.
    borders: np.ndarray
    # A trie of the labels. Per node: its (parent, symbol) key, and the longest label on the path from the root.
    steps: pa.Array
    longest: np.ndarray
    # Per token: its length in symbols, and the longest label that is a proper prefix of it.
    lengths: np.ndarray
    shorter: np.ndarray

    def _has_arc(self, prev_token: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether ``token`` may follow ``prev_token``, which is ``_NONE`` at the start of a word."""
        return (
            self.borders.searchsorted(
                self.targets[prev_token] + self.columns[token], "right"
            )
            % 2
            == 0
        )

    def _longest_labels(
        self, symbols: np.ndarray, is_word_end: np.ndarray
    ) -> np.ndarray:
        """Return the longest label that matches at each position without crossing a word boundary."""
        matches = np.empty(len(symbols), np.int64)
        starts = positions = np.arange(len(symbols))
        nodes = np.zeros_like(starts)
        while len(starts):
            nodes = (
                pc.index_in(nodes * len(self.columns) + symbols[positions], self.steps)
                .fill_null(0)
                .to_numpy()
            )
            matches[starts[nodes > 0]] = self.longest[nodes[nodes > 0]]
            active = (nodes > 0) & ~is_word_end[positions]
            starts = starts[active]
            positions = positions[active] + 1
            nodes = nodes[active].astype(np.int64)
        return matches

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode each word of ``symbols``, delimited by ``offsets``, as the token ids on its unique accepting path.

        Longer tokens are tried first. Every prefix also has a unique path, so no position is reached twice and
        backtracking runs in linear time. Steps are vectorised across words.
        """
        non_empty = np.diff(offsets) > 0
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[offsets[1:][non_empty] - 1] = True
        # Per position: the candidate token, the previous token, and whether the candidate is on the path.
        candidates = self._longest_labels(symbols, is_word_end)
        prev_tokens = np.full(len(symbols), _NONE)
        on_path = np.zeros(len(symbols), bool)

        positions = offsets[:-1][non_empty].astype(np.int64)
        while len(positions) >= _FEW_WORDS:
            exhausted = candidates[positions] == _NONE
            positions[exhausted] -= self.lengths[prev_tokens[positions[exhausted]]]
            tokens = candidates[positions]
            on_path[positions] = accepted = ~exhausted & self._has_arc(
                prev_tokens[positions], tokens
            )
            candidates[positions[~accepted]] = self.shorter[tokens[~accepted]]
            positions += accepted * self.lengths[tokens]
            active = ~(accepted & is_word_end[positions - 1])
            prev_tokens[positions[accepted & active]] = tokens[accepted & active]
            positions = positions[active]
        for position in positions:
            self._finish_word(position, candidates, prev_tokens, on_path, is_word_end)
        path = np.flatnonzero(on_path)
        return to_list_array(
            candidates[path].astype(np.int32), np.diff(path.searchsorted(offsets))
        )

    def _finish_word(
        self,
        position: int,
        candidates: np.ndarray,
        prev_tokens: np.ndarray,
        on_path: np.ndarray,
        is_word_end: np.ndarray,
    ) -> None:
        """Finish encoding a single word in place, using a scalar version of the loop in ``encode``."""
        while True:
            if exhausted := candidates[position] == _NONE:
                position -= self.lengths[prev_tokens[position]]
            token = candidates[position]
            on_path[position] = not exhausted and self._has_arc(
                prev_tokens[position], token
            )
            if not on_path[position]:
                candidates[position] = self.shorter[token]
            elif is_word_end[(position := position + self.lengths[token]) - 1]:
                return
            else:
                prev_tokens[position] = token


def _order_columns(
    n_tokens: int, symbols: Sequence[int], merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's column, and the number of columns each merge removes, starting at its right token's.

    Each token is followed by the tokens that extend it, latest merge first.
    """
    subtree_sizes = [1] * n_tokens
    columns = [0] * n_tokens
    widths = []
    for left, right, merged in reversed(merges):
        columns[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    next_column = 0
    for symbol in symbols:
        columns[symbol], next_column = next_column, next_column + subtree_sizes[symbol]
    for left, _, merged in merges:
        columns[merged] += columns[left]
    return columns, widths[::-1]


def _remove_transitions(state: list[int], start: int, end: int) -> list[int]:
    """Return a copy of ``state`` with no arcs in the column range ``[start, end)``."""
    start_idx = bisect_left(state, start)
    end_idx = bisect_right(state, end)
    boundaries = [
        boundary
        for boundary, idx in ((start, start_idx), (end, end_idx))
        if idx % 2 == 0
    ]
    return state[:start_idx] + boundaries + state[end_idx:]


def _build_transition_layout(targets: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Assign a table row to each state still in use. Return each target's row offset and all range boundaries."""
    states = {id(state): state for state in targets}
    row_offsets = {state_id: row * len(targets) for row, state_id in enumerate(states)}
    boundaries = [
        np.array(state, np.int64) + row_offsets[state_id]
        for state_id, state in states.items()
    ]
    return np.array([row_offsets[id(state)] for state in targets]), np.concatenate(
        boundaries
    )


def _build_label_tables(n_tokens: int, labels: dict[int, tuple[int, ...]]) -> tuple:
    edges = {_NONE: 0}
    longest_labels = [_NONE]
    lengths = [0] * n_tokens
    fallbacks = [_NONE] * n_tokens
    for token in sorted(labels, key=lambda token: len(labels[token])):
        node = 0
        for symbol in labels[token]:
            parent = node
            node = edges.setdefault(node * n_tokens + symbol, len(longest_labels))
            if node == len(longest_labels):
                longest_labels.append(longest_labels[parent])
        lengths[token], fallbacks[token], longest_labels[node] = (
            len(labels[token]),
            longest_labels[node],
            token,
        )
    return (
        pa.array(list(edges)),
        np.array(longest_labels),
        np.array(lengths),
        np.array(fallbacks),
    )


def compile_automaton(n_tokens: int, merges: Sequence[Merge]) -> TokenAutomaton:
    """Build an automaton from (left, right, merged) merges in priority order. Ids must be below ``n_tokens``."""
    symbols = sorted(set(range(n_tokens)) - {merged for _, _, merged in merges})
    vocab = set(symbols)
    for left, right, merged in merges:
        if left not in vocab or right not in vocab or merged in vocab:
            raise ValueError(
                "each merge must make a new token out of symbols or earlier tokens"
            )
        vocab.add(merged)
    columns, widths = _order_columns(n_tokens, symbols, merges)
    # The extra last entry is the target for ``_NONE`` (no previous token), so it remains the start state.
    targets = [[]] * (n_tokens + 1)
    labels = {symbol: (symbol,) for symbol in symbols}
    for (left, right, merged), width in zip(merges, widths):
        # Skip merges that earlier merges have made unreachable.
        if (
            left in labels
            and right in labels
            and bisect_right(targets[left], columns[right]) % 2 == 0
        ):
            labels[merged], targets[merged] = (
                labels[left] + labels[right],
                targets[right],
            )
            targets[left] = _remove_transitions(
                targets[left], columns[right], columns[right] + width
            )
    return TokenAutomaton(
        np.array(columns),
        *_build_transition_layout(targets),
        *_build_label_tables(n_tokens, labels),
    )
