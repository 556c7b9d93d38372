"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by a list of BPE merges.

Construction starts from one state with a self-loop per symbol. Each merge ``u v -> uv`` then adds a gadget (Berglund,
Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024): every state with an arc for ``u`` gains an
arc for ``uv`` to the target of ``v``, and ``u`` is redirected to a copy of its old target without the arc for ``v``.
Each word corresponds to exactly one path, so encoding is a path search and never replays the merges.

All arcs with the same label share a target state. The transition table therefore needs one target per token and one
bit per (state, token) pair. The bits are stored in bitmap pages shared between states, about 15 MB for 50,000 tokens.
"""

from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from roompulse.llm.arrays import to_list_array, flatten_bytes
from roompulse.llm.trie import ByteTrie

Merge = tuple[int, int, int]

_NONE = -1
_PAGE_SHIFT = 9
_PAGE_BITS = 1 << _PAGE_SHIFT
# Words longer than this many bytes would stall the vectorized batch, so they are encoded individually.
_LONG_WORD_THRESHOLD = 256


class TokenAutomaton:
    """BPE tokenization DFA, compiled from each token's bytes and the merges ``(left, right, merged)`` in priority order.

    If the vocabulary has separate end-of-word tokens, ``is_word_final`` flags them.
    """

    def __init__(
        self,
        labels: Sequence[bytes],
        merges: Sequence[Merge],
        is_word_final: Sequence[bool] | None = None,
    ):
        builder = _AutomatonBuilder(len(labels), merges)
        for merge in merges:
            builder.add_gadget(*merge)
        self._column = np.array(builder.column, dtype=np.int32)
        self._target, self._page_table, self._pages = builder.tables()
        self._length = np.array([len(label) for label in labels], dtype=np.int32)

        self._trie = ByteTrie(labels)
        usable_mask = np.array(builder.usable)
        final_mask = (
            usable_mask if is_word_final is None else usable_mask & is_word_final
        )
        inner_mask = usable_mask if is_word_final is None else usable_mask & ~final_mask
        self._token_at = np.full((self._trie.n_nodes, 2), _NONE, dtype=np.int32)
        self._token_at[self._trie.node_of[inner_mask], 0] = np.flatnonzero(inner_mask)
        self._token_at[self._trie.node_of[final_mask], 1] = np.flatnonzero(final_mask)
        data, offsets = flatten_bytes(pa.array(labels, pa.binary()))
        self._shorter = self._longest(
            data, offsets[:-1], offsets[1:] - 1, word_ends=False
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of token ids."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        ends = offsets[1:]
        lengths = np.diff(offsets)
        path = np.full(len(data), _NONE, dtype=np.int32)
        is_short = (lengths > 0) & (lengths <= _LONG_WORD_THRESHOLD)
        self._walk_together(data, starts[is_short], ends[is_short], path)
        for start, end in zip(
            starts[lengths > _LONG_WORD_THRESHOLD], ends[lengths > _LONG_WORD_THRESHOLD]
        ):
            self._walk_alone(data[start:end], path[start:end])
        last_byte_positions = np.flatnonzero(path != _NONE)
        return to_list_array(
            path[last_byte_positions], np.searchsorted(last_byte_positions, offsets)
        )

    def has_arc(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Check whether each token has an arc from the previous token's target state; -1 denotes the start state."""
        return (
            _get_arc_bit(
                self._target,
                self._column,
                self._page_table,
                self._pages,
                prev_tokens,
                tokens,
            )
            == 1
        )

    def _longest(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        word_ends: bool = True,
    ) -> np.ndarray:
        """Return the longest token that is a prefix of each byte range."""
        longest_matches = np.full(len(starts), _NONE, dtype=np.int32)
        for active, nodes, at_end in self._trie.walk(data, starts, ends):
            tokens = self._token_at.take(nodes * 2 + (at_end & word_ends))
            matched = np.flatnonzero(tokens != _NONE)
            longest_matches[active.take(matched)] = tokens.take(matched)
        return longest_matches

    def _walk_together(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, path: np.ndarray
    ) -> None:
        """Run a vectorized depth-first search, longest match first, writing each token to ``path`` at its last byte.

        Every prefix also has a unique path, so no position is entered twice and the search takes linear time.
        """
        positions = starts.copy()
        candidates = self._longest(data, starts, ends)
        while len(positions):
            advancing = np.flatnonzero(
                self.has_arc(
                    np.where(positions == starts, _NONE, path[positions - 1]),
                    candidates,
                )
            )
            accepted_tokens = candidates[advancing]
            candidates = self._shorter[candidates]
            positions[advancing] += self._length[accepted_tokens]
            path[positions[advancing] - 1] = accepted_tokens
            candidates[advancing] = self._longest(
                data, positions[advancing], ends[advancing]
            )

            active = np.flatnonzero(positions < ends)
            starts = starts[active]
            ends = ends[active]
            positions = positions[active]
            candidates = candidates[active]
            while len(backtracking := np.flatnonzero(candidates == _NONE)):
                popped_tokens = path[positions[backtracking] - 1]
                path[positions[backtracking] - 1] = _NONE
                positions[backtracking] -= self._length[popped_tokens]
                candidates[backtracking] = self._shorter[popped_tokens]

    def _walk_alone(self, word: np.ndarray, path: np.ndarray) -> None:
        """Run the scalar version of ``_walk_together`` on a single word."""
        chunks = np.array_split(
            np.arange(len(word), dtype=np.int32), len(word) // 500_000 + 1
        )
        longest_matches = np.concatenate(
            [self._longest(word, pos, np.full_like(pos, len(word))) for pos in chunks]
        ).data
        tables = [
            table.data
            for table in (self._target, self._column, self._page_table, self._pages)
        ]
        token_lengths = self._length.data
        fallback_tokens = self._shorter.data
        path_view = path.data
        pos, candidate = 0, longest_matches[0]
        while pos < len(word):
            if candidate == _NONE:
                popped_token, path_view[pos - 1] = path_view[pos - 1], _NONE
                pos, candidate = (
                    pos - token_lengths[popped_token],
                    fallback_tokens[popped_token],
                )
            elif _get_arc_bit(*tables, path_view[pos - 1] if pos else _NONE, candidate):
                pos += token_lengths[candidate]
                path_view[pos - 1], candidate = (
                    candidate,
                    longest_matches[min(pos, len(word) - 1)],
                )
            else:
                candidate = fallback_tokens[candidate]


def _get_arc_bit(targets, token_columns, page_table, pages, prev_token, token):
    column = token_columns[token]
    page_offset = page_table[targets[prev_token] + (column >> _PAGE_SHIFT)]
    return pages[page_offset + ((column & _PAGE_BITS - 1) >> 3)] >> (column & 7) & 1


class _AutomatonBuilder:
    """Builds the DFA one gadget at a time. A state is an array of page numbers; a page is an integer bitmap.

    A merged token inherits the arcs of its left part. To avoid copying them, each token reserves the column range
    ``column:reserved`` for itself and its future descendants, and allocates from it as they are created.
    """

    def __init__(self, n_tokens: int, merges: Sequence[Merge]):
        self._width = [1] * n_tokens
        merged_tokens = set()
        for left, right, merged in reversed(merges):
            if merged_tokens & {left, right, merged}:
                raise ValueError(
                    "Every token must be made by one merge at most, before any merge uses it."
                )
            merged_tokens.add(merged)
            self._width[left] += self._width[merged]

        self.usable = [token not in merged_tokens for token in range(n_tokens)]
        self._reserved = np.cumsum(np.where(self.usable, self._width, 0)).tolist()
        self.column = [end - width for end, width in zip(self._reserved, self._width)]
        self._pages = [(1 << _PAGE_BITS) - 1]
        self._page_numbers = {self._pages[0]: 0}
        self._start = array("i", [0] * (n_tokens // _PAGE_BITS + 1))
        self._target = [self._start] * n_tokens

    def add_gadget(self, left: int, right: int, merged: int) -> None:
        state = self._target[left]
        start = self.column[right]
        end = self._reserved[right]
        self._reserved[merged] = self._reserved[left]
        self._reserved[left] = self.column[merged] = (
            self._reserved[left] - self._width[merged]
        )
        # This merge never applies if earlier merges prevent the two tokens from being adjacent.
        can_be_adjacent = (
            self._pages[state[start // _PAGE_BITS]] >> start % _PAGE_BITS & 1
        )
        if self.usable[left] and self.usable[right] and can_be_adjacent:
            self.usable[merged] = True
            self._target[merged] = self._target[right]
            self._target[left] = self._without_arcs(state, start, end)

    def _without_arcs(self, state: array, start: int, end: int) -> array:
        new_state = state[:]
        for index in range(start // _PAGE_BITS, (end - 1) // _PAGE_BITS + 1):
            low = max(start - index * _PAGE_BITS, 0)
            high = min(end - index * _PAGE_BITS, _PAGE_BITS)
            page = self._pages[state[index]] & ~((1 << high) - (1 << low))
            new_state[index] = self._page_numbers.setdefault(page, len(self._pages))
            if new_state[index] == len(self._pages):
                self._pages.append(page)
        return new_state

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat arrays of token targets (start state last), page table and pages, each indexing into the next."""
        state_ids: dict[bytes, int] = {}
        targets = [
            state_ids.setdefault(state.tobytes(), len(state_ids))
            for state in [*self._target, self._start]
        ]
        pages = b"".join(
            page.to_bytes(_PAGE_BITS // 8, "little") for page in self._pages
        )
        return (
            np.array(targets, dtype=np.int32) * len(self._start),
            np.frombuffer(b"".join(state_ids), dtype=np.int32) * (_PAGE_BITS // 8),
            np.frombuffer(pages, dtype=np.uint8),
        )
