"""Count greedy WordPiece tokens in linear time without materializing them (Song et al., 2021).

The vocabulary is stored as a trie. On a mismatch, a node's failure link gives the state that longest-match
tokenization would reach after emitting its next tokens, and its pop count gives the number of those tokens.
Both are precomputed, so matching never backtracks or builds token strings.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tickflow.llm.arrays import (
    TABLE_BYTES,
    dictionary_encode,
    slice_batches,
    segment_sums,
)
from tickflow.llm.corpus import text_bytes, with_computed_columns

_START, _CONTINUATION, _NOWHERE = 0, 1, -1
_MARKER = "▁"


class LongestMatchAutomaton:
    """Longest-match automaton for a WordPiece vocabulary in which ``prefix`` marks continuation pieces."""

    def __init__(self, pieces: Iterable[str], prefix: str = "##"):
        self._edges: dict[int, int] = {}
        children, terminal_nodes = [[], []], set()
        for piece in pieces:
            is_continuation = piece.startswith(prefix) and piece != prefix
            node = _CONTINUATION if is_continuation else _START
            for byte in piece[len(prefix) * is_continuation :].encode():
                child = self._edges.setdefault(node << 8 | byte, len(children))
                if child == len(children):
                    children[node].append((byte, child))
                    children.append([])
                node = child
            terminal_nodes.add(node)

        self._failures = [_NOWHERE] * len(children)
        self._pops = [0] * len(children)
        queue = deque([_START, _CONTINUATION])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent]:
                self._failures[node], self._pops[node] = (
                    (_CONTINUATION, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, byte)
                )
                queue.append(node)

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links from ``node`` until ``byte`` matches; return the next node and the total pop count."""
        n_popped = 0
        while self._failures[node] != _NOWHERE:
            n_popped = n_popped + self._pops[node]
            node = self._failures[node]
            if node << 8 | byte in self._edges:
                return self._edges[node << 8 | byte], n_popped
        return _NOWHERE, 0

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a non-empty word, or 0 if greedy matching fails."""
        get_child = self._edges.get
        failures = self._failures
        pops = self._pops
        node, count = _START, 0
        for byte in word:
            while (child := get_child(node << 8 | byte)) is None:
                count, node = count + pops[node], failures[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node != _CONTINUATION:
            count, node = count + pops[node], failures[node]
            if node == _NOWHERE:
                return 0
        return count


def load_word_pieces(model_path: str) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece format. Any single-character piece may also start a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    continuations = [piece for piece in pieces if _MARKER not in piece]
    initial_pieces = [
        piece[1:]
        for piece in pieces
        if piece[0] == _MARKER and piece[1:] and _MARKER not in piece[1:]
    ]
    initial_pieces += [piece for piece in continuations if len(piece) == 1]
    return sorted(
        {
            *(piece for piece in initial_pieces if not piece.startswith("##")),
            *(f"##{piece}" for piece in continuations),
        }
    )


def count_tokens(
    docs: DataFrame, pieces: Iterable[str], prefix: str = "##"
) -> DataFrame:
    """Replace ``text`` with the counts ``n_words``, ``n_tokens`` and ``n_unknown``.

    Words are split on ASCII whitespace and have no length limit. A word that can't be tokenized counts as
    one unknown token. Null and empty texts have zero counts, and duplicate rows are counted separately.
    """
    automaton = LongestMatchAutomaton(pieces, prefix)

    def compute_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for batch, _ in slice_batches(batches, TABLE_BYTES):
            slices = [
                (batch_slice, *texts.word_array())
                for batch_slice, texts in slice_batches([batch])
            ]
            words, indices = dictionary_encode([words for _, words, _ in slices])
            counts = np.fromiter(
                map(automaton.count, words.to_numpy(False)), np.int64, len(words)
            )
            for (batch_slice, _, offsets), idx in zip(slices, indices):
                n_unknown = segment_sums(counts[idx] == 0, offsets)
                yield batch_slice, [
                    np.diff(offsets),
                    segment_sums(counts[idx], offsets) + n_unknown,
                    n_unknown,
                ]

    return with_computed_columns(
        docs,
        [text_bytes()],
        compute_counts,
        "n_words long, n_tokens long, n_unknown long",
    )
