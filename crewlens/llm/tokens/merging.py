"""Apply BPE merges to words using contiguous rank arrays."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

SHORT_WORD_PARTS = 64
NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Maps adjacent token pairs to their merge rank and merged token. Rank ties go to the leftmost pair."""

    def __init__(self, token_ids: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._merged = np.array(
            [token_ids[left + right] for left, right in merges], np.int32
        )
        self._rank_of = {
            token_ids[left] << 32 | token_ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        pairs = sorted(self._rank_of)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max], np.int64)
        self._ranks = np.array([*map(self._rank_of.get, pairs), NO_MERGE], np.int32)

    def merge(self, words: Sequence[Sequence[int]]) -> list[bytes]:
        """Apply all possible merges to each word's initial tokens and return its ids as packed 32-bit integers."""
        merged = [b""] * len(words)
        indices_by_length = defaultdict(list)
        for index, word in enumerate(words):
            if len(word) > SHORT_WORD_PARTS:
                merged[index] = self._merge_long(word).tobytes()
            else:
                indices_by_length[len(word)].append(index)
        for index, tokens in self._merge_short(words, indices_by_length):
            merged[index] = tokens.tobytes()
        return merged

    def _merge_short(
        self, words: Sequence[Sequence[int]], indices_by_length: Mapping[int, list[int]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Merge short words in a vectorised batch, yielding each word's index and token ids.

        Each word is a row of ``tokens``, and ``ranks`` holds the merge rank of each token paired with the next. Each
        iteration merges the lowest-ranked pair in every row and updates the two adjacent ranks. This shortens the rows
        by one token, and words with that initial length are then added to the batch.
        """
        max_length = max(indices_by_length, default=0)
        word_indices = np.empty(0, np.int64)
        tokens = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length), np.int32)
        for length in range(max_length, 0, -1):
            if new_indices := indices_by_length.get(length):
                new_tokens = np.array([words[index] for index in new_indices], np.int32)
                new_ranks = np.full_like(new_tokens, NO_MERGE)
                new_ranks[:, :-1] = self._pair_ranks(
                    new_tokens[:, :-1], new_tokens[:, 1:]
                )
                word_indices = np.append(word_indices, new_indices)
                tokens, ranks = np.vstack([tokens, new_tokens]), np.vstack(
                    [ranks, new_ranks]
                )

            min_positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ranks)), min_positions]
            can_merge = min_ranks != NO_MERGE
            yield from zip(
                word_indices[~can_merge].tolist(), tokens[~can_merge], strict=True
            )

            keep_mask = can_merge[:, None] & (
                np.arange(length) != min_positions[:, None]
            )
            word_indices, merge_positions = (
                word_indices[can_merge],
                min_positions[can_merge],
            )
            tokens, ranks = (
                matrix[keep_mask].reshape(len(word_indices), length - 1)
                for matrix in (tokens, ranks)
            )
            tokens[np.arange(len(word_indices)), merge_positions] = self._merged[
                min_ranks[can_merge]
            ]
            for boundary in (merge_positions - 1, merge_positions):
                rows = np.flatnonzero((boundary >= 0) & (boundary < length - 2))
                left = boundary[rows]
                ranks[rows, left] = self._pair_ranks(
                    tokens[rows, left], tokens[rows, left + 1]
                )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[positions] == pairs, self._ranks[positions], NO_MERGE
        )

    def _merge_long(self, word: Sequence[int]) -> np.ndarray:
        """Merge a long word in the same order as ``_merge_short``, using a heap to avoid quadratic rescanning."""
        tombstone = -1
        tokens = [*word, tombstone]
        next_index = list(range(1, len(tokens) + 1))
        prev_index = list(range(-1, len(word)))

        def get_rank(left: int) -> int:
            if tokens[left] == tombstone:
                return NO_MERGE
            return self._rank_of.get(
                tokens[left] << 32 | tokens[next_index[left]], NO_MERGE
            )

        heap = sorted((get_rank(left), left) for left in range(len(word)))
        while heap[0][0] != NO_MERGE:
            rank, left = heapq.heappop(heap)
            if rank == get_rank(left):
                right = next_index[left]
                tokens[left], tokens[right] = int(self._merged[rank]), tombstone
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for neighbour in (prev_index[left], left):
                    heapq.heappush(heap, (get_rank(neighbour), neighbour))
        return np.array([token for token in tokens if token != tombstone], np.int32)
