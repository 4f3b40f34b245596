"""Segment a batch of words into vocabulary pieces with the Viterbi algorithm.

Words of equal length are stacked into a matrix and processed together, one character at a time.
The hashes of all substrings ending at that position are looked up in the sorted piece keys, and
each word's best candidate is stored as its backpointer.

A unigram model scores a path by the sum of its pieces' scores. A BPE model's scores are merge
ranks, whose sum is meaningless. Its encoding is instead the only path on which every two adjacent
pieces would stay unmerged if encoded alone (Berglund and van der Merwe, 2023). Transitions
between such pieces score 0 and all others negative infinity, so the same search yields BPE's ids.
"""

import numpy as np

from tillwatch.llm.piece_model import NO_MERGE_RANK, PieceModel
from tillwatch.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tillwatch.llm.tokens import GOLDEN_RATIO_64

_NO_PIECE = -1
_INSIDE_PIECE = -2
_UNKNOWN_PENALTY = 10.0
_FILTER_BITS = 20
_MEMO_BITS = 20
_WORD_BATCH_SIZE = 8192
# Longer words are too rare to batch, so a vectorized step per character would be mostly overhead.
_LONG_WORD = 256
_CANDIDATES_AT_ONCE = 50_000


class Segmenter:
    """Encodes words with a single model, caching which transitions between pieces are valid."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._powers = GOLDEN_RATIO_64 ** np.arange(model.longest + 1, dtype=np.uint64)
        self._may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_key[model.keys >> (64 - _FILTER_BITS)] = True
        # Each cache slot holds 2 * the id of a piece pair, plus 1 if the pieces may be adjacent.
        self._memo = np.full(1 << _MEMO_BITS, -2, np.int64)
        # The extra last entry is the score of an out-of-vocabulary character.
        if model.is_bpe:
            self._scores = np.append(
                np.where(model.merges[:, 0, 0] < 0, -np.inf, 0.0), 0.0
            )
        else:
            min_score = model.scores[model.key_ids].min()
            self._scores = np.append(model.scores, min_score - _UNKNOWN_PENALTY)

    def encode(self, words: Ragged) -> Ragged:
        """Encode valid UTF-8 words to token ids, with byte fallback for unknown characters."""
        char_starts = np.flatnonzero(words.values & 0xC0 != 0x80)
        offsets = np.searchsorted(char_starts, words.offsets)
        code_points = np.frombuffer(
            words.values.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        piece_by_end = np.empty(len(code_points), np.int32)
        lengths = np.diff(offsets)
        for length in np.unique(lengths[lengths > 0]):
            starts = offsets[:-1][lengths == length]
            if length > _LONG_WORD:
                for word in map(slice, starts, starts + length):
                    piece_by_end[word] = self._best_long_path(code_points[word])
                continue
            for batch_starts in np.array_split(
                starts, 1 + len(starts) // _WORD_BATCH_SIZE
            ):
                positions = batch_starts + np.arange(length)[:, None]
                piece_by_end[positions] = self._best_paths(code_points[positions])

        n_bytes = np.diff(char_starts, append=len(words.values))
        is_unknown = piece_by_end == _NO_PIECE
        counts = np.where(is_unknown, n_bytes, piece_by_end != _INSIDE_PIECE)
        ids = np.repeat(piece_by_end, counts)
        fallback_bytes = words.values[
            concat_ranges(char_starts[is_unknown], n_bytes[is_unknown])
        ]
        ids[ids == _NO_PIECE] = self.model.byte_ids[fallback_bytes]
        return Ragged(ids, lengths_to_offsets(counts)[offsets])

    def _best_paths(self, code_points: np.ndarray) -> np.ndarray:
        """Return the best-path piece that ends at each character of a (position, word) matrix."""
        length, n_words = code_points.shape
        word_idx = np.arange(n_words)
        prefix_hashes = np.zeros((length + 1, n_words), np.uint64)
        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), _NO_PIECE, np.int32)
        backpointers = np.zeros((length + 1, n_words), np.int64)
        for stop in range(1, length + 1):
            prefix_hashes[stop] = (
                prefix_hashes[stop - 1] + code_points[stop - 1] + 1
            ) * GOLDEN_RATIO_64
            starts = slice(max(stop - self.model.longest, 0), stop)
            shifted = (
                prefix_hashes[starts] * self._powers[stop - starts.start : 0 : -1, None]
            )
            pieces = self._probe(prefix_hashes[stop] - shifted)
            is_valid = pieces != _NO_PIECE
            if self.model.is_bpe:
                both_known = is_valid & (last_piece[starts] != _NO_PIECE)
                is_valid[both_known] = self._may_follow(
                    last_piece[starts][both_known], pieces[both_known]
                )
            is_valid[-1] |= pieces[-1] == _NO_PIECE
            path_scores = np.where(
                is_valid, best_scores[starts] + self._scores[pieces], -np.inf
            )
            best_idx = path_scores.argmax(axis=0)
            best_scores[stop], last_piece[stop] = (
                path_scores[best_idx, word_idx],
                pieces[best_idx, word_idx],
            )
            backpointers[stop] = starts.start + best_idx

        path = np.full((length, n_words), _INSIDE_PIECE, np.int32)
        stops = np.full(n_words, length)
        while len(word_idx):
            path[stops - 1, word_idx] = last_piece[stops, word_idx]
            stops = backpointers[stops, word_idx]
            word_idx = word_idx[stops > 0]
            stops = stops[stops > 0]
        return path

    def _best_long_path(self, code_points: np.ndarray) -> list[int]:
        """Compute `_best_paths` for one word, with vectorized lookups and a scalar scoring loop."""
        starts, stops, pieces = self._candidates(code_points)
        offsets_by_stop = np.searchsorted(stops, np.arange(len(code_points) + 1))
        counts_by_stop = np.diff(offsets_by_stop)
        best_scores = [0.0, *[-np.inf] * len(code_points)]
        last_piece = [_NO_PIECE] * len(best_scores)
        backpointers = [0] * len(best_scores)
        for batch_start in range(0, len(pieces), _CANDIDATES_AT_ONCE):
            batch = slice(batch_start, batch_start + _CANDIDATES_AT_ONCE)
            n_predecessors = counts_by_stop[starts[batch]]
            predecessors = pieces[
                concat_ranges(offsets_by_stop[starts[batch]], n_predecessors)
            ]
            invalid_pairs = self._barred(
                predecessors, np.repeat(pieces[batch], n_predecessors)
            )
            columns = (
                starts[batch],
                stops[batch],
                pieces[batch],
                self._scores[pieces[batch]],
            )
            for start, stop, piece, score in zip(
                *(col.tolist() for col in columns), strict=True
            ):
                path_score = best_scores[start] + score
                if (
                    path_score > best_scores[stop]
                    and (last_piece[start], piece) not in invalid_pairs
                ):
                    best_scores[stop], last_piece[stop], backpointers[stop] = (
                        path_score,
                        piece,
                        start,
                    )

        path = [_INSIDE_PIECE] * len(code_points)
        stop = len(code_points)
        while stop:
            path[stop - 1], stop = last_piece[stop], backpointers[stop]
        return path

    def _candidates(self, code_points: np.ndarray) -> np.ndarray:
        """Return (start, stop, id) of a word's pieces and characters, sorted by stop then start."""
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        matches = []
        for size in range(1, self.model.longest + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :] + 1) * GOLDEN_RATIO_64
            pieces = self._probe(hashes)
            starts = np.flatnonzero((pieces != _NO_PIECE) | (size == 1))
            matches.append(
                np.stack([starts, starts + size, pieces[starts]], dtype=np.int32)
            )
        candidates = np.hstack(matches[::-1])
        return candidates[:, np.argsort(candidates[1], kind="stable")]

    def _barred(self, left: np.ndarray, right: np.ndarray) -> set[tuple[int, int]]:
        """Return the given piece pairs that are not allowed to be adjacent."""
        n_pieces = len(self.model.scores)
        both_known = (left != _NO_PIECE) & (right != _NO_PIECE)
        pair_ids = (left.astype(np.int64) * n_pieces + right)[
            both_known & self.model.is_bpe
        ]
        left, right = np.divmod(np.unique(pair_ids), n_pieces)
        is_invalid = ~self._may_follow(left, right)
        return set(
            zip(left[is_invalid].tolist(), right[is_invalid].tolist(), strict=True)
        )

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece ids by hash. A bitmap prefilter avoids most binary searches."""
        flat_hashes = hashes.ravel()
        ids = np.full(len(flat_hashes), _NO_PIECE, np.int32)
        candidates = np.flatnonzero(
            self._may_be_key[(flat_hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        slots = np.searchsorted(self.model.keys[:-1], flat_hashes[candidates])
        found = self.model.keys[slots] == flat_hashes[candidates]
        ids[candidates] = np.where(found, self.model.key_ids[slots], _NO_PIECE)
        return ids.reshape(hashes.shape)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_pieces = len(self.model.scores)
        pair_ids = left.astype(np.int64) * n_pieces + right
        slots = (pair_ids.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _MEMO_BITS)).view(
            np.int64
        )
        entries = self._memo[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pair_ids)
        if len(cache_misses):
            new_pair_ids, inverse = np.unique(
                pair_ids[cache_misses], return_inverse=True
            )
            new_entries = 2 * new_pair_ids + self._stay_apart(
                *np.divmod(new_pair_ids, n_pieces)
            )
            entries[cache_misses] = self._memo[slots[cache_misses]] = new_entries[
                inverse
            ]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in rank order and check that no cross-boundary merge wins."""
        model = self.model
        is_valid = np.zeros(len(left), bool)
        ranks = np.append(model.ranks, NO_MERGE_RANK)
        state = np.stack([np.arange(len(left)), left, right, 0 * left, 0 * right])
        while state.size:
            pair_idx, left, right, left_step, right_step = state
            left_rank, _, left_edge = model.merges[left, left_step].T
            right_rank, right_edge, _ = model.merges[right, right_step].T
            merged_hash = (
                model.hashes[left_edge] * model.shifts[right_edge]
                + model.hashes[right_edge]
            )
            boundary_rank = ranks[self._probe(merged_hash)]
            # Ties in rank go to the leftmost merge.
            is_invalid = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_invalid |= np.minimum(left_rank, right_rank) < 0
            is_finished = np.minimum(left_rank, right_rank) == NO_MERGE_RANK
            is_valid[pair_idx] = is_finished & ~is_invalid
            left_step += left_rank <= right_rank
            right_step += left_rank > right_rank
            state = state[:, ~(is_finished | is_invalid)]
        return is_valid
