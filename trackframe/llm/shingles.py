"""Word shingling for batches of texts: MinHash sketches, Bayesian candidate pruning and exact Jaccard similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from trackframe.llm.texts import (
    as_lists,
    sizes_to_offsets,
    positions_in_runs,
    split_words,
)

NUM_HASHES = 128
MAX_BAND_MISS_RATE = 1e-7
# Signatures store 4 bits per MinHash value, so 16 values can be compared in one 64-bit word.
HASHES_PER_STEP = 16
NUM_STEPS = NUM_HASHES // HASHES_PER_STEP
COLLISION_PROBABILITY = 1 / 16
WORDS_PER_BATCH = 1 << 20

_LOWEST_BITS = np.uint64(0x1111111111111111)
# An odd multiplier with good bit mixing: 2 ** 64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hashes_per_band(threshold: float) -> int:
    """Return the largest LSH band length whose miss rate at ``threshold`` is at most ``MAX_BAND_MISS_RATE``.

    For example, a threshold of 0.8 gives 4 hashes per band.
    """
    for band_length in (16, 8, 4, 2, 1):
        if (1 - threshold**band_length) ** (
            NUM_HASHES // band_length
        ) <= MAX_BAND_MISS_RATE:
            return band_length
    raise ValueError(
        f"A threshold of {threshold} is too low for {NUM_HASHES} MinHash values"
    )


def shingle_hashes(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's 64-bit shingle hashes in order. Every text has at least one shingle, even if empty."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        encoded.indices.to_numpy()
    ]
    word_counts = words.value_lengths().to_numpy()

    hashes = np.uint64(0)
    for word in _shingle_words(word_hashes, word_counts, width):
        hashes = _mix_hash(hashes + word)
    return as_lists(hashes.view(np.int64), _shingle_counts(word_counts, width)).cast(
        pa.list_(pa.int64())
    )


def sketch(texts: pa.Array, width: int, band_length: int, seed: int) -> pa.StructArray:
    """Compute each text's LSH band keys (``bands``) and packed MinHash ``signature``."""
    hashes = shingle_hashes(texts, width)
    shingles = hashes.values.to_numpy().astype(np.uint32)
    starts = hashes.offsets.to_numpy()[:-1]
    permutations = np.random.default_rng(seed).integers(
        1 << 32, size=(NUM_HASHES, 2), dtype=np.uint32
    )
    minhashes = [
        np.minimum.reduceat((shingles ^ mask) * (factor | 1), starts)
        for mask, factor in permutations
    ]
    minhashes = np.stack(minhashes, axis=1).astype(np.uint64)

    bands = _mix_hash(np.arange(NUM_HASHES // band_length, dtype=np.uint64))
    for band_row in np.split(minhashes, band_length, axis=1):
        bands = _mix_hash(bands + band_row)
    nibbles = (_mix_hash(minhashes) >> 60).astype(np.uint8)
    signatures = np.ascontiguousarray(nibbles[:, ::2] << 4 | nibbles[:, 1::2])
    return pa.StructArray.from_arrays(
        [_as_long_arrays(bands), _as_long_arrays(signatures)], ["bands", "signature"]
    )


def _shingle_counts(word_counts: np.ndarray, width: int) -> np.ndarray:
    return np.maximum(word_counts - width + 1, 1)


def _shingle_words(
    words: np.ndarray, word_counts: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the first word of every shingle, then the second, and so on. Short texts are zero-padded to ``width``."""
    padded = np.insert(
        words,
        np.repeat(
            sizes_to_offsets(word_counts)[1:], np.maximum(width - word_counts, 0)
        ),
        0,
    )
    counts = _shingle_counts(word_counts, width)
    starts = np.repeat(
        sizes_to_offsets(np.maximum(word_counts, width))[:-1], counts
    ) + positions_in_runs(counts)
    return (padded[offset:][starts] for offset in range(width))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN_RATIO_64
    return values ^ (values >> 32)


def _as_long_arrays(matrix: np.ndarray) -> pa.Array:
    longs = matrix.view(np.int64)
    return pa.FixedSizeListArray.from_arrays(longs.ravel(), longs.shape[1]).cast(
        pa.list_(pa.int64())
    )


def min_matches_per_step(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum match count per step at which P(similarity >= threshold) reaches ``tolerance``.

    Assumes a uniform prior. MinHash values match with probability equal to the similarity, and can also
    collide because they are truncated.
    """
    similarity = (np.arange(4096) + 0.5) / 4096
    match_prob = similarity + (1 - similarity) * COLLISION_PROBABILITY
    meets_threshold = similarity >= min(threshold, similarity[-1])
    min_matches = []
    for num_compared in range(HASHES_PER_STEP, NUM_HASHES + 1, HASHES_PER_STEP):
        match_counts = np.arange(num_compared)[:, None]
        likelihood = match_prob**match_counts * (1 - match_prob) ** (
            num_compared - match_counts
        )
        posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(axis=1)
        min_matches.append(int(np.count_nonzero(posterior < tolerance)))
    return min_matches


def prune_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally, dropping a pair at the first step where it falls below ``min_matches``."""
    match_counts = np.zeros(len(left), np.uint8)
    for packed_hashes, required_matches in zip(
        signatures.view(np.uint64).T, min_matches
    ):
        diff_bits = packed_hashes[left] ^ packed_hashes[right]
        diff_bits |= diff_bits >> 2
        diff_bits |= diff_bits >> 1
        match_counts += HASHES_PER_STEP - np.bitwise_count(diff_bits & _LOWEST_BITS)
        if not (keep_mask := match_counts >= required_matches).all():
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
    return left, right


class ShingleSets:
    """Exact shingle sets for a batch of texts, using IDs instead of hashes. Shared shingles are stored in bitsets."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = split_words(texts)
        word_counts = words.value_lengths().to_numpy()
        shingle_ids = np.int64(0)
        for word_ids in _shingle_words(
            _factorize(words.values) + 1, word_counts, width
        ):
            shingle_ids = _factorize(pa.array(shingle_ids << 32 | word_ids))
        text_idx = np.repeat(np.arange(len(texts)), _shingle_counts(word_counts, width))
        text_idx, shingle_ids = np.divmod(
            pa.array(text_idx << 32 | shingle_ids).unique().to_numpy(), 1 << 32
        )
        self._sizes = np.bincount(text_idx)

        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        bit_idx = _factorize(pa.array(shingle_ids[is_shared]))
        self._bits = np.zeros((len(texts), bit_idx.max(initial=0) // 64 + 1), np.uint64)
        np.add.at(
            self._bits,
            (text_idx[is_shared], bit_idx // 64),
            np.uint64(1) << (bit_idx % 64).astype(np.uint64),
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes = np.zeros(len(left), np.int64)
        batch_size = max(WORDS_PER_BATCH // self._bits.shape[1], 1)
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            intersection_sizes[batch] = np.bitwise_count(
                self._bits[left[batch]] & self._bits[right[batch]]
            ).sum(axis=1)
        return intersection_sizes / (
            self._sizes[left] + self._sizes[right] - intersection_sizes
        )


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as dense, zero-based integer IDs."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
