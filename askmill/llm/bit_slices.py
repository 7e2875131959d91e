"""Find 64-bit fingerprints within a Hamming radius using bit-sliced comparison.

Fingerprints are transposed: a block of 64 becomes 64 words (bit planes), one per bit position, and each
fingerprint occupies one *lane* across these planes. A single XOR then compares one query bit against
the whole block. The 64 distances are bit-sliced counters updated by carry-save addition, and a block
is pruned once all its counters exceed the radius.
"""

from collections.abc import Iterator

import numpy as np

BITS = LANES = 64

_ALL_LANES = ~np.uint64(0)
_PLANES_PER_CHECK = 8
_COMPARISON_BATCH_SIZE = 32_768


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that ``planes[bit, block]`` holds that bit of each fingerprint in the block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-bucket pairs within Hamming distance ``radius``, in bounded batches.

    Buckets are stored contiguously in ``fingerprints``, with lengths given by ``bucket_sizes``.
    """
    planes = to_bit_planes(fingerprints)
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    # Compare each fingerprint with the blocks that hold the rest of its bucket.
    indices = np.flatnonzero(np.arange(len(bucket_ends)) + 1 < bucket_ends)
    for start in range(0, len(indices), _COMPARISON_BATCH_SIZE):
        query_indices = indices[start : start + _COMPARISON_BATCH_SIZE]
        blocks = (query_indices + 1) // LANES
        while len(query_indices):
            lanes = _lane_mask_from(
                query_indices + 1 - blocks * LANES
            ) & ~_lane_mask_from(bucket_ends[query_indices] - blocks * LANES)
            matched, match_masks = _find_matching_lanes(
                planes, fingerprints[query_indices], blocks, lanes, radius
            )
            row, lane = np.nonzero(_unpack_bits(match_masks))
            yield query_indices[matched[row]], blocks[matched[row]] * LANES + lane
            has_more = (blocks + 1) * LANES < bucket_ends[query_indices]
            query_indices = query_indices[has_more]
            blocks = blocks[has_more] + 1


def _find_matching_lanes(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query-block pairs with a match, and bitmasks of their matching ``lanes``."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES * (bias >> digit & 1))
        for digit in range(counter_width)
    ]
    active_indices = np.arange(len(queries))

    for bit in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[plane][blocks] ^ _ALL_LANES * (queries >> plane & 1)
            for plane in (bit, bit + 1)
        )
        partial_sum = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (partial_sum & counter_bits[0])
        counter_bits[0] ^= partial_sum
        for digit in range(1, counter_width):
            counter_bits[digit], carry = (
                counter_bits[digit] ^ carry,
                counter_bits[digit] & carry,
            )
        lanes = lanes & ~carry

        if (bit + 2) % _PLANES_PER_CHECK == 0:
            remaining = np.flatnonzero(lanes)
            active_indices, queries, blocks, lanes = (
                active_indices[remaining],
                queries[remaining],
                blocks[remaining],
                lanes[remaining],
            )
            counter_bits = [digit[remaining] for digit in counter_bits]
            if not len(remaining):
                break
    return active_indices, lanes


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    return np.where(
        start_lane < LANES,
        _ALL_LANES << np.clip(start_lane, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
