"""Bit-sliced Hamming distance comparison of 64-bit fingerprints.

Fingerprints are transposed in blocks of 64, so one machine word holds the same bit of each. A
probe is compared with a block plane by plane, and all 64 distances accumulate in parallel in
bit-sliced carry-save counters. A block is pruned as soon as all of its distances exceed the
radius, which takes about a third of the planes for unrelated fingerprints.
"""

import numpy as np

BITS = LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
# Adjacent bits often match within a bucket, so each pass strides across the whole fingerprint.
_PASSES = np.arange(BITS).reshape(8, 8).T


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that ``planes[bit, block]`` holds that bit of each fingerprint in the block."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find index pairs ``i < j`` within Hamming ``radius``, including all with ``j < ends[i]``."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    probes = np.repeat(starts - 1, block_counts)
    block_offsets = starts // LANES - (np.cumsum(block_counts) - block_counts)
    blocks = np.repeat(block_offsets, block_counts) + np.arange(len(probes))
    lane_masks = _ALL_LANES << np.maximum(probes + 1 - blocks * LANES, 0).astype(
        np.uint64
    )

    # Initialize the counters so that they overflow when the distance exceeds the radius.
    width = radius.bit_length()
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES * (bias >> i & 1)) for i in range(width)
    ]
    for bits in _PASSES.tolist():
        probe_fingerprints = fingerprints[probes]
        for bit in bits:
            carry = planes[bit, blocks] ^ (probe_fingerprints >> bit & 1) * _ALL_LANES
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            lane_masks &= ~carry
        active = lane_masks != 0
        probes, blocks, lane_masks = probes[active], blocks[active], lane_masks[active]
        counters = [counter[active] for counter in counters]
    matches, lanes = np.nonzero(unpack_bits(lane_masks))
    return probes[matches], blocks[matches] * LANES + lanes
