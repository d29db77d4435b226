"""Document fingerprinting with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Standard MinHash treats a text as a set, so it ignores repeated and reordered passages. Here each
k-mer of code points is paired with its occurrence number. Every hash function selects the few
pairs with the smallest hashes, and their k-mers are hashed as a tuple in text order. Two texts
match on a tuple only if they share those k-mers in the same order, so similarity decreases with
edit distance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.batches import to_list_array, list_lengths, map_texts, pieces

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Sentinel outside the Unicode range. It pads both ends so that even an empty string has k-mers.
_PADDING = 0x110000
_WINDOW_SIZE = 4096


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def kmer_hashes(text: str, k: int) -> np.ndarray:
    """Return a 32-bit hash of each window of ``k`` code points in the padded text, in order."""
    code_points = np.full(len(text) + 2 * (k - 1), _PADDING, np.uint64)
    code_points[k - 1 : k - 1 + len(text)] = np.frombuffer(
        text.encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros(len(text) + k - 1, np.uint64)
    for offset in range(k):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _GOLDEN_GAMMA
    return hashes >> 32


def hash_occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each k-mer's position and a hash of its (k-mer, occurrence number) pair."""
    index = np.arange(len(hashes), dtype=np.uint64)
    packed = np.sort(hashes << 32 | index)
    kmers, run_starts = packed >> 32, index.copy()
    run_starts[1:] *= kmers[1:] != kmers[:-1]
    occurrence = index - np.maximum.accumulate(run_starts)
    return packed.astype(np.uint32), _mix(kmers << 32 | occurrence).astype(np.uint32)


def bottom_k_indexes(items: np.ndarray, multipliers: np.ndarray, k: int) -> np.ndarray:
    """For each odd multiplier, return the indexes of the ``k`` items with the smallest products.

    Long texts are scanned in windows to avoid allocating a full hash-functions-by-length matrix.
    """
    hash_ids = np.arange(len(multipliers))
    window_minima = []
    offset = 0
    for window in np.array_split(items, max(1, len(items) // _WINDOW_SIZE)):
        products = multipliers[:, None] * window
        for _ in range(k):
            min_indexes = products.argmin(axis=1)
            products[hash_ids, min_indexes] = np.iinfo(np.uint32).max
            window_minima.append(min_indexes + offset)
        offset += len(window)
    candidates = np.array(window_minima).T
    order = np.argsort(multipliers[:, None] * items[candidates], axis=1, kind="stable")
    return candidates[hash_ids[:, None], order[:, :k]]


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``functions`` hashes, each over ``picks`` k-mers of length ``k``."""

    k: int = 8
    picks: int = 2
    functions: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.picks < self.k and self.functions > 0):
            raise ValueError(
                "functions and picks must be positive, and picks less than k"
            )

    def _signatures(self, texts: pa.Array) -> pa.ListArray:
        states = (
            np.arange(1, self.functions + 1, dtype=np.uint64) * _GOLDEN_GAMMA
        ) + self.seed
        multipliers = _mix(states).astype(np.uint32) | 1
        selected_kmers = np.empty((len(texts), self.functions, self.picks), np.uint64)
        for row, text in enumerate(texts.to_pylist()):
            hashes = kmer_hashes(text, self.k)
            positions, pair_hashes = hash_occurrences(hashes)
            selected_positions = positions[
                bottom_k_indexes(pair_hashes, multipliers, self.picks)
            ]
            selected_kmers[row] = hashes[np.sort(selected_positions, axis=1)]
        tuple_hashes = np.zeros(selected_kmers.shape[:2], np.uint64)
        for i in range(self.picks):
            tuple_hashes = _mix(tuple_hashes * _GOLDEN_GAMMA + selected_kmers[:, :, i])
        values = pa.array(tuple_hashes.astype(np.int32).ravel())
        return to_list_array(values, np.full(len(texts), self.functions))

    def signature(self, text: Column) -> Column:
        """Return the signature of the full text as an integer array. Null is treated as empty."""
        return map_texts(F.coalesce(text, F.lit("")), self._signatures, "array<int>")

    def signatures(self, *texts: Column) -> Column:
        """Return an array of each text's `signature`, hashing duplicates once per batch."""

        @F.arrow_udf("array<array<int>>")
        def compute_signatures(rows: pa.Array) -> pa.Array:
            encoded = rows.flatten().dictionary_encode()
            signatures = pa.concat_arrays(
                list(map(self._signatures, pieces(encoded.dictionary)))
            )
            return to_list_array(signatures.take(encoded.indices), list_lengths(rows))

        return compute_signatures(
            F.array(*(F.coalesce(text, F.lit("")) for text in texts))
        )


def with_signatures(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a ``signature`` column without a shuffle.

    Identical texts, and therefore duplicate rows, get identical signatures. Null, empty and very
    short texts also get one. Other columns are preserved, including nulls; an existing
    ``signature`` column is replaced.
    """
    return docs.withColumn("signature", hasher.signature(F.col("text")))


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of positions at which two signatures match, from 0 to 1."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string, with eight digits per hash."""
    digits = F.transform(
        signature,
        lambda value: F.lpad(F.hex(value.cast("long").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return F.lower(F.array_join(digits, ""))
