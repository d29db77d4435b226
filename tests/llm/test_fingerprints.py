"""Tests for Order MinHash: bottom-k selection and sensitivity to edits, repetition and reordering."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbline.llm import fingerprints
from ebbline.llm.fingerprints import OrderMinHash
from tests.llm.corpus import (
    make_edge_case_documents,
    make_documents,
    get_physical_plan,
    make_prose,
)


def test_kmer_hashes_match_iff_text_and_occurrence_match():
    text, k = "abababab 😀 abab 😀 ab", 3
    padded = "\0" * (k - 1) + text + "\0" * (k - 1)
    kmer_counts = Counter()
    occurrences = []
    for start in range(len(padded) - k + 1):
        kmer_counts[padded[start : start + k]] += 1
        occurrences.append(
            (padded[start : start + k], kmer_counts[padded[start : start + k]])
        )

    def get_occurrence_hashes(input_text: str) -> list[int]:
        positions, hashes = fingerprints.hash_occurrences(
            fingerprints.kmer_hashes(input_text, k)
        )
        return hashes[np.argsort(positions)].tolist()

    assert len(set(fingerprints.kmer_hashes(text, k))) == len(kmer_counts)
    assert len(set(get_occurrence_hashes(text))) == len(occurrences)
    assert get_occurrence_hashes("xyz" + text)[5:] == get_occurrence_hashes(text)[2:]


@pytest.mark.parametrize("size", [3, 4095, 8192, 20_001])
def test_bottom_k_indexes_matches_full_sort(size):
    rng = np.random.default_rng(size)
    hashes = rng.choice(2**32, size, replace=False).astype(np.uint32)
    multipliers = rng.integers(2**32, size=16, dtype=np.uint32) | 1
    expected = np.argsort(multipliers[:, None] * hashes, axis=1)[:, :3]
    assert (fingerprints.bottom_k_indexes(hashes, multipliers, 3) == expected).all()


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    text = make_prose(1, 1500)
    unrelated = make_prose(2, 1500).upper()
    offsets = {
        fraction: int(len(text) * (1 - fraction)) for fraction in (0.05, 0.25, 0.5)
    }
    edited = [
        text[:offset] + unrelated[: len(text) - offset] for offset in offsets.values()
    ]
    swapped = text[offsets[0.5] :] + text[: offsets[0.5]]
    minhash = OrderMinHash(functions=1024)
    docs = fingerprints.with_signatures(
        make_documents(spark, [text, *edited, unrelated, swapped, text + text]), minhash
    )
    similarity = fingerprints.signature_similarity(
        F.col("signature"), minhash.signature(F.lit(text))
    )
    actual = [row[0] for row in docs.orderBy("doc_id").select(similarity).collect()]
    # The probability that both sampled k-mers are shared is the squared Jaccard similarity.
    expected = [((1 - fraction) / (1 + fraction)) ** 2 for fraction in (0, *offsets, 1)]
    assert actual[:5] == pytest.approx(expected, abs=0.05)
    assert actual[5:] == pytest.approx([0.5, 0.25], abs=0.07)


def test_edge_case_signatures_match_iff_texts_match(spark):
    docs = make_edge_case_documents(spark)
    result = fingerprints.with_signatures(docs)
    assert result.columns == [
        *docs.columns,
        "signature",
    ] and "Exchange" not in get_physical_plan(result)
    rows = result.select(
        "text", fingerprints.signature_to_hex(F.col("signature"))
    ).collect()
    pairs = {(text or "", signature) for text, signature in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({signature for _, signature in pairs})
    )
    assert {len(bytes.fromhex(signature)) for _, signature in pairs} == {256}
    assert fingerprints.with_signatures(make_documents(spark, [])).collect() == []
