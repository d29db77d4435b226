"""Test fingerprints, bit-sliced comparison and connected components against brute force."""

import re

import numpy as np
import pytest
import xxhash

from ebbline.llm import queries
from ebbline.llm.bit_planes import find_close_pairs
from ebbline.llm.components import connected_components
from ebbline.llm.corpus import WORD_PATTERN
from ebbline.llm.simhash import SimHash
from ebbline.sources.tables import create_literal_table
from tests.llm.corpus import (
    make_edge_case_documents,
    make_documents,
    get_physical_plan,
    make_prose,
    collect_sorted,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], radius: int = 2
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        pending = [] if root in components else [root]
        while pending:
            components[doc_id := pending.pop()] = root
            neighbors = (
                other
                for other in fingerprints
                if (fingerprints[doc_id] ^ fingerprints[other]).bit_count() <= radius
            )
            pending += {other for other in neighbors if other not in components} - set(
                pending
            )
    return components


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_find_close_pairs_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    bit_flips = np.uint64(1) << rng.integers(64, size=(300, 4), dtype=np.uint64)
    centres = rng.choice(rng.integers(2**64, size=4, dtype=np.uint64), 300)
    fingerprints = centres ^ np.bitwise_xor.reduce(
        bit_flips * (rng.random((300, 4)) < 0.5), axis=1
    )
    within_radius = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1
    )
    actual = sorted(zip(*find_close_pairs(fingerprints, np.full(300, 300), radius)))
    assert actual == sorted(zip(*np.nonzero(within_radius))) and actual


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = np.random.default_rng(0).permutation(150).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(5000, leaf) for leaf in range(1000, 3000)] * 2
    components = connected_components(
        create_literal_table(spark, edges, {"high": "bigint", "low": "bigint"})
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([5000, *range(1000, 3000)], 1000)
    assert dict(components.collect()) == expected


def test_split_buckets_and_small_batches_preserve_components(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = [
        f"{make_prose(n % 3, 300)} edit {n} {'more ' * (n % 5)}" for n in range(240)
    ]
    texts += [texts[0]] * 100 + [make_prose(seed) for seed in range(10, 30)]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    expected = reference_components(fingerprints)
    assert 23 < len(set(expected.values())) < len(set(fingerprints.values())) - 50

    rows = SimHash(bucket_limit=8).groups(make_documents(spark, texts)).collect()
    assert {row.doc_id: row.component_id for row in rows} == expected


def test_groups_and_deduplicates_edge_case_rows(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = make_edge_case_documents(spark)
    rows = docs.collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64)
        for row in SimHash().groups(docs).collect()
    ]
    expected = [(row.doc_id, reference_fingerprint(row.text)) for row in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    rows_by_id_desc = sorted(
        rows, key=lambda row: (row.doc_id is None, row.doc_id or 0), reverse=True
    )
    representatives = {
        reference_fingerprint(row.text): tuple(row) for row in rows_by_id_desc
    }
    deduplicated = SimHash().deduplicate(docs)
    assert get_physical_plan(deduplicated).count("hashpartitioning(_key") == 2
    assert collect_sorted(deduplicated) == sorted(representatives.values(), key=repr)


def test_empty_input_returns_no_groups(spark):
    assert SimHash().groups(make_documents(spark, [])).collect() == []


def test_near_duplicate_query_matches_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints).items()
    ]
    assert sorted(queries.near_copy_groups(spark, small_dir).collect()) == sorted(
        expected
    )
