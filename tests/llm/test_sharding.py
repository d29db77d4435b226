"""Test that shard assignment is complete, contiguous, balanced and deterministic."""

import zlib
from collections import Counter, defaultdict

import pytest

from ebbline.llm import queries
from ebbline.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_native,
    make_edge_case_documents,
    make_documents,
    make_prose,
    collect_sorted,
)


def row_size_bytes(row) -> int:
    return len((row.text or "").encode()) + 8


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_splits_skewed_duplicate_group_and_colocates_small_groups(spark):
    texts = [make_prose(i // 2, 5 + i // 2 % 40) for i in range(2000)]
    docs = make_documents(spark, texts + ["the same text, over and over " * 6] * 1000)
    sharded = assign_shards(docs, shards=6, ranges_per_shard=16)
    rows = sharded.collect()

    assert sorted(row.doc_id for row in rows) == list(range(3000))
    assert_contiguous_slots(rows)
    assert_native(sharded)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += row_size_bytes(row)
        shards_by_text[row.text].add(row.shard)
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / 6] * 6, rel=1 / 16
    )
    assert all(len(shards_by_text[text]) == 1 for text in texts)
    assert collect_sorted(assign_shards(docs.repartition(5), 6, 16)) == collect_sorted(
        sharded
    )


def test_oversized_document_does_not_skew_other_shards(spark):
    docs = make_documents(
        spark, ["x" * 60_000] + [make_prose(seed, 20) for seed in range(400)]
    )
    shard_sizes = Counter()
    for row in assign_shards(docs, shards=8, oversampling=1).collect():
        shard_sizes[row.shard] += row_size_bytes(row)
    assert sorted(shard_sizes.values())[-2] <= shard_sizes.total() / 8 * 1.03


def test_edge_case_rows_are_preserved_and_written(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    sharded = assign_shards(docs, shards=3)
    assert collect_sorted(sharded.drop("shard", "slot")) == collect_sorted(docs)
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(written) == docs.count()
    assert_contiguous_slots(written)


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(make_documents(spark, []), shards=4).count() == 0


def test_document_shards_query_covers_every_document(spark, small_dir):
    docs = (
        spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    )
    rows = queries.document_shards(spark, small_dir).collect()
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == [
        (doc.doc_id, row_size_bytes(doc), zlib.crc32(doc.text.encode())) for doc in docs
    ]
    assert {row.shard for row in rows} <= set(range(24))
    assert_contiguous_slots(rows)
