"""Tests for salting hot keys (many rows with the same ID and text) in scoring, sharding and sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ebbline.llm.mixing import SourceMixer, cyclic_weights
from ebbline.llm.repeats import SKEW_THRESHOLD, with_salt
from ebbline.llm.scoring import LanguageModel
from ebbline.llm.sharding import assign_shards, record_size
from ebbline.sources.tables import create_literal_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_native,
    make_documents,
    get_physical_plan,
    make_prose,
    collect_sorted,
)

ERROR_PAGE = make_prose(999, 20)
EXTRA_COLUMNS = dict.fromkeys(
    ["row", "crowd", "serial", "rows", "count", "_salt", "a.b"], "string"
)


@pytest.fixture(scope="module")
def crowded(spark):
    """Create a skewed corpus in which a third of the rows are the same page with a null ID."""
    rows = [(doc_id, make_prose(doc_id, 20), "web") for doc_id in range(1200)]
    rows += [(None, ERROR_PAGE, "errors")] * 600 + [rows[0]] * 2
    return create_literal_table(
        spark,
        [row + tuple(EXTRA_COLUMNS) for row in rows],
        DOCUMENT_SCHEMA | EXTRA_COLUMNS,
    )


def test_salts_only_hot_keys_and_preserves_rows(crowded, many_partitions):
    salted = with_salt(crowded, "salt")
    assert collect_sorted(salted.drop("salt")) == collect_sorted(crowded)
    salt_counts = Counter((row.source, row.salt) for row in salted.collect())
    assert salt_counts == {("web", None): 1202} | {
        ("errors", salt): 1 for salt in range(1, 601)
    }


def test_skips_shuffle_without_hot_keys(spark):
    docs = make_documents(spark, ["same"] * (SKEW_THRESHOLD - 1)).withColumn(
        "doc_id", F.lit(1)
    )
    assert "Exchange" not in get_physical_plan(with_salt(docs, "salt"))


def test_hot_key_does_not_skew_shards(crowded):
    sharded = assign_shards(crowded, shards=6, ranges_per_shard=16)
    assert sharded.columns == [*crowded.columns, "shard", "slot"]
    assert_native(sharded)
    agg_exprs = (
        F.sum(record_size()),
        F.count("*"),
        F.count_distinct("slot"),
        F.max("slot") + 1,
    )
    _, sizes, row_counts, slot_counts, slot_ends = zip(
        *sharded.groupBy("shard").agg(*agg_exprs).collect()
    )
    assert sizes == pytest.approx([sum(sizes) / 6] * 6, rel=1 / 16)
    assert row_counts == slot_counts == slot_ends and sum(row_counts) == 1802


def test_hot_key_is_sampled_to_target_size(crowded):
    plan = SourceMixer(cyclic_weights([1, 9])).plan(crowded).filter("source = 'errors'")
    sampled_size, target = plan.agg(
        F.sum(F.col("size") * F.col("copies")), F.max("target")
    ).first()
    assert target == pytest.approx(1802 * 20 / 10) and abs(sampled_size - target) <= 10


def test_hot_key_is_scored_consistently_across_partitions(
    spark, crowded, many_partitions
):
    scores = LanguageModel.train(make_documents(spark, [make_prose(1)]), order=1).score(
        crowded
    )
    hot_key_rows = (
        scores.withColumn("task", F.spark_partition_id())
        .filter("doc_id IS NULL")
        .collect()
    )
    assert len(hot_key_rows) == 600 and len({row.score for row in hot_key_rows}) == 1
    assert max(Counter(row.task for row in hot_key_rows).values()) < 400
