"""Tests that source mixing meets its targets with Pareto sampling and respects the copy limit."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ebbline.functions.numbers import uniform
from ebbline.llm import queries, queries_sql
from ebbline.llm.mixing import SourceMixer, cyclic_weights, table_weights
from ebbline.sources.tables import create_literal_table
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    assert_native,
    make_edge_case_documents,
    make_documents,
    get_physical_plan,
    collect_sorted,
)


def make_weights(spark, **weights_by_source):
    schema = {"source": "string", "weight": "double"}
    return table_weights(create_literal_table(spark, weights_by_source.items(), schema))


def test_targets_match_sql_and_are_met_within_half_a_document(spark, medium_dir):
    result = queries.source_mix(spark, medium_dir)
    expected = run_sql(queries_sql.SOURCE_TARGETS, medium_dir)
    assert_same_rows(result.select(*expected.column_names), expected)
    assert_native(result)
    assert "hashpartitioning" not in get_physical_plan(result)
    source_stats = (
        result.groupBy("source", "target").agg(F.sum("taken"), F.max("size")).collect()
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2
        for _, target, sampled_size, max_size in source_stats
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 2, "b": 9, "c": 89, "unlisted": 0}
    docs = make_documents(spark, ["w " * size for size in sizes.values()], list(sizes))
    plan = (
        SourceMixer(make_weights(spark, a=5.0, b=2.0, c=1.0))
        .plan(docs)
        .orderBy("source")
        .collect()
    )
    assert [(row.target, row.copies) for row in plan] == [
        (6, 3),
        (27, 3),
        (67, 1),
        (0, 0),
    ]


def test_samples_lowest_pareto_ranks_after_full_copies(spark):
    sources = ["rare"] * 1500 + ["common"] * 3000
    docs = make_documents(spark, ["w " * (1 + i % 30) for i in range(4500)], sources)
    docs = docs.withColumn("score", 1 + F.col("doc_id") % 7)
    mixer = SourceMixer(
        make_weights(spark, rare=4.0, common=5.0),
        preference=lambda size: F.col("score"),
        seed=7,
    )
    plan = mixer.plan(docs).withColumn(
        "draw", uniform(F.lit(7), F.col("doc_id"), F.col("text"))
    )
    rare_rows = [row for row in plan.collect() if row.source == "rare"]

    quota = rare_rows[0].target - rare_rows[0].source_size
    scale = quota / sum(row.size * row.score for row in rare_rows)

    def compute_pareto_rank(row) -> float:
        inclusion_prob = scale * row.score
        return row.draw / (1 - row.draw) / (inclusion_prob / (1 - inclusion_prob))

    expected, cumulative_size = {}, 0
    for row in sorted(rare_rows, key=compute_pareto_rank):
        expected[row.doc_id] = 1 + (cumulative_size + row.size / 2 <= quota)
        cumulative_size += row.size
    assert {row.doc_id: row.copies for row in rare_rows} == expected
    upsampled_by_score = Counter(row.score for row in rare_rows if row.copies == 2)
    assert upsampled_by_score[7] / (1500 / 7) == pytest.approx(7 * scale, abs=0.1)
    assert upsampled_by_score[1] / (1500 / 7) == pytest.approx(scale, abs=0.06)
    assert collect_sorted(mixer.plan(docs.repartition(3))) == collect_sorted(
        plan.drop("draw")
    )


def test_replicates_edge_case_rows_as_planned_and_preserves_schema(spark):
    docs = make_edge_case_documents(spark)
    mixer = SourceMixer(cyclic_weights([5, 2, 1]))
    plan = mixer.plan(docs).collect()
    mixed = mixer.apply(docs)
    assert mixed.schema == docs.schema and set(collect_sorted(mixed)) <= set(
        collect_sorted(docs)
    )
    expected_copies = Counter()
    for row in plan:
        expected_copies[row.doc_id, row.text] += row.copies
    assert Counter((row.doc_id, row.text) for row in mixed.collect()) == expected_copies
    assert {row.copies for row in plan if row.source == "odd"} == {3}
    assert sum({row.target for row in plan}) == pytest.approx(
        sum(row.size for row in plan)
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_returns_no_rows(spark, texts):
    assert (
        SourceMixer(cyclic_weights([1])).apply(make_documents(spark, texts)).count()
        == 0
    )
