"""Tests for quality rule statistics and isolation forest filtering of unlabelled documents."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbline.llm import quality, queries
from ebbline.llm.calibration import find_best_thresholds
from ebbline.llm.corpus import WORD_PATTERN, read_corpus_table
from ebbline.llm.isolation import IsolationForest
from ebbline.sources.tables import create_literal_table
from tests.llm.corpus import (
    make_edge_case_documents,
    make_documents,
    get_physical_plan,
    make_prose,
    collect_sorted,
)

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def reference_counts(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_document_quality_matches_reference_counts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    rows = queries.document_quality(spark, small_dir).collect()
    assert {row[0]: row[1:7] for row in rows} == {
        d.doc_id: reference_counts(d.text) for d in docs
    }
    assert not any(row.kept and row.base_failed for row in rows)


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    predictions = quality.assess_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out = predictions.filter("NOT base_failed").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.15


def make_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text by appending symbols to every word."""
    return " ".join(f"{word}###" for word in make_prose(seed).split())


@pytest.mark.parametrize("labelled", [150, 600])
def test_rejects_junk_source_with_one_third_of_rows(spark, labelled):
    texts = [make_prose(i) if i % 3 else make_junk_text(i) for i in range(1500)]
    docs = make_documents(spark, texts, ["junk", "web", "web"] * 500)
    labels = create_literal_table(
        spark, [(i, int(i % 3 > 0)) for i in range(labelled)], LABEL_SCHEMA
    )
    retained_counts = Counter(
        row.source for row in quality.filter_by_quality(docs, labels).collect()
    )
    assert retained_counts["junk"] <= 25 and retained_counts["web"] >= 950


def fit_threshold_on_rows(spark, monkeypatch, rows: list[tuple[int, int]]) -> float:
    """Fit a filter on labelled ``(score in hundredths, quality)`` rows and return its threshold."""
    monkeypatch.setattr(quality, "_anomaly", lambda forest: F.col("n_words") / 100)
    docs = make_documents(
        spark, [make_prose(i, num_words) for i, (num_words, _) in enumerate(rows)]
    )
    labels = create_literal_table(
        spark, [(i, row[1]) for i, row in enumerate(rows)], LABEL_SCHEMA
    )
    return quality.QualityFilter.fit(quality.rule_statistics(docs), labels).threshold


def test_uses_low_threshold_when_supported_by_labels(spark, monkeypatch):
    rows = [(40, 1)] * 20 + [(50, 0)] * 10
    assert fit_threshold_on_rows(spark, monkeypatch, rows) == pytest.approx(
        0.45, abs=0.001
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(40, 1)] * 20 + [(50, 0)] * 2,
        [(40, 1)] * 2 + [(40, 0)] * 20,
        [(40, 1)] * 20 + [(50, 1)] * 20 + [(50, 0)] * 10,
    ],
    ids=["few bad", "few good", "imprecise"],
)
def test_uses_default_threshold_with_few_labels_or_low_precision(
    spark, monkeypatch, rows
):
    assert fit_threshold_on_rows(spark, monkeypatch, rows) == quality.DEFAULT_THRESHOLD


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    labels = create_literal_table(
        spark, [(100, 1), (100, 1), (101, None), (None, 0), (0, 0)], LABEL_SCHEMA
    )
    predictions = quality.assess_quality(docs, labels)
    actual = predictions.select("doc_id", *quality.STATISTICS[:5], "base_failed")
    rows = docs.collect()
    assert collect_sorted(actual) == sorted(
        ((r.doc_id, *reference_counts(r.text)) for r in rows), key=repr
    )
    filtered = quality.filter_by_quality(docs, labels)
    assert collect_sorted(filtered) == [
        row for row in collect_sorted(docs) if not reference_counts(row[1])[-1]
    ]
    assert filtered.count() == predictions.filter(
        "kept"
    ).count() and "Exchange" not in get_physical_plan(filtered)


@pytest.mark.parametrize(
    "texts",
    [[], [make_prose(1)], [make_prose(1)] * 5, [make_prose(2, 200_000)]],
    ids=len,
)
def test_applies_only_base_rules_with_fewer_than_two_distinct_texts(spark, texts):
    predictions = quality.assess_quality(
        make_documents(spark, texts), create_literal_table(spark, [], LABEL_SCHEMA)
    )
    assert [row.kept for row in predictions.collect()] == [True] * len(texts)


def test_isolation_forest_scores_outlier_above_inliers():
    sample = np.vstack([np.random.default_rng(0).normal(size=(255, 2)), [[9, 9]]])
    scores = IsolationForest.grow(sample, trees=50, rows_per_tree=256, seed=0).anomaly(
        sample.T
    )
    assert scores[-1] > 0.8 and np.median(scores) < 0.45


def test_thresholds_maximize_f_beta_score(spark):
    rows = [("a", 0.1, False), ("a", 0.2, True), ("a", 0.4, False), ("a", 0.4, False)]
    rows += [("a", 0.8, True), ("a", 0.9, True), ("one label", 0.5, True)]
    scored = create_literal_table(
        spark, rows, {"group": "string", "score": "double", "label": "boolean"}
    )
    assert find_best_thresholds(scored, beta=0.5) == {
        "a": pytest.approx(0.6, abs=0.001)
    }
    assert find_best_thresholds(scored, beta=3) == {"a": pytest.approx(0.15, abs=0.001)}
