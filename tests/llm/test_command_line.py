"""Tests for chaining CLI steps and for saving and loading models. All data is synthetic."""

import pytest
from pyspark.errors import AnalysisException

from ebbline.llm import html_extraction, pii, quality
from ebbline.llm.__main__ import main
from ebbline.sources.tables import create_literal_table
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_prose, collect_sorted

TEXTS = [make_prose(seed) for seed in range(20)]
LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI step on tables under ``tmp_path`` and reads its output."""

    def run_step(step_name: str, input_table: str, output_table: str, **options):
        flags = [f"--{option}={value}" for option, value in options.items()]
        main(
            [
                step_name,
                f"{tmp_path}/{input_table}",
                f"{tmp_path}/{output_table}",
                *flags,
            ]
        )
        return spark.read.parquet(f"{tmp_path}/{output_table}")

    return run_step


def test_steps_chain_from_raw_documents_to_encoded_shards(spark, tmp_path, run):
    raw = make_documents(
        spark, [*TEXTS, TEXTS[0], "short", f"{make_prose(20)} jo@example.org"]
    )
    raw.write.parquet(f"{tmp_path}/raw")
    create_literal_table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels")
    spark.sql("SELECT 'web' AS source, 1.0 AS weight").write.parquet(
        f"{tmp_path}/weights"
    )

    assert (
        run("sift", "raw", "good", labels=tmp_path / "labels")
        .filter("doc_id = 21")
        .isEmpty()
    )
    assert run("deduplicate", "raw", "distinct").count() == 22
    redacted = run("redact", "distinct", "redacted", model=tmp_path / "pii.json")
    assert redacted.filter("doc_id = 22").first().text == f"{make_prose(20)} [EMAIL]"
    assert pii.Detector.load(spark, f"{tmp_path}/pii.json") == pii.default_detector(
        spark
    )
    mixed = run("mix", "redacted", "mixed", weights=tmp_path / "weights")
    assert collect_sorted(mixed) == collect_sorted(redacted)
    assert (
        run("fingerprint", "mixed", "signed").select("signature").distinct().count()
        == 22
    )
    run("shard", "mixed", "shards", shards=2)
    encoded = run("encode", "shards", "tokens").filter("size(token_ids) > 0").collect()
    assert len(encoded) == 22 and {row.shard for row in encoded} == {0, 1}


def test_quality_filter_save_load_round_trip(spark, tmp_path):
    statistics = quality.rule_statistics(make_documents(spark, TEXTS))
    quality_filter = quality.QualityFilter.fit(
        statistics, create_literal_table(spark, [], LABEL_SCHEMA)
    )
    quality_filter.save(spark, f"{tmp_path}/filter.json")
    assert quality_filter.forest.trees
    assert (
        quality.QualityFilter.load(spark, f"{tmp_path}/filter.json") == quality_filter
    )


def test_saved_language_model_scores_without_retraining(spark, tmp_path, run):
    make_documents(spark, TEXTS).write.parquet(f"{tmp_path}/all")
    make_documents(spark, TEXTS[:1]).write.parquet(f"{tmp_path}/first")
    scores = run("score", "all", "scores", model=tmp_path / "model")
    rescored = run("score", "first", "later", model=tmp_path / "model")
    assert_same_rows(rescored, collect_sorted(scores.filter("doc_id = 0")))


def test_saved_extractor_overrides_default(spark, tmp_path, run):
    keep_all_extractor = html_extraction.Extractor([1.0])
    keep_all_extractor.save(spark, f"{tmp_path}/extractor.json")
    spark.sql("SELECT '<nav>Home</nav><p>Tides' AS html").write.parquet(
        f"{tmp_path}/pages"
    )
    texts = run("extract", "pages", "texts", model=tmp_path / "extractor.json")
    assert collect_sorted(texts) == [("Home\nTides",)]


def test_existing_output_is_not_overwritten(spark, tmp_path, run):
    turns_sql = "VALUES (1, 0, 'user', 'Hi'), (1, 1, 'assistant', 'Yes') t(conv_id, turn, role, text)"
    spark.sql(turns_sql).write.parquet(f"{tmp_path}/turns")
    assert run("expand", "turns", "examples").count() == 1
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("expand", "turns", "examples")
