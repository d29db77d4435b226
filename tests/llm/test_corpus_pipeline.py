"""Per-stage and end-to-end tests for the corpus pipeline. All texts are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ebbline.llm.bpe import Vocabulary
from ebbline.sources.tables import create_literal_table
from tests.llm.corpus import (
    make_edge_case_documents,
    make_documents,
    make_prose,
    collect_sorted,
)

GOOD_TEXTS = [make_prose(seed, 400) for seed in range(150)]
JUNK_TEXTS = [make_prose(seed, 200).replace(" ", "### ") for seed in range(200, 206)]
INJECTED_TEXTS = [
    "short",
    make_prose(300, 20) * 9,
    GOOD_TEXTS[0],
    GOOD_TEXTS[1].upper(),
    f"{make_prose(301)} jo@example.org",
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = GOOD_TEXTS + JUNK_TEXTS + INJECTED_TEXTS
    docs = make_documents(spark, texts, ["a"] * 10 + ["b"] * 140 + ["a"] * 11)
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    label_rows = [(doc_id, int(doc_id < 150)) for doc_id in range(0, 156, 2)]
    labels = create_literal_table(
        spark, label_rows, {"doc_id": "bigint", "quality": "int"}
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_pipeline_filters_deduplicates_redacts_mixes_and_encodes(
    spark, data_dir, tmp_path
):
    rows = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/stages")) == [
        (0, "quality_rules", 161, 153),
        (1, "near_dedup", 153, 151),
        (2, "pii", 151, 151),
        (3, "source_mixing", 151, len(rows)),
        (4, "bpe", len(rows), len(rows)),
    ]
    copy_counts = Counter(row.doc_id for row in rows)
    assert [copy_counts[doc_id] for doc_id in (*range(10), 160)] == [3] * 11
    assert not copy_counts.keys() & range(150, 160)
    assert {copy_counts[doc_id] for doc_id in range(10, 150)} == {0, 1}
    redacted_token_ids = (
        Vocabulary.load().encode(pa.array([f"{make_prose(301)} [EMAIL]"])).to_pylist()
    )
    assert [
        row.token_ids for row in rows if row.doc_id == 160
    ] == redacted_token_ids * 3


@pytest.mark.parametrize("rows", [100, 0])
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, data_dir, tmp_path, rows
):
    docs = (
        make_edge_case_documents(spark)
        .withColumn("n_chars", F.lit(None).cast("long"))
        .limit(rows)
    )
    expected_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert (docs.count() > 0) == (rows > 0)
