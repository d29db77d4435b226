"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the previous
stage's full output back from Parquet, so losing an executor recomputes at most the current stage.
See each operator for how it handles nulls, duplicate rows, extra columns and empty tables.
"""

import sys
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline import build_session
from ebbline.llm import bpe, pii, quality
from ebbline.llm.corpus import read_corpus_table
from ebbline.llm.queries import NEAR_DUPLICATE_SIMHASH, SOURCE_MIX, token_digests
from ebbline.sources.tables import create_literal_table, write_table
from ebbline.sources.workspace import materialized, output_folder, scratch_scope

_REPORT_SCHEMA = {
    "place": "int",
    "stage": "string",
    "rows_in": "bigint",
    "rows_out": "bigint",
}


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and the isolation forest; drop null texts."""
    return quality.filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping the document with the smallest id per group."""
    return NEAR_DUPLICATE_SIMHASH.deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, keeping every document."""
    redacted_df = pii.default_detector(spark).redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight. Each document appears zero to three times and keeps its id."""
    return SOURCE_MIX.apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text."""
    return token_digests(bpe.round_trip(docs, bpe.Vocabulary.load()))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, then write and return the ``tokens`` table.

    The ``stages`` table records each stage's input and output row counts. A stage's intermediate
    tables are released as soon as the next stage's output is materialized.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    out = output_folder(spark, out_dir, "corpus_pipeline")
    *upstream_stages, (_, final_stage) = STAGES
    row_counts = [docs.count()]
    with ExitStack() as stack:
        for _, stage in upstream_stages:
            with stack.pop_all(), scratch_scope(spark):
                docs = stack.enter_context(
                    materialized(spark, stage(spark, docs, sf_dir))
                )
            row_counts.append(docs.count())
        tokens_df = write_table(final_stage(spark, docs, sf_dir), f"{out}/tokens")
    row_counts.append(tokens_df.count())
    report = [(i, name, *row_counts[i : i + 2]) for i, (name, _) in enumerate(STAGES)]
    write_table(
        create_literal_table(spark, report, _REPORT_SCHEMA).coalesce(1), f"{out}/stages"
    )
    return tokens_df


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
