"""Queries that run each corpus operator on its full table and return compact, comparable results.

``data_dir`` holds ``documents``, ``labels``, ``pages`` and ``conversations`` as Parquet tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm import (
    bpe,
    chat,
    html_extraction,
    mixing,
    pii,
    quality,
    scoring,
    sharding,
    simhash,
)
from ebbline.llm.corpus import read_corpus_table, text_or_empty

NUM_SHARDS = 24
NEAR_DUPLICATE_SIMHASH = simhash.SimHash(shingle_words=3, radius=2)
SOURCE_MIX = mixing.SourceMixer(mixing.cyclic_weights([5, 2, 1]), max_copies=3)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""

    def count_spans(pii_type: str) -> Column:
        spans = F.filter("base", lambda span: span.kind == pii_type)
        return F.size(spans).cast("long").alias(f"n_{pii_type}")

    spans_df = pii.default_detector(spark).find(_read_documents(spark, data_dir))
    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: ~span.learned)
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(_format_spans(F.col("base")), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main rule statistics, anomaly score and filter result."""
    labels = read_corpus_table(spark, data_dir, "labels")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = quality.assess_quality(_read_documents(spark, data_dir), labels)
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards of roughly equal byte size."""
    metric_cols = {
        "size": sharding.record_size(),
        "text_crc32": F.crc32(text_or_empty().cast("binary")),
    }
    return sharding.assign_shards(
        _read_documents(spark, data_dir).withColumns(metric_cols), NUM_SHARDS
    ).select(
        "doc_id",
        *metric_cols,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(encoded_df: DataFrame) -> DataFrame:
    """Replace the decoded text from `bpe.round_trip` with a token count and two digests."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = bpe.round_trip(
        _read_documents(spark, data_dir), bpe.Vocabulary.load(vocabulary)
    )
    return token_digests(encoded_df).drop("token_ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = html_extraction.default_extractor(spark).extract(pages)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 5, 2, 1."""
    plan_df = SOURCE_MIX.plan(_read_documents(spark, data_dir))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and trainable text parsed from the examples."""
    examples_df = chat.expand_examples(turns, keep_unanswered=True).withColumn(
        "parsed", F.when(F.col("is_last"), chat.parse_turns(F.col("text")))
    )
    newline = F.lit("\n")
    lines = F.transform(
        "parsed", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    replies = F.sort_array(
        F.collect_list(F.struct("n_turns", chat.extract_loss_text().alias("reply")))
    )
    conversations_df = examples_df.groupBy("conv_id").agg(
        F.max(F.array_size("parsed")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(replies.reply, "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count_if("trainable").alias("n_examples"),
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups_df = NEAR_DUPLICATE_SIMHASH.groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 90% of the documents."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    ).eqNullSafe(0)
    scores_df = scoring.LanguageModel.train(docs.filter(~is_held_out)).score(docs)
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return scores_df.select("doc_id", is_held_out.alias("held_out"), *metric_cols)
