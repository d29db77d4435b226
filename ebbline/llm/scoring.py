"""Document scoring with a byte-level PPM model and a smoothed unigram word model as a baseline.

Both models grow with the corpus, so neither is collected or broadcast. Instead, texts are
partitioned into blocks of bounded size. Each block joins its distinct tokens and n-grams to the
models and is scored with only those entries. A token is looked up once per block, regardless of
its frequency.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.batches import list_lengths, pieces, segmented_sum
from ebbline.llm.corpus import text_or_empty
from ebbline.llm.ppm import ByteModel, count_ngrams, extract_ngrams, normalize
from ebbline.llm.repeats import with_salt
from ebbline.operators.joins import union_by_name
from ebbline.sources.files import publish_json, read_json
from ebbline.sources.workspace import materialize, materialized

BLOCK_BYTES = 16 << 20
SMOOTHING = 0.1
_WORD_CHUNK_BYTES = 6 << 20
_SCORES_SCHEMA = """doc_id long, n_tokens long, n_known long, base_score double, score double,
    bits_per_byte double"""


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, followed by an empty end-of-text token."""
    return pc.split_pattern(normalize(texts), " ")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"], _WORD_CHUNK_BYTES):
            counts = pc.value_counts(_tokenize(chunk).flatten())
            yield pa.record_batch(counts.flatten(), ["token", "count"])


def _required_keys(block: pa.Table, key_col: str, key_chunks: Iterable) -> pa.Table:
    distinct_keys = pc.unique(
        pa.chunked_array([pc.unique(chunk) for chunk in key_chunks])
    )
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(distinct_keys)),
            key_col: distinct_keys,
        }
    )


def _required_tokens(block: pa.Table) -> pa.Table:
    chunks = pieces(block["text"].combine_chunks(), _WORD_CHUNK_BYTES)
    return _required_keys(
        block, "token", (_tokenize(chunk).flatten() for chunk in chunks)
    )


def _required_ngrams(block: pa.Table, order: int) -> pa.Table:
    chunks = pieces(block["text"].combine_chunks())
    return _required_keys(
        block, "gram", (extract_ngrams(normalize(chunk), order) for chunk in chunks)
    )


def _word_scores(
    texts: pa.Array, counts: pa.Table, smoothed_total: float
) -> Iterator[pa.Table]:
    log_probs = np.log10(
        (np.append(counts["value"].to_numpy(), 0.0) + SMOOTHING) / smoothed_total
    )
    for tokens in map(_tokenize, pieces(texts, _WORD_CHUNK_BYTES)):
        indices = (
            pc.index_in(tokens.flatten(), counts["token"])
            .fill_null(len(counts))
            .to_numpy()
        )
        lengths = list_lengths(tokens)
        metrics = {
            "n_tokens": lengths.astype(np.int64),
            "n_known": segmented_sum(indices < len(counts), lengths),
            "base_score": segmented_sum(log_probs[indices], lengths),
        }
        yield pa.table(metrics)


def _byte_scores(texts: pa.Array, lookup: pa.Table, order: int) -> Iterator[pa.Table]:
    ngrams = pd.Index(lookup["gram"].to_numpy())
    log_probs = lookup["value"].to_numpy()
    for chunk in map(normalize, pieces(texts)):
        lengths = pc.binary_length(chunk).to_numpy() + 1
        score = segmented_sum(
            log_probs[ngrams.get_indexer(extract_ngrams(chunk, order))], lengths
        )
        yield pa.table(
            {"score": score, "bits_per_byte": -score * math.log2(10) / lengths}
        )


def _score_block(
    block: pa.Table, lookup: pa.Table, order: int, smoothed_total: float
) -> pa.Table:
    texts = block["text"].combine_chunks()
    word_scores = _word_scores(
        texts, lookup.select(["token", "value"]).drop_null(), smoothed_total
    )
    byte_scores = _byte_scores(
        texts, lookup.select(["gram", "value"]).drop_null(), order
    )
    tables = (
        block.select(["doc_id"]),
        pa.concat_tables(word_scores),
        pa.concat_tables(byte_scores),
    )
    return pa.table(
        {name: table[name] for table in tables for name in table.column_names}
    )


def _group_by_block(df: DataFrame) -> GroupedData:
    """Group by block, assigning blocks to partitions round-robin to avoid skew from hashing."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, "block").groupBy("block")


def _binary_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


@dataclass(frozen=True)
class LanguageModel:
    """A `ByteModel` and a table of ``count`` per ``token``, built from the same training texts."""

    bytes: ByteModel
    tokens: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> "LanguageModel":
        """Train on all rows, including duplicates, with contexts of up to ``order`` bytes."""
        texts = _binary_texts(docs).select("text")
        partial_counts = texts.mapInArrow(_count_tokens, "token binary, count long")
        tokens = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        return cls(ByteModel.train(texts, order), tokens)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model's tables to a new directory so they persist beyond the session."""
        self.bytes.edges.write.parquet(f"{path}/edges")
        self.bytes.contexts.write.parquet(f"{path}/contexts")
        self.tokens.write.parquet(f"{path}/tokens")
        # Write the metadata last so a partially saved model cannot be loaded.
        publish_json(spark, f"{path}/model.json", {"order": self.bytes.order})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        order = read_json(spark, f"{path}/model.json")["order"]
        edges, contexts, tokens = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("edges", "contexts", "tokens")
        )
        return cls(ByteModel(order, edges, contexts), tokens)

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id`` and document-level scores for each input row.

        ``score`` is the text's log10 probability under the byte model, and ``bits_per_byte`` is
        the corresponding cross-entropy. ``base_score`` is the log10 probability under the word
        model, which was trained on ``train_tokens`` tokens. Of the text's ``n_tokens`` tokens,
        ``n_known`` are in its vocabulary. Scoring ignores ASCII case and the type of whitespace.

        Null, empty and blank texts are scored as a single end-of-text marker. Ids may be null or
        duplicated, other columns are ignored, and empty input returns an empty result.
        """
        spark = docs.sparkSession
        texts = _binary_texts(docs)
        order = self.bytes.order
        with materialized(spark, count_ngrams(texts, order)) as ngram_counts:
            total_bytes = ngram_counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
            log_probs = materialize(
                self.bytes.log_probabilities(ngram_counts.select("gram"))
            )
        train_tokens, vocab_size = self.tokens.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        smoothed_total = train_tokens + SMOOTHING * (vocab_size + 1)

        num_blocks = max(
            spark.sparkContext.defaultParallelism, math.ceil(total_bytes / block_bytes)
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text", "salt"), F.lit(num_blocks)).cast(
            "int"
        )
        blocks = _group_by_block(
            with_salt(texts, "salt").withColumn("block", block_id).drop("salt")
        )

        # All three uses of `blocks` share the same exchange, so Spark shuffles the texts only once.
        tokens = blocks.applyInArrow(_required_tokens, "block int, token binary")
        ngrams = blocks.applyInArrow(
            lambda block: _required_ngrams(block, order), "block int, gram long"
        )
        lookups = union_by_name(
            [
                tokens.join(self.tokens.withColumnRenamed("count", "value"), "token"),
                ngrams.join(log_probs.withColumnRenamed("log10", "value"), "gram"),
            ]
        )
        scores = blocks.cogroup(_group_by_block(lookups)).applyInArrow(
            lambda block, lookup: _score_block(block, lookup, order, smoothed_total),
            _SCORES_SCHEMA,
        )
        return scores.withColumn("train_tokens", F.lit(train_tokens).cast("long"))
