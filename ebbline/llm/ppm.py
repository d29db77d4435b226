"""Byte-level prediction by partial matching (PPM), with escape method D and symbol exclusion.

The context trie is stored as two Spark tables, counted over all training text and never pruned. An
n-gram is a byte and the ``order`` bytes before it, packed into a long. After training, a byte's code
length depends only on its n-gram, so the trie is traversed once per distinct n-gram, using joins.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.llm.batches import pieces
from ebbline.sources.workspace import materialize

ALPHABET_SIZE = 256
MAX_ORDER = 6
# Sentinel bytes that never occur in UTF-8: START pads the initial context, END terminates a text.
START, END = b"\xfe", b"\xff"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
).lower()


def _normalize_text(text: bytes) -> bytes:
    normalized = text.translate(_NORMALIZATION_TABLE).strip()
    if b"  " in normalized:
        normalized = b" ".join(normalized.split())
    return normalized and normalized + b" "


def normalize(texts: pa.Array) -> pa.Array:
    """Return each text as bytes, with ASCII lowercased and exactly one space after every word."""
    return pa.array(map(_normalize_text, texts.to_pylist()), pa.binary())


def extract_ngrams(normalized: pa.Array, order: int) -> np.ndarray:
    """Return the packed n-gram for every byte and end marker of the texts, in order."""
    windows = [
        np.ndarray(len(text) + 1, ">i8", START * 7 + text + END, strides=(1,))
        for text in normalized.to_pylist()
    ]
    ngrams = np.concatenate(windows, dtype=np.int64)
    ngrams &= ALPHABET_SIZE ** (order + 1) - 1
    return ngrams


def _count_local_ngrams(ngrams: np.ndarray) -> pa.Table:
    ngrams.sort()
    run_starts = np.r_[0, np.flatnonzero(ngrams[1:] != ngrams[:-1]) + 1]
    return pa.table(
        {"gram": ngrams[run_starts], "count": np.diff(run_starts, append=len(ngrams))}
    )


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each distinct ``gram`` in a binary ``text`` column."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = [
                _count_local_ngrams(extract_ngrams(normalize(chunk), order))
                for chunk in pieces(batch["text"])
            ]
            groups = pa.concat_tables(chunk_counts).group_by("gram", use_threads=False)
            yield from groups.aggregate([("count", "sum")]).to_batches()

    partial_counts_df = texts.select("text").mapInArrow(
        count_per_batch, "gram long, count_sum long"
    )
    return partial_counts_df.groupBy("gram").agg(F.sum("count_sum").alias("count"))


def _suffix(ngram_col: str, order: Column) -> Column:
    """Truncate an n-gram to its last byte and ``order`` bytes of context."""
    return F.col(ngram_col) % F.call_function(
        "shiftleft", F.lit(1).cast("long"), 8 * (order + 1)
    )


@dataclass(frozen=True)
class ByteModel:
    """A trained PPM context trie.

    ``edges`` has the ``count`` of each ``edge``, a byte following a context of ``order`` bytes.
    ``contexts`` has each ``context``'s ``total`` count and number of distinct bytes, ``kinds``.
    Its ``shadow`` column counts those same bytes in the next shorter context, which is the amount
    that symbol exclusion subtracts from that context after an escape.
    """

    order: int
    edges: DataFrame
    contexts: DataFrame

    @classmethod
    def train(cls, texts: DataFrame, order: int) -> "ByteModel":
        """Count all contexts of up to ``order`` bytes. Empty input produces a uniform model."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        edges_df = materialize(
            count_ngrams(texts, order)
            .withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(order))))
            .groupBy("order", _suffix("gram", F.col("order")).alias("edge"))
            .agg(F.sum("count").alias("count"))
        )
        backoff_df = edges_df.select(F.col("order") + 1, "edge", "count").toDF(
            "order", "stem", "shadow"
        )
        contexts_df = materialize(
            edges_df.withColumn("stem", _suffix("edge", F.col("order") - 1))
            .join(backoff_df, ["order", "stem"], "left")
            .groupBy("order", F.shiftright("edge", 8).alias("context"))
            .agg(
                F.sum("count").alias("total"),
                F.count("*").alias("kinds"),
                F.sum("shadow").alias("shadow"),
            )
        )
        return cls(order, edges_df, contexts_df)

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the ``log10`` probability of the last byte of each distinct ``gram``."""
        max_order_df = self.edges.filter(F.col("order") == self.order).select(
            "edge", "order"
        )
        backoff_df = (
            ngrams.join(max_order_df.toDF("gram", "found_at"), "gram", "left")
            .withColumn(
                "order",
                F.explode(F.sequence(F.lit(self.order), F.zeroifnull("found_at"))),
            )
            .select("gram", "order", _suffix("gram", F.col("order")).alias("edge"))
            .join(self.edges, ["order", "edge"], "left")
            .withColumn("context", F.shiftright("edge", 8))
            .join(self.contexts, ["order", "context"], "left")
        )
        backoff_window = Window.partitionBy("gram").orderBy(F.desc("order"))

        def lag_or_zero(column: str) -> Column:
            return F.zeroifnull(F.lag(column).over(backoff_window))

        total = F.col("total") - lag_or_zero("shadow")
        n_distinct = F.col("kinds") - lag_or_zero("kinds")
        is_unseen = F.col("count").isNull()
        step_prob = (
            F.when(lag_or_zero("count") > 0, 1.0)
            .when(~is_unseen, (F.col("count") - 0.5) / total)
            .when(n_distinct > 0, n_distinct / 2 / total)
            .otherwise(1.0)
        )
        n_unseen = F.when(
            is_unseen & (F.col("order") == 0), ALPHABET_SIZE - F.zeroifnull("kinds")
        )
        steps_df = backoff_df.select(
            "gram", F.log10(step_prob / n_unseen.otherwise(1)).alias("log10")
        )
        return steps_df.groupBy("gram").agg(F.sum("log10").alias("log10"))
