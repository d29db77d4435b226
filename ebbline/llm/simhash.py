"""SimHash near-duplicate grouping, with no false negatives within the Hamming radius.

Fingerprints are deduplicated before comparison. Two fingerprints within Hamming distance ``r``
match on at least one of any ``r + 1`` disjoint bit sets, so they are bucketed by each set's value
and compared only within a bucket. Oversized buckets are split recursively on their remaining bits.
Comparisons use `bit_planes`, and each bucket emits a spanning forest rather than all its pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.batches import map_texts
from ebbline.llm.bit_planes import BITS, unpack_bits, find_close_pairs
from ebbline.llm.components import connected_components, find_local_roots
from ebbline.llm.corpus import unique_column_name, text_or_empty
from ebbline.operators.joins import (
    broadcast_materialized_if_small,
    lookup_join,
    union_by_name,
)
from ebbline.sources.workspace import materialize


def _compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        offsets = range(min(shingle_words, len(words)))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in offsets))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64
        )
        majority_bits[row] = (
            unpack_bits(hashes).sum(axis=0, dtype=np.int32) > len(hashes) // 2
        )
    return pa.array(np.packbits(majority_bits, bitorder="little").view(np.int64))


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` into ``radius + 1`` wider masks, returned as signed longs.

    Any pair within ``radius`` that matches on ``mask`` also matches on at least one of them.
    """
    free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    bands = np.array_split(np.left_shift(1, free_bits, dtype=np.int64), radius + 1)
    return [mask | int(np.bitwise_or.reduce(band)) for band in bands]


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup rows sorted by bucket into the fingerprints and sizes of complete buckets."""
    masks = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        starts = np.r_[
            0, np.flatnonzero(np.diff(masks) | np.diff(fingerprints & masks)) + 1
        ]
        yield fingerprints[: starts[-1]], np.diff(starts)
        masks = masks[starts[-1] :]
        fingerprints = fingerprints[starts[-1] :]
    yield fingerprints, np.array([len(fingerprints)])


def _spanning_forest_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges for each bucket's near-duplicate pairs, at most one per row."""
    for fingerprints, sizes in _iter_complete_buckets(batches):
        pairs = find_close_pairs(
            fingerprints.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), radius
        )
        roots = fingerprints[find_local_roots(len(fingerprints), *pairs)]
        non_root = fingerprints != roots
        high = np.maximum(fingerprints, roots)[non_root]
        low = np.minimum(fingerprints, roots)[non_root]
        yield pa.record_batch({"high": high, "low": low})


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate detection using fingerprints of ``shingle_words``-word shingles.

    Fingerprints match when their Hamming distance is at most ``radius``. ``bucket_limit`` caps the
    number of fingerprints compared in one bucket and does not affect results.

    A text shorter than a shingle is treated as one shingle. Null, empty and blank texts have
    fingerprint 0, so they form one group. Empty input returns an empty result.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    bucket_limit: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < BITS:
            raise ValueError(
                f"shingle_words must be positive, and radius from 0 to {BITS - 1}"
            )

    def fingerprint(self) -> Column:
        """Return the SimHash of ``text`` as a long: the bitwise majority of its shingle hashes."""
        fingerprint_fn = partial(
            _compute_fingerprints, shingle_words=self.shingle_words, seed=self.seed
        )
        return map_texts(text_or_empty().cast("binary"), fingerprint_fn, "long")

    def _buckets(self, fingerprints: DataFrame) -> DataFrame:
        """Assign distinct fingerprints to bounded buckets so every matching pair shares one."""
        pending, masks, finalized = (
            fingerprints.withColumn("mask", F.lit(0).cast("long")),
            {0},
            [],
        )
        while True:
            refined = {mask: _refine_mask(mask, self.radius) for mask in masks}
            map_entries = (
                f"{mask}L, array({'L,'.join(map(str, refined[mask]))}L)"
                for mask in refined
            )
            keyed = pending.select(
                "fingerprint",
                F.explode(F.expr(f"map({', '.join(map_entries)})[mask]")).alias("mask"),
            ).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
            splittable = keyed.filter(BITS - F.bit_count("mask") > self.radius)
            sizes = splittable.groupBy("mask", "key").count()
            oversized = materialize(sizes.filter(F.col("count") > self.bucket_limit))
            masks = {row.mask for row in oversized.select("mask").distinct().collect()}
            if not masks:
                return union_by_name([*finalized, keyed])
            oversized = broadcast_materialized_if_small(oversized)
            finalized.append(keyed.join(oversized, ["mask", "key"], "left_anti"))
            pending = materialize(keyed.join(oversized, ["mask", "key"], "left_semi"))

    def _with_hubs(self, docs: DataFrame, identity: Column) -> DataFrame:
        """Return each row's ``identity``, ``fingerprint`` and ``hub`` (its group's min fingerprint)."""
        fingerprinted = materialize(
            docs.select(
                identity.alias("identity"), self.fingerprint().alias("fingerprint")
            )
        )
        edges = (
            self._buckets(materialize(fingerprinted.select("fingerprint").distinct()))
            .repartition("mask", "key")
            .sortWithinPartitions("mask", "key")
            .mapInArrow(
                partial(_spanning_forest_edges, radius=self.radius),
                "high long, low long",
            )
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        joined = fingerprinted.join(components, "fingerprint", "left")
        return joined.withColumn("hub", F.coalesce("hub", "fingerprint"))

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, including duplicates.

        ``component_id`` is the smallest non-null id in the row's connected component, including
        its own. Other columns are ignored.
        """
        labeled = self._with_hubs(docs, F.col("doc_id")).withColumnRenamed(
            "identity", "doc_id"
        )
        component_ids = labeled.groupBy("hub").agg(
            F.min("doc_id").alias("component_id")
        )
        return lookup_join(labeled, component_ids, ["hub"]).select(
            "doc_id", "fingerprint", "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id (nulls last) in each group, preserving all columns."""
        identity = F.struct(
            F.isnull("doc_id").alias("unnamed"),
            "doc_id",
            F.xxhash64(text_or_empty()).alias("text_hash"),
        )

        def to_join_key(row: Column) -> Column:
            # A struct key would be cast for the join, causing a second shuffle of the texts.
            return F.concat_ws(":", row.doc_id, row.text_hash)

        key_col = unique_column_name(docs, "key")
        groups = self._with_hubs(docs, identity).groupBy("hub")
        canonical_keys = groups.agg(to_join_key(F.min("identity")).alias(key_col))
        distinct_docs = docs.withColumn(key_col, to_join_key(identity)).dropDuplicates(
            [key_col]
        )
        return distinct_docs.join(canonical_keys, key_col, "left_semi").drop(key_col)
