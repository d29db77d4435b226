"""Size-balanced sharding by sample-based range partitioning, using only DataFrame functions.

Documents are ordered by text hash and then id hash, which randomizes the corpus order and keeps
duplicate texts adjacent. Quantiles of a size-weighted sample split the key space into many small
ranges. Exact range sizes are then computed, and oversized ranges are resampled and split again. A
shard consists of consecutive ranges, and rows are numbered per range, so no task sorts a whole
shard. Only the samples and one row per range are collected; the parameters determine their size.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.numbers import uniform
from ebbline.llm.arrays import count_at_most
from ebbline.llm.corpus import unique_column_name, text_or_empty
from ebbline.llm.repeats import with_salt
from ebbline.sources.workspace import materialized

RECORD_OVERHEAD = 8
_HASH_DIGITS = 16


class KeyRange(NamedTuple):
    """Exact statistics for the keys between two adjacent splitters."""

    number: int
    rows: int
    size: int
    lowest: str
    highest: str


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus its id."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def _sort_key(seed: int, salt_col: str) -> Column:
    hashes = F.xxhash64(F.lit(seed), text_or_empty()), F.xxhash64(
        F.lit(seed), "doc_id", salt_col
    )
    return F.concat(*(F.lpad(F.hex(value), _HASH_DIGITS, "0") for value in hashes))


def _lookup_by_range(values: dict[int, int], range_id: Column) -> Column:
    """Look up the value for each row's range, defaulting to 0."""
    values_csv = ",".join(
        str(values.get(i, 0)) for i in range(max(values, default=0) + 1)
    )
    return F.zeroifnull(
        F.get(F.split(F.lit(values_csv), ",").cast("array<long>"), range_id)
    )


def _collect_range_stats(ranged_keys: DataFrame) -> list[KeyRange]:
    aggs = F.count("*"), F.sum("size"), F.min("key"), F.max("key")
    return sorted(
        KeyRange(*row) for row in ranged_keys.groupBy("range").agg(*aggs).collect()
    )


def _sample_keys(
    ranged_keys: DataFrame, ranges: list[KeyRange], stride: float, iteration: int
) -> dict:
    """Sample about one key per ``stride`` bytes of each range, along with its weight in bytes."""
    in_ranges = _lookup_by_range({r.number: 1 for r in ranges}, F.col("range")) == 1
    is_sampled = uniform(F.lit(iteration), F.col("key")) * stride < F.col("size")
    weight = F.sum(F.greatest(F.col("size"), F.lit(stride)))
    sample = (
        ranged_keys.filter(is_sampled & in_ranges).groupBy("range", "key").agg(weight)
    )
    samples = defaultdict(list)
    for range_id, key, size in sample.collect():
        samples[range_id].append((key, size))
    return samples


def _splitter_between(lower_key: str, upper_key: str) -> str:
    """Return a splitter between two keys, separating duplicates only if the keys share a text."""
    text_hash = upper_key[:_HASH_DIGITS]
    return upper_key if lower_key.startswith(text_hash) else text_hash


def _quantile_splitters(
    key_range: KeyRange, sample: list, target_bytes: float
) -> Iterator[str]:
    """Yield splitters about ``target_bytes`` apart, and at least one so the range always shrinks."""
    start_key, current_bytes = key_range.lowest, 0.0
    for key, size in sorted(sample):
        if current_bytes + size > target_bytes and key > start_key:
            yield _splitter_between(start_key, key)
            start_key, current_bytes = key, 0.0
        current_bytes += size
        if size > 2 * target_bytes:
            # This splitter sorts immediately after the key, so an oversized record ends its range.
            yield key + "0"
    if start_key == key_range.lowest:
        yield _splitter_between(start_key, key_range.highest)


def _find_ranges(
    keys: DataFrame, num_ranges: int, oversampling: int
) -> tuple[list[str], list[KeyRange]]:
    """Find splitters so each range holds at most ``1 / num_ranges`` of all bytes, or one key."""
    splitters: list[str] = []
    for iteration in count():
        ranged_keys = keys.withColumn(
            "range", count_at_most(splitters, F.col("key"), "string")
        )
        ranges = _collect_range_stats(ranged_keys)
        max_bytes = sum(r.size for r in ranges) / num_ranges
        oversized = [r for r in ranges if r.size > max_bytes and r.lowest < r.highest]
        if not oversized:
            return splitters, ranges
        # The sample size is fixed, so sampling gets denser as the oversized ranges shrink.
        stride = sum(r.size for r in oversized) / (num_ranges * oversampling)
        samples = _sample_keys(ranged_keys, oversized, stride, iteration)
        new_splitters = (
            _quantile_splitters(r, samples[r.number], max_bytes / 2) for r in oversized
        )
        splitters = sorted(set(splitters).union(*new_splitters))


def _pack_ranges(
    ranges: list[KeyRange], shards: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Map each range to the shard containing its byte midpoint and to its slot offset there."""
    total_bytes = sum(r.size for r in ranges)
    byte_offset = 0
    shard_by_range = {}
    slot_offsets = {}
    row_counts = [0] * shards
    for key_range in ranges:
        shard = (2 * byte_offset + key_range.size) * shards // (2 * total_bytes)
        shard_by_range[key_range.number], slot_offsets[key_range.number] = (
            shard,
            row_counts[shard],
        )
        row_counts[shard] += key_range.rows
        byte_offset += key_range.size
    return shard_by_range, slot_offsets


def assign_shards(
    docs: DataFrame,
    shards: int,
    ranges_per_shard: int = 64,
    oversampling: int = 16,
    seed: int = 42,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, the zero-based row index in the shard.

    A shard's total `record_size` deviates from the mean by at most ``1 / ranges_per_shard`` of the
    mean, or by the size of the largest document. Duplicate texts share a shard unless they exceed
    one range. Each sample has about ``shards * ranges_per_shard * oversampling`` keys. The result
    is deterministic.

    Null text is treated as empty, and a null id as a regular id. A small group of rows with the
    same id and text is assigned as one document, to adjacent slots; a large group is salted (see
    `repeats`) and distributed like other duplicate texts. Small inputs may leave some shards
    empty. Existing ``shard`` and ``slot`` columns are overwritten; all others are preserved.
    """
    if min(shards, ranges_per_shard, oversampling) < 1:
        raise ValueError("shards, ranges_per_shard and oversampling must be positive")
    key_col, range_col, salt_col = (
        unique_column_name(docs, name) for name in ("key", "range", "salt")
    )
    keyed = (
        with_salt(docs, salt_col)
        .withColumn(key_col, _sort_key(seed, salt_col))
        .drop(salt_col)
    )
    key_sizes = keyed.select(F.col(key_col).alias("key"), record_size().alias("size"))
    with materialized(docs.sparkSession, key_sizes) as keys:
        splitters, ranges = _find_ranges(keys, shards * ranges_per_shard, oversampling)
    shard_by_range, slot_offsets = _pack_ranges(ranges, shards)

    index_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    )
    return (
        keyed.withColumn(range_col, count_at_most(splitters, F.col(key_col), "string"))
        .withColumn(
            "shard", _lookup_by_range(shard_by_range, F.col(range_col)).cast("int")
        )
        .withColumn(
            "slot", _lookup_by_range(slot_offsets, F.col(range_col)) + index_in_range
        )
        .drop(key_col, range_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output as Parquet, partitioned by shard with files sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
