"""Array expressions missing from Spark, implemented with built-in functions only."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128
# Chunk size in code points. Slicing from chunks avoids scanning the whole text for each substring.
_CHUNK_CHARS = 1024


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Scan n values into n + 1 results, where result ``i`` folds the first ``i`` values from 0.

    Appending to an array copies it, so the values are folded in blocks to avoid quadratic time
    on long arrays. ``combine`` must be associative.
    """
    zero = F.lit(0).cast("long")

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, combine))
        offsets = F.slice(scan(totals, zero), 1, F.size(blocks))
        block_scans = F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(scan(block, offset), 2, _SCAN_BLOCK_SIZE),
        )
        return F.concat(F.array(zero), F.flatten(block_scans))

    return bind(bind(values, split_into_blocks), scan_blocks)


def prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of the values, with a leading 0."""
    return prefix_scan(values, lambda acc, x: acc + x)


def chunk_text(text: Column) -> Column:
    """Split the text into fixed-size chunks for `slice_chunked_text`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)


def slice_chunked_text(chunks: Column, start: Column, end: Column) -> Column:
    """Return the code points in ``[start, end)``; ``end`` may exceed the text length."""
    first, last = ((offset / _CHUNK_CHARS).cast("int") for offset in (start, end))
    joined = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return F.substring(
        joined, (start % _CHUNK_CHARS + 1).cast("int"), (end - start).cast("int")
    )


def count_at_most(bounds: Sequence, key: Column, sql_type: str) -> Column:
    """Count the ``bounds`` (sorted ascending, of type ``sql_type``) that are ``<= key``.

    Runs a binary search over an array literal, so range lookups need no join. The bounds' string
    representations must not contain commas. A null key returns 0.
    """
    if not bounds:
        return F.lit(0)
    bounds_array = F.split(F.lit(",".join(map(str, bounds))), ",").cast(
        f"array<{sql_type}>"
    )
    steps = F.array(
        *(F.lit(2**power) for power in reversed(range(len(bounds).bit_length())))
    )

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            can_advance = F.get(bounds_array, count + step - 1) <= target
            return F.when(can_advance, count + step).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return bind(key, binary_search)
