"""Mix sources to target weights with Pareto order sampling, using only DataFrame functions.

If a source must supply 2.4 times its word count, every document gets two guaranteed copies. The
remaining 0.4 is sampled without replacement: each document gets an inclusion probability and is
ranked by the ratio of random odds to inclusion odds, and the lowest ranks are selected. The sample
size is measured in words, like the targets, so a source misses its target by at most half a
document. The rank cutoff is found by iterative histogram refinement, so no task sorts a source,
and texts are not shuffled unless there are too many sources to broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.numbers import uniform
from ebbline.llm.corpus import unique_column_name, text_or_empty, word_count
from ebbline.llm.repeats import with_salt
from ebbline.operators.joins import lookup_join, join_group_stats
from ebbline.operators.ordering import running_totals
from ebbline.sources.workspace import materialize, materialized

WeightFunction = Callable[[DataFrame], DataFrame]

# Ranks have 33 bits of precision; each histogram level resolves 11 of them.
_LEVELS, _LEVEL_BITS = 3, 11
_MIN_PREFERENCE = 1e-4
_SAMPLING_COLUMNS = ("source", "size", "preference", "draw")


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        counted = sources.withColumns({"corpus": F.lit(0), "place": F.lit(1)})
        ranked = running_totals(
            counted, ["corpus"], F.col("source").asc_nulls_last(), ["place"]
        )
        weight_index = ((F.col("place_through") - 1) % len(weights)).cast("int")
        weight = F.get(F.lit([float(value) for value in weights]), weight_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def table_weights(weights: DataFrame) -> WeightFunction:
    """Look up weights in a table of ``source`` and ``weight``; unlisted sources default to 0."""
    lookup = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return lambda sources: lookup_join(sources, lookup, ["source"]).fillna(
        {"weight": 0.0}
    )


def prefer_longer(size: Column) -> Column:
    """Return a log-scaled sampling weight that mildly favours full documents over fragments."""
    return F.log2(size + 1)


def _with_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Allocate words by weight, redistributing any excess until no source exceeds its cap."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    rate = 0.0
    while True:
        is_capped = weight * rate > cap
        budget = F.sum("source_size") - F.zeroifnull(F.sum(F.when(is_capped, cap)))
        next_rate = sources.agg(
            F.try_divide(budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.withColumn("target", F.least(weight * rate, cap))
        rate = next_rate


def _rank(draw: Column, probability: Column) -> Column:
    """Map the ratio of random odds to inclusion odds to an integer rank, preserving order.

    Documents with a probability of 1 or more rank first, and those with probability 0 rank last.
    """
    p = F.least(probability, F.lit(1.0))
    numerator = draw * (1 - p)
    return F.floor(
        numerator / (numerator + (1 - draw) * p) * (2 ** (_LEVELS * _LEVEL_BITS) - 1)
    )


def _rank_limits(ranked: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each source's exclusive ``rank_limit`` that brings its word count closest to quota."""
    cutoffs = quotas.filter(F.col("quota") > 0).select(
        "source", "quota", F.lit(0).alias("cell")
    )
    window = (
        Window.partitionBy("source")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for level in reversed(range(_LEVELS)):
        bucket = F.shiftright("rank", level * _LEVEL_BITS)
        cutoffs = (
            join_group_stats(
                ranked, cutoffs.select("source", "quota", "cell"), ["source"]
            )
            .filter(F.shiftright(bucket, _LEVEL_BITS) == F.col("cell"))
            .groupBy("source", "quota", bucket.alias("cell"))
            .agg(F.sum("size").alias("words"))
            .withColumn(
                "quota", F.col("quota") - (F.sum("words").over(window) - F.col("words"))
            )
            .filter((F.col("quota") > 0) & (F.col("quota") <= F.col("words")))
        )
    include_bucket = (2 * F.col("quota") >= F.col("words")).cast("long")
    return cutoffs.select(
        "source", (F.col("cell") + include_bucket).alias("rank_limit")
    )


def _plan_sources(
    candidates: DataFrame, weight_fn: WeightFunction, max_copies: int
) -> DataFrame:
    """Return one row per source with the parameters needed to sample each document independently."""
    sources = candidates.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        # A decimal sum is independent of row order, which keeps ranks deterministic across runs.
        F.sum((F.col("size") * F.col("preference")).cast("decimal(28,6)")).alias(
            "mass"
        ),
    )
    targets = _with_targets(materialize(weight_fn(materialize(sources))), max_copies)
    quotas = (
        targets.withColumn(
            "whole", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .withColumn("quota", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("scale", F.zeroifnull(F.try_divide("quota", "mass")))
    )
    rank = _rank(F.col("draw"), F.col("preference") * F.col("scale"))
    ranked = join_group_stats(
        candidates, quotas.select("source", "scale"), ["source"]
    ).select("source", "size", rank.alias("rank"))
    return lookup_join(quotas, _rank_limits(ranked, quotas), ["source"])


@dataclass(frozen=True)
class SourceMixer:
    """Resamples a corpus, allocating its total word count among its sources by weight.

    Each document appears at most ``max_copies`` times. Inclusion probabilities within a source
    are proportional to ``preference(size)``, which may also reference other columns, such as a
    quality score. A null or non-positive preference gives a near-zero probability. Results are
    deterministic regardless of partitioning.

    Null is treated as a separate source. A null text has no words, and a source without words
    produces no copies. Duplicate rows all count: small groups share one random draw, while
    heavily duplicated rows are salted (see `repeats`) so each gets its own. Empty input produces
    empty output.
    """

    weigh: WeightFunction
    max_copies: int = 3
    preference: Callable[[Column], Column] = prefer_longer
    seed: int = 42

    def _lot(self, size: Column, salt: Column) -> tuple[Column, Column]:
        preference = F.nanvl(self.preference(size).cast("double"), F.lit(0.0))
        draw = uniform(F.lit(self.seed), F.col("doc_id"), text_or_empty(), salt)
        return F.greatest(preference, F.lit(_MIN_PREFERENCE)), draw

    def _decide(self, docs: DataFrame) -> tuple[DataFrame, str]:
        """Return ``docs`` with a struct column of the `plan` fields, and that column's name."""
        size_col, salt_col, plan_col = (
            unique_column_name(docs, name) for name in ("size", "salt", "plan")
        )
        sized = with_salt(docs, salt_col).withColumn(
            size_col, word_count(text_or_empty())
        )
        preference, draw = self._lot(F.col(size_col), F.col(salt_col))
        projected = sized.select("source", size_col, preference, draw)
        stats = F.struct("source_size", "target", "whole", "scale", "rank_limit").alias(
            plan_col
        )
        with materialized(
            docs.sparkSession, projected.toDF(*_SAMPLING_COLUMNS)
        ) as candidates:
            sources = _plan_sources(candidates, self.weigh, self.max_copies)
            planned = join_group_stats(
                sized, sources.select("source", stats), ["source"]
            )

        source = F.col(plan_col)
        is_sampled = _rank(draw, preference * source.scale) < F.zeroifnull(
            source.rank_limit
        )
        copies = (source.whole + is_sampled.cast("int")).cast("int").alias("copies")
        plan = F.struct(
            F.col(size_col).alias("size"), source.source_size, source.target, copies
        )
        return planned.withColumn(plan_col, plan).drop(size_col, salt_col), plan_col

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add ``size`` (word count), the source's ``source_size`` and ``target``, and ``copies``.

        Existing columns with these names are replaced; all others are preserved.
        """
        planned, plan_col = self._decide(docs)
        fields = ("size", "source_size", "target", "copies")
        return planned.withColumns(
            {name: F.col(plan_col)[name] for name in fields}
        ).drop(plan_col)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row emitted unchanged the planned number of times."""
        planned, plan_col = self._decide(docs)
        repeats = F.explode(F.array_repeat(F.lit(0), F.col(plan_col).copies))
        return planned.withColumn(plan_col, repeats).drop(plan_col)
