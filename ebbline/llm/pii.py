"""PII detection and redaction with gradient-boosted trees, using only DataFrame functions.

Well-formed emails, IP addresses, card numbers and phone numbers are always accepted. Low-confidence
recognizers generate many more candidate spans. Boosted trees score each by its format and context,
and a threshold per PII type, tuned on held-out examples, filters them. The trees are compiled to
SQL, so the whole operator is one projection: no shuffle, no join and no Python on the executors.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.arrays import bind, slice_chunked_text, chunk_text, prefix_scan
from ebbline.llm.calibration import find_best_thresholds
from ebbline.llm.corpus import unique_column_name, text_or_empty
from ebbline.llm.pii_candidates import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    LOW_CONFIDENCE_RECOGNIZERS,
    PII_TYPES,
    find_candidates,
    features,
    match_prefilters,
)
from ebbline.llm.pii_examples import Example, generate_synthetic_examples
from ebbline.llm.trees import Tree, fit_boosted, from_json, ensemble_sum_sql
from ebbline.sources.files import publish_json, read_json
from ebbline.sources.workspace import materialized


def _label_candidates(examples: DataFrame) -> DataFrame:
    """Compute ``features`` per low-confidence candidate; ``label`` marks ground-truth matches."""
    candidate = F.col("found")

    def matches_candidate(span: Column) -> Column:
        same_type = span.kind == F.lit(list(PII_TYPES))[candidate.kind]
        return same_type & (span.start == candidate.start) & (span.end == candidate.end)

    candidates = F.explode(
        find_candidates(
            text_or_empty(),
            match_prefilters(text_or_empty()),
            LOW_CONFIDENCE_RECOGNIZERS,
        )
    )
    return examples.select("text", "spans", candidates.alias("found")).select(
        F.xxhash64("text").alias("text_hash"),
        F.lit(list(PII_TYPES))[candidate.kind].alias("group"),
        features(candidate).alias("features"),
        F.exists("spans", matches_candidate).eqNullSafe(True).alias("label"),
    )


def _probability_sql(trees: Sequence[Tree], features_sql: str) -> str:
    return f"1 / (1 + exp(-{ensemble_sum_sql(trees, features_sql)}))"


def _build_span(candidate: Column, high_confidence: bool) -> Column:
    """Build a span struct that sorts by start, then PII type, with high-confidence spans first."""
    return F.struct(
        candidate.start.alias("start"),
        candidate.kind.alias("kind"),
        F.lit(not high_confidence).alias("learned"),
        candidate.end.alias("end"),
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the first 0, 1, 2, ... spans, which are sorted by start."""
    return prefix_scan(spans.end, lambda max_end, end: F.greatest(max_end, end))


def _drop_nested_spans(spans: Column) -> Column:
    """Drop each learned span that lies within another span."""
    sortable = F.transform(
        spans, lambda s: F.struct(s.start, -s.end, s.learned, s.alias("span"))
    )

    def drop_nested(sorted_spans: Column) -> Column:
        return bind(
            _running_max_ends(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: ~s.learned | (s.end > max_ends[i])
            ),
        )

    return bind(F.sort_array(sortable).span, drop_nested)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its PII type's placeholder; overlapping spans share the first one."""

    def replace_spans(chunks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            prefix = slice_chunked_text(chunks, max_ends[index], span.start)
            return F.when(span.start >= max_ends[index], F.concat(prefix, placeholder))

        suffix = slice_chunked_text(chunks, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    inputs = F.struct(
        chunk_text(text).alias("pieces"), _running_max_ends(spans).alias("reach")
    )
    redacted = bind(inputs, lambda bound: replace_spans(bound.pieces, bound.reach))
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


@dataclass(frozen=True)
class Detector:
    """A PII detector with boosted trees and a minimum acceptance probability per PII type.

    Texts are scanned in full, regardless of length. Null and empty texts have no spans and are left
    unchanged. Rows are processed independently, so duplicates get the same result and other columns
    may hold anything. Empty input produces empty output.
    """

    trees: Sequence[Tree]
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        trees: int = 24,
        max_depth: int = 5,
        max_rows: int = 100_000,
    ) -> "Detector":
        """Train on ``text`` and its ground-truth ``spans`` (``kind``, ``start`` and ``end``).

        The trees are fitted on at most ``max_rows`` candidates. A quarter of the texts are held
        out, and all of their candidates are used to tune the thresholds.
        """
        is_held_out = F.pmod("text_hash", F.lit(4)) == 0
        with materialized(
            examples.sparkSession, _label_candidates(examples)
        ) as labelled_df:
            fitted_trees = fit_boosted(
                labelled_df.filter(~is_held_out), trees, max_depth, max_rows
            )
            score = F.expr(_probability_sql(fitted_trees, "features"))
            scored_df = labelled_df.filter(is_held_out).withColumn("score", score)
            return cls(fitted_trees, find_best_thresholds(scored_df, beta=1.0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector to a new JSON file."""
        publish_json(spark, path, {"trees": self.trees, "thresholds": self.thresholds})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load a detector written by `save`."""
        payload = read_json(spark, path)
        return cls(list(map(from_json, payload["trees"])), payload["thresholds"])

    def _find(self, docs: DataFrame, temp_col: str) -> DataFrame:
        """Write spans to ``temp_col``, overwriting it per step so each result is computed once."""
        text = text_or_empty()
        previous = F.col(temp_col)
        pii_types = F.lit(list(PII_TYPES))
        thresholds = F.lit(
            [self.thresholds.get(pii_type, 0.5) for pii_type in PII_TYPES]
        )

        def featurize(candidate: Column) -> Column:
            return F.struct(
                _build_span(candidate, False).alias("span"),
                features(candidate).alias("x"),
            )

        candidates = F.struct(
            F.transform(
                find_candidates(text, previous, HIGH_CONFIDENCE_RECOGNIZERS),
                lambda c: _build_span(c, True),
            ).alias("certain"),
            F.transform(
                find_candidates(text, previous, LOW_CONFIDENCE_RECOGNIZERS), featurize
            ).alias("doubtful"),
        )
        scores = F.expr(
            f"transform({temp_col}.doubtful.x, x -> {_probability_sql(self.trees, 'x')})"
        )
        accepted = F.zip_with(
            previous.doubtful.span,
            scores,
            lambda span, p: F.when(p >= thresholds[span.kind], span),
        )
        selected = F.concat(
            previous.certain, F.filter(accepted, lambda span: span.isNotNull())
        )
        named_spans = F.transform(
            F.sort_array(_drop_nested_spans(previous)),
            lambda s: s.withField("kind", pii_types[s.kind]),
        )
        for step in (match_prefilters(text), candidates, selected, named_spans):
            docs = docs.withColumn(temp_col, step)
        return docs

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``spans``, sorted by start offset and then in `PII_TYPES` order.

        A span has a ``kind``, ``start`` and exclusive ``end`` in code points, and is ``learned``
        if the model accepted it. Spans may overlap, but no learned span is nested in another.
        """
        temp_col = unique_column_name(docs, "found")
        return (
            self._find(docs, temp_col)
            .withColumn("spans", F.col(temp_col))
            .drop(temp_col)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace the PII spans in ``text`` with placeholders such as ``[EMAIL]``."""
        temp_col = unique_column_name(docs, "found")
        redacted = _redact_spans(F.col("text"), F.col(temp_col))
        return self._find(docs, temp_col).withColumn("text", redacted).drop(temp_col)


def create_examples_df(spark: SparkSession, examples: Sequence[Example]) -> DataFrame:
    """Convert examples to a DataFrame with the schema that `Detector.fit` expects."""
    records = [
        {
            "text": text,
            "spans": [dict(zip(("kind", "start", "end"), span)) for span in spans],
        }
        for text, spans in examples
    ]
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    examples_df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(records)), schema))
    )
    return examples_df.repartition(4)


@cache
def default_detector(
    spark: SparkSession, examples: int = 8000, seed: int = 42
) -> Detector:
    """Return a detector trained on `generate_synthetic_examples`, cached per session."""
    return Detector.fit(
        create_examples_df(spark, generate_synthetic_examples(examples, seed))
    )
