"""Quality filtering with two base rules and an isolation forest over text statistics.

Very short or repetitive texts are always rejected. For the rest, the ratios that quality heuristics
usually test become features, and an isolation forest scores how anomalous they are in this corpus.
This avoids hand-tuning a limit per statistic or language. A single threshold is tuned on labelled
rows. Texts are never shuffled.
"""

import logging
import string
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import islice
from operator import eq, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.batches import map_texts
from ebbline.llm.calibration import tune_thresholds
from ebbline.llm.corpus import text_or_empty
from ebbline.llm.isolation import IsolationForest
from ebbline.llm.trees import from_json
from ebbline.sources.files import publish_json, read_json
from ebbline.sources.workspace import materialize, materialized

_log = logging.getLogger(__name__)

MIN_WORDS, MAX_REPEAT_PERCENT, WINDOW = 10, 20, 5
SYMBOLS = b"#*$%&|<>"
# Conventional anomaly score cutoff, used when no threshold can be tuned from the labels.
DEFAULT_THRESHOLD = 0.7
# Avoid overfitting to a few bad labels that the statistics cannot explain. A threshold must classify
# this many rows of each label correctly, and reach this precision on the labelled rows it rejects.
MIN_LABELLED_ROWS, MIN_PRECISION = 5, 2 / 3
# A forest trained on fewer good rows would flag too much normal text as anomalous.
MIN_GOOD_ROWS = 32
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_symbol_words",
    "n_non_letters",
    "n_top_word",
    "n_echoes",
)
_NON_LETTERS = (string.digits + string.punctuation).encode()
# Smooth the ratios with pseudocounts of normal text, so short texts are not outliers by chance.
_PRIOR_WORDS, _PRIOR_CHARS = 20, 100
# Dropping a good document costs more than keeping a bad one.
_RECALL_WEIGHT = 0.5
# Traversing the forest costs nearly the same for small batches as for large ones.
_SCORING_CHUNK_BYTES = 16 << 20


def _count_characters(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(islice(words, offset, None) for offset in range(WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(Counter(ngrams).get, ngrams), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(WINDOW, bool)))


def _text_statistics(text: str) -> tuple[int, ...]:
    raw = text.encode()
    words = raw.split()
    lines = list(filter(bytes.strip, raw.split(b"\n")))
    return (
        len(words),
        len(text) - _count_characters(raw, string.whitespace.encode()),
        _count_characters(raw, SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        _count_characters(bytes(map(itemgetter(-1), words)), SYMBOLS),
        _count_characters(raw, _NON_LETTERS),
        max(Counter(words).values(), default=0),
        sum(map(eq, words, words[1:])) + sum(map(eq, words, words[2:])),
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    counts = np.array([_text_statistics(text) for text in texts.to_pylist()], np.int64)
    return pa.StructArray.from_arrays(list(counts.T), STATISTICS)


def _statistics_to_numpy(statistics: pa.StructArray) -> dict[str, np.ndarray]:
    return {name: statistics.field(name).to_numpy() for name in STATISTICS}


def _fails_base_rules(counts):
    """Flag short or repetitive texts. ``counts`` maps statistic names to arrays or Spark columns."""
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _ratio_features(counts: dict[str, np.ndarray]) -> list[np.ndarray]:
    n_words = counts["n_words"] + _PRIOR_WORDS
    n_chars = counts["word_chars"] + _PRIOR_CHARS
    return [
        n_chars / n_words,
        *(counts[name] / n_chars for name in ("n_symbols", "n_non_letters")),
        *(
            counts[name] / n_words
            for name in ("n_symbol_words", "n_top_word", "n_echoes")
        ),
    ]


def _sample_features(statistics: DataFrame, size: int, seed: int) -> np.ndarray:
    sort_key = F.xxhash64(F.lit(seed), *STATISTICS)
    sample = (
        statistics.select(*STATISTICS)
        .distinct()
        .orderBy(sort_key)
        .limit(size)
        .toArrow()
    )
    return np.column_stack(
        _ratio_features({name: sample[name].to_numpy() for name in STATISTICS})
    )


def _anomaly(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def anomaly_score(statistics: pa.Array) -> pa.Array:
        return pa.array(
            forest.anomaly(_ratio_features(_statistics_to_numpy(statistics)))
        )

    return anomaly_score(F.struct(*STATISTICS))


def _passes_quality_filter(
    texts: pa.Array, forest: IsolationForest, threshold: float
) -> pa.Array:
    counts = _statistics_to_numpy(_compute_statistics(texts))
    return pa.array(
        ~_fails_base_rules(counts)
        & (forest.anomaly(_ratio_features(counts)) < threshold)
    )


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and these counts over its full text (all 0 for null text).

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, characters in `SYMBOLS`;
    ``n_dup_lines``, non-blank lines that duplicate an earlier line; ``n_repeat_words``, words in a
    repeated word 5-gram; ``n_symbol_words``, words that end in a symbol; ``n_non_letters``, ASCII
    digits and punctuation; ``n_top_word``, occurrences of the most frequent word; and
    ``n_echoes``, pairs of identical words one or two positions apart.
    """
    schema = f"struct<{', '.join(f'{name}: long' for name in STATISTICS)}>"
    counts = map_texts(text_or_empty(), _compute_statistics, schema).alias("counts")
    return docs.select("doc_id", counts).select("doc_id", "counts.*")


@dataclass(frozen=True)
class QualityFilter:
    """An isolation forest and the ``anomaly`` score at or above which a document is rejected.

    Null, empty and blank texts fail the base rules. Rows are evaluated independently, so duplicates
    get the same result and ids may be null. Empty input produces empty output.
    """

    forest: IsolationForest
    threshold: float = DEFAULT_THRESHOLD

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        trees: int = 100,
        rows_per_tree: int = 256,
        seed: int = 42,
    ) -> "QualityFilter":
        """Train on the output of `rule_statistics` and on ``labels`` whose ``quality`` is 0 or 1.

        One forest is trained on the rows not labelled bad. Given at least `MIN_GOOD_ROWS`, a second
        is trained on the rows labelled good. It cannot learn frequent low-quality text as normal,
        but it ignores any statistic that is constant across those rows. The forest that separates
        the labels better is selected with its tuned threshold, however low. If tuning finds no
        threshold, `DEFAULT_THRESHOLD` applies, and the forest of good rows is used if there are at
        least ``rows_per_tree`` of them.

        Only rows that pass the base rules are used. Each forest is trained on at most
        ``trees * rows_per_tree`` of them, sampled by hash after deduplication so that duplicates
        cannot skew the model. All labelled rows that pass are used to tune the threshold.
        Null labels are ignored, and conflicting labels resolve to bad.
        """
        doc_labels_df = labels.groupBy("doc_id").agg(
            (F.min("quality") == 0).alias("label")
        )
        eligible_df = statistics.filter(~_fails_base_rules(statistics)).join(
            doc_labels_df, "doc_id", "left"
        )
        good, good_or_unlabelled = (
            _sample_features(eligible_df.filter(condition), trees * rows_per_tree, seed)
            for condition in (~F.col("label"), ~F.col("label").eqNullSafe(True))
        )
        samples = [good_or_unlabelled]
        if len(good) >= MIN_GOOD_ROWS:
            samples = (
                [good, good_or_unlabelled]
                if len(good) >= rows_per_tree
                else [good_or_unlabelled, good]
            )
        forests = [
            IsolationForest.grow(sample, trees, rows_per_tree, seed)
            for sample in samples
        ]

        scores = F.posexplode(F.array(*map(_anomaly, forests))).alias("group", "score")
        scored_df = eligible_df.dropna(subset=["label"]).select(scores, "label")
        cutoffs = tune_thresholds(
            scored_df, _RECALL_WEIGHT, MIN_LABELLED_ROWS, MIN_PRECISION
        )
        if not cutoffs:
            _log.warning(
                "the labels support no threshold, so %s applies", DEFAULT_THRESHOLD
            )
            return cls(forests[0])
        best_index = max(sorted(cutoffs), key=lambda index: cutoffs[index].f_score)
        return cls(forests[best_index], cutoffs[best_index].threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the filter to a new JSON file, so later batches can use the same criteria."""
        publish_json(spark, path, {**vars(self.forest), "threshold": self.threshold})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityFilter":
        """Load a filter written by `save`."""
        payload = read_json(spark, path)
        forest = IsolationForest(
            list(map(from_json, payload["trees"])), payload["rows_per_tree"]
        )
        return cls(forest, payload["threshold"])

    def verdicts(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly``, ``base_failed`` and ``kept`` to the output of `rule_statistics`."""
        scored_df = statistics.withColumns(
            {
                "anomaly": _anomaly(self.forest),
                "base_failed": _fails_base_rules(statistics),
            }
        )
        return scored_df.withColumn(
            "kept", ~scored_df.base_failed & (scored_df.anomaly < self.threshold)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return passing rows with all columns, recomputing statistics to avoid joining texts."""
        predicate = partial(
            _passes_quality_filter, forest=self.forest, threshold=self.threshold
        )
        return docs.filter(
            map_texts(text_or_empty(), predicate, "boolean", _SCORING_CHUNK_BYTES)
        )


def assess_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a filter to the documents and return `QualityFilter.verdicts` for every row."""
    statistics = materialize(rule_statistics(docs))
    return QualityFilter.fit(statistics, labels).verdicts(statistics)


def filter_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows that `assess_quality` marks as ``kept``."""
    with materialized(docs.sparkSession, rule_statistics(docs)) as statistics:
        return QualityFilter.fit(statistics, labels).keep(docs)
